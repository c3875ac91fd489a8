"""Text checks used by the strict silver rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends before a value counts as blank:
# space, tab, line feed and carriage return.
BLANK_CHARS = " \t\n\r"


def is_blank(text: Column) -> Column:
    """True when the text is empty after trimming spaces, tabs and line breaks; NULL for NULL."""
    return F.btrim(text, F.lit(BLANK_CHARS)) == F.lit("")
