"""Strict ISO-8601 instant parsing.

Accepted text is exactly ``YYYY-MM-DDTHH:MM:SS``, an optional ``.`` with 1-9
fraction digits, and an optional zone ``Z`` or ``+HH:MM`` / ``-HH:MM``; no
zone means UTC. Fraction digits past the sixth are dropped, not rounded.
Anything else (time-only or year-only text, slashes, surrounding spaces,
impossible dates such as 2026-02-30) gives NULL instead of an error, so a
bad row never stops a stream. Spark's own ``to_timestamp`` would accept
partial text and, under ANSI mode, throw on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-text match (``\z`` also refuses a trailing line break); ASCII digits only.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text to a ``timestamp``; NULL when the text is not a full valid instant."""
    zoned = F.endswith(text, F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    return F.when(text.rlike(ISO_INSTANT), F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp"))
