"""The schema registry as a table: one row per registered schema of a subject."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.schemas import SUBJECT


def subject_schemas(registry: DataFrame, subject: str = SUBJECT) -> DataFrame:
    return registry.where(F.col("subject") == F.lit(subject))


def load_layouts(registry: DataFrame, subject: str = SUBJECT) -> dict[int, list[tuple[str, str]]]:
    """Field layouts of the subject's schemas that can be decoded, keyed by schema id, read on the driver.

    A schema is left out if it isn't a record of required ``string`` and ``long`` fields, or gives a field another type
    than an earlier schema; only its own records then fail to decode. Decoding needs each layout when the plan is
    built. The registry holds one row per schema version, so it grows with releases, not with records.
    """
    rows = subject_schemas(registry, subject).select("schema_id", "schema_json").orderBy("schema_id").collect()
    layouts, types = {}, {}
    for row in rows:
        spec = json.loads(row["schema_json"])
        fields = [(f["name"], f["type"]) for f in spec.get("fields", [])] if spec.get("type") == "record" else []
        if fields and all(t in ("string", "long") and types.get(name, t) == t for name, t in fields):
            layouts[int(row["schema_id"])] = fields
            types.update(fields)
    return layouts
