"""Column expressions: Avro wire codec, strict ISO-8601 parsing, text checks."""

from eventlake.functions.avro import (
    decode_fields,
    encode_record,
    header_magic,
    header_schema_id,
)
from eventlake.functions.text import is_blank
from eventlake.functions.timestamps import parse_iso_instant

__all__ = [
    "decode_fields",
    "encode_record",
    "header_magic",
    "header_schema_id",
    "is_blank",
    "parse_iso_instant",
]
