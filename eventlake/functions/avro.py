"""Avro binary codec for flat records of ``string`` and ``long`` fields, as column expressions.

The topic carries one Avro record per message behind a five-byte header: a
magic byte (0) and a four-byte big-endian schema id. A ``long`` is a
zigzag varint of one to ten bytes; a ``string`` is a zigzag-varint byte
length followed by that many UTF-8 bytes. Fields follow each other with no
separators, so each field's position depends on the lengths before it.

Encoding and the header are Spark SQL expressions (``hex``, ``conv``, bit
shifts, ``concat``) and stay inside whole-stage codegen. Decoding cannot be
written that way at a sane cost: each field's position depends on every
length before it, and Catalyst substitutes such chains into one another.
It therefore runs as a vectorised NumPy kernel over Arrow batches
(``mapInArrow``), all rows of a batch at once, on the executors; casting to
text and UTF-8 checks are done back in Spark.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from pyspark import cloudpickle

# Ship this module's kernels to Python workers by value, so executors can
# run the decoder without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUPPORTED_TYPES = ("string", "long")
MAX_VARINT_BYTES = 10

_ids = itertools.count()


def _check_types(fields: list[tuple[str, str]]) -> None:
    for name, typ in fields:
        if typ not in SUPPORTED_TYPES:
            raise ValueError(f"field {name!r} has Avro type {typ!r}; only string and long are supported")


def _read_varints(data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """Zigzag varints at ``pos`` for every row at once: (value, byte count, still ok)."""
    rows = len(pos)
    raw = np.zeros(rows, dtype=np.uint64)
    count = np.zeros(rows, dtype=np.int64)
    done = np.zeros(rows, dtype=bool)
    for k in range(MAX_VARINT_BYTES):
        active = ok & ~done
        if not active.any():
            break
        idx = pos + k
        inside = idx < end
        ok = ok & ~(active & ~inside)
        active &= inside
        byte = np.zeros(rows, dtype=np.uint64)
        byte[active] = data[idx[active]]
        if k == MAX_VARINT_BYTES - 1:
            # The tenth byte may only carry the 64th bit.
            ok = ok & ~(active & (byte >= 2))
            active &= byte < 2
        raw |= np.where(active, (byte & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        last = active & (byte < 0x80)
        count[last] = k + 1
        done |= last
    ok = ok & done
    value = ((raw >> np.uint64(1)) ^ (np.uint64(0) - (raw & np.uint64(1)))).view(np.int64)
    return value, count, ok


def _decode_arrow(values: pa.Array, types: list[str], start: int, allowed: np.ndarray | None = None):
    """Decode every row of a binary Arrow array; returns (columns, complete, exact).

    ``complete`` marks rows whose fields were all read; ``exact`` those with
    no bytes left after the last field. Columns are binary for strings and
    int64 for longs, NULL where the row is not complete.
    """
    rows = len(values)
    large = pa.types.is_large_binary(values.type)
    off_type = np.int64 if large else np.int32
    buffers = values.buffers()
    offsets = np.frombuffer(buffers[1], dtype=off_type)[values.offset : values.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    begin, end = offsets[:-1], offsets[1:]
    ok = ~np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    if allowed is not None:
        ok &= allowed
    pos = begin + (start - 1)
    ok &= pos <= end
    parts = []
    for typ in types:
        x, n, ok = _read_varints(data, pos, end, ok)
        if typ == "long":
            parts.append(("long", x))
            pos = np.where(ok, pos + n, pos)
        else:
            text_start = pos + n
            ok &= (x >= 0) & (x <= end - text_start)
            lengths = np.where(ok, x, 0)
            out_offsets = np.zeros(rows + 1, dtype=np.int64)
            np.cumsum(lengths, out=out_offsets[1:])
            gather = np.repeat(text_start - out_offsets[:-1], lengths) + np.arange(out_offsets[-1], dtype=np.int64)
            parts.append(("string", (out_offsets, data[gather])))
            pos = np.where(ok, text_start + lengths, pos)
    exact = ok & (pos == end)
    validity = pa.py_buffer(np.packbits(ok, bitorder="little"))
    columns = []
    for typ, part in parts:
        if typ == "long":
            columns.append(pa.array(part, type=pa.int64(), mask=~ok))
        else:
            out_offsets, out_data = part
            if large:
                columns.append(pa.Array.from_buffers(pa.large_binary(), rows, [validity, pa.py_buffer(out_offsets), pa.py_buffer(out_data)]))
            else:
                columns.append(pa.Array.from_buffers(pa.binary(), rows, [validity, pa.py_buffer(out_offsets.astype(np.int32)), pa.py_buffer(out_data)]))
    return columns, ok, exact


def _binary_fields(fields, prefix):
    return [
        StructField(prefix + name, BinaryType() if typ == "string" else LongType())
        for name, typ in fields
    ]


def decode_fields(
    df: DataFrame,
    value: str,
    fields: list[tuple[str, str]],
    start: int = 6,
    ok_column: str | None = None,
) -> DataFrame:
    """Decode the Avro record in binary column ``value`` from 1-based byte ``start``.

    Adds one column per field. When the value is NULL or the fields cannot be
    read completely (a varint runs past the end or is longer than ten bytes,
    a string length is negative or too long), every field is NULL. Bytes
    after the last field are ignored and text is kept byte for byte. If
    ``ok_column`` is given, it holds whether the record was read completely.
    The decoding runs per Arrow batch on the executors (``mapInArrow``).
    """
    _check_types(fields)
    tag = f"__avro{next(_ids)}_"
    types = [t for _, t in fields]
    passthrough = df.schema.fields
    out_schema = StructType(passthrough + _binary_fields(fields, tag) + [StructField(tag + "ok", BooleanType())])

    def decode(batches):
        for batch in batches:
            columns, complete, _ = _decode_arrow(batch.column(value), types, start)
            arrays = batch.columns + columns + [pa.array(complete, type=pa.bool_())]
            yield pa.RecordBatch.from_arrays(arrays, schema=_arrow_schema(batch, out_schema, len(passthrough)))

    decoded = df.mapInArrow(decode, out_schema)
    out = decoded.withColumns(
        {
            name: (F.col(tag + name).cast("string") if typ == "string" else F.col(tag + name))
            for name, typ in fields
        }
        | ({ok_column: F.col(tag + "ok")} if ok_column else {})
    )
    return out.drop(*[tag + name for name, _ in fields], tag + "ok")


def _arrow_schema(batch: pa.RecordBatch, out_schema: StructType, kept: int) -> pa.Schema:
    """Arrow schema of the output: the input batch's own fields, then the new ones."""
    extra = []
    for f in out_schema.fields[kept:]:
        if isinstance(f.dataType, BinaryType):
            typ = pa.large_binary() if _large_binary_in(batch) else pa.binary()
        elif isinstance(f.dataType, LongType):
            typ = pa.int64()
        elif isinstance(f.dataType, IntegerType):
            typ = pa.int32()
        else:
            typ = pa.bool_()
        extra.append(pa.field(f.name, typ))
    return pa.schema(list(batch.schema) + extra)


def _large_binary_in(batch: pa.RecordBatch) -> bool:
    return any(pa.types.is_large_binary(f.type) for f in batch.schema)


def decode_registered(
    df: DataFrame,
    value: str,
    schema_id: str,
    schemas: dict[int, list[tuple[str, str]]],
    start: int = 6,
    ok_column: str = "decoded",
) -> DataFrame:
    """Decode each record strictly with the schema its id (column ``schema_id``) names.

    A record decodes when its id is in ``schemas`` and the bytes from
    ``start`` are exactly that schema's fields: complete, valid UTF-8 text,
    and nothing left over. Adds the union of all schemas' fields, in order of
    first appearance (NULL where the record's schema lacks a field or it does
    not decode), and ``ok_column``.
    """
    for fields in schemas.values():
        _check_types(fields)
    tag = f"__avro{next(_ids)}_"
    union: dict[str, str] = {}
    for fields in schemas.values():
        for name, typ in fields:
            if union.setdefault(name, typ) != typ:
                raise ValueError(f"field {name!r} has different types across schemas")
    union_fields = list(union.items())
    passthrough = df.schema.fields
    out_schema = StructType(
        passthrough + _binary_fields(union_fields, tag) + [StructField(tag + "exact", BooleanType())]
    )
    layouts = {sid: ([t for _, t in fields], [n for n, _ in fields]) for sid, fields in schemas.items()}
    known = np.array(list(layouts), dtype=np.int64)

    def decode(batches):
        for batch in batches:
            ids = batch.column(schema_id).to_numpy(zero_copy_only=False)
            ids = np.where(pd.isna(ids), -1, ids).astype(np.int64)
            merged: dict[str, pa.Array] = {}
            exact_all = np.zeros(batch.num_rows, dtype=bool)
            for sid in np.intersect1d(ids, known):
                types, names = layouts[int(sid)]
                mine = ids == sid
                columns, _, exact = _decode_arrow(batch.column(value), types, start, allowed=mine)
                exact_all |= exact
                for name, col in zip(names, columns):
                    merged[name] = col if name not in merged else pc.if_else(pa.array(mine), col, merged[name])
            arrays = list(batch.columns)
            schema = _arrow_schema(batch, out_schema, len(passthrough))
            for (name, typ), field in zip(union_fields, list(schema)[len(passthrough) :]):
                col = merged.get(name)
                if col is None:
                    col = pa.nulls(batch.num_rows, type=field.type)
                arrays.append(col.cast(field.type))
            arrays.append(pa.array(exact_all, type=pa.bool_()))
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    decoded = df.mapInArrow(decode, out_schema)
    ok = F.col(tag + "exact")
    for name, typ in union_fields:
        if typ == "string":
            ok = ok & F.coalesce(F.is_valid_utf8(F.col(tag + name).cast("string")), F.lit(True))
    decoded = decoded.withColumn(ok_column, ok)
    out = decoded.withColumns(
        {
            name: F.when(F.col(ok_column), F.col(tag + name).cast("string") if typ == "string" else F.col(tag + name))
            for name, typ in union_fields
        }
    )
    return out.drop(*[tag + name for name, _ in union_fields], tag + "exact")


def header_magic(value: Column) -> Column:
    """The first byte of the value as 0-255; NULL for a NULL or empty value."""
    return F.when(F.octet_length(value) >= 1, F.conv(F.hex(value.substr(1, 1)), 16, 10).cast("int"))


def header_schema_id(value: Column) -> Column:
    """Bytes 2-5 as an unsigned big-endian integer; NULL for a NULL value or one shorter than five bytes."""
    return F.when(F.octet_length(value) >= 5, F.conv(F.hex(value.substr(2, 4)), 16, 10).cast("bigint"))


def encode_long(x: Column) -> Column:
    """Zigzag varint bytes of a 64-bit integer column; NULL for NULL."""
    zz = F.shiftleft(x, 1).bitwiseXOR(F.shiftright(x, 63))
    hexes = []
    for k in range(MAX_VARINT_BYTES):
        more = F.shiftrightunsigned(zz, 7 * (k + 1)) != 0 if k + 1 < MAX_VARINT_BYTES else F.lit(False)
        group = F.shiftrightunsigned(zz, 7 * k).bitwiseAND(127)
        byte = F.when(more, group.bitwiseOR(128)).otherwise(group)
        present = F.lit(True) if k == 0 else F.shiftrightunsigned(zz, 7 * k) != 0
        hexes.append(F.when(present, F.lpad(F.hex(byte), 2, "0")))
    return F.when(x.isNotNull(), F.unhex(F.concat_ws("", *hexes)))


def encode_string(s: Column) -> Column:
    """Avro string bytes: zigzag-varint UTF-8 byte length, then the bytes; NULL for NULL."""
    return F.when(s.isNotNull(), F.concat(encode_long(F.octet_length(s).cast("bigint")), s.cast("binary")))


def wire_header(schema_id: int, magic: int = 0) -> Column:
    """The five-byte message header as a binary literal."""
    return F.lit(bytes([magic]) + int(schema_id).to_bytes(4, "big"))


def encode_record(fields: list[tuple[str, str]], schema_id: int, magic: int = 0) -> Column:
    """A framed message: header, then each field of the current row encoded in order.

    NULL when any field is NULL, since every field of the event is required.
    """
    _check_types(fields)
    parts = [
        encode_long(F.col(name).cast("bigint")) if typ == "long" else encode_string(F.col(name).cast("string"))
        for name, typ in fields
    ]
    return F.concat(wire_header(schema_id, magic), *parts)
