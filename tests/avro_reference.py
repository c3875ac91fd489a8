"""A plain, one-record-at-a-time Avro reader and writer used to check the Spark codec."""

from __future__ import annotations


def zigzag_varint(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(fields, values) -> bytes:
    out = bytearray()
    for (_, typ), v in zip(fields, values):
        if typ == "long":
            out += zigzag_varint(v)
        else:
            raw = v.encode("utf-8")
            out += zigzag_varint(len(raw)) + raw
    return bytes(out)


def read_varint(buf: bytes, pos: int):
    raw = 0
    for k in range(10):
        if pos + k >= len(buf):
            return None
        b = buf[pos + k]
        if k == 9 and b >= 2:
            return None
        raw |= (b & 0x7F) << (7 * k)
        if b < 0x80:
            value = (raw >> 1) ^ -(raw & 1)
            return value, pos + k + 1
    return None


def decode(buf: bytes | None, fields, start: int = 5):
    """(values, end) or None when the fields cannot be read completely; strings stay bytes."""
    if buf is None or len(buf) < start:
        return None
    pos = start
    values = []
    for _, typ in fields:
        got = read_varint(buf, pos)
        if got is None:
            return None
        x, pos = got
        if typ == "long":
            values.append(x)
        else:
            if x < 0 or x > len(buf) - pos:
                return None
            values.append(buf[pos : pos + x])
            pos += x
    return values, pos
