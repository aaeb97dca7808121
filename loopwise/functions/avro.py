"""Framed Avro values: a 0x00 magic byte, the 4-byte big-endian writer schema id,
then the Avro binary body of one record.

Encoding is built from Spark expressions alone: each field is rendered as hex
(zigzag varints for int and long, length-prefixed UTF-8 for strings) and the
frame is turned into bytes with a single ``unhex``.  Decoding a body needs a
byte-at-a-time walk that depends on the writer schema, which Spark expressions
cannot express; it runs in an Arrow-batched pandas UDF over flat record
schemas (int, long, float, double, boolean, string, bytes, null and unions of
them), and rejects any body that is truncated or leaves bytes over.
"""

from __future__ import annotations

import json
import struct

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAGIC_HEX = "00"


def _byte_hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 2, "0")


def zigzag(n: Column) -> Column:
    """Zigzag mapping of a signed integer to a non-negative BIGINT (int and long alike)."""
    v = n.cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def varint_hex(z: Column, max_bytes: int = 10) -> Column:
    """Hex of the base-128 varint of a non-negative BIGINT: 7 bits per byte, low first."""
    chunks = []
    for i in range(max_bytes):
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0
        byte = F.shiftrightunsigned(z, 7 * i).bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        present = F.lit(True) if i == 0 else (F.shiftrightunsigned(z, 7 * i) != 0)
        chunks.append(F.when(present, _byte_hex(byte)).otherwise(F.lit("")))
    return F.concat(*chunks)


def int_hex(n: Column) -> Column:
    """Avro int or long: zigzag varint (ints need at most 5 bytes)."""
    return varint_hex(zigzag(n))


def string_hex(s: Column) -> Column:
    """Avro string: zigzag varint of the UTF-8 byte length, then the bytes."""
    utf8 = F.encode(s, "UTF-8")
    return F.concat(int_hex(F.octet_length(utf8)), F.hex(utf8))


def frame_header_hex(schema_id: int | Column) -> Column:
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    return F.concat(F.lit(MAGIC_HEX), F.lpad(F.hex(sid.cast("int")), 8, "0"))


def frame(schema_id: int | Column, body_hex: Column) -> Column:
    """Bytes of a framed value from the body hex."""
    return F.unhex(F.concat(frame_header_hex(schema_id), body_hex))


def schema_id_of(value: Column) -> Column:
    """Bytes 1-4 of a value as a signed big-endian int; null when shorter than 5 bytes."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(value) >= 5, signed.cast("int"))


# Columns the decoder can fill: lower-cased writer field name -> Spark type.
DECODED_FIELDS = {
    "headway": T.IntegerType(),
    "gap": T.IntegerType(),
    "length": T.IntegerType(),
    "swiss10class": T.StringType(),
    "direction": T.StringType(),
    "id": T.LongType(),
    "abrev": T.StringType(),
    "full_text": T.StringType(),
    "average_headway": T.DoubleType(),
    "average_gap": T.DoubleType(),
    "average_length": T.DoubleType(),
}
DECODED_TYPE = T.StructType(
    [T.StructField("ok", T.BooleanType())] + [T.StructField(n, t) for n, t in DECODED_FIELDS.items()]
)


class BodyError(ValueError):
    """The body is not exactly one record of the writer schema."""


def _varlong(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= len(buf):
            raise BodyError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise BodyError("varint too long")
    if result >= 2 ** 64:
        raise BodyError("varint beyond 64 bits")
    return (result >> 1) ^ -(result & 1), pos


def _read(kind, buf: bytes, pos: int):
    if isinstance(kind, list):
        branch, pos = _varlong(buf, pos)
        if not 0 <= branch < len(kind):
            raise BodyError("union branch out of range")
        return _read(kind[branch], buf, pos)
    if isinstance(kind, dict):
        kind = kind.get("type")
    if kind == "null":
        return None, pos
    if kind in ("int", "long"):
        value, pos = _varlong(buf, pos)
        if kind == "int" and not -(2 ** 31) <= value < 2 ** 31:
            raise BodyError("int out of range")
        return value, pos
    if kind in ("string", "bytes"):
        size, pos = _varlong(buf, pos)
        if size < 0 or pos + size > len(buf):
            raise BodyError("truncated string")
        raw = buf[pos:pos + size]
        pos += size
        if kind == "bytes":
            return raw, pos
        try:
            return raw.decode("utf-8"), pos
        except UnicodeDecodeError as err:
            raise BodyError("invalid UTF-8") from err
    if kind == "double":
        if pos + 8 > len(buf):
            raise BodyError("truncated double")
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if kind == "float":
        if pos + 4 > len(buf):
            raise BodyError("truncated float")
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if kind == "boolean":
        if pos + 1 > len(buf) or buf[pos] > 1:
            raise BodyError("bad boolean")
        return bool(buf[pos]), pos + 1
    raise BodyError(f"unsupported type {kind!r}")


_PARSED: dict[str, list[tuple[str, object]]] = {}


def _fields(schema_text: str) -> list[tuple[str, object]]:
    fields = _PARSED.get(schema_text)
    if fields is None:
        schema = json.loads(schema_text)
        fields = [(f["name"].lower(), f["type"]) for f in schema["fields"]]
        _PARSED[schema_text] = fields
    return fields


def decode_body(body: bytes, schema_text: str) -> dict | None:
    """Decode one record body with its writer schema; None when it is not exactly one record."""
    try:
        pos = 0
        out = {}
        for name, kind in _fields(schema_text):
            out[name], pos = _read(kind, body, pos)
        if pos != len(body):
            return None
        return out
    except (BodyError, ValueError, KeyError, TypeError):
        return None


def _fits(value, kind: T.DataType) -> bool:
    """Whether a decoded value can stand in a column of this type."""
    if isinstance(kind, T.StringType):
        return value is None or isinstance(value, str)
    if isinstance(kind, T.DoubleType):
        return value is None or type(value) in (int, float)
    bits = 31 if isinstance(kind, T.IntegerType) else 63
    return value is None or type(value) is int and -(2 ** bits) <= value < 2 ** bits


@F.pandas_udf(DECODED_TYPE)
def decode_bodies(bodies: pd.Series, schema_texts: pd.Series) -> pd.DataFrame:
    """Arrow-batched decoding of record bodies (null body or schema: null result).

    A record whose schema gives a field another type than its column, and whose
    value doesn't fit there, is not ok.
    """
    rows = []
    for body, text in zip(bodies, schema_texts):
        if body is None or text is None:
            rows.append({"ok": None})
            continue
        rec = decode_body(bytes(body), text)
        if rec is None or not all(_fits(rec.get(name), kind) for name, kind in DECODED_FIELDS.items()):
            rows.append({"ok": False})
        else:
            row = {"ok": True}
            for name in DECODED_FIELDS:
                if name in rec:
                    row[name] = rec[name]
            rows.append(row)
    columns = {"ok": pd.Series([r.get("ok") for r in rows], dtype=object)}
    for name, kind in DECODED_FIELDS.items():
        values = [r.get(name) for r in rows]
        if isinstance(kind, T.DoubleType):
            # An Arrow-backed column tells a stored NaN from a missing value.
            columns[name] = pd.Series(pa.array(values, pa.float64()), dtype=pd.ArrowDtype(pa.float64()))
        else:
            columns[name] = pd.Series(values, dtype=object)
    return pd.DataFrame(columns)
