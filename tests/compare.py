"""Comparing a Spark result with a DuckDB query as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["feed_lines", "traffic_records", "avro_frames", "class_rows", "schema_versions", "record_segments"]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c)
        cols.append(c.alias(field.name))
    return Counter(tuple(_norm(v) for v in row) for row in df.select(*cols).collect())


def duck_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    cols = []
    for name, kind in zip(names, types):
        q = f'"{name}"'
        cols.append(f"epoch_us({q})" if kind.startswith("TIMESTAMP") else q)
    rows = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return names, Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(df: DataFrame, root: str, sql: str) -> None:
    names, expected = duck_rows(root, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
