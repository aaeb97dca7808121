"""Strict reading of raw detection lines, as built-in Spark expressions.

A feed line is accepted as a detection when it is one JSON object (double
quotes, surrounding white space allowed), all its top-level keys are detection
fields, every present value converts to its field's type, and the four kept
fields are present and non-null.  Integer fields take JSON integers, numeric
strings and fractions (truncated toward zero); a value beyond int32 or a
non-numeric one rejects the line even when that field is not kept.  With a
repeated key the last one counts.

Each line is read once by Spark's streaming JSON reader into a struct of field
texts (last key wins), with strict options; its top-level keys and its shape
are checked alongside.  All of it is built-in expressions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.schemas import (
    DETECTION_FIELDS,
    DETECTION_INT_FIELDS,
    DETECTION_TEXT_FIELDS,
    DETECTION_TIME_FIELDS,
    DETECTION_UID_FIELD,
    HEARTBEAT_MARKER,
    PARSED_FIELD_ORDER,
    REQUIRED_FIELDS,
)
from loopwise.sources.tables import spread_for_cpu

# Reasons a line is not accepted, in the order they are checked.
REJECT_REASONS = ["null", "heartbeat", "not_json", "unknown_field", "bad_value", "missing"]

# Strict JSON reading: no single quotes, no NaN/Infinity (leading zeros,
# comments and unquoted names are already rejected by default).
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
    "mode": "PERMISSIVE",
}

# Every flat field is read as text; the station id as an object of two texts.
_TEXT_FIELDS = DETECTION_INT_FIELDS + DETECTION_TIME_FIELDS + DETECTION_TEXT_FIELDS
_READ_SCHEMA = (
    "struct<"
    + ",".join(f"`{name}`:string" for name in _TEXT_FIELDS)
    + f",`{DETECTION_UID_FIELD}`:struct<id:string,sub:string>,_corrupt:string>"
)


def _single_object(line: Column, sub: Column) -> Column:
    """True when the text holds one JSON value and nothing after it.

    JSON readers stop after the first value, so trailing text is ruled out by
    wrapping the line twice and counting top-level elements with a streaming
    reader: ``[line]`` must hold exactly one element and ``[line,0]`` exactly
    two.  Text after the first value either breaks the first array (and its
    count is not one) or closes it early (and the second array then holds one
    element, not two).

    The usual line needs neither: its third closing brace is its last character,
    and all three belong to the first value, as ``sub``, the inner part of its
    station id, holds one.  (Escapes could hide a brace, so they are ruled out.)
    """
    usual = (F.concat(F.substring_index(line, "}", 3), F.lit("}")) == line) & sub.endswith("}") & ~line.contains("\\")
    one = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]")))
    return F.when(usual, F.lit(True)).otherwise((one == 1) & (two == 2))


def _whole_number(text: Column) -> Column:
    """Integers, numeric strings and fractions (truncated toward zero); beyond
    int32, non-numeric text, booleans, objects and arrays give null."""
    plain = text.try_cast("int")
    return F.when(plain.cast("string") == text, plain).otherwise(text.try_cast("decimal(38,18)").try_cast("int"))


def _is_container(line: Column, key: str, text: Column, last_occurrence: bool = True) -> Column:
    """True when the value of ``key`` is a JSON object or array.

    Its text form then starts with a bracket -- but so may a string.  For those
    rare rows the raw line is checked for the key followed by a bracket (at
    the key's last occurrence, since a repeated key counts last).  Each field
    gets its own pattern, so no shared expression is hoisted out of the
    conditional and the check really runs for those rows alone.
    """
    ws = r"[ \t\r\n]*"
    pattern = '"' + key + '"' + ws + ":" + ws + r"[\[{]"
    if last_occurrence:
        pattern = "(?s)" + pattern + '(?!.*"' + key + '"' + ws + ":)"
    return F.when(text.startswith("{") | text.startswith("["), line.rlike(pattern)).otherwise(F.lit(False))


def _any(terms: list[Column]) -> Column:
    out = F.lit(False)
    for term in terms:
        out = out | F.coalesce(term, F.lit(False))
    return out


def with_feed_parse(spark: SparkSession, lines: DataFrame, line_col: str = "line",
                    ignored_fields: Sequence[str] = (), spread: bool = True) -> DataFrame:
    """Add the parse of each feed line as columns.

    Added columns: ``reason`` (first failing check in ``REJECT_REASONS`` order,
    null when the line is an accepted detection), ``well_formed`` (a strict JSON
    object with known keys and convertible values, before the heartbeat and
    required-field rules), one typed column per flat detection field, and
    ``uid_id``.  Top-level keys named in ``ignored_fields`` are allowed with any value.
    ``spread`` is for tables, see ``spread_for_cpu``; text files split well without it.

    Three projections: the first reads each line once (field texts, top-level
    keys); the second converts the texts and tests them; the third names the reason.
    """
    lines = spread_for_cpu(lines) if spread else lines
    line = F.col(line_col)
    keep = [F.col(c) for c in lines.columns]
    read = lines.select(
        *keep,
        F.from_json(line, _READ_SCHEMA, _STRICT_JSON).alias("_fp"),
        F.json_object_keys(line).alias("_fp_keys"),
    )

    def text(name: str) -> Column:
        return F.col(f"_fp.{name}")

    uid = DETECTION_UID_FIELD
    typed: dict[str, Column] = {}
    bad_terms: list[Column] = []
    for name in DETECTION_INT_FIELDS:
        value = _whole_number(text(name))
        bad_terms.append(text(name).isNotNull() & value.isNull())
        typed[name] = value
    for name in DETECTION_TIME_FIELDS + DETECTION_TEXT_FIELDS:
        container = _is_container(line, name, text(name))
        bad_terms.append(text(name).isNotNull() & container)
        typed[name] = F.when(~container, text(name))
    uid_id_text = F.col(f"_fp.{uid}.id")
    uid_sub_text = F.col(f"_fp.{uid}.sub")
    uid_id_container = _is_container(line, "id", uid_id_text, last_occurrence=False)
    bad_terms.append(uid_id_text.isNotNull() & uid_id_container)
    bad_terms.append(uid_sub_text.isNotNull() & ~_is_container(line, "sub", uid_sub_text, last_occurrence=False))
    # The strict reader flags a line it cannot read.  For those rare lines a
    # second strict read with the station id as plain text tells a syntax error
    # (not JSON) from a well-formed object whose station id is not an object
    # (a bad value).
    flagged = F.col("_fp._corrupt").isNotNull()
    as_text = F.from_json(line, f"struct<`{DETECTION_UID_FIELD}`:string,_corrupt:string>", _STRICT_JSON)
    syntax_error = F.when(flagged, as_text["_corrupt"].isNotNull()).otherwise(F.lit(False))
    bad_terms.append(flagged)

    single = F.coalesce(_single_object(line, uid_sub_text), F.lit(False))
    # The partition id column is a deliberate optimizer barrier: a filter on
    # ``reason`` cannot be pushed below a projection with a non-deterministic
    # column.  Without it the tests would be inlined into the filter, and the
    # texts converted (or even the lines read) once for it and again for the output.
    tested = read.select(
        *keep,
        *[typed[name].alias(f"_fp_{name}") for name in PARSED_FIELD_ORDER],
        F.when(~uid_id_container, uid_id_text).alias("_fp_uid_id"),
        (F.col("_fp_keys").isNull() | ~single | syntax_error).alias("_fp_not_json"),
        F.exists("_fp_keys", lambda key: ~key.isin(*DETECTION_FIELDS, *ignored_fields)).alias("_fp_unknown"),
        _any(bad_terms).alias("_fp_bad"),
        F.spark_partition_id().alias("_fp_barrier"),
    )

    not_json = F.col("_fp_not_json")
    checks = {
        "null": line.isNull(),
        "heartbeat": F.coalesce(line.contains(HEARTBEAT_MARKER), F.lit(False)),
        "not_json": not_json,
        "unknown_field": F.col("_fp_unknown"),
        "bad_value": F.col("_fp_bad"),
        "missing": _any([F.col(f"_fp_{name}").isNull() for name in REQUIRED_FIELDS]),
    }
    reason = F.when(F.col("_fp_barrier") < 0, F.lit(None).cast("string"))
    for name in REJECT_REASONS:
        reason = reason.when(checks[name], F.lit(name))
    well_formed = (F.col("_fp_barrier") >= 0) & ~checks["null"] & ~not_json & ~checks["unknown_field"] & ~checks["bad_value"]

    return tested.select(
        *keep, reason.alias("reason"), well_formed.alias("well_formed"),
        *[F.col(f"_fp_{name}").alias(name) for name in PARSED_FIELD_ORDER], F.col("_fp_uid_id").alias("uid_id"))
