"""Plain-Python reading of feed lines, line by line, used to check the Spark ingest.

It follows the acceptance rule independently of the Spark expressions: strict
JSON via the standard library, last key wins, and explicit type rules.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal, InvalidOperation

from loopwise.schemas import (
    DETECTION_FIELDS,
    DETECTION_INT_FIELDS,
    DETECTION_TEXT_FIELDS,
    DETECTION_TIME_FIELDS,
    REQUIRED_FIELDS,
)

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


class _Reject(Exception):
    pass


def _last_wins(pairs):
    return dict(pairs)


def _to_int(value):
    if isinstance(value, bool):
        raise _Reject
    if isinstance(value, int):
        out = value
    elif isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            raise _Reject
        out = int(value)  # truncates toward zero
    elif isinstance(value, str):
        try:
            number = Decimal(value.strip())
        except InvalidOperation:
            raise _Reject from None
        if not number.is_finite():
            raise _Reject
        out = int(number)  # truncates toward zero
    else:
        raise _Reject
    if not (_INT_MIN <= out <= _INT_MAX):
        raise _Reject
    return out


def _to_text(value):
    if isinstance(value, (dict, list)):
        raise _Reject
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return json.dumps(value)


def read_line(line, heartbeat_rule=True):
    """Return (reason, fields); reason is None when the line is accepted.

    With ``heartbeat_rule`` off, lines containing the heartbeat marker are read
    like any other line (as the parser alone does).
    """
    if line is None:
        return "null", None
    if heartbeat_rule and "alive" in line:
        return "heartbeat", None
    try:
        obj = json.loads(line, object_pairs_hook=_last_wins,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if any(k not in DETECTION_FIELDS for k in obj):
        return "unknown_field", None
    fields = {}
    try:
        for name in DETECTION_INT_FIELDS:
            v = obj.get(name)
            fields[name] = None if v is None else _to_int(v)
        for name in DETECTION_TIME_FIELDS + DETECTION_TEXT_FIELDS:
            v = obj.get(name)
            fields[name] = None if v is None else _to_text(v)
        uid = obj.get("uID")
        if uid is not None:
            if not isinstance(uid, dict):
                raise _Reject
            uid_id = uid.get("id")
            fields["uid_id"] = None if uid_id is None else _to_text(uid_id)
            sub = uid.get("sub")
            if sub is not None and not isinstance(sub, dict):
                raise _Reject
        else:
            fields["uid_id"] = None
    except _Reject:
        return "bad_value", None
    if any(fields[name] is None for name in REQUIRED_FIELDS):
        return "missing", fields
    return None, fields

