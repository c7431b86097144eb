"""Exact JSON field extraction, as Arrow-batched Python helpers.

Spark's JSON readers re-print numbers (``1e3`` becomes ``1000.0``) and accept
trailing text after an object, but the event feed needs each scalar's text
exactly as written and a strict "exactly one JSON object" test. These
helpers run per Arrow batch inside Spark tasks; everything around them
(filters, keys, aggregation) stays in Spark expressions.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SURROGATE = re.compile("[\ud800-\udfff]")


class JsonNumber(str):
    """A JSON number kept as the text it was written as."""


def _reject(text: str):
    raise ValueError(f"not JSON: {text}")


def load_object(text: str | None) -> dict | None:
    """The object when ``text`` is exactly one JSON object (JSON white space around it allowed)."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=JsonNumber, parse_int=JsonNumber, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _clean(s: str) -> str:
    return _SURROGATE.sub("�", s)


def json_text(v) -> str:
    """A loaded value as JSON text, numbers as they were written."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, JsonNumber):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(json_text(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + json_text(x) for k, x in v.items()) + "}"


def value_text(v) -> str | None:
    """A JSON value as text: strings unescaped, other scalars as written, containers as JSON."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return _clean(str(v))
    return _clean(json_text(v))


def object_fields(body: Column, keys: list[str]) -> Column:
    """``STRUCT<is_object BOOLEAN, <key> STRING...>`` of a JSON text column.

    Each field is the same-named top-level key's text (see :func:`value_text`);
    all fields are NULL when the text is not exactly one object.
    """
    schema = T.StructType([T.StructField("is_object", T.BooleanType())]
                          + [T.StructField(k, T.StringType()) for k in keys])

    @F.pandas_udf(schema)
    def extract(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            obj = load_object(t)
            if obj is None:
                rows.append((False, *([None] * len(keys))))
            else:
                rows.append((True, *[value_text(obj.get(k)) for k in keys]))
        return pd.DataFrame(rows, columns=["is_object", *keys])

    return extract(F.make_valid_utf8(body))


_KEYS = T.StructType([T.StructField("is_object", T.BooleanType()),
                      T.StructField("keys", T.ArrayType(T.StringType())),
                      T.StructField("command", T.StringType())])


@F.pandas_udf(_KEYS)
def _object_keys(texts: pd.Series) -> pd.DataFrame:
    out_obj, out_keys, out_cmd = [], [], []
    for t in texts:
        obj = load_object(t)
        out_obj.append(obj is not None)
        if obj is None:
            out_keys.append(None)
            out_cmd.append(None)
            continue
        out_keys.append(sorted({_clean(k) for k in obj}))
        cmd = obj.get("command")
        out_cmd.append(_clean(cmd) if isinstance(cmd, str) and not isinstance(cmd, JsonNumber) else None)
    return pd.DataFrame({"is_object": out_obj, "keys": out_keys, "command": out_cmd})


def object_keys(text: Column) -> Column:
    """``STRUCT<is_object, keys (sorted, distinct), command>`` of a JSON text column."""
    return _object_keys(text)
