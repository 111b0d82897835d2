"""Arrow-batched pandas UDFs for the few per-value checks that need a real JSON parser.

Spark's own JSON functions are lenient (trailing text, duplicate keys in ``get_json_object``) and
rewrite number spellings, so strict parsing, recursive context validation and canonical re-writing run
here, one Arrow batch at a time on executors.  Everything around them stays in Catalyst.
"""

from __future__ import annotations

import base64

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventledger.functions import jsonfn, validation

PAYLOAD_TYPE = T.StructType(
    [T.StructField("format", T.StringType()), T.StructField("value_json", T.StringType())]
)


def _normalize_one(data) -> tuple[str, str]:
    raw = b"" if data is None else bytes(data)
    ok, value = jsonfn.parse_bytes_strict(raw)
    if ok:
        return "json", jsonfn.canonical(value)
    try:
        text = raw.decode("utf-8")
        return "text", jsonfn.canonical({"format": "text", "text": text})
    except UnicodeDecodeError:
        b64 = base64.b64encode(raw).decode("ascii")
        return "bytes", jsonfn.canonical({"format": "bytes", "base64": b64})


@F.pandas_udf(PAYLOAD_TYPE)
def _payload_udf(data: pd.Series) -> pd.DataFrame:
    out = [_normalize_one(d) for d in data]
    return pd.DataFrame(out, columns=["format", "value_json"])


def normalized_payload(data: Column) -> Column:
    """``struct<format, value_json>``: format json/text/bytes and the canonical stored JSON value."""
    return _payload_udf(data)


CONTEXT_TYPE = T.StructType([T.StructField("context", T.StringType()), T.StructField("reason", T.StringType())])


def _contexts(values: pa.Array, max_bytes: int, allowed_profiles: tuple[str, ...]) -> pa.Array:
    return _structs([validation.validate_context(v, max_bytes, allowed_profiles) for v in values.to_pylist()], CONTEXT_TYPE)


def _structs(rows: list[tuple], kind: T.StructType) -> pa.Array:
    """``rows`` as one column of structs, built field by field."""
    fields = list(to_arrow_type(kind))
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)


def context_check(value: Column, max_bytes: int = validation.CONTEXT_MAX_BYTES, allowed_profiles: tuple[str, ...] = ()) -> Column:
    """``struct<context, reason>`` for the value of each row's context header (see ``validation.validate_context``)."""

    @F.arrow_udf(CONTEXT_TYPE)
    def _ctx(v: pa.Array) -> pa.Array:
        return _contexts(v, max_bytes, allowed_profiles)

    return _ctx(value)


SECURITY_TYPE = T.StructType(
    [
        T.StructField("present", T.BooleanType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("profile", T.StringType()),
        T.StructField("has_priority", T.BooleanType()),
        T.StructField("priority", T.StringType()),
        T.StructField("has_classification", T.BooleanType()),
        T.StructField("classification", T.StringType()),
        T.StructField("has_labels", T.BooleanType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("owner", T.StringType()),
        T.StructField("originator", T.StringType()),
        T.StructField("policy_id", T.StringType()),
        T.StructField("retention_category", T.StringType()),
        T.StructField("releasability", T.ArrayType(T.StringType())),
        T.StructField("handling_caveats", T.ArrayType(T.StringType())),
        T.StructField("extensions", T.StringType()),
    ]
)
_SEC_FIELDS = [f.name for f in SECURITY_TYPE.fields]
_INHERIT = object()


def _security_row(value: str | None) -> tuple:
    res = validation.resolve_security_labels(value, _INHERIT, _INHERIT, _INHERIT)
    row = dict.fromkeys(_SEC_FIELDS)
    if res is None:
        row.update(present=False, valid=True)
    elif not res["valid"]:
        row.update(present=True, valid=False)
    else:
        row.update(res)
        row["present"] = True
        for f in ("priority", "classification", "labels"):
            inherit = res[f] is _INHERIT
            row["has_" + f] = not inherit
            if inherit:
                row[f] = None
    return tuple(row[f] for f in _SEC_FIELDS)


def _security(values: pa.Array) -> pa.Array:
    """One struct per value; each distinct value is parsed once, as most messages carry none."""
    coded = values.dictionary_encode(null_encoding="encode")
    return _structs([_security_row(v) for v in coded.dictionary.to_pylist()], SECURITY_TYPE).take(coded.indices)


def security_labels_raw(value: Column) -> Column:
    """Parsed security-label profile per row, from its header's value; ``has_*`` false marks fields to inherit from metadata."""

    @F.arrow_udf(SECURITY_TYPE)
    def _sec(v: pa.Array) -> pa.Array:
        return _security(v)

    return _sec(value)


KEY_TYPE = T.StructType([T.StructField("key", T.StringType()), T.StructField("reason", T.StringType())])


def _business_key(data, path: tuple[str, ...]) -> tuple[str | None, str | None]:
    ok, value = jsonfn.parse_bytes_strict(None if data is None else bytes(data))
    if not ok or not isinstance(value, dict):
        return None, "not_json"
    cur = value
    for part in path:
        if not isinstance(cur, dict) or part not in cur:
            return None, "missing"
        cur = cur[part]
    if cur is None:
        return None, "null_value"
    if isinstance(cur, (dict, list)):
        return None, "not_scalar"
    if isinstance(cur, bool):
        return ("true" if cur else "false"), None
    if isinstance(cur, (int, float)):
        if not jsonfn.is_finite_number(cur):
            return None, "not_scalar"
        return jsonfn.render_scalar(cur), None
    if isinstance(cur, str):
        if not cur.strip():
            return None, "blank"
        return (cur, None) if cur == cur.encode("utf-8", "replace").decode() else (None, "not_scalar")
    return None, "not_scalar"


def business_key(data: Column, path: str) -> Column:
    """``struct<key, reason>``: a scalar business key at a dotted path of a strict-JSON object body."""
    parts = tuple(path.split("."))

    @F.pandas_udf(KEY_TYPE)
    def _bk(d: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_business_key(x, parts) for x in d], columns=["key", "reason"])

    return _bk(data)


def _stored_metadata_for_hash(text) -> str | None:
    """Canonical snapshot as hashed at write time: no custody, no store time, store age = receive age."""
    if text is None:
        return None
    try:
        doc = jsonfn.loads_strict(text, keep_spelling=True)
    except jsonfn.NotStrictJson:
        return None
    if not isinstance(doc, dict):
        return None
    doc.pop("custody", None)
    ts = doc.get("timestamps")
    if isinstance(ts, dict):
        ts.pop("stored_at_epoch_ns", None)
    fr = doc.get("freshness")
    if isinstance(fr, dict) and "event_age_at_receive_seconds" in fr:
        fr["event_age_at_store_seconds"] = fr["event_age_at_receive_seconds"]
    return jsonfn.canonical(doc, keep_spelling=True)


@F.pandas_udf(T.StringType())
def _stored_meta_udf(text: pd.Series) -> pd.Series:
    return pd.Series([_stored_metadata_for_hash(t) for t in text], dtype=object)


def stored_metadata_for_hash(metadata_json: Column) -> Column:
    return _stored_meta_udf(metadata_json)


@F.pandas_udf(T.StringType())
def _canonical_text_udf(text: pd.Series) -> pd.Series:
    out = []
    for t in text:
        if t is None:
            out.append(None)
            continue
        try:
            out.append(jsonfn.canonical(jsonfn.loads_strict(t)))
        except (jsonfn.NotStrictJson, TypeError):
            out.append(None)
    return pd.Series(out, dtype=object)


def canonical_text(text: Column) -> Column:
    """Canonical form of a JSON text column, or null when it is not strict JSON."""
    return _canonical_text_udf(text)


@F.pandas_udf(T.StringType())
def _object_text_udf(data: pd.Series) -> pd.Series:
    out = []
    for d in data:
        ok, value = jsonfn.parse_bytes_strict(None if d is None else bytes(d))
        out.append(jsonfn.canonical(value) if ok and isinstance(value, dict) else None)
    return pd.Series(out, dtype=object)


def json_object_text(data: Column) -> Column:
    """Canonical JSON of a body that is strict UTF-8 JSON with an object root, else null."""
    return _object_text_udf(data)


CHECKS_TYPE = T.StructType(
    [
        T.StructField("payload", PAYLOAD_TYPE),
        T.StructField("context", CONTEXT_TYPE),
        T.StructField("security", SECURITY_TYPE),
    ]
)


def message_checks(context: Column, security: Column, data: Column, max_bytes: int = validation.CONTEXT_MAX_BYTES,
                   allowed_profiles: tuple[str, ...] = ()) -> Column:
    """Payload normalization, context validation and security labels in one Arrow pass.

    Takes the values of both headers.  The same results as ``normalized_payload``, ``context_check`` and
    ``security_labels_raw``, for pipelines that need all three: one trip to Python per batch instead of three.
    """

    @F.arrow_udf(CHECKS_TYPE)
    def _checks(c: pa.Array, s: pa.Array, d: pa.Array) -> pa.Array:
        parts = [_structs([_normalize_one(x) for x in d.to_pylist()], PAYLOAD_TYPE), _contexts(c, max_bytes, allowed_profiles), _security(s)]
        return pa.StructArray.from_arrays(parts, fields=list(to_arrow_type(CHECKS_TYPE)))

    return _checks(context, security, data)
