"""Strict JSON parsing and canonical JSON text.

Strict means: the whole text is one JSON value (surrounding white space allowed), objects hold no
repeated key, and ``NaN``/``Infinity`` are not numbers.  Canonical means sorted keys, compact separators
and non-ASCII characters written as themselves.  Number spelling is kept exactly as parsed, so a
canonical rewrite of stored JSON hashes the same bytes a writer hashed.

These are small per-value helpers.  Spark runs them inside Arrow-batched pandas UDFs on executors
(``eventledger.functions.udfs``); nothing here touches a DataFrame.
"""

from __future__ import annotations

import json
import math
import re
import sys
from typing import Any

_SURROGATE = re.compile("[\ud800-\udfff]")


class NotStrictJson(ValueError):
    """The text is not one strict JSON value."""


class RawInt(int):
    """An integer that remembers its JSON spelling."""

    text: str

    def __new__(cls, text: str):
        obj = super().__new__(cls, int(text))
        obj.text = text
        return obj


class RawFloat(float):
    """A non-integer number, or one beyond the float range, that remembers its JSON spelling."""

    text: str

    def __new__(cls, text: str):
        obj = super().__new__(cls, float(text))
        obj.text = text
        return obj


def _pairs(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    out: dict[str, Any] = {}
    for k, v in pairs:
        if k in out:
            raise NotStrictJson("repeated key")
        out[k] = v
    return out


def _no_constant(name: str) -> Any:
    raise NotStrictJson(f"non-finite number {name}")


def _float(text: str) -> float:
    value = float(text)
    return value if math.isfinite(value) else RawFloat(text)


def _spelled_int(text: str) -> RawInt | RawFloat:
    """Integers of thousands of digits are not converted, which would take long; their spelling is kept."""
    return RawInt(text) if len(text) <= 4000 else RawFloat(text)


class _DeepDecoder(json.JSONDecoder):
    """The library's Python parser, whose nesting is limited by the recursion limit alone."""

    def __init__(self, **options: Any):
        super().__init__(**options)
        self.parse_object, self.parse_array = json.decoder.JSONObject, json.decoder.JSONArray
        self.scan_once = json.scanner.py_make_scanner(self)

    def decode(self, text: str) -> Any:
        before = sys.getrecursionlimit()
        sys.setrecursionlimit(before + 4 * (text.count("[") + text.count("{")))
        try:
            return super().decode(text)
        finally:
            sys.setrecursionlimit(before)


_STRICT = {"object_pairs_hook": _pairs, "parse_constant": _no_constant}
_SPELLING = _STRICT | {"parse_float": RawFloat, "parse_int": _spelled_int}
_DECODER = json.JSONDecoder(**_STRICT, parse_float=_float)
_SPELLING_DECODER = json.JSONDecoder(**_SPELLING)
_DEEP_DECODER = _DeepDecoder(**_SPELLING)


def loads_strict(text: str, keep_spelling: bool = False) -> Any:
    """Parse one strict JSON value of any depth or raise ``NotStrictJson``.

    With ``keep_spelling`` numbers remember how they were written (for byte-exact re-canonicalization); those
    that Python cannot hold always do.
    """
    for decoder in (_SPELLING_DECODER if keep_spelling else _DECODER, _SPELLING_DECODER, _DEEP_DECODER):
        try:
            return decoder.decode(text)
        except (NotStrictJson, json.JSONDecodeError) as exc:
            raise NotStrictJson(str(exc)) from None
        except (ValueError, RecursionError):
            continue  # a very long integer, or very deep nesting
    raise NotStrictJson("unreadable number")


def parse_bytes_strict(data: bytes | None) -> tuple[bool, Any]:
    """(True, value) when ``data`` is UTF-8 holding one strict JSON value, else (False, None)."""
    if not data:
        return False, None
    try:
        text = bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    try:
        return True, loads_strict(text)
    except NotStrictJson:
        return False, None


def dump_str(s: str) -> str:
    return _storable(json.dumps(s, ensure_ascii=False))


def _storable(text: str) -> str:
    """JSON text with lone surrogates, which UTF-8 cannot hold, written as escapes."""
    return text if text.isascii() else _SURROGATE.sub(lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical(value: Any, keep_spelling: bool = False) -> str:
    """Canonical JSON text: sorted keys, no spaces, non-ASCII unescaped.

    Numbers are written the way Python's ``json`` writes them, or exactly as they were spelled in the
    parsed text when ``keep_spelling`` is set (needed to re-hash documents written by another writer) or when
    they are beyond the float range.  Any depth is written; a float without spelling must be finite.
    """
    if not keep_spelling:
        try:
            return _storable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))
        except (ValueError, RecursionError):
            pass
    parts: list[str] = []
    pending: list[Any] = [value]
    while pending:
        v = pending.pop()
        if isinstance(v, _Text):
            parts.append(v)
        elif isinstance(v, dict):
            pending.append(_Text("}"))
            for i, k in enumerate(sorted(v, reverse=True), 1):
                pending += [v[k], _Text(("," if i < len(v) else "") + dump_str(k) + ":")]
            parts.append("{")
        elif isinstance(v, (list, tuple)):
            pending.append(_Text("]"))
            for i, item in enumerate(reversed(v), 1):
                pending += [item, _Text("," if i < len(v) else "")]
            parts.append("[")
        elif isinstance(v, (RawInt, RawFloat)) and (keep_spelling or not _in_range(v)):
            parts.append(v.text)
        elif isinstance(v, float) and not math.isfinite(v):
            raise NotStrictJson("non-finite number")
        else:
            parts.append(dump_str(v) if isinstance(v, str) else json.dumps(v))
    return "".join(parts)


class _Text(str):
    """Finished output among the values that are still to be written."""


def _in_range(v: int | float) -> bool:
    return isinstance(v, int) or math.isfinite(v)


def is_finite_number(v: Any) -> bool:
    """True for JSON numbers that have a float value; integers always count, however long."""
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return False
    return isinstance(v, int) or math.isfinite(v) or getattr(v, "text", "").lstrip("-").isdigit()


def render_scalar(v: Any) -> str:
    """JSON rendering of a scalar used as a key: numbers as JSON, booleans ``true``/``false``."""
    return canonical(v)
