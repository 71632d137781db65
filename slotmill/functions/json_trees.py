"""Arrow UDFs for JSON operations that Spark's built-ins cannot do exactly: canonicalization and deep traversal."""

from __future__ import annotations

import json
import math
import sys
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from slotmill.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class RawJson:
    """JSON text that is serialized verbatim, such as a number too long or too large for Python's built-in types."""

    text: str


_JSON_KINDS = {
    str: "string",
    RawJson: "number",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
_write = json.JSONEncoder(
    sort_keys=True,
    separators=(",", ":"),
    ensure_ascii=False,
    allow_nan=False,
    check_circular=False,
).encode


def canonical_json(text: Column | str, *path: str) -> Column:
    """Return the value at ``path`` as compact JSON with sorted keys, so that equal values serialize identically.

    Returns null if the JSON is invalid or the path is missing. There is no limit on nesting depth or number length.
    """
    return _extract_text_at_path(text, path, None, _canonicalize)


def number_text(text: Column | str, *path: str) -> Column:
    """Return the original text of the number at ``path``, or null if there is no number there."""
    return _extract_text_at_path(
        text,
        path,
        RawJson,
        lambda value: value.text if isinstance(value, RawJson) else None,
    )


def map_non_null(
    func: Callable[[str], object], batch: pa.Array, return_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to each non-null string. Nulls, usually most of the batch, pass through without a call."""
    is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
    non_null_values = batch.drop_null().cast(pa.large_binary()).to_pylist()
    results = pa.array(
        [None, *(func(text.decode(errors="replace")) for text in non_null_values)],
        return_type,
    )
    return results.take(is_valid.cumsum() * is_valid)


def _extract_text_at_path(
    text: Column | str,
    path: tuple[str, ...],
    parse_number: Callable | None,
    serialize: Callable,
) -> Column:
    def extract(batch: pa.Array) -> pa.Array:
        parse = make_strict_parser(parse_number)

        def extract_value(document: str) -> object:
            try:
                value = parse(document)
                for key in path:
                    value = value[key]
            except (ValueError, KeyError, TypeError):
                return None
            return serialize(value)

        return map_non_null(extract_value, batch, pa.string())

    return F.arrow_udf(extract, StringType())(text)


def _canonicalize(value: object) -> bytes:
    try:
        return _encode_utf8(_write(value))
    except (ValueError, TypeError, RecursionError):
        return _encode_utf8(serialize_iteratively(value))


def find_value_paths(text: Column | str, target: str) -> Column:
    """Return the sorted paths to the string ``target`` in a JSON object, such as ``terms.vault`` or ``admins.2``."""

    def find_paths(document: dict) -> list[bytes]:
        matches, stack = [], list(document.items())
        while stack:
            path, value = stack.pop()
            if isinstance(value, (dict, list)):
                children = (
                    value.items() if isinstance(value, dict) else enumerate(value)
                )
                stack += [(f"{path}.{key}", child) for key, child in children]
            elif value == target:
                matches.append(_encode_utf8(path))
        return sorted(matches)

    def search_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [find_paths(document) for document in _parse_objects(batch)],
            pa.list_(pa.string()),
        )

    return F.arrow_udf(search_batch, ArrayType(StringType()))(text)


def member_counts(text: Column | str) -> Column:
    """Count the values in a JSON object by path and JSON type. ``[]`` in a path denotes array elements."""
    entry_type = pa.struct(
        [
            ("field_path", pa.string()),
            ("json_kind", pa.string()),
            ("value_count", pa.int64()),
        ]
    )

    def count_members(document: dict) -> list[tuple]:
        members = list(document.items())
        for path, value in members:
            if isinstance(value, dict):
                members += [(f"{path}.{key}", child) for key, child in value.items()]
            elif isinstance(value, list):
                members += [(path + "[]", child) for child in value]
        counts = Counter([(path, _JSON_KINDS[type(value)]) for path, value in members])
        return [
            (_encode_utf8(path), json_type, count)
            for (path, json_type), count in counts.items()
        ]

    def profile_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [count_members(document) for document in _parse_objects(batch)],
            pa.list_(entry_type),
        )

    return F.arrow_udf(
        profile_batch,
        "array<struct<field_path string, json_kind string, value_count bigint>>",
    )(text)


def _parse_objects(batch: pa.Array):
    """Yield each string parsed as a dict, or an empty dict if it is not a JSON object."""
    parse = make_strict_parser()
    for text in batch.to_pylist():
        try:
            value = parse(text or "")
        except ValueError:
            value = None
        yield value if isinstance(value, dict) else {}


def make_strict_parser(
    parse_number: Callable[[str], object] | None = None,
) -> Callable[[str], object]:
    """Create a JSON parser that raises ``ValueError`` on invalid input.

    If provided, ``parse_number`` is called with the text of each number. Documents nested too deeply for the fast
    C scanner fall back to the pure Python scanner.
    """

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    hooks = {
        "parse_constant": reject_constant,
        "parse_int": lambda text: (
            int(text)
            if len(text) < sys.int_info.str_digits_check_threshold
            else RawJson(text)
        ),
        "parse_float": lambda text: (
            number if math.isfinite(number := float(text)) else RawJson(text)
        ),
    }
    hooks |= (
        {"parse_int": parse_number, "parse_float": parse_number} if parse_number else {}
    )
    c_decoder = json.JSONDecoder(**hooks)
    py_decoder = json.JSONDecoder(**hooks)
    py_decoder.scan_once = py_make_scanner(py_decoder)

    def parse(text: str):
        try:
            return c_decoder.decode(text)
        except RecursionError:
            sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * len(text) + 1000))
            return py_decoder.decode(text)

    return parse


def serialize_iteratively(document: object) -> str:
    """Serialize to canonical JSON without recursion, for values that the standard encoder rejects."""
    chunks, stack = [], [document]
    while stack:
        value = stack.pop()
        if isinstance(value, (dict, list)):
            is_object = isinstance(value, dict)
            prefixes = (
                [f"{_write(key)}:" for key in sorted(value)]
                if is_object
                else [""] * len(value)
            )
            children = [value[key] for key in sorted(value)] if is_object else value
            chunks.append("{" if is_object else "[")
            stack.append(RawJson("}" if is_object else "]"))
            for index in reversed(range(len(value))):
                stack += [children[index], RawJson("," * bool(index) + prefixes[index])]
        else:
            chunks.append(value.text if isinstance(value, RawJson) else _write(value))
    return "".join(chunks)


def _encode_utf8(text: str) -> bytes:
    # JSON allows lone surrogates but UTF-8 cannot encode them, so they stay escaped.
    return text.encode("utf-8", "backslashreplace")
