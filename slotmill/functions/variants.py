"""VARIANT encoding for JSON that Spark's built-in parser rejects.

The built-in parser rejects duplicate keys and limits nesting to 1,000 levels, numbers to 1,000 digits, keys to 50,000
characters and strings to 20 million. This module parses such documents and writes the open Variant binary encoding.
"""

from __future__ import annotations

import struct
import sys
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType

from slotmill.functions.json_trees import (
    RawJson,
    map_non_null,
    make_strict_parser,
    serialize_iteratively,
)
from slotmill.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Spark traverses a VARIANT recursively, so cap nesting at the depth its own parser can produce.
MAX_VARIANT_DEPTH = 999
MAX_VARIANT_BYTES = 128 << 20

# Header bytes of the Variant encoding. Objects, lists and the key dictionary use 32-bit counts and offsets.
_ENCODED_CONSTANTS = {None: b"\x00", True: b"\x04", False: b"\x08"}
_LONG = b"\x18"
_DOUBLE = b"\x1c"
_DECIMAL = b"\x28"
_STRING = b"\x40"
_OBJECT = b"\x7e"
_LIST = b"\x1f"
_DICTIONARY = b"\xc1"


def parse_exact_variant(json_col: Column | str) -> Column:
    """Parse JSON text into a VARIANT, or null if it is not a single JSON value or exceeds the VARIANT size limit.

    Duplicate keys keep the last value. Lists and objects nested beyond ``MAX_VARIANT_DEPTH`` are stored as JSON strings.
    """
    arrow_type = to_arrow_type(VariantType())

    def convert(json_strings: pa.Array) -> pa.Array:
        parse = make_strict_parser(RawJson)

        def encode_document(document: str) -> dict | None:
            sys.setrecursionlimit(max(sys.getrecursionlimit(), 3 * MAX_VARIANT_DEPTH))
            key_ids: dict[bytes, int] = {}
            try:
                value = _encode_value(parse(document), key_ids, MAX_VARIANT_DEPTH)
            except ValueError:
                return None
            metadata = _DICTIONARY + _encode_sequence([], list(key_ids))
            return (
                {"value": value, "metadata": metadata}
                if max(len(value), len(metadata)) <= MAX_VARIANT_BYTES
                else None
            )

        return map_non_null(encode_document, json_strings, arrow_type)

    return F.arrow_udf(convert, VariantType())(json_col)


def _encode_value(
    value: object, key_ids: dict[bytes, int], remaining_depth: int
) -> bytes:
    match value:
        case dict() | list() if not remaining_depth:
            return _encode_value(serialize_iteratively(value), key_ids, 0)
        case dict():
            members = {
                name.encode(errors="replace"): member for name, member in value.items()
            }
            names = sorted(members, key=lambda name: name.decode().encode("utf-16-be"))
            field_ids = [key_ids.setdefault(name, len(key_ids)) for name in names]
            return _OBJECT + _encode_sequence(
                field_ids,
                [
                    _encode_value(members[name], key_ids, remaining_depth - 1)
                    for name in names
                ],
            )
        case list():
            return _LIST + _encode_sequence(
                [],
                [_encode_value(item, key_ids, remaining_depth - 1) for item in value],
            )
        case str():
            content = value.encode(errors="replace")
            return _STRING + struct.pack("<I", len(content)) + content
        case RawJson(text) if (
            len(digits := text.removeprefix("-")) <= 38 and digits.isdigit()
        ):
            if -(2**63) <= int(text) < 2**63:
                return _LONG + struct.pack("<q", int(text))
            return _DECIMAL + b"\0" + int(text).to_bytes(16, "little", signed=True)
        case RawJson(text):
            return _DOUBLE + struct.pack("<d", float(text))
    return _ENCODED_CONSTANTS[value]


def _encode_sequence(field_ids: list[int], items: list[bytes]) -> bytes:
    header = [len(items), *field_ids, *accumulate(map(len, items), initial=0)]
    return b"".join([struct.pack(f"<{len(header)}I", *header), *items])
