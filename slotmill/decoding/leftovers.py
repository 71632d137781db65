"""Python decoder for bodies that :mod:`slotmill.decoding.fold` cannot handle, such as malformed or recursive data.

Bodies are decoded row by row with no depth limit. Each layout is compiled once per batch into readers of the form
``(body, position) -> (JSON text, next position)``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from functools import cache
from json.encoder import encode_basestring as quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from slotmill.catalog.layout import (
    Enum,
    Integer,
    Array,
    Layout,
    TypeRef,
    Node,
    Option,
    JsonText,
    Scalar,
    Struct,
)
from slotmill.functions.base58 import ADDRESS_BYTES, encode_addresses
from slotmill.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Decode failure reasons. These strings are persisted in fallback objects.
NOT_ENOUGH_DATA = "Not enough data for {}"
UNEXPECTED_END = "Unexpected end of data for {}"
INVALID_UTF8 = "Invalid UTF-8"
INVALID_DISCRIMINANT = "Invalid discriminant"
UNSUPPORTED_TYPE = "Unsupported type"
LENGTH_MISMATCH = "Data length mismatch"
INTEGER_CONVERSION_FAILED = "Integer conversion failed"
TEXT_TOO_LARGE = "Decoded text too large"

# The largest JSON value that Spark can hold as a VARIANT.
_MAX_SPARK_VALUE_BYTES = 128 << 20
# Only empty arrays are zero-width, so only their repeat count can exceed the body length. The count is emitted
# between two of these markers and expanded in the JVM, one row at a time.
_REPEAT_MARK, _REPEATED = "\1", ",[]"
# JSON text never contains a raw NUL, so it can delimit public keys, which are base58-encoded at the end of the batch.
_PUBKEY_DELIMITER = "\0"

Reader = Callable[[bytes, int], tuple[str, int]]


class DecodeError(Exception):
    """Raised when a body does not match its layout. Takes a reason and an optional detailed message."""


def decode_in_python(
    layouts: Mapping[int, Layout], refuse_negatives: bool, key: str, body: str
) -> Column:
    """Decode ``body`` with the layout identified by ``key``, using an Arrow UDF.

    Returns ``struct<decoded, fault_reason, fault_message>``, with all fields null if either input is null.
    """

    def decode_batch(keys: pa.Array, bodies: pa.Array) -> pa.Array:
        not_null = pc.and_(keys.is_valid(), bodies.is_valid())
        results = _decode_row_by_row(
            layouts, keys.filter(not_null), bodies.filter(not_null), refuse_negatives
        )
        columns = [
            pc.replace_with_mask(pa.nulls(len(keys), pa.string()), not_null, column)
            for column in results
        ]
        return pa.StructArray.from_arrays(
            columns, ["decoded", "fault_reason", "fault_message"]
        )

    schema = "struct<decoded string, fault_reason string, fault_message string>"
    result = F.arrow_udf(decode_batch, schema)(key, body)
    array_nodes = (
        node
        for layout in layouts.values()
        for node in layout.nodes()
        if isinstance(node, Array)
    )
    if all(node.length != 0 for node in array_nodes):
        return result
    fragments = F.transform(
        F.split(result.decoded, _REPEAT_MARK),
        lambda fragment, i: F.when(i % 2 == 0, fragment).otherwise(
            F.repeat(F.lit(_REPEATED), fragment.cast("int"))
        ),
    )
    return result.withField("decoded", F.array_join(fragments, ""))


def _decode_row_by_row(
    layouts: Mapping[int, Layout],
    keys: pa.Array,
    bodies: pa.Array,
    refuse_negatives: bool,
) -> list[pa.StringArray]:
    get_reader = cache(lambda key: _compile_reader(layouts[key], refuse_negatives))

    @cache
    def decode(key: int, body: bytes) -> tuple[str, str | None, str | None]:
        try:
            text, end = get_reader(key)(body, 0)
        except DecodeError as error:
            return "", error.args[0], error.args[-1]
        if end != len(body):
            return (
                "",
                LENGTH_MISMATCH,
                f"{LENGTH_MISMATCH}: decoded {end} bytes, but data is {len(body)} bytes",
            )
        if (repeats := sum(map(int, text.split(_REPEAT_MARK)[1::2]))) * len(
            _REPEATED
        ) > _MAX_SPARK_VALUE_BYTES:
            return (
                "",
                TEXT_TOO_LARGE,
                f"{TEXT_TOO_LARGE}: over {repeats * len(_REPEATED)} bytes",
            )
        return text, None, None

    if not len(keys):
        return [pa.array([], pa.string())] * 3
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(2**30)
    try:
        texts, reasons, messages = zip(
            *map(decode, keys.to_pylist(), bodies.to_numpy(zero_copy_only=False))
        )
    finally:
        sys.setrecursionlimit(original_limit)
    return [
        pa.array(column, pa.string())
        for column in (_encode_embedded_addresses(texts), reasons, messages)
    ]


def _encode_embedded_addresses(texts: tuple[str, ...]) -> list[str | None]:
    fragments = "\n".join(texts).split(_PUBKEY_DELIMITER)
    fragments[1::2] = encode_addresses(
        bytes.fromhex("".join(fragments[1::2]))
    ).to_numpy(zero_copy_only=False)
    return [text or None for text in "".join(fragments).split("\n")]


def _compile_reader(layout: Layout, refuse_negatives: bool) -> Reader:
    def compile_node(node: Node) -> Reader:
        match node:
            case Integer(size, signed):
                return _make_integer_reader(
                    size, signed, refuse_negatives and size < 16
                )
            case Scalar(kind):
                return {
                    "bool": _read_bool,
                    "pubkey": _read_pubkey,
                    "string": _text,
                    "bytes": _read_bytes,
                }[kind]
            case Option(item):
                return _make_option_reader(compile_node(item))
            case Array(item, length):
                return _make_array_reader(compile_node(item), length)
            case Struct(fields):
                return _make_struct_reader(
                    [(name, compile_node(field)) for name, field in fields]
                )
            case Enum(variants):
                return _make_enum_reader(
                    [compile_variant(name, struct) for name, struct in variants]
                )
            case TypeRef(name):
                return lambda body, at: type_readers[name](body, at)
            case JsonText(item):
                return _make_json_text_reader(compile_node(item))
        return _make_unsupported_reader(node.message)

    def compile_variant(name: str, struct: Struct) -> Reader:
        tag = ("variant", lambda body, at: (quote(name), at))
        return _make_struct_reader(
            [
                tag,
                *(
                    (field_name, compile_node(field))
                    for field_name, field in struct.fields
                ),
            ]
        )

    type_readers = {name: compile_node(node) for name, node in layout.types.items()}
    return compile_node(layout.root)


def _make_integer_reader(size: int, signed: bool, refuse_negatives: bool) -> Reader:
    truncation_reason = NOT_ENOUGH_DATA.format(
        "i128" if signed and size == 16 else "integer"
    )
    template = '"%d"' if size > 4 else "%d"

    def read(body: bytes, at: int) -> tuple[str, int]:
        if (end := at + size) > len(body):
            raise DecodeError(truncation_reason)
        value = int.from_bytes(body[at:end], "little", signed=signed)
        if refuse_negatives and value < 0:
            raise DecodeError(INTEGER_CONVERSION_FAILED)
        return template % value, end

    return read


def _read_bool(body: bytes, at: int) -> tuple[str, int]:
    if at >= len(body):
        raise DecodeError(UNEXPECTED_END.format("bool"))
    return "true" if body[at] else "false", at + 1


def _read_pubkey(body: bytes, at: int) -> tuple[str, int]:
    if (end := at + ADDRESS_BYTES) > len(body):
        raise DecodeError(NOT_ENOUGH_DATA.format("Pubkey"))
    return f'"{_PUBKEY_DELIMITER}{body[at:end].hex()}{_PUBKEY_DELIMITER}"', end


def _read_length(body: bytes, at: int, type_name: str) -> int:
    if at + 4 > len(body):
        raise DecodeError(NOT_ENOUGH_DATA.format(f"{type_name} length"))
    return int.from_bytes(body[at : at + 4], "little")


def _read_length_prefixed(body: bytes, at: int, type_name: str) -> tuple[bytes, int]:
    if (end := at + 4 + _read_length(body, at, type_name)) > len(body):
        raise DecodeError(NOT_ENOUGH_DATA.format(f"{type_name} content"))
    return body[at + 4 : end], end


def _text(body: bytes, at: int) -> tuple[str, int]:
    content, end = _read_length_prefixed(body, at, "string")
    try:
        return quote(content.decode()), end
    except UnicodeDecodeError as error:
        raise DecodeError(
            INVALID_UTF8, f"{INVALID_UTF8}: bad sequence from index {error.start}"
        ) from None


def _read_bytes(body: bytes, at: int) -> tuple[str, int]:
    content, end = _read_length_prefixed(body, at, "bytes")
    return f'"{content.hex()}"', end


def _make_option_reader(item_reader: Reader) -> Reader:
    def read(body: bytes, at: int) -> tuple[str, int]:
        if at >= len(body):
            raise DecodeError(UNEXPECTED_END.format("option"))
        return item_reader(body, at + 1) if body[at] else ("null", at + 1)

    return read


def _make_array_reader(item_reader: Reader, length: int | None) -> Reader:
    def read(body: bytes, at: int) -> tuple[str, int]:
        count, start = (
            (_read_length(body, at, "vec"), at + 4) if length is None else (length, at)
        )
        values, at = [], start
        for _ in range(count):
            value, at = item_reader(body, at)
            if at == start:
                return f"[{value}{_REPEAT_MARK}{count - 1}{_REPEAT_MARK}]", at
            values.append(value)
        return f"[{','.join(values)}]", at

    return read


def _make_struct_reader(fields: list[tuple[str, Reader]]) -> Reader:
    """Build a reader that reads fields in layout order and emits them sorted by key, keeping the last duplicate."""
    field_indices = sorted({name: i for i, (name, _) in enumerate(fields)}.items())
    members = [
        quote(name).replace("{", "{{").replace("}", "}}") + f":{{{i}}}"
        for name, i in field_indices
    ]
    format_object = ("{{" + ",".join(members) + "}}").format
    field_readers = [reader for _, reader in fields]

    def read(body: bytes, at: int) -> tuple[str, int]:
        values = []
        for reader in field_readers:
            value, at = reader(body, at)
            values.append(value)
        return format_object(*values), at

    return read


def _make_enum_reader(variant_readers: list[Reader]) -> Reader:
    def read(body: bytes, at: int) -> tuple[str, int]:
        if at >= len(body):
            raise DecodeError(NOT_ENOUGH_DATA.format("enum discriminant"))
        if body[at] >= len(variant_readers):
            raise DecodeError(
                INVALID_DISCRIMINANT, f"{INVALID_DISCRIMINANT}: {body[at]}"
            )
        return variant_readers[body[at]](body, at + 1)

    return read


def _make_json_text_reader(item_reader: Reader) -> Reader:
    def read(body: bytes, at: int) -> tuple[str, int]:
        text, end = item_reader(body, at)
        fragments = _encode_embedded_addresses((text,))[0].split(_REPEAT_MARK)
        return (
            f'"{_REPEAT_MARK.join(quote(fragment)[1:-1] for fragment in fragments)}"',
            end,
        )

    return read


def _make_unsupported_reader(message: str) -> Reader:
    def read(body: bytes, at: int) -> tuple[str, int]:
        raise DecodeError(UNSUPPORTED_TYPE, message)

    return read
