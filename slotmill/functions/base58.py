"""Base58 encoding and validation for addresses and signatures."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from slotmill.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# The base58 digits, from 0 to 57. They are in ASCII order, so padded strings sort in numeric order.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
ADDRESS_BYTES = 32
SIGNATURE_BYTES = 64

_LIMB_DIGITS, _LIMBS = 5, 9
_LIMB_BASE = 58**_LIMB_DIGITS
# Row i is the weight of an address's i-th 16-bit word, expressed in limbs of five base58 digits.
_WORD_WEIGHTS = np.array(
    [
        [
            65536**word // _LIMB_BASE**limb % _LIMB_BASE
            for limb in reversed(range(_LIMBS))
        ]
        for word in reversed(range(ADDRESS_BYTES // 2))
    ],
    dtype=np.uint64,
)


def is_base58(text: str) -> Column:
    """Return whether the named column contains only base58 characters."""
    return F.expr(_is_base58_sql(text))


def is_address(text: str) -> Column:
    """Return whether the named column is a base58 encoding of exactly 32 bytes."""
    return F.expr(_has_length_sql(text, ADDRESS_BYTES))


def is_signature(text: str) -> Column:
    """Return whether the named column is a base58 encoding of exactly 64 bytes."""
    return F.expr(_has_length_sql(text, SIGNATURE_BYTES))


def byte_length(text: Column | str) -> Column:
    """Return the decoded size in bytes of a base58 string of any length, or null if it is not valid base58."""

    def compute_lengths(batch: pa.Array) -> pa.Array:
        return pa.array(
            [get_decoded_length(item) for item in batch.to_pylist()], pa.int32()
        )

    return F.arrow_udf(compute_lengths, IntegerType())(text)


def to_address(key: Column | str) -> Column:
    """Encode a 32-byte binary column as base58. Values of any other length become null."""

    def encode(batch: pa.Array) -> pa.Array:
        is_valid = pc.fill_null(pc.equal(pc.binary_length(batch), ADDRESS_BYTES), False)
        packed = pc.if_else(is_valid, batch, bytes(ADDRESS_BYTES)).cast(
            pa.binary(ADDRESS_BYTES)
        )
        return pc.if_else(
            is_valid,
            encode_addresses(packed.buffers()[1][: len(batch) * ADDRESS_BYTES]),
            None,
        )

    return F.arrow_udf(encode, StringType())(key)


def to_addresses(keys: Column | str) -> Column:
    """Encode each 32-byte chunk of a binary column as base58. The length must be a multiple of 32."""

    def encode(data: pa.Array) -> pa.Array:
        offsets = (
            np.append(0, np.cumsum(pc.binary_length(data).fill_null(0)))
            // ADDRESS_BYTES
        )
        (packed,) = pc.binary_join(
            pa.ListArray.from_arrays(
                [0, len(data)], data.cast(pa.binary()).fill_null(b"")
            ),
            b"",
        )
        return pa.ListArray.from_arrays(offsets, encode_addresses(packed.as_buffer()))

    return F.arrow_udf(encode, ArrayType(StringType()))(keys)


def get_decoded_length(text: str | None) -> int | None:
    """Return the decoded size in bytes, or None if the text is not valid base58.

    The size is one byte per leading ``1``, plus the minimum number of bytes needed for the remaining value.
    """
    if text is None or not set(text).issubset(ALPHABET):
        return None
    digits = text.lstrip("1")
    number = 0
    for digit in digits:
        number = number * 58 + ALPHABET.index(digit)
    return len(text) - len(digits) + (number.bit_length() + 7) // 8


def encode_addresses(packed: bytes) -> pa.StringArray:
    """Encode each 32-byte key in a buffer as base58. Base conversion is vectorized as one matrix multiplication."""
    limbs = (
        np.frombuffer(packed, ">u2").reshape(-1, ADDRESS_BYTES // 2).astype(np.uint64)
        @ _WORD_WEIGHTS
    )
    for limb in range(_LIMBS - 1, 0, -1):
        limbs[:, limb - 1] += limbs[:, limb] // _LIMB_BASE
    remaining = (limbs % _LIMB_BASE).astype(np.uint32)
    digits = np.empty((len(limbs), _LIMBS * _LIMB_DIGITS), np.uint8)
    for position in reversed(range(_LIMB_DIGITS)):
        remaining, digits[:, position::_LIMB_DIGITS] = np.divmod(remaining, 58)
    leading_zero_bytes = _count_leading_zeros(
        np.frombuffer(packed, np.uint8).reshape(-1, ADDRESS_BYTES)
    )
    starts = _count_leading_zeros(digits) - leading_zero_bytes
    trimmed_digits = digits[np.arange(digits.shape[1]) >= starts[:, None]]
    offsets = np.concatenate([[0], np.cumsum(digits.shape[1] - starts)]).astype(
        np.int32
    )
    chars = np.frombuffer(ALPHABET.encode(), np.uint8)[trimmed_digits]
    return pa.StringArray.from_buffers(
        len(limbs), pa.py_buffer(offsets), pa.py_buffer(chars)
    )


def _count_leading_zeros(rows: np.ndarray) -> np.ndarray:
    is_nonzero = rows != 0
    return np.where(is_nonzero.any(axis=1), is_nonzero.argmax(axis=1), rows.shape[1])


def _is_base58_sql(text: str) -> str:
    return rf"{text} RLIKE r'^[{ALPHABET}]*+\z'"


@cache
def _has_length_sql(text: str, size: int) -> str:
    """Build SQL that checks the decoded length without decoding, by comparing against powers of 256 in base58."""
    width = size * 137 // 100 + 2
    bounds = [0] + [256**power for power in range(size + 1)]
    padded_bounds = [
        "".join(ALPHABET[bound // 58**pos % 58] for pos in reversed(range(width)))
        for bound in bounds
    ]
    bounds_sql = f"split('{','.join(padded_bounds)}', ',')"
    digits = f"trim(LEADING '1' FROM {text})"
    expected_size = f"{size} - octet_length({text}) + octet_length({digits})"
    padded = f"lpad({digits}, {width}, '1')"
    in_range = f"{padded} >= get({bounds_sql}, {expected_size}) AND {padded} < get({bounds_sql}, {expected_size} + 1)"
    return f"coalesce({_is_base58_sql(text)} AND {in_range}, false)"
