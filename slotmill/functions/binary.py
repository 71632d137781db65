"""SQL expressions that decode little-endian numbers from a binary column, entirely in the JVM.

The functions return SQL strings so that they can also be used in the lambdas of higher-order functions.
Positions are 1-based, as in ``substring``.
"""

from __future__ import annotations

# Spark has no unsigned or 128-bit integers: each width maps to the narrowest type that holds all its values.
_SIGNED_TYPES = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint", 16: "string"}
_UNSIGNED_TYPES = {
    1: "smallint",
    2: "int",
    4: "bigint",
    8: "decimal(20,0)",
    16: "string",
}


def integer_type(size: int, signed: bool) -> str:
    """Return the Spark type for integers of ``size`` bytes."""
    return (_SIGNED_TYPES if signed else _UNSIGNED_TYPES)[size]


def integer_sql(data: str, pos: str, size: int, signed: bool = False) -> str:
    """Build SQL that reads an integer of ``size`` bytes at ``pos`` as its :func:`integer_type`."""
    if size == 16:
        high = integer_sql(data, f"{pos} + 8", 8)
        return wide_integer_sql(
            high, integer_sql(data, pos, 8), f"{high} >= {2**63}" if signed else None
        )
    value = f"conv({_big_endian_hex_sql(data, pos, size)}, 16, {-10 if signed else 10})"
    if signed and size < 8:
        unused_bits = 64 - 8 * size
        value = f"shiftright(shiftleft(cast({value} AS bigint), {unused_bits}), {unused_bits})"
    return f"cast({value} AS {integer_type(size, signed)})"


def bool_sql(data: str, pos: str) -> str:
    """Build SQL that checks whether the byte at ``pos`` is nonzero."""
    return f"(substring({data}, {pos}, 1) != X'00')"


def reversed_hex_sql(data: str) -> str:
    """Build SQL that reverses the byte order and hex-encodes the result."""
    # reverse() operates on characters, and Latin-1 maps each byte to exactly one character.
    return f"hex(encode(reverse(decode({data}, 'ISO-8859-1')), 'ISO-8859-1'))"


def _big_endian_hex_sql(data: str, pos: str, size: int) -> str:
    byte_slice = f"substring({data}, {pos}, {size})"
    return f"hex({byte_slice})" if size == 1 else reversed_hex_sql(byte_slice)


def wide_integer_sql(high: str, low: str, is_negative: str | None) -> str:
    """Build SQL that formats a 128-bit integer as a decimal string, given its two unsigned 64-bit halves.

    ``is_negative`` is a SQL predicate for the sign, or None for an unsigned integer.
    """
    if is_negative is None:
        return _digits_sql(high, low)
    negated = _digits_sql(
        f"cast({2**64 - 1} - {high} AS decimal(20,0))", f"({2**64} - {low})"
    )
    return f"if({is_negative}, concat('-', {negated}), {_digits_sql(high, low)})"


def _digits_sql(high: str, low: str) -> str:
    """Build SQL that formats ``high * 2^64 + low`` as a decimal string.

    Spark decimals are limited to 38 digits, so the 39th is computed separately.
    """
    tens, ones = divmod(2**64, 10)
    remainder = f"({high} * {ones} + {low})"
    leading_digits = f"cast({high} * {tens} + floor({remainder} * 0.1) AS string)"
    return f"concat(trim(LEADING '0' FROM {leading_digits}), cast({remainder} % 10 AS string))"
