"""Transaction log parsing: event payloads and the lines that mark the start and end of program calls."""

from __future__ import annotations

import string

from slotmill.functions.ids import DISCRIMINATOR_BYTES

# Java regexes match explicitly listed characters with a lookup table, which is several times faster than ranges.
_ALPHANUMERIC = string.ascii_letters + string.digits
_PROGRAM_ID_PATTERN = f"[{_ALPHANUMERIC}]++"

# Log line formats emitted by the chain's runtime.
DATA_PREFIX = "Program data:"
CALL_INVOKE_PATTERN = rf"^Program {_PROGRAM_ID_PATTERN} invoke \[[0-9]++\]\z"
CALL_SUCCESS_PATTERN = rf"^Program {_PROGRAM_ID_PATTERN} success\z"
CALL_FAILURE_PATTERN = rf"^Program {_PROGRAM_ID_PATTERN} failed: "
CALL_COST_PATTERN = rf"^Program {_PROGRAM_ID_PATTERN} consumed [0-9]{{1,18}} of [0-9]{{1,18}} compute units\z"

# Spark's base64 decoder tolerates whitespace, missing padding and nonzero trailing bits, so validate strictly here:
# padding may only follow a character whose unused bits are zero.
_BASE64_PATTERN = f"[{_ALPHANUMERIC}+/]*+(?:(?<=[AQgw])==|(?<=[AEIMQUYcgkosw048])=)?"
DATA_LINE_PATTERN = (
    rf"^{DATA_PREFIX} \p{{IsWhite_Space}}*+({_BASE64_PATTERN})\p{{IsWhite_Space}}*+\z"
)


def encoded_data_sql(line: str) -> str:
    """Build SQL that extracts the base64 text of a data line, or an empty string if it is not a valid data line."""
    return f"regexp_extract({line}, r'{DATA_LINE_PATTERN}', 1)"


def discriminator_sql(payload: str) -> str:
    """Build SQL that extracts the discriminator of a binary payload as lowercase hex."""
    return f"lower(hex(substring({payload}, 1, {DISCRIMINATOR_BYTES})))"


def body_sql(payload: str) -> str:
    """Build SQL that extracts the bytes after the discriminator."""
    return f"substring({payload}, {DISCRIMINATOR_BYTES + 1})"


def payloads_sql(logs: str) -> str:
    """Build SQL that extracts payloads from an array of log lines as ``array<struct<log_index, discriminator, body>>``.

    A payload is a data line in strict base64 that is long enough to hold a discriminator. Using array functions
    drops all other lines before any shuffle and is supported on streaming DataFrames.
    """
    is_padded = f"greatest(1, octet_length({encoded_data_sql('line')})) % 4 = 0"
    decoded = f"""transform({logs}, (line, i) -> if(
        startswith(line, '{DATA_PREFIX}') AND {is_padded},
        named_struct('i', i, 'bytes', unbase64(substring(line, {len(DATA_PREFIX) + 2}))), NULL))"""
    return f"""transform(
        filter({decoded}, b -> length(b.bytes) >= {DISCRIMINATOR_BYTES}),
        b -> named_struct(
            'log_index', b.i, 'discriminator', {discriminator_sql("b.bytes")}, 'body', {body_sql("b.bytes")}))"""
