"""SQL expressions that render a body's integers, booleans, addresses, strings and bytes as JSON text.

They reference ``_body`` and ``_mirror``, the byte-reversed body in hex, so a little-endian integer is a single slice.
"""

from __future__ import annotations

import json
from enum import IntEnum

from slotmill.catalog.layout import Integer, Node, Scalar
from slotmill.functions.base58 import ADDRESS_BYTES
from slotmill.functions.binary import wide_integer_sql
from slotmill.functions.sql_text import literal

# Sentinels that never appear unescaped in JSON. KEY_MARK delimits a hex address; FAULT_MARK flags an invalid value.
KEY_MARK, FAULT_MARK = "\0", "\1"

Kind = IntEnum(
    "Kind",
    "NOTHING KEY UNSIGNED SIGNED FLAG WIDE_UNSIGNED WIDE_SIGNED STRING BYTES",
    start=0,
)
# These kinds need no recipe step because they are cheap to render directly from a byte position.
FIXED_WIDTH_KINDS = (Kind.KEY, Kind.UNSIGNED, Kind.SIGNED, Kind.FLAG)

_SCALAR_KINDS = {
    "pubkey": Kind.KEY,
    "bool": Kind.FLAG,
    "string": Kind.STRING,
    "bytes": Kind.BYTES,
}
_JSON_ESCAPES = [
    [char, json.dumps(char)[1:-1]] for char in ("\\", '"', *map(chr, range(32)))
]
_CONTENT_SQL = "substring(_body, run.start, run.stop - run.start)"
_FAULT_MARKER_SQL = f"chr({ord(FAULT_MARK)})"


def get_fixed_size(node: Node) -> int:
    """Return the size in bytes of an integer, boolean or address, or 0 for any other type."""
    if isinstance(node, Integer):
        return node.size
    return (
        {"bool": 1, "pubkey": ADDRESS_BYTES}.get(node.kind, 0)
        if isinstance(node, Scalar)
        else 0
    )


def get_output_format(node: Node) -> tuple[Kind, str]:
    """Return a value's output kind and opening delimiter. The closing delimiter is the opening one reversed."""
    match node:
        case Integer(16, signed):
            return Kind.WIDE_SIGNED if signed else Kind.WIDE_UNSIGNED, '"'
        case Integer(size, signed):
            return Kind.SIGNED if signed else Kind.UNSIGNED, '"' * (size > 4)
        case Scalar(name):
            return _SCALAR_KINDS[name], {"bool": "", "pubkey": f'"{KEY_MARK}'}.get(
                name, '"'
            )
    return Kind.NOTHING, ""


def validation_sql() -> str:
    """Build SQL for just the UTF-8 check in :func:`text_sql`, yielding ``FAULT_MARK`` if any string is invalid."""
    has_invalid_utf8 = f"exists(state[part.place].runs, run -> NOT is_valid_utf8(string({_CONTENT_SQL})))"
    return f"if(exists(_parts, part -> part.kind = {Kind.STRING} AND {has_invalid_utf8}), {_FAULT_MARKER_SQL}, '')"


def text_sql(refuse_negatives: bool) -> str:
    """Build SQL that renders a recipe's ``_parts`` as JSON from the final ``state``, omitting unreached branches."""
    escapes = f"from_json({literal(json.dumps(_JSON_ESCAPES))}, 'array<array<string>>')"
    replacements = (
        rf"""if(string({_CONTENT_SQL}) RLIKE r'["\\\x00-\x1f]', {escapes}, array())"""
    )
    escaped = f"aggregate({replacements}, string({_CONTENT_SQL}), (text, pair) -> replace(text, pair[0], pair[1]))"
    halves = (
        f"array(cast(conv({_hex_digits_sql(pos, 8)}, 16, 10) AS decimal(20,0)))"
        for pos in ("at + 8", "at")
    )
    is_negative = f"part.kind = {Kind.WIDE_SIGNED} AND high >= {2**63}"
    int128_sql = f"zip_with({', '.join(halves)}, (high, low) -> {wide_integer_sql('high', 'low', is_negative)})[0]"
    values_sql = f"""CASE
        WHEN part.kind = {Kind.STRING} THEN if(is_valid_utf8(string({_CONTENT_SQL})), {escaped}, {_FAULT_MARKER_SQL})
        WHEN part.kind = {Kind.BYTES} THEN lower(hex({_CONTENT_SQL}))
        ELSE array_join(
            transform(sequence(run.start, run.stop - 1, part.size), at -> {_fixed_width_value_sql("at", refuse_negatives, int128_sql)}),
            concat(reverse(part.quote), ',', part.quote)) END"""
    run_sql = f"if(run.start IS NULL, run.lead, concat(run.lead, part.quote, {values_sql}, reverse(part.quote)))"
    position = "(state[part.place].at + part.offset)"
    return f"""array_join(transform(_parts, part -> concat(part.lead, if(part.quote IS NULL,
        {_fixed_width_value_sql(position, refuse_negatives, "CASE WHEN state[part.place] IS NOT NULL THEN '' END")},
        array_join(transform(state[part.place].runs, run -> {run_sql}), '')))), '')"""


def _fixed_width_value_sql(
    position: str, refuse_negatives: bool, default_sql: str
) -> str:
    digits = _hex_digits_sql(position, "part.size")
    is_negative = f"substring(_body, {position} + part.size - 1, 1) >= X'80'"
    negative_sql = (
        _FAULT_MARKER_SQL
        if refuse_negatives
        else f"conv(lpad({digits}, 16, 'F'), 16, -10)"
    )
    return f"""CASE
        WHEN part.kind = {Kind.KEY} THEN hex(substring(_body, {position}, {ADDRESS_BYTES}))
        WHEN part.kind = {Kind.SIGNED} AND {is_negative} THEN {negative_sql}
        WHEN part.kind = {Kind.UNSIGNED} OR part.kind = {Kind.SIGNED} THEN conv({digits}, 16, 10)
        WHEN part.kind = {Kind.FLAG} THEN string(substring(_body, {position}, 1) != X'00')
        ELSE {default_sql} END"""


def _hex_digits_sql(position: str, size: object) -> str:
    return f"string(substring(_mirror, 2 - 2 * ({position} + {size}), 2 * {size}))"
