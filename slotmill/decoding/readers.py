"""SQL expressions that advance a cursor over the variable-width fields in ``_body`` and locate their values.

The *state* is an array with one entry per field boundary reached so far (indexed by ``place`` in a recipe). Each entry
holds the 1-based position ``at`` and the ``runs`` of the field that ended there. A run is a literal prefix ``lead``,
such as a bracket, followed by the values in the byte range ``[start, stop)``. A null entry marks a skipped boundary
or, as the last entry, a body that could not be decoded.

A field is described by its nesting *levels*, outermost first. Each level may have an option flag, followed by a fixed
length or a 32-bit length prefix. The last level is a run of fixed-width values; all others are arrays of
variable-width items.
"""

from __future__ import annotations

from slotmill.catalog.layout import Integer, Array, Node, Option, Scalar
from slotmill.decoding.values import get_fixed_size
from slotmill.functions.binary import integer_sql

STEP_SCHEMA = """struct<places: int, skip: int, tag: int, jumps: array<int>, texts: array<string>,
    levels: array<struct<flag: int, header: int, length: bigint, size: int, open: string, close: string>>>"""
MAX_FIELD_DEPTH = 6

_MAX_LENGTH = 1 << 31
_ENTRY_SCHEMA = (
    "struct<runs: array<struct<lead: string, start: int, stop: int>>, at: int>"
)


def get_nesting_levels(node: Node) -> list[dict] | None:
    """Return a field's nesting levels, or None if the SQL decoder does not support the field."""
    levels = []
    while len(levels) < MAX_FIELD_DEPTH:
        flag = int(isinstance(node, Option))
        node = node.item if flag else node
        # Treat a non-array as a one-element array without brackets, and a string as a length-prefixed byte array.
        item, length, brackets = (
            (node.item, node.length, "[]") if isinstance(node, Array) else (node, 1, "")
        )
        if is_string_or_bytes := isinstance(node, Scalar) and not get_fixed_size(node):
            length = None
        if length == 0 and levels and not flag:
            return None
        header = {
            "flag": flag,
            "header": flag + 4 * (length is None),
            "length": length and min(length, _MAX_LENGTH),
        }
        levels.append(
            header
            | {
                "size": get_fixed_size(item) or 1,
                "open": brackets[:1],
                "close": brackets[1:],
            }
        )
        if is_string_or_bytes or get_fixed_size(item) or length == 0:
            return levels
        if not isinstance(node := item, Integer | Scalar | Option | Array):
            return None
    return None


def final_state_sql(steps: str, max_depth: int) -> str:
    """Build SQL for the final state of a fold over ``STEP_SCHEMA`` steps, each with at most ``max_depth`` levels.

    A step without levels reads a ``tag`` of zero or one bytes, which selects the output text and the number of state
    entries to skip.
    """
    position = "(element_at(state, -1).at + step.skip)"
    tag = f"int(conv(concat('0', hex(substring(_body, {position}, step.tag))), 16, 10))"
    variant_entry = _entry_sql(
        f"array({_run(f'get(step.texts, {tag})')})", f"{position} + step.tag"
    )
    # The accumulator keeps the type of its initial value, so the initial state must allow null entries.
    return f"""aggregate({steps}, cast(array(struct(array(), 1)) AS array<{_ENTRY_SCHEMA}>),
        (state, step) -> CASE
            WHEN step.places != array_size(state) THEN state
            WHEN step.levels IS NOT NULL THEN concat(state, array({_read_level_sql(position, 0, max_depth)}))
            ELSE concat(state, array_repeat(get(state, -1), get(step.jumps, {tag})), array({variant_entry})) END)"""


def _read_level_sql(position: str, depth: int, max_depth: int) -> str:
    """Build SQL for the state entry of one nesting level at ``position``; null if the body is truncated."""
    level = f"step.levels[{depth}]"
    start = f"start{depth}"
    size = f"size{depth}"
    count = f"coalesce({level}.length, {integer_sql('_body', f'{position} + {level}.flag', 4)})"
    # An empty array has no values to render, whereas an empty string is still a value.
    run_start = f"CASE WHEN {size} > 0 OR {level}.open = '' THEN {start} END"
    runs = f"array({_run(f'{level}.open', run_start, f'{start} + {size}')}, {_run(f'{level}.close')})"
    entry = _entry_sql(runs, f"{start} + {size}")
    if depth + 1 < max_depth:
        entry = f"if(array_size(step.levels) = {depth + 1}, {entry}, {_read_items_sql(depth, max_depth)})"
    return f"""if(substring(_body, {position}, {level}.flag) = X'00', {_entry_sql(f"array({_run("'null'")})", f"{position} + 1")},
        zip_with(array({position} + {level}.header), array(try_cast({count} * {level}.size AS int)),
            ({start}, {size}) -> CASE WHEN {size} <= length(_body) + 1 - {start} THEN {entry} END)[0])"""


def _read_items_sql(depth: int, max_depth: int) -> str:
    """Build SQL that folds over variable-width items, advancing the cursor past each one.

    Every iteration copies the accumulated runs, so items are processed in chunks of about sqrt(n) to limit copying.
    """
    level = f"step.levels[{depth}]"
    count = f"size{depth}"
    acc, offset, chunk, item = (
        f"{name}{depth}" for name in ("whole", "done", "chunk", "item")
    )
    chunk_size = f"(int(sqrt({count})) + 16)"
    append_item = _entry_sql(
        f"concat({chunk}.runs, array({_run("','")}), {item}.runs)", f"{item}.at"
    )
    read_chunk = f"""aggregate(sequence(1, least({chunk_size}, {count} - {offset})), {_empty_entry_sql(f"{acc}.at")},
        ({chunk}, _) -> transform(array({_read_level_sql(f"{chunk}.at", depth + 1, max_depth)}), {item} -> {append_item})[0],
        {chunk} -> {_entry_sql(f"concat({acc}.runs, {chunk}.runs)", f"{chunk}.at")})"""
    opening, closing = (
        f"array({_run(f'{level}.{side}')})" for side in ("open", "close")
    )
    bracketed_runs = (
        f"concat({opening}, slice({acc}.runs, 2, array_size({acc}.runs)), {closing})"
    )
    return f"""aggregate(array_remove(sequence(0, {count}, {chunk_size}), {count}), {_empty_entry_sql(f"start{depth}")},
        ({acc}, {offset}) -> {read_chunk}, {acc} -> {_entry_sql(bracketed_runs, f"{acc}.at")})"""


def _entry_sql(runs: str, position: str) -> str:
    return f"named_struct('runs', {runs}, 'at', {position})"


def _empty_entry_sql(position: str) -> str:
    return f"cast(struct(array(), {position}) AS {_ENTRY_SCHEMA})"


def _run(prefix: str, start: str = "int(NULL)", stop: str = "int(NULL)") -> str:
    return f"named_struct('lead', {prefix}, 'start', {start}, 'stop', {stop})"
