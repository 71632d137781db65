"""Compile layouts into data that a single generic SQL decoder can interpret.

Each layout compiles to a *recipe*. Its ``steps`` advance a cursor over the variable-width fields in byte order, each
moving from one state index (``place``) to a later one. Its ``parts`` assemble the JSON text in key order. Simple
fixed-width fields are read at a constant offset from a state entry, structs are flattened, and an enum skips the
entries of unselected variants. As a result, the SQL expression does not grow with the catalog.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from json.encoder import encode_basestring as quote
from typing import NamedTuple

from slotmill.catalog.layout import Enum, Array, Layout, TypeRef, Node, Option, Struct
from slotmill.decoding.readers import STEP_SCHEMA, get_nesting_levels
from slotmill.decoding.values import (
    FIXED_WIDTH_KINDS,
    get_output_format,
    get_fixed_size,
)

RECIPE_SCHEMA = f"""_steps array<{STEP_SCHEMA}>, _tail int,
    _parts array<struct<lead: string, place: int, offset: int, kind: int, size: int, quote: string>>"""

# Limits for inlining named types: total expansions and nesting depth.
_EXPANSIONS, _DEPTH = 256, 32


class _OutputPart(NamedTuple):
    """A literal prefix ``lead`` and an optional value, emitted only if decoding reaches state index ``branch``."""

    lead: str
    branch: int
    value: dict | None = None


def recipe(layout: Layout) -> tuple[list[dict], int, list[dict]]:
    """Compile a layout into a ``(steps, tail, parts)`` tuple matching ``RECIPE_SCHEMA``."""
    builder = _RecipeBuilder(layout)
    parts: list[_OutputPart] = []
    for part in builder.value(layout.root, 0, ()):
        if parts and parts[-1].branch == part.branch and not parts[-1].value:
            part = part._replace(lead=parts.pop().lead + part.lead)
        parts.append(part)
    part_records = [
        {"lead": part.lead, "place": part.branch, **(part.value or {})}
        for part in parts
    ]
    return builder.steps, builder.offset, part_records


@dataclass
class _RecipeBuilder:
    """Builds a recipe by traversing a layout. The next step starts ``offset`` bytes after the latest state entry."""

    layout: Layout
    steps: list[dict] = field(default_factory=list)
    offset: int = 0
    expansions: int = 0

    def value(
        self, node: Node, branch: int, ancestors: tuple[str, ...]
    ) -> list[_OutputPart]:
        match node:
            case Struct(fields):
                return _build_object_parts(
                    {
                        name: self.value(child, branch, ancestors)
                        for name, child in fields
                    },
                    branch,
                )
            case Enum(variants):
                return self._enum(variants[:256], branch, ancestors)
            case TypeRef(name) if (
                name not in ancestors
                and len(ancestors) < _DEPTH
                and self.expansions < _EXPANSIONS
            ):
                self.expansions += 1
                return self.value(self.layout.types[name], branch, (*ancestors, name))
        leaf = node
        while isinstance(leaf, Option | Array):
            leaf = leaf.item
        (kind, delimiter), size = get_output_format(leaf), get_fixed_size(leaf)
        if leaf is node and kind in FIXED_WIDTH_KINDS:
            value = {
                "place": len(self.steps),
                "offset": self.offset,
                "kind": kind,
                "size": size,
            }
            self.offset += size
            return [
                _OutputPart(delimiter, branch, value),
                _OutputPart(delimiter[::-1], branch),
            ]
        self._step(levels=get_nesting_levels(node))
        return [
            _OutputPart(
                "",
                branch,
                {
                    "place": len(self.steps),
                    "kind": kind,
                    "size": size,
                    "quote": delimiter,
                },
            )
        ]

    def _enum(
        self,
        variants: tuple[tuple[str, Struct], ...],
        branch: int,
        ancestors: tuple[str, ...],
    ) -> list[_OutputPart]:
        """Compile an enum. Variants with fields get their own steps; others emit constant JSON and jump to the end."""
        tag_step = self._step(
            tag=1, texts=[f'{{"variant":{quote(name)}}}' for name, _ in variants]
        )
        parts, starts, exit_steps = [], {}, []
        for tag, (name, struct) in enumerate(variants):
            if struct.fields:
                starts[tag] = start_index = len(self.steps)
                members = {
                    field_name: self.value(child, start_index, ancestors)
                    for field_name, child in struct.fields
                }
                parts += _build_object_parts(
                    {"variant": [_OutputPart(quote(name), start_index)]} | members,
                    start_index,
                )
                exit_steps.append(self._step(tag=0, texts=[""]))
        end = len(self.steps)
        tag_step["jumps"] = [
            starts.get(tag, end) - tag_step["places"] for tag in range(len(variants))
        ]
        for step in exit_steps:
            step["jumps"] = [end - step["places"]]
        return [*parts, _OutputPart("", branch, {"place": end, "quote": ""})]

    def _step(self, **step_fields: object) -> dict:
        """Append and return a step. One with neither levels nor jumps defers any body that reaches it to Python."""
        self.steps.append(
            {"places": len(self.steps) + 1, "skip": self.offset, **step_fields}
        )
        self.offset = 0
        return self.steps[-1]


def _build_object_parts(
    members: dict[str, list[_OutputPart]], branch: int
) -> list[_OutputPart]:
    parts = [_OutputPart("{", branch)]
    for i, name in enumerate(sorted(members)):
        parts += [_OutputPart(f"{',' * bool(i)}{quote(name)}:", branch), *members[name]]
    return [*parts, _OutputPart("}", branch)]
