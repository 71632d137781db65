"""The byte layout of an event, as a tree built from its IDL fields.

Building a layout never fails. A type that cannot be decoded becomes an :class:`Unsupported` leaf, which causes an
error only when decoding a payload reaches it: an absent ``option<f64>`` still decodes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from slotmill.functions.base58 import ADDRESS_BYTES
from slotmill.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Templates for the decode_error message stored for each kind of unsupported type.
UNSUPPORTED_MESSAGES = {
    "name": "Unsupported field type: {}. Consider using hex encoding.",
    "array": "Invalid array type: {}",
    "object": "Unsupported complex type: {}",
    "value": "Invalid field type: {}",
    "missing": "Type '{}' not found in IDL",
    "bodiless": "Type '{}' has no 'type' field",
    "kindless": "Type '{}' has no 'kind'",
    "kind": "Unsupported type kind '{}': {}",
    "struct": "Struct has no fields",
    "enum": "Enum has no variants",
    "field": "Field '{}' has no type",
    "endless": "Type '{}' always contains itself",
}


@dataclass(frozen=True)
class Integer:
    size: int
    signed: bool


@dataclass(frozen=True)
class Scalar:
    """``bool``, ``pubkey``, ``string`` or ``bytes``."""

    kind: str


@dataclass(frozen=True)
class Option:
    item: Node


@dataclass(frozen=True)
class Array:
    """An array, encoded with a 32-bit length prefix unless it has a fixed ``length``."""

    item: Node
    length: int | None = None


@dataclass(frozen=True)
class Struct:
    fields: tuple[tuple[str, Node], ...]


@dataclass(frozen=True)
class Enum:
    variants: tuple[tuple[str, Struct], ...]


@dataclass(frozen=True)
class TypeRef:
    """A reference to an entry in :attr:`Layout.types`, which allows recursive types."""

    name: str


@dataclass(frozen=True)
class JsonText:
    """A value stored as a JSON string because no column type can represent it, such as a recursive value."""

    item: Node


@dataclass(frozen=True)
class Unsupported:
    message: str


Node = (
    Integer | Scalar | Option | Array | Struct | Enum | TypeRef | JsonText | Unsupported
)

_PRIMITIVE_TYPES: dict[str, Node] = {
    **{
        f"{sign}{8 * size}": Integer(size, sign == "i")
        for sign in "ui"
        for size in (1, 2, 4, 8, 16)
    },
    **{kind: Scalar(kind) for kind in ("bool", "string", "bytes")},
    **{alias: Scalar("pubkey") for alias in ("pubkey", "publicKey", "Pubkey")},
}
_MAX_SHALLOW_TYPE_REFS = 64


@dataclass(frozen=True)
class Layout:
    """An event's fields and the named types they transitively reference."""

    root: Struct
    types: Mapping[str, Node]

    @classmethod
    def from_idl(
        cls, fields: Sequence[tuple[str, object]], types: Sequence[object] = ()
    ) -> Layout:
        """Build a layout from ``(name, IDL type)`` pairs and the IDL's ``types`` list."""
        type_specs: dict[str, object] = {}
        for entry in types:
            if isinstance(entry, dict) and isinstance(entry.get("name"), str):
                type_specs.setdefault(entry["name"], entry.get("type"))
        root = Struct(tuple((name, _parse_type(spec)) for name, spec in fields))
        resolved: dict[str, Node] = {}
        pending = list(_iter_type_refs(root))
        while pending:
            name = pending.pop()
            if name not in resolved:
                resolved[name] = (
                    _parse_type_definition(name, type_specs[name])
                    if name in type_specs
                    else _unsupported("missing", name)
                )
                pending += _iter_type_refs(resolved[name])
        # A cycle of only structs would recurse infinitely, since there is no tag byte to terminate it.
        struct_layout = cls(
            root,
            {name: node for name, node in resolved.items() if isinstance(node, Struct)},
        )
        cyclic_structs = {
            name: _unsupported("endless", name)
            for name in struct_layout.types
            if struct_layout.is_recursive(name)
        }
        return cls(root, resolved | cyclic_structs)

    def is_recursive(self, name: str) -> bool:
        """Return whether a named type references itself, directly or indirectly."""
        visited: set[str] = set()
        pending = [name]
        while pending:
            unvisited = set(_iter_type_refs(self.types.get(pending.pop()))) - visited
            visited |= unvisited
            pending += unvisited
        return name in visited

    def fixed_bytes(self, node: Node) -> int | None:
        """Return a node's fixed width in bytes, or None unless length alone is known to determine if it decodes."""
        match node:
            case Integer(size):
                return size
            case Scalar(kind):
                return {"bool": 1, "pubkey": ADDRESS_BYTES}.get(kind)
            case Array(_, 0):
                return 0
            case Array(item, int(length)) if width := self.fixed_bytes(item):
                return length * width
            case Struct(fields) if None not in (
                widths := [self.fixed_bytes(field) for _, field in fields]
            ):
                return sum(widths)
            case TypeRef(name) if self.is_shallow:
                return self.fixed_bytes(self.types[name])
        return None

    def nodes(self) -> Iterator[Node]:
        """Yield every node in the root struct and the named types."""
        pending = [self.root, *self.types.values()]
        while pending:
            yield (node := pending.pop())
            match node:
                case Option(item) | Array(item) | JsonText(item):
                    pending.append(item)
                case Struct(children) | Enum(children):
                    pending += [child for _, child in children]

    @cached_property
    def is_shallow(self) -> bool:
        """Whether all named types can be inlined within ``_MAX_SHALLOW_TYPE_REFS`` expansions. False if recursive."""
        pending = list(_iter_type_refs(self.root))
        for _ in range(_MAX_SHALLOW_TYPE_REFS):
            if pending:
                pending += _iter_type_refs(self.types[pending.pop()])
        return not pending


def _iter_type_refs(node: Node | None) -> Iterator[str]:
    match node:
        case TypeRef(name):
            yield name
        case Struct(children) | Enum(children):
            for _, child in children:
                yield from _iter_type_refs(child)


def _unsupported(kind: str, *details: object) -> Unsupported:
    return Unsupported(UNSUPPORTED_MESSAGES[kind].format(*details))


def _parse_type(spec: object) -> Node:
    match spec:
        case str():
            return _parse_type_string(spec)
        case {"array": [str(item), int(length)]} if length >= 0 and not isinstance(
            length, bool
        ):
            return Array(_parse_type_string(item), length)
        case {"option": str(item)}:
            return Option(_parse_type_string(item))
        case {"defined": {"name": str(name)}}:
            return TypeRef(name)
    return _unsupported(
        "object" if isinstance(spec, dict) else "value",
        json.dumps(spec, ensure_ascii=False),
    )


def _parse_type_string(spec: str) -> Node:
    if wrapper_match := re.fullmatch(r"(option|vec)<(.*)>", spec, re.DOTALL):
        return (Option if wrapper_match[1] == "option" else Array)(
            _parse_type_string(wrapper_match[2])
        )
    if array_match := re.fullmatch(r"\[([^;]*);\s*([0-9]+)\s*\]", spec):
        return Array(_parse_type_string(array_match[1].strip()), int(array_match[2]))
    return _PRIMITIVE_TYPES.get(spec) or _unsupported(
        "array" if re.match(r"\[.*;", spec) else "name", spec
    )


def _parse_type_definition(name: str, spec: object) -> Node:
    match spec:
        case {"kind": "struct", "fields": list(fields)}:
            return Struct(tuple(map(_parse_field, fields)))
        case {"kind": "enum", "variants": list(variants)}:
            return Enum(tuple(map(_parse_variant, variants)))
        case {"kind": "struct" | "enum" as kind}:
            return _unsupported(kind)
        case {"kind": str(kind)}:
            return _unsupported("kind", kind, name)
    return _unsupported("kindless" if isinstance(spec, dict) else "bodiless", name)


def _parse_field(field: object) -> tuple[str, Node]:
    match field:
        case {"name": str(name), "type": spec}:
            return name, _parse_type(spec)
        case {"name": str(name)}:
            return name, _unsupported("field", name)
    return "field", _unsupported("field", "field")


def _parse_variant(variant: object) -> tuple[str, Struct]:
    spec = variant if isinstance(variant, dict) else {}
    name = spec.get("name")
    fields = spec.get("fields")
    return (
        name if isinstance(name, str) else "Unknown",
        Struct(tuple(map(_parse_field, fields)) if isinstance(fields, list) else ()),
    )
