"""The catalog used for decoding: a size-limited snapshot of the configured programs and their events."""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slotmill.catalog.idl import parse_files
from slotmill.catalog.layout import Layout
from slotmill.catalog.programs import (
    DEFAULT_PREFIX,
    get_configured_programs,
    prefix_settings,
    status,
)
from slotmill.functions.base58 import ADDRESS_BYTES, get_decoded_length
from slotmill.functions.ids import DISCRIMINATOR_BYTES, EVENT_NAMESPACE
from slotmill.functions.sql_text import is_in_sql, literal
from slotmill.operators.evaluation import create_local_dataframe

log = logging.getLogger(__name__)

# The catalog is serialized with every task, so its size is capped. An oversized catalog is rejected, never truncated.
MAX_PROGRAMS = 20_000
MAX_DEFINITIONS = 100_000
MAX_LAYOUT_CHARACTERS = 64 << 20

_MATCH_SCHEMA = (
    "discriminator string, program_id string, definition_name string, event_name string,"
    " field_count int, layout_key bigint, fixed_bytes bigint"
)


@dataclass(frozen=True)
class Program:
    """A program that has an IDL, a configured prefix, or both."""

    program_id: str
    prefix: str = DEFAULT_PREFIX
    has_idl: bool = False

    @property
    def is_valid(self) -> bool:
        return get_decoded_length(self.program_id) == ADDRESS_BYTES


@dataclass(frozen=True)
class Definition:
    """The definition of an event emitted by a program."""

    program: Program
    name: str
    layout: Layout
    known_discriminator: str | None = None

    @property
    def program_id(self) -> str:
        return self.program.program_id

    @property
    def event_name(self) -> str:
        return f"{self.program.prefix}_{self.name}"

    @property
    def field_count(self) -> int:
        return len(self.layout.root.fields)

    @cached_property
    def fixed_bytes(self) -> int | None:
        """The byte length that guarantees a valid payload, or None if there is none or no payload can be that long."""
        width = self.layout.fixed_bytes(self.layout.root)
        return width if width is not None and width < 2**31 else None

    @cached_property
    def discriminator(self) -> str:
        digest = hashlib.sha256((EVENT_NAMESPACE + self.name).encode()).digest()
        return self.known_discriminator or digest[:DISCRIMINATOR_BYTES].hex()

    @cached_property
    def layout_key(self) -> int:
        """A hash of the layout, used to decode a payload only once for all definitions with the same layout."""
        return int.from_bytes(
            hashlib.sha256(repr(self.layout).encode()).digest()[:8], "big", signed=True
        )


@dataclass(frozen=True)
class Catalog:
    """An immutable set of programs and event definitions. Methods that filter or extend it return a new catalog."""

    programs: tuple[Program, ...] = ()
    definitions: tuple[Definition, ...] = ()

    def __post_init__(self) -> None:
        check_size(len(self.definitions), MAX_DEFINITIONS, "event definitions")

    @classmethod
    def load(cls, idl_files: DataFrame, prefixes: DataFrame | str = "") -> Catalog:
        """Load the active IDLs. Invalid files are logged and skipped.

        ``prefixes`` is an ``id:prefix,id:prefix`` string, or a DataFrame of such strings (``setting_no, mappings``).
        """
        settings_df = (
            prefix_settings(idl_files.sparkSession, prefixes)
            if isinstance(prefixes, str)
            else prefixes
        )
        return cls._of(
            _collect_with_size_check(get_configured_programs(idl_files, settings_df))
        )

    @classmethod
    def load_each(cls, idl_files: DataFrame) -> dict[str, Catalog]:
        """Load a separate catalog for each valid file, keyed by file name. Other files are logged and skipped."""
        parsed_df = parse_files(idl_files).selectExpr(
            "file_name",
            "program_id",
            "if(program_id IS NULL, file_name, NULL) AS broken_file",
            f"'{DEFAULT_PREFIX}' AS prefix",
            "true AS has_idl",
            "to_json(definitions) AS definitions_json",
            "types_json",
        )
        return {
            row.file_name: cls._of([row]) for row in _collect_with_size_check(parsed_df)
        }

    @classmethod
    def _of(cls, rows: Sequence[Row]) -> Catalog:
        programs, definitions = [], []
        for row in sorted(rows, key=lambda row: row.program_id):
            programs.append(Program(row.program_id, row.prefix, row.has_idl))
            types = json.loads(row.types_json or "null") or ()
            for event in json.loads(row.definitions_json or "[]"):
                fields = [
                    (field["name"], json.loads(field["type"]))
                    for field in event["fields"]
                ]
                definitions.append(
                    Definition(
                        programs[-1],
                        event["definition_name"],
                        Layout.from_idl(fields, types),
                    )
                )
        return cls(tuple(programs), tuple(definitions))

    @property
    def layouts(self) -> dict[int, Layout]:
        """The distinct layouts, keyed by ``layout_key``."""
        return {
            definition.layout_key: definition.layout for definition in self.definitions
        }

    @property
    def program_ids(self) -> list[str]:
        return [program.program_id for program in self.programs]

    def definition(self, program_id: str, name: str) -> Definition:
        """Look up an event definition. Raise ``KeyError`` if the program has no such event."""
        for definition in self.definitions:
            if (definition.program_id, definition.name) == (program_id, name):
                return definition
        raise KeyError(f"Program {program_id} defines no event {name}")

    def register(
        self,
        program_id: str,
        name: str,
        fields: Sequence[tuple[str, object]],
        types: Sequence[object] = (),
        discriminator: str | None = None,
    ) -> Catalog:
        """Add an event that no IDL file describes, from ``(name, IDL type)`` pairs. Existing definitions stay active.

        If the event's real name is unknown, use any name and pass the ``discriminator`` seen in the logs.
        """
        if discriminator is not None and not re.fullmatch(
            f"[0-9a-f]{{{2 * DISCRIMINATOR_BYTES}}}", discriminator
        ):
            raise ValueError("A discriminator is 16 lower-case hex digits.")
        programs = {program.program_id: program for program in self.programs}
        program = programs.setdefault(program_id, Program(program_id))
        new_definition = Definition(
            program, name, Layout.from_idl(fields, types), discriminator
        )
        for existing in self.definitions:
            if existing.program_id == program_id and (
                existing.name == name
                or existing.discriminator == new_definition.discriminator
            ):
                raise ValueError(
                    f"Program {program_id} already defines this event as {existing.name}"
                )
        return Catalog(tuple(programs.values()), (*self.definitions, new_definition))

    def only(self, program_ids: Collection[str]) -> Catalog:
        """Filter the catalog to the given programs."""
        selected_ids = set(program_ids)
        return Catalog(
            tuple(
                program
                for program in self.programs
                if program.program_id in selected_ids
            ),
            tuple(
                definition
                for definition in self.definitions
                if definition.program_id in selected_ids
            ),
        )

    def valid(self) -> Catalog:
        """Filter to programs whose ID is a valid address. The others are logged and skipped."""
        for program in self.programs:
            if not program.is_valid:
                log.warning("Skipping program %s: invalid_id", program.program_id)
        return self.only(
            [program.program_id for program in self.programs if program.is_valid]
        )

    def active(self, accounts: DataFrame) -> Catalog:
        """Filter to programs that exist on-chain. The others are logged with the reason and skipped."""
        program_accounts_df = accounts.filter(
            is_in_sql("address", self.program_ids)
        ).select("address", "owner_id")
        owners = dict.fromkeys(self.program_ids) | dict(program_accounts_df.collect())
        programs_df = create_local_dataframe(
            accounts.sparkSession, owners.items(), "program_id string, owner_id string"
        )
        statuses = programs_df.select("program_id", status()).collect()
        for row in statuses:
            if row.status != "active":
                log.warning("Skipping program %s: %s", row.program_id, row.status)
        return self.only([row.program_id for row in statuses if row.status == "active"])

    def frame(self, spark: SparkSession, broadcast: bool = True) -> DataFrame:
        """Return one row per definition. ``MAX_DEFINITIONS`` caps the row count, so it is safe to broadcast."""
        definitions_df = create_local_dataframe(
            spark, self._match_records(), _MATCH_SCHEMA
        )
        return F.broadcast(definitions_df) if broadcast else definitions_df

    def buckets_sql(self) -> str:
        """Return the rows of :meth:`frame` as a SQL literal for lookups without a join.

        Rows are bucketed by the first byte of the discriminator, and sorted by discriminator, then program.
        """
        column_names = [column.split()[0] for column in _MATCH_SCHEMA.split(",")]
        buckets: list[list[dict]] = [[] for _ in range(256)]
        for record in sorted(self._match_records()):
            buckets[int(record[0][:2], 16)].append(dict(zip(column_names, record)))
        return f"from_json({literal(json.dumps(buckets))}, 'array<array<struct<{_MATCH_SCHEMA}>>>')"

    def _match_records(self) -> list[tuple]:
        return [
            (
                d.discriminator,
                d.program_id,
                d.name,
                d.event_name,
                d.field_count,
                d.layout_key,
                d.fixed_bytes,
            )
            for d in self.definitions
        ]


def _collect_with_size_check(programs_df: DataFrame) -> list[Row]:
    """Collect program rows one partition at a time, skipping invalid IDLs and failing fast on exceeded size limits."""
    programs, total_chars = [], 0
    for row in programs_df.toLocalIterator():
        if row.program_id is None:
            log.warning("Skipping %s: not a loadable IDL", row.broken_file)
            continue
        programs.append(row)
        total_chars += len(row.definitions_json or "") + len(row.types_json or "")
        check_size(len(programs), MAX_PROGRAMS, "programs")
        check_size(total_chars, MAX_LAYOUT_CHARACTERS, "characters of events and types")
    return programs


def check_size(size: int, limit: int, unit: str) -> None:
    """Raise ``ValueError`` if the catalog would be too large to send to every task."""
    if size > limit:
        raise ValueError(
            f"One job takes at most {limit} {unit}; split the IDL folder between several jobs."
        )
