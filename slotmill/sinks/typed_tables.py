"""One Parquet table per event definition, with a typed column for each field."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from slotmill import files
from slotmill.catalog.layout import Integer, Layout
from slotmill.catalog.registry import Catalog, Definition
from slotmill.decoding.columns import columnar
from slotmill.decoding.events import BODY_TO_VALIDATE_SQL, match_definitions
from slotmill.decoding.fold import with_decoded
from slotmill.decoding.typed import decode_columns, expand_decoded
from slotmill.functions.sql_text import identifier
from slotmill.operators.evaluation import (
    estimated_bytes,
    run_concurrently,
    create_local_dataframe,
)
from slotmill.sinks.writing import rebalance_for_write

_SMALL_TABLE_MAX_BYTES = 4 << 20
# Spark limits whole-stage codegen to 100 fields, and aggregating one column can take five.
_MAX_SHARED_SCAN_COLUMNS = 18
_POSITION_COLUMNS = ("signature", "log_index", "slot")
_TABLE_KEY = ("program_id", "definition_name")
_STAGING_SCHEMA = (
    "signature string, log_index int, slot bigint, decoded string, body binary"
)
_FALLBACK_SCHEMA = (
    "signature string, log_index int, slot bigint, program_id string, definition_name string, body binary,"
    " fault_reason string"
)
_FALLBACKS_FOLDER = "fallbacks"
_FIELDS_SCHEMA = "program_id string, definition_name string, field_name string, place int, is_integer boolean"
_PROFILE_SCHEMA = (
    "program_id string, definition_name string, field_name string, row_count bigint, null_count bigint,"
    " min_value decimal(20,0), max_value decimal(20,0), total decimal(38,0)"
)


@dataclass(frozen=True)
class TypedTable:
    """Metadata for a written table. ``columns`` correspond to the definition's fields, in the same order."""

    definition: Definition
    path: str
    columns: tuple[StructField, ...]
    is_small: bool

    def fields(self) -> dict[str, tuple[str, bool]]:
        """Map each field name to its column name and whether it is a primitive integer of up to 64 bits."""
        return {
            name: (column.name, isinstance(node, Integer) and node.size <= 8)
            for (name, node), column in zip(
                self.definition.layout.root.fields, self.columns
            )
        }


@dataclass(frozen=True)
class TypedTables:
    """Tables at ``<folder>/tables/program_id=<id>/definition_name=<name>``, and ``<folder>/fallbacks``."""

    spark: SparkSession
    folder: str
    tables: tuple[TypedTable, ...]

    @classmethod
    def write(cls, payloads: DataFrame, catalog: Catalog, folder: str) -> TypedTables:
        """Write one table per definition with rows to an empty folder, storing fallback rows separately.

        Payloads are validated in one pass and staged in one partition per definition, so each table's job reads
        only its own rows. These jobs run concurrently. Fixed-width bodies are validated by length and stay binary
        until built-in expressions decode them; variable-width bodies are validated by decoding them to JSON.
        """
        spark = payloads.sparkSession
        if files.has_data(spark, folder):
            raise FileExistsError(f"Typed tables need an empty folder: {folder}")
        layouts = {
            d.layout_key: columnar(d.layout, _POSITION_COLUMNS + _TABLE_KEY)
            for d in catalog.definitions
        }
        decoded_df = with_decoded(
            match_definitions(payloads, catalog), layouts, body=BODY_TO_VALIDATE_SQL
        ).selectExpr(
            *_POSITION_COLUMNS,
            *_TABLE_KEY,
            "decoded",
            "if(decoded IS NULL, body, NULL) AS body",
            "fault_reason",
            f"if(fault_reason IS NOT NULL, '{_FALLBACKS_FOLDER}', concat(program_id, '-', discriminator)) AS part",
        )
        with files.temporary_folder(spark, "typed-tables") as staging_dir:
            rebalance_for_write(decoded_df, ["part"]).write.partitionBy("part").parquet(
                staging_dir, mode="append"
            )
            partition_paths = {
                name.removeprefix("part="): f"{staging_dir}/{name}"
                for name in files.list_subfolders(spark, staging_dir)
            }
            if _FALLBACKS_FOLDER in partition_paths:
                fallbacks_df = spark.read.schema(_FALLBACK_SCHEMA).parquet(
                    partition_paths[_FALLBACKS_FOLDER]
                )
                fallbacks_df.write.parquet(f"{folder}/{_FALLBACKS_FOLDER}")
            write_jobs = [
                partial(
                    _write_table,
                    spark,
                    source,
                    definition,
                    layouts[definition.layout_key],
                    folder,
                )
                for definition in catalog.definitions
                if (
                    source := partition_paths.get(
                        f"{definition.program_id}-{definition.discriminator}"
                    )
                )
            ]
            return cls(spark, folder, tuple(run_concurrently(spark, write_jobs)))

    def profile(self) -> DataFrame:
        """Return row and null counts per table field, plus min, max and sum for primitive integers up to 64 bits."""
        profiles = map(self._profile, _group_compatible_tables(self.tables))
        return reduce(
            DataFrame.union,
            profiles,
            create_local_dataframe(self.spark, [], _PROFILE_SCHEMA),
        )

    def _profile(self, tables: list[TypedTable]) -> DataFrame:
        """Compute column statistics for ``tables`` in one scan, then select each table's own fields."""
        columns = {column.name: column for table in tables for column in table.columns}
        column_indices = {name: index for index, name in enumerate(columns)}
        fields = [
            (
                table.definition.program_id,
                table.definition.name,
                name,
                column_indices[column],
                is_integer,
            )
            for table in tables
            for name, (column, is_integer) in table.fields().items()
        ]
        integer_indices = {index for *_, index, is_integer in fields if is_integer}
        stats_sql = ", ".join(
            _column_stats_sql(name, index in integer_indices)
            for name, index in column_indices.items()
        )
        schema = (
            StructType(list(columns.values()))
            .add("program_id", "string")
            .add("definition_name", "string")
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/tables"
        )
        stats_df = (
            reader.parquet(*(table.path for table in tables))
            .groupBy(*_TABLE_KEY)
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr(f"array({stats_sql}) AS measures"),
            )
        )
        return stats_df.join(
            F.broadcast(create_local_dataframe(self.spark, fields, _FIELDS_SCHEMA)),
            list(_TABLE_KEY),
        ).selectExpr(
            *_TABLE_KEY,
            "field_name",
            "row_count",
            "row_count - measures[place].filled AS null_count",
            *(
                f"if(is_integer, measures[place].{name}, NULL) AS {name}"
                for name in ("min_value", "max_value", "total")
            ),
        )


def _write_table(
    spark: SparkSession,
    source: str,
    definition: Definition,
    layout: Layout,
    folder: str,
) -> TypedTable:
    path = f"{folder}/tables/program_id={_escape_partition_value(definition.program_id)}/definition_name={_escape_partition_value(definition.name)}"
    staged_df = spark.read.schema(_STAGING_SCHEMA).parquet(source)
    if definition.fixed_bytes is None:
        typed_df = expand_decoded(staged_df.drop("body"), layout.root)
    else:
        typed_df = decode_columns(staged_df.drop("decoded"), layout)
    typed_df.write.parquet(path)
    columns = tuple(typed_df.schema[len(_POSITION_COLUMNS) :])
    return TypedTable(
        definition, path, columns, estimated_bytes(staged_df) <= _SMALL_TABLE_MAX_BYTES
    )


def _group_compatible_tables(tables: Iterable[TypedTable]) -> list[list[TypedTable]]:
    """Group tables that can share a scan because their common columns have matching types.

    Every row in a shared scan incurs the cost of the merged schema, so only small tables are grouped.
    """
    groups: list[tuple[list[TypedTable], dict[str, str]]] = []
    for table in tables:
        table_schema = {
            column.name.lower(): column.simpleString() for column in table.columns
        }
        for members, group_schema in groups:
            is_compatible = all(
                group_schema.get(name, column) == column
                for name, column in table_schema.items()
            )
            if (
                is_compatible
                and table.is_small
                and members[0].is_small
                and len(group_schema | table_schema) <= _MAX_SHARED_SCAN_COLUMNS
            ):
                members.append(table)
                group_schema.update(table_schema)
                break
        else:
            groups.append(([table], table_schema))
    return [members for members, group_schema in groups if group_schema]


def _column_stats_sql(column: str, is_integer: bool) -> str:
    def aggregate_sql(function: str, expression: str, precision: int) -> str:
        return f"cast({f'{function}({expression})' if is_integer else 'NULL'} AS decimal({precision},0))"

    name = identifier(column)
    sum_sql = aggregate_sql("sum", f"cast({name} AS decimal(38,0))", 38)
    return f"""named_struct('filled', count({name}), 'total', {sum_sql},
        'min_value', {aggregate_sql("min", name, 20)}, 'max_value', {aggregate_sql("max", name, 20)})"""


def _escape_partition_value(value: str) -> str:
    """Percent-encode a partition value. Spark unescapes byte by byte, so only ASCII may be escaped."""
    return "".join(quote(char, safe="") if char.isascii() else char for char in value)
