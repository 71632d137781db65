"""Parse interface descriptions (IDLs) as DataFrames, select the active files and extract their events and types.

The input schema is always ``(file_name, file_text)``. Each file is parsed and validated within its own row, so an
invalid file is reported without affecting the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.json_values import (
    as_long_sql,
    as_string_sql,
    is_non_null_sql,
    is_list_sql,
    is_object_sql,
    with_json,
)
from slotmill.operators.ranking import first_per_key

IDL_SUFFIX = ".json"

_FIELDS_SCHEMA = "array<struct<name: variant, type: variant>>"
_IDL_FILE_SCHEMA = """struct<
    address: variant, name: variant, version: variant, metadata: variant, types: variant,
    events: array<struct<name: variant, fields: variant>>, errors: array<struct<code: variant, name: variant>>>"""
_TYPES_SCHEMA = f"""array<struct<
    name: variant,
    type: struct<kind: variant, fields: {_FIELDS_SCHEMA}, variants: array<struct<fields: {_FIELDS_SCHEMA}>>>>>"""


def _is_string_sql(value: str) -> str:
    return f"{as_string_sql(value)} IS NOT NULL"


def _is_absent_or_sql(value: str, type_check_sql: Callable[[str], str]) -> str:
    return f"(NOT {is_non_null_sql(value)} OR {type_check_sql(value)})"


def _are_fields_valid_sql(fields: str) -> str:
    return f"coalesce(forall({fields}, f -> {_is_string_sql('f.name')} AND f.type IS NOT NULL), false)"


def _described(fields: str) -> str:
    return f"transform({fields}, f -> named_struct('name', cast(f.name AS string), 'type', to_json(f.type)))"


def parse_files(idl_files: DataFrame) -> DataFrame:
    """Parse and validate IDL files, returning one row per file. ``program_id`` is null unless the file is valid.

    ``definitions`` holds the events deduplicated by name, keeping the first. An event uses its inline fields, falling
    back to those of the first valid struct with the same name in the file's types, then to an empty list.
    """
    inline_fields_sql = f"try_cast(e.fields AS {_FIELDS_SCHEMA})"
    is_valid_sql = f"""
        {_is_absent_or_sql("doc.name", _is_string_sql)} AND {_is_absent_or_sql("doc.version", _is_string_sql)}
        AND {_is_absent_or_sql("doc.metadata", is_object_sql)} AND {_is_absent_or_sql("doc.types", is_list_sql)}
        AND forall(doc.events, e ->
            {_is_string_sql("e.name")} AND (NOT {is_non_null_sql("e.fields")} OR {_are_fields_valid_sql(inline_fields_sql)}))"""
    struct_fields_sql = f"""get(filter(types, t ->
        {as_string_sql("t.name")} = cast(e.name AS string) AND {as_string_sql("t.type.kind")} = 'struct'
        AND {_are_fields_valid_sql("t.type.fields")}), 0).type.fields"""
    candidates_sql = f"""transform(
        filter(doc.events, (e, i) -> array_position(event_names, cast(e.name AS string)) = i + 1),
        e -> named_struct('name', cast(e.name AS string),
                          'own', {_described(inline_fields_sql)}, 'borrowed', {_described(struct_fields_sql)}))"""
    parsed_df = with_json(
        idl_files,
        "file_text",
        _IDL_FILE_SCHEMA,
        only_if=f"endswith(file_name, '{IDL_SUFFIX}')",
    ).selectExpr(
        "file_name",
        "doc",
        f"coalesce(try_cast(doc.types AS {_TYPES_SCHEMA}), array()) AS types",
        "transform(doc.events, e -> cast(e.name AS string)) AS event_names",
    )
    return parsed_df.selectExpr(
        "file_name",
        f"if({is_valid_sql}, {as_string_sql('doc.address')}, NULL) AS program_id",
        "size(event_names) AS event_count",
        f"""transform({candidates_sql}, c -> named_struct(
            'definition_name', c.name,
            'field_source', CASE WHEN c.own IS NOT NULL THEN 'inline'
                                 WHEN c.borrowed IS NOT NULL THEN 'types' ELSE 'none' END,
            'fields', coalesce(c.own, c.borrowed, array()))) AS definitions""",
        "types",
        "to_json(doc.types) AS types_json",
        f"""transform(doc.errors, e -> named_struct(
            'error_code', {as_long_sql("e.code")}, 'error_name', {as_string_sql("e.name")})) AS errors""",
    )


def select_active_idls(idl_files: DataFrame) -> DataFrame:
    """Return the active IDL for each program: the valid file whose name sorts last."""
    valid_df = parse_files(idl_files).filter("program_id IS NOT NULL")
    return first_per_key(valid_df, ["program_id"], [F.desc("file_name")])


def report_file_status(idl_files: DataFrame) -> DataFrame:
    """Classify each file as ``in_force`` (active), ``replaced``, ``invalid`` or ``ignored``."""
    parsed_df = parse_files(idl_files).selectExpr(
        "file_name", "program_id", "event_count", "size(types) AS type_count"
    )
    active_files_df = parsed_df.groupBy("program_id").agg(
        F.max("file_name").alias("newest")
    )
    return parsed_df.join(active_files_df, "program_id", "left").selectExpr(
        "file_name",
        f"""CASE WHEN NOT endswith(file_name, '{IDL_SUFFIX}') THEN 'ignored'
                 WHEN program_id IS NULL THEN 'invalid'
                 WHEN file_name = newest THEN 'in_force' ELSE 'replaced' END AS status""",
        "program_id",
        "if(program_id IS NOT NULL, event_count, NULL) AS event_count",
        "if(program_id IS NOT NULL, type_count, NULL) AS type_count",
    )


def definitions(idl_files: DataFrame) -> DataFrame:
    """Return one row per active event definition, with its ``field_source`` and ``fields`` (name, type as JSON)."""
    return select_active_idls(idl_files).selectExpr("program_id", "inline(definitions)")


def extract_error_names(idl_files: DataFrame) -> DataFrame:
    """Return ``(program_id, error_code, error_name)``, keeping the first name per error code in each active IDL."""
    exploded_df = select_active_idls(idl_files).selectExpr(
        "program_id", "posexplode(errors) AS (place, error)"
    )
    errors_df = exploded_df.select("program_id", "place", "error.*").dropna()
    return errors_df.groupBy("program_id", "error_code").agg(
        F.expr("min_by(error_name, place) AS error_name")
    )


def compute_type_closure(idl_files: DataFrame) -> DataFrame:
    """Return each definition's transitive type dependencies, with their minimum depth, kind and recursion flag.

    Types resolve within one file, so each graph traversal runs within a single row and no iteration needs a shuffle.
    """
    kind_sql = as_string_sql("t.type.kind")
    fields_sql = f"""CASE {kind_sql} WHEN 'struct' THEN t.type.fields
        WHEN 'enum' THEN flatten(array_compact(transform(t.type.variants, v -> v.fields))) END"""
    named_fields_sql = f"filter({fields_sql}, f -> {_is_string_sql('f.name')})"
    type_graphs_df = select_active_idls(idl_files).selectExpr(
        "program_id",
        "inline(definitions)",
        f"transform(types, t -> {as_string_sql('t.name')}) AS names",
        f"transform(types, t -> if({kind_sql} IN ('struct', 'enum'), {kind_sql}, 'other')) AS kinds",
        f"transform(types, t -> {_referenced_types_sql(named_fields_sql, 'f.type')}) AS links",
    )
    reachable_types_df = type_graphs_df.selectExpr(
        "*",
        f"posexplode({_bfs_levels_sql(_referenced_types_sql('fields', 'try_parse_json(f.type)'))}) AS (level, level_names)",
    ).selectExpr("*", "explode(level_names) AS type_name")
    return reachable_types_df.selectExpr(
        "program_id",
        "definition_name",
        "type_name",
        "level + 1 AS depth",
        f"coalesce({_type_lookup_sql('kinds', 'type_name')}, 'missing') AS kind",
        f"array_contains(flatten({_bfs_levels_sql(_type_dependencies_sql('type_name'))}), type_name) AS is_recursive",
    )


def _referenced_types_sql(fields: str, field_type: str) -> str:
    name_sql = as_string_sql(f"try_variant_get({field_type}, '$.defined.name')")
    return f"coalesce(array_distinct(array_compact(transform({fields}, f -> {name_sql}))), array())"


def _type_lookup_sql(column: str, type_name: str) -> str:
    return f"get({column}, cast(array_position(names, {type_name}) AS int) - 1)"


def _type_dependencies_sql(type_name: str) -> str:
    return f"coalesce({_type_lookup_sql('links', type_name)}, array())"


def _bfs_levels_sql(start_types: str) -> str:
    """Build SQL for a breadth-first search that returns, for each depth, the type names first visited there."""
    return f"""aggregate(names, cast(array({start_types}) AS array<array<string>>), (levels, step) -> if(
        size(element_at(levels, -1)) = 0,
        levels,
        concat(levels, array(array_except(
            flatten(transform(element_at(levels, -1), n -> {_type_dependencies_sql("n")})), flatten(levels))))))"""
