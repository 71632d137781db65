"""Resolve the programs to index and their event-name prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.catalog.idl import IDL_SUFFIX, definitions, parse_files
from slotmill.functions.base58 import is_address
from slotmill.functions.ids import discriminator, prefixed_name
from slotmill.operators.evaluation import create_local_dataframe

DEFAULT_PREFIX = "default"
# Plain wallets are owned by the system program, whose address is 32 zero bytes.
SYSTEM_OWNER = "1" * 32


def prefix_settings(spark: SparkSession, *mappings: str) -> DataFrame:
    """Create a DataFrame of raw ``id:prefix,id:prefix`` mappings, numbered in the order they apply."""
    return create_local_dataframe(
        spark, enumerate(mappings), "setting_no bigint, mappings string"
    )


def parse_prefix_entries(settings_df: DataFrame) -> DataFrame:
    """Split entries at the first colon, trim both parts and add ``entry_order``. Drop entries with an empty part."""

    def trimmed_part_sql(index: int) -> str:
        trim_pattern = r"^\p{IsWhite_Space}++|\p{IsWhite_Space}++\z"
        return (
            f"regexp_replace(get(split(entry, ':', 2), {index}), r'{trim_pattern}', '')"
        )

    entries_df = settings_df.selectExpr(
        "setting_no", "posexplode(split(mappings, ',')) AS (position, entry)"
    )
    return entries_df.selectExpr(
        f"{trimmed_part_sql(0)} AS program_id",
        f"{trimmed_part_sql(1)} AS prefix",
        "struct(setting_no, position) AS entry_order",
    ).filter("program_id != '' AND prefix != ''")


def get_configured_programs(idl_files: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Return one row per program with an active IDL or a prefix entry. A program's last entry takes precedence.

    Each invalid IDL file also gets a row, with a null ``program_id``.
    """
    idls_df = parse_files(
        idl_files.filter(f"endswith(file_name, '{IDL_SUFFIX}')")
    ).drop("types")
    return (
        idls_df.unionByName(parse_prefix_entries(settings_df), allowMissingColumns=True)
        .groupBy(
            "program_id",
            F.expr("if(program_id IS NULL, file_name, NULL) AS broken_file"),
        )
        .agg(
            F.expr(
                f"coalesce(max_by(prefix, entry_order), '{DEFAULT_PREFIX}') AS prefix"
            ),
            F.expr("count(file_name) > 0 AS has_idl"),
            F.expr("to_json(max_by(definitions, file_name)) AS definitions_json"),
            F.expr("max_by(types_json, file_name) AS types_json"),
        )
    )


def status() -> Column:
    """Derive a program's status from ``program_id`` and ``owner_id``: ``active``, or why it cannot be backfilled."""
    owner_status_sql = f"""CASE WHEN owner_id IS NULL THEN 'no_account'
                        WHEN owner_id = '{SYSTEM_OWNER}' THEN 'not_a_program' ELSE 'active' END"""
    return (
        F.when(is_address("program_id"), F.expr(owner_status_sql))
        .otherwise("invalid_id")
        .alias("status")
    )


def report_program_status(
    idl_files: DataFrame, settings_df: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each configured program with its prefix, ``has_idl`` flag and status."""
    programs_df = get_configured_programs(idl_files, settings_df).filter(
        "program_id IS NOT NULL"
    )
    with_owner_df = programs_df.join(
        accounts.selectExpr("address AS program_id", "owner_id"), "program_id", "left"
    )
    return with_owner_df.select("program_id", "prefix", "has_idl", status())


def list_event_definitions(idl_files: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Return each active definition used for decoding, with the number of other programs sharing its discriminator."""
    prefixes_df = (
        parse_prefix_entries(settings_df)
        .groupBy("program_id")
        .agg(F.expr("max_by(prefix, entry_order) AS prefix"))
    )
    definitions_df = definitions(idl_files).withColumn(
        "discriminator", discriminator("definition_name")
    )
    collision_counts_df = definitions_df.groupBy("discriminator").agg(
        F.expr("cast(count(*) - 1 AS int) AS shared_with")
    )
    return (
        definitions_df.join(prefixes_df, "program_id", "left")
        .join(collision_counts_df, "discriminator")
        .select(
            "program_id",
            "definition_name",
            prefixed_name(
                F.coalesce("prefix", F.lit(DEFAULT_PREFIX)), "definition_name"
            ).alias("event_name"),
            "discriminator",
            "field_source",
            F.expr("fields.name AS field_names"),
            F.expr("fields.type AS field_types"),
            "shared_with",
        )
    )
