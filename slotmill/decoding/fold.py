"""Decode event bodies for every layout in a catalog into JSON text, in a single pass inside the JVM.

Each row is joined to its layout's recipe. A fold over the recipe's steps advances a cursor through the body, and the
recipe's parts are then rendered as JSON. Python is used only to base58-encode addresses, to diagnose decode failures,
and to decode what recipes cannot: recursive values, arrays nested seven or more levels deep, and arrays of zero-width
or unsupported items.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.catalog.layout import Layout
from slotmill.decoding.leftovers import decode_in_python
from slotmill.decoding.readers import final_state_sql
from slotmill.decoding.recipes import RECIPE_SCHEMA, recipe
from slotmill.decoding.values import FAULT_MARK, KEY_MARK, validation_sql, text_sql
from slotmill.functions.base58 import to_addresses
from slotmill.functions.binary import reversed_hex_sql
from slotmill.functions.sql_text import identifier
from slotmill.operators.evaluation import create_local_dataframe, with_struct_fields


def with_decoded(
    df: DataFrame,
    layouts: Mapping[int, Layout],
    refuse_negatives: bool = False,
    key: str = "layout_key",
    body: str = "body",
) -> DataFrame:
    """Add ``decoded``, plus ``fault_reason`` and ``fault_message`` for decode failures.

    ``key`` names the layout key column and ``body`` is a SQL expression. All three outputs are null if either input
    is null. With ``refuse_negatives``, negative integers of up to 64 bits are decode errors.
    """
    pubkey_bytes = F.expr(
        "unhex(array_join(filter(_pieces, (piece, place) -> place % 2 = 1), ''))"
    )
    python_result = decode_in_python(layouts, refuse_negatives, key, "_left_over")
    udf_cols = F.struct(
        to_addresses(pubkey_bytes).alias("_addresses"), python_result.alias("_rest")
    )
    fragments_sql = "transform(_pieces, (piece, place) -> if(place % 2 = 0, piece, _addresses[shiftright(place, 1)]))"
    return with_struct_fields(
        with_decoded_fragments(df, layouts, refuse_negatives, key, body), udf_cols
    ).selectExpr(
        "* EXCEPT (_pieces, _left_over, _addresses, _rest)",
        f"coalesce(array_join({fragments_sql}, ''), _rest.decoded) AS decoded",
        "_rest.fault_reason",
        "_rest.fault_message",
    )


def with_fault_reason(
    df: DataFrame, layouts: Mapping[int, Layout], body: str = "body"
) -> DataFrame:
    """Like :func:`with_decoded`, but add only ``fault_reason`` and skip JSON rendering in the JVM."""
    reason = decode_in_python(layouts, False, "layout_key", "_left_over").fault_reason
    validated_df = _folded(df, layouts, "layout_key", body, validation_sql())
    return with_struct_fields(
        validated_df, F.struct(reason.alias("fault_reason"))
    ).drop("_pieces", "_left_over")


def with_decoded_fragments(
    df: DataFrame,
    layouts: Mapping[int, Layout],
    refuse_negatives: bool = False,
    key: str = "layout_key",
    body: str = "body",
) -> DataFrame:
    """Run the JVM-only part of decoding, adding ``_pieces`` and ``_left_over``.

    ``_pieces`` alternates JSON fragments with hex addresses. ``_left_over`` holds bodies that need the Python decoder.
    """
    hex_array = f"array(binary({reversed_hex_sql('_body')}))"
    return _folded(
        df,
        layouts,
        key,
        body,
        f"transform({hex_array}, _mirror -> {text_sql(refuse_negatives)})[0]",
    )


def _folded(
    df: DataFrame, layouts: Mapping[int, Layout], key: str, body: str, render_sql: str
) -> DataFrame:
    # Catalog size is validated on load, so the recipes are small enough to broadcast.
    recipes = [
        (layout_key, *recipe(layout)) for layout_key, layout in sorted(layouts.items())
    ]
    joined_df = df.join(
        F.broadcast(
            create_local_dataframe(
                df.sparkSession, recipes, f"{key} bigint, {RECIPE_SCHEMA}"
            )
        ),
        key,
        "left",
    )

    # Every read of a binary column copies the whole value, so bind the body to a lambda variable instead.
    max_depth = max(
        (len(step.get("levels") or ()) for _, steps, _, _ in recipes for step in steps),
        default=0,
    )
    states_sql = f"transform(array({body}), _body -> {final_state_sql('if(_body IS NULL, NULL, _steps)', max_depth)})"
    # The cursor only moves forward, so all values are in bounds if it finishes at the end of the body.
    texts_sql = f"""zip_with(array({body}), _states, (_body, state) ->
        CASE WHEN element_at(state, -1).at + _tail = length(_body) + 1 THEN {render_sql} END)"""
    rendered_df = joined_df.selectExpr("*", f"{states_sql} AS _states").selectExpr(
        "*", f"{texts_sql} AS _texts"
    )
    is_valid = f"NOT contains(_text, chr({ord(FAULT_MARK)}))"
    # The explode generator blocks predicate pushdown, so downstream filters do not re-evaluate the fold.
    return rendered_df.withColumn("_text", F.explode("_texts")).select(
        *map(identifier, df.columns),
        F.expr(f"if({is_valid}, split(_text, chr({ord(KEY_MARK)})), NULL) AS _pieces"),
        F.expr(f"if({is_valid} OR {key} IS NULL, NULL, {body}) AS _left_over"),
    )
