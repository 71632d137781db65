"""Infer candidate layouts for frequent payloads that no IDL describes.

Each payload has a read offset. In each pass, all payloads of an event type (emitter and discriminator) vote on the
field type at their offsets, then advance past the winning type. Offsets are tracked per payload, so fields after a
string or an option can also be inferred. All event types are processed together.

Identical bodies are deduplicated into one weighted row, and finished event types are excluded from later passes. While
a fixed-width type keeps winning, each pass also looks ahead several multiples of its width, so long runs of the same
type need few passes.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.functions.binary import integer_sql
from slotmill.operators.evaluation import materialize, save_with_metrics
from slotmill.operators.joins import skew_join

_EVENT_TYPE_KEYS = ["emitter", "discriminator"]
# Some bodies are truncated or have trailing bytes, so a type must match most payloads rather than all.
_MOST, _SOME = 0.9, 0.1
# Caps the lookahead to bound the row count per pass. It does not limit how often a type can repeat.
_POSITIONS_PER_PASS = 64
_LIST_ITEM_SIZES = {
    "bytes": 1,
    "vec<u16>": 2,
    "vec<u32>": 4,
    "vec<u64>": 8,
    "vec<pubkey>": 32,
}


def _byte_feature_exprs(offset: int) -> dict[str, str]:
    """Build SQL feature expressions for the bytes at the read position (``offset`` 0) or after an option tag (1)."""
    content = f"cast(substring(rest, {offset + 5}, count_{offset}) AS string)"
    # Public keys look random, whereas 32 bytes of integers and length prefixes contain runs of padding.
    has_padding = " OR ".join(
        f"contains(substring(rest, {offset + 1}, 32), X'{run}')"
        for run in ("000000", "FFFFFF")
    )
    return {
        f"count_{offset}": f"cast(least({integer_sql('rest', str(offset + 1), 4)}, length(rest)) AS int)",
        f"utf8_{offset}": f"length(rest) >= {offset + 4} + count_{offset} AND is_valid_utf8({content})",
        f"text_{offset}": rf"utf8_{offset} AND NOT contains({content}, '\0')",
        f"key_{offset}": f"length(rest) >= {offset + 32} AND NOT ({has_padding})",
    }


_BYTE_FEATURES = {
    "tag": integer_sql("rest", "1", 1),
    "head": "hex(substring(rest, 1, 8))",
    "unread": "length(rest)",
    **_byte_feature_exprs(0),
    **_byte_feature_exprs(1),
}

# Each predicate is aggregated into the fraction of an event type's payloads that satisfy it.
_VOTE_PREDICATES = {
    "text": "text_0",
    "long_text": "text_0 AND count_0 >= 2",
    "absent": "tag = 0",
    "absent_and_last": "tag = 0 AND unread = 1",
    "present": "tag = 1",
    "present_text": "tag = 1 AND text_1",
    "present_long_text": "tag = 1 AND text_1 AND count_1 >= 2",
    "key": "key_0",
    "present_key": "tag = 1 AND key_1",
    "counts": "count_0 > 0",
    **{
        f"list_of_{size}": f"unread = 4 + {size}L * count_0"
        for size in _LIST_ITEM_SIZES.values()
    },
    **{f"present_{size}": f"tag = 1 AND unread = {1 + size}" for size in (2, 4, 8)},
    **{f"room_{size}": f"unread >= {size}" for size in (1, 2, 4, 8)},
    **{
        f"negative_{size}": f"substring(head, {2 * size - 1}, 2) = 'FF' AND tag != 255"
        for size in (1, 2, 4, 8)
    },
    **{
        f"used_{i}": f"substring(head, {2 * i + 1}, 2) NOT IN ('00', 'FF', '')"
        for i in range(8)
    },
}


class _TypeCandidate(NamedTuple):
    idl_type: str
    elected: str
    width: str


def _integer_candidates(size: int) -> list[_TypeCandidate]:
    """Build the signed and unsigned candidates for a ``size``-byte integer.

    Each byte of a little-endian integer is used less often than the previous one, so an increase marks a new field.
    """
    usage_checks = [f"used_{i} <= used_{i - 1} + {_SOME}" for i in range(1, size)]
    condition = " AND ".join(
        [f"room_{size} >= {_MOST if size > 1 else _SOME}", *usage_checks]
    )
    return [
        _TypeCandidate(
            f"i{8 * size}", f"{condition} AND negative_{size} >= {_SOME}", str(size)
        ),
        _TypeCandidate(f"u{8 * size}", condition, str(size)),
    ]


def _option_candidate(
    item_type: str, match_rate: str, evidence_rate: str, width: object
) -> _TypeCandidate:
    return _TypeCandidate(
        f"option<{item_type}>",
        f"{match_rate} >= {_MOST} AND {evidence_rate} >= {_SOME}",
        f"1 + if(tag = 0, 0, {width})",
    )


# Ordered from most to least specific. The first match wins.
_TYPE_CANDIDATES = [
    _TypeCandidate(
        "string",
        f"text >= {_MOST} AND long_text >= {_SOME}",
        "if(utf8_0, 4 + count_0, NULL)",
    ),
    _option_candidate(
        "string",
        "absent + present_text",
        "present_long_text",
        "if(utf8_1, 4 + count_1, NULL)",
    ),
    _option_candidate("pubkey", "absent + present_key", "present_key", 32),
    _TypeCandidate(
        "pubkey",
        f"key >= {_MOST} AND least(used_0, used_1, used_2, used_3) >= 0.75",
        "32",
    ),
    *(
        _TypeCandidate(
            name,
            f"list_of_{size} >= {_MOST} AND counts >= {_SOME}",
            f"4 + {size}L * count_0",
        )
        for name, size in _LIST_ITEM_SIZES.items()
    ),
    *(
        _option_candidate(
            f"u{8 * size}", f"absent_and_last + present_{size}", f"present_{size}", size
        )
        for size in (8, 4, 2)
    ),
    *_integer_candidates(8),
    *_integer_candidates(4),
    _TypeCandidate("bool", f"absent + present >= {_MOST} AND present >= {_SOME}", "1"),
    *_integer_candidates(2),
    *_integer_candidates(1),
]


def infer_layouts(payloads: DataFrame, min_payloads: int = 5) -> DataFrame:
    """Infer ``field_types`` for each emitter and discriminator seen at least ``min_payloads`` times.

    The types can be passed directly to :meth:`Catalog.register`. ``decodable`` counts the payloads that they decode.
    There is no limit on the number of fields.
    """
    # ``rest`` holds the unread bytes in place of an offset. It is probed at ``places`` offsets, ``stride`` bytes apart.
    weighted = payloads.groupBy(*_EVENT_TYPE_KEYS, F.expr("body AS rest")).agg(
        F.expr("count(*) AS weight")
    )
    pending = weighted.selectExpr(
        "*", "string(NULL) AS repeated", "0 AS stride", "1 AS places"
    )
    with temporary_folder(payloads.sparkSession, "layouts") as temp_dir:
        save = partial(materialize, within=temp_dir)
        pass_results = []
        for pass_index in count():
            features = save(_extract_position_features(pending))
            result, metrics = save_with_metrics(
                save,
                _select_field_types(features, min_payloads),
                unfinished="count(winner)",
            )
            pass_results.append(result.withColumn("pass", F.lit(pass_index)))
            if not metrics["unfinished"]:
                break
            winners = result.filter("winner IS NOT NULL").select(
                *_EVENT_TYPE_KEYS, "place", "winner"
            )
            pending = _advance_payloads(
                skew_join(features, winners, [*_EVENT_TYPE_KEYS, "place"])
            )
        layouts = (
            reduce(DataFrame.union, pass_results)
            .groupBy(*_EVENT_TYPE_KEYS)
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(pass, types))).types) AS field_types"
                ),
                F.expr("max(voters) AS payloads"),
                F.expr("sum(if(winner IS NULL, finished, 0)) AS decodable"),
            )
        )
        return materialize(layouts.filter(f"payloads >= {min_payloads}"))


def _extract_position_features(payloads: DataFrame) -> DataFrame:
    """Explode each payload into one row per in-bounds lookahead position (``place``) and add its byte features."""
    probes = payloads.selectExpr(
        "*", "explode(sequence(0, places - 1)) AS place"
    ).filter("place * stride <= length(rest)")
    shifted = probes.withColumn("rest", F.expr("substring(rest, place * stride + 1)"))
    return shifted.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _BYTE_FEATURES.items())
    )


def _select_field_types(features: DataFrame, min_payloads: int) -> DataFrame:
    """Select the next field types for each event type.

    ``place`` is where the run of the repeated type ends, and ``types`` lists the fields up to and including the
    ``winner`` there. The winner is null once the payloads are fully consumed.
    """
    votes = [
        F.expr(f"sum(if({condition}, weight, 0)) / sum(weight) AS {name}")
        for name, condition in _VOTE_PREDICATES.items()
    ]
    counts = F.expr("sum(weight) AS voters"), F.expr(
        "sum(if(unread = 0, weight, 0)) AS finished"
    )
    match_rates = features.groupBy(
        *_EVENT_TYPE_KEYS, "repeated", "places", "place"
    ).agg(*counts, *votes)
    when_clauses = " ".join(
        f"WHEN {candidate.elected} THEN '{candidate.idl_type}'"
        for candidate in _TYPE_CANDIDATES
    )
    selected = match_rates.selectExpr(
        "*", f"CASE WHEN voters < {min_payloads} THEN NULL {when_clauses} END AS winner"
    )
    types = (
        "array_compact(array_append(array_repeat(repeated, place), winner)) AS types"
    )
    run_ends = selected.filter(
        "(winner = repeated) IS NOT TRUE OR place = places - 1"
    ).groupBy(*_EVENT_TYPE_KEYS)
    return run_ends.agg(
        F.expr(f"min(struct(place, winner, {types}, voters, finished)) stop")
    ).select(*_EVENT_TYPE_KEYS, "stop.*")


def _advance_payloads(payloads: DataFrame) -> DataFrame:
    """Advance each payload past its event type's ``winner``, dropping payloads where that field cannot be read."""

    def width_sql(candidates: list[_TypeCandidate]) -> str:
        return f"CASE winner {' '.join(f"WHEN '{c.idl_type}' THEN {c.width}" for c in candidates)} END"

    fixed_width = [
        candidate for candidate in _TYPE_CANDIDATES if candidate.width.isdigit()
    ]
    sized = payloads.withColumns(
        {
            "width": F.expr(width_sql(_TYPE_CANDIDATES)),
            "stride": F.expr(width_sql(fixed_width)),
        }
    )
    return sized.filter("width <= unread").selectExpr(
        *_EVENT_TYPE_KEYS,
        "substring(rest, int(width) + 1) AS rest",
        "weight",
        "winner AS repeated",
        "coalesce(stride, 0) AS stride",
        f"if(stride IS NULL, 1, least(if(winner = repeated, 4 * places, 2), {_POSITIONS_PER_PASS})) AS places",
    )
