"""Apply Python functions to text in size-bounded Arrow batches, with models broadcast once per worker."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.columns import utf8_column, named

pickle_module_by_value(__name__)

SLICE_LENGTH = 1 << 20
MAX_MODEL_BYTES = 128 << 20


class _PickledObject:
    """Wrapper around a serialized payload that unpickles to the original object."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Check a model's size and broadcast it with its code. Workers reuse the model and its caches across tasks."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(payload):,} bytes is too large to broadcast."
        )
    return spark.sparkContext.broadcast(_PickledObject(payload))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    length_func: Callable[[pa.RecordBatch], pa.Array],
    slice_length: int = SLICE_LENGTH,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``slice_length``, as measured by ``length_func``."""
    for batch in batches:
        lengths = length_func(batch).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // slice_length
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(lengths)]
        ):
            yield batch.slice(start, end - start)


def map_values(
    df: DataFrame,
    value_col: Column,
    keep: Sequence[str],
    func: Callable[[pa.Array], Iterable],
    schema: str,
    slice_length: int = SLICE_LENGTH,
) -> DataFrame:
    """Apply ``func`` to slices of a binary or array column, returning the ``keep`` columns and then those in ``schema``.

    An output column of ``func`` replaces any ``keep`` column with the same name.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    input_df = df.select(
        *map(named, passthrough_cols), value_col.alias(result_schema.names[0])
    )
    output_names = [*passthrough_cols, *result_schema.names]
    result_types = to_arrow_schema(result_schema).types

    def get_value_lengths(batch: pa.RecordBatch) -> pa.Array:
        values = batch.columns[-1]
        return (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, get_value_lengths, slice_length):
            *passthrough_arrays, values = batch_slice.columns
            yield pa.record_batch(
                [*passthrough_arrays, *map(pa.array, func(values), result_types)],
                output_names,
            )

    # mapInArrow resolves input columns by name, which fails for names containing a dot.
    renamed_df = input_df.toDF(*(f"c{i}" for i in range(len(passthrough_cols) + 1)))
    return renamed_df.mapInArrow(
        process_batches, StructType(input_df.schema.fields[:-1] + result_schema.fields)
    )


def map_texts(
    df: DataFrame,
    text_col: str,
    keep: Sequence[str],
    func: Callable[[list[bytes]], Iterable],
    schema: str,
) -> DataFrame:
    """Apply :func:`map_values` to whole texts as UTF-8 bytes. Null texts are passed as empty bytes."""
    return map_values(
        df, utf8_column(text_col), keep, lambda texts: func(texts.to_pylist()), schema
    )
