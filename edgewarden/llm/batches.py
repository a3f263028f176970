"""Utilities for running vectorized code on DataFrame text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Limit the slice size because vectorized code needs a few dozen times the memory of its input.
SLICE_BYTES = 2 * 1024 * 1024

Columns = Sequence[pa.Array | np.ndarray | list]


def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``SLICE_BYTES``. An oversized row gets its own slice."""
    for batch in batches:
        n_slices = min(batch.num_rows, -(-batch.nbytes // SLICE_BYTES))
        if n_slices > 1:
            bounds = np.linspace(0, batch.num_rows, n_slices + 1).astype(int)
            yield from iter_slices(batch[start:end] for start, end in pairwise(bounds))
        elif batch.num_rows:
            yield batch


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples of Python values."""
    for batch in iter_slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batch_rows(rows: Iterable[tuple], size: int = 1000) -> Iterator[Columns]:
    """Group rows into columnar batches of up to ``size`` rows (the inverse of ``iter_tuples``)."""
    return (list(zip(*batch)) for batch in batched(rows, size))


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that caches ``factory()`` across consecutive tasks on a Python worker.

    The value is stored in the worker's copy of a broadcast variable, so it is released as soon as
    the worker runs an unrelated task.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's slices to produce any number of batches of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(iter_slices(batches))
        )

    return df.mapInArrow(map_partition, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as columns, replacing any with the same names.

    Using a generator expression ensures that the struct is evaluated once per row, even if a
    downstream filter references its fields.
    """
    field_names = df.select(struct).schema[0].dataType.names
    return df.drop(*field_names).select("*", F.inline(F.array(struct)))


def with_computed_columns(
    df: DataFrame,
    setup: Callable[[], Callable[..., Columns]],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` using an Arrow UDF that receives only ``inputs``.

    Each task calls ``setup`` once, then applies the returned function to each slice's inputs.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def computed(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = setup()
        for batch in iter_slices(map(pa.RecordBatch.from_struct_array, structs)):
            yield _to_record_batch(
                compute(*batch.columns), arrow_schema
            ).to_struct_array()

    return with_struct_fields(df, computed(F.struct(*inputs)))
