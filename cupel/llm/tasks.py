"""Run NumPy and Arrow code inside Spark tasks on size-bounded batches of text."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf

from cupel.llm.texts import lengths_to_offsets
from cupel.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use a few dozen bytes per byte of text, so a task needs about 100 MB on top of its longest text.
SLICE_BYTES = 2 << 20

# Operations that run once per distinct word need less memory per byte and benefit from larger slices.
WIDE_SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SUM_CHUNK_SIZE = 2_048


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    slice_col: str | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` without requiring this package to be installed on the executors.

    If ``slice_col`` is set, each batch holds about ``slice_bytes`` of that string or binary column. Values are never
    split.
    """
    _prepare_session(df.sparkSession)

    def apply_to_slices(batches: Batches) -> Batches:
        return func(
            batch[part]
            for batch in batches
            for part in _iter_slices(batch[slice_col], slice_bytes)
        )

    return df.mapInArrow(apply_to_slices if slice_col else func, schema)


def map_groups(groups: GroupedData, func: Callable, schema: str) -> DataFrame:
    """Run ``applyInArrow`` without requiring this package to be installed on the executors."""
    _prepare_session(groups.session)
    return groups.applyInArrow(func, schema)


def map_column(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to a string or binary column in slices of about ``slice_bytes``, without splitting values."""
    _prepare_session(SparkSession.active())

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[part]) for part in _iter_slices(batch, slice_bytes)]
        )

    return arrow_udf(apply_to_slices, data_type)(column)


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    slice_col: str | None = None,
) -> np.ndarray:
    """Apply ``func`` to each partition's batches and sum the resulting arrays, all of ``shape``, element-wise.

    Each chunk of the array is summed by its own reducer, so only the total is collected to the driver, regardless of
    the number of partitions.
    """
    schema = "start long, numbers binary"

    def serialize_chunk(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "numbers": [values.tobytes()]})

    def compute_partial_sums(batches: Batches) -> Batches:
        values = sum(func(batches), np.zeros(shape)).ravel()
        if values.any():
            for start in range(0, len(values), _SUM_CHUNK_SIZE):
                yield serialize_chunk(start, values[start : start + _SUM_CHUNK_SIZE])

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            np.frombuffer(chunk)
            for batch in batches
            for chunk in batch["numbers"].to_pylist()
        )
        yield serialize_chunk(key[0].as_py(), sum(chunks))

    partial_sums = map_batches(df, compute_partial_sums, schema, slice_col)
    total = np.zeros(shape).ravel()
    for start, values in map_groups(
        partial_sums.groupBy("start"), merge_partial_sums, schema
    ).collect():
        total[start : start + _SUM_CHUNK_SIZE] = np.frombuffer(values)
    return total.reshape(shape)


def _iter_slices(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy() + 1)
    target_offsets = np.linspace(
        0, offsets[-1], max(round(offsets[-1] / slice_bytes), 1) + 1
    )
    for start, end in pairwise(
        [0, *np.unique(offsets.searchsorted(target_offsets[1:])).tolist()]
    ):
        yield slice(start, end)
        # Arrow's allocator would otherwise retain freed memory, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package and, unless already configured, limit the Arrow batches that both JVM and worker buffer."""
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, WIDE_SLICE_BYTES)


@cache
def _ship_package(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    target = (
        create_scratch_folder(SparkSession.active(), "code")
        / f"{package.name}-{uuid.uuid4().hex}.zip"
    )
    stream = target.file_system.create(target.hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(target.path)
