"""Limit the off-heap memory used by Python steps, which cannot spill to disk."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from civiclake.llm.arrays import CHUNK_BYTES

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches sent to Python at `CHUNK_BYTES` for steps materialized in this context.

    Otherwise an entire split or group would be sent as one batch, with two off-heap copies on the
    executor during the transfer and a third in the Python worker.
    """
    previous_value = spark.conf.get(_BATCH_BYTES, None)
    spark.conf.set(_BATCH_BYTES, CHUNK_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_BATCH_BYTES)
        else:
            spark.conf.set(_BATCH_BYTES, previous_value)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Make Arrow share NumPy's allocator and release freed memory to the OS. Use inside a task.

    Spark reuses Python workers, and each allocator retains the memory it frees. Otherwise a worker
    would grow to the sum of each allocator's peak usage across all the steps it has run.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    # Objects from the previous task, such as its tokenizer, are only freed when this task starts.
    _release_unused_memory(previous_pool, system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        _release_unused_memory(previous_pool, system_pool)


def _release_unused_memory(*pools: pa.MemoryPool) -> None:
    for pool in pools:
        pool.release_unused()
