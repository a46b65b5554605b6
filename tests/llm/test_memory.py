"""Tests that Python workers receive small Arrow batches and release freed memory."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, repeat

from civiclake.llm.arrays import CHUNK_BYTES
from civiclake.llm.memory import returning_memory, small_batches
from civiclake.llm.packing import pack_documents, explode_pieces
from civiclake.llm.shared_keys import Keys, find_shared_keys

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_worker_loads_large_partition_one_chunk_at_a_time(spark):
    def emit_key_per_buffered_chunk(texts):
        # A slice keeps the buffers of its whole batch alive.
        num_chunks = max(1, round(texts.get_total_buffer_size() / CHUNK_BYTES))
        row_indices = np.repeat(np.arange(len(texts)), num_chunks)
        return Keys(
            row_indices,
            np.zeros_like(row_indices),
            np.arange(len(row_indices), dtype=np.uint64),
        )

    text_col = repeat(lit("a"), CHUNK_BYTES // 100).alias("text")
    docs_df = spark.range(600, numPartitions=1).select(
        col("id").alias("doc_id"), text_col
    )
    totals_df = find_shared_keys(docs_df, emit_key_per_buffered_chunk, buckets=2).totals
    assert dict(totals_df.collect()) == dict.fromkeys(range(600), 1)


def test_packing_encodes_with_system_allocator(spark):
    class PoolNameEncoder:
        id_type = "<u2"

        def encode(self, texts):
            ids = np.array(
                [*pa.default_memory_pool().backend_name.encode()], self.id_type
            )
            return np.tile(ids, len(texts)), len(ids) * np.arange(len(texts) + 1)

    docs_df = spark.range(1).selectExpr("id AS doc_id", "'word' AS text")
    (piece,) = explode_pieces(pack_documents(docs_df, PoolNameEncoder())).collect()
    assert piece.ids.decode("utf-32-le") == "system"


@pytest.mark.parametrize("own", [None, "5m"])
def test_restores_session_batch_size_after_failure(spark, request, own):
    request.addfinalizer(lambda: spark.conf.unset(MAX_BATCH_BYTES_KEY))
    if own:
        spark.conf.set(MAX_BATCH_BYTES_KEY, own)
    with pytest.raises(ConnectionError), small_batches(spark):
        raise ConnectionError("executor lost")
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == own


def test_context_exit_restores_memory_pool_and_keeps_arrays_valid():
    original_backend = pa.default_memory_pool().backend_name
    with returning_memory():
        numbers = pa.array(range(100_000))
    assert pa.default_memory_pool().backend_name == original_backend
    assert numbers.to_pylist() == list(range(100_000))
