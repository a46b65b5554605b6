"""Shared operator helpers for normalising documents, filtering by id and mapping over text."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from civiclake.llm.arrays import iter_text_chunks
from civiclake.storage import materialize, materialize_with_count

# Broadcast id lists up to this length to avoid shuffling the text. Above this threshold, both
# sides of the join are shuffled by id.
BROADCAST_IDS = 1_000_000

# Per-row overhead, so that rows with empty text still count towards the size estimate.
_ROW_BYTES = 64

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, replacing invalid UTF-8 in `text` with U+FFFD."""
    text = make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text, *extra_cols)


def estimate_num_buckets(docs: DataFrame, bucket_bytes: int) -> int:
    """Estimate how many buckets or groups of `bucket_bytes` are needed to hold the corpus."""
    total_bytes = docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0]
    return math.ceil((total_bytes or 1) / bucket_bytes)


def map_texts(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence], output_ddl: str
) -> DataFrame:
    """Replace `text` with the columns in `output_ddl`, computed by `batch_fn` for each chunk."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *batch_fn(chunk)], names
            )

    return df.mapInArrow(map_batches, schema)


def broadcast_if_small(df: DataFrame, num_ids: int) -> DataFrame:
    """Add a broadcast hint if `num_ids` is within the limit. `df` must hold no unbounded data."""
    return broadcast(df) if num_ids <= BROADCAST_IDS else df


def materialize_ids(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized ids as `listed_id` (broadcast if small) and their count."""
    ids_df, num_ids = materialize_with_count(
        df.select(col("doc_id").alias("listed_id"))
    )
    return broadcast_if_small(ids_df, num_ids), num_ids


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose id is in `ids_df`, as returned by `materialize_ids`."""
    return docs.join(ids_df, docs["doc_id"] == ids_df["listed_id"], "left_semi")


def exclude_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop rows whose id is in `ids_df`, as returned by `materialize_ids`."""
    return docs.join(ids_df, docs["doc_id"] == ids_df["listed_id"], "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, with all columns, for operators that key on the id.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last
    is kept.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids, num_duplicates = materialize_ids(
        docs.groupBy("doc_id").count().filter(col("count") > 1)
    )
    if not num_duplicates:
        return docs
    duplicates = filter_by_ids(docs, duplicate_ids).select(
        "doc_id", struct("*").alias("row")
    )
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    return exclude_ids(docs, duplicate_ids).union(
        duplicates.groupBy("doc_id").agg(max_row).select("row.*")
    )


def sample_per_class(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Sample up to `per_class` documents per label, as `doc_id`, `text`, `label` and `weight`.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and 1 takes precedence
    if an id has both. Sampling is based on a hash of the id, and the weights restore the class
    proportions of the full label set.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    negative, positive = (
        valid_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        .withColumn("weight", lit(max(1.0, class_counts.get(label, 0) / per_class)))
        for label in (0, 1)
    )
    sample = texts(docs).join(broadcast(negative.union(positive)), "doc_id")
    return deduplicate_by_id(materialize(sample))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as the step is materialized.

    Otherwise they remain until garbage collection, and a multi-step job needs enough disk space
    for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
