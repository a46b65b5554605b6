"""Exact deduplication using a 128-bit content hash and byte-for-byte verification."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, substring, unhex

from civiclake.algorithms.joins import salted_lookup
from civiclake.functions.text import lower_ascii
from civiclake.llm.corpus import (
    filter_by_ids,
    materialize_ids,
    deduplicate_by_id,
    text_or_empty,
    exclude_ids,
)
from civiclake.storage import materialize

KeepPolicy = Literal["smallest", "largest"]


def exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    fold_case: bool = False,
    hash_bits: int = 128,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Among identical texts, `keep` selects the smallest or largest id; `fold_case` lowercases A-Z
    before comparing. Null and empty texts are treated as equal. Rows with a null id are dropped,
    and rows with the same id count as one document (see `corpus.deduplicate_by_id`).

    Only ids and hashes are shuffled for the full corpus. Documents that share a hash are then
    grouped by their raw bytes, so a hash collision cannot merge different texts. Duplicates are
    counted before the shuffle and large groups are salted, so there is no limit on group size.
    """
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    text = lower_ascii(text_or_empty()) if fold_case else text_or_empty()
    contents = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", text.cast("binary").alias("content")
    )
    digest = sha2("content", 256).alias("text_sha256")
    content_hash = unhex(substring("text_sha256", 1, hash_bits // 4)).alias("hash")

    digests = materialize(contents.select("doc_id", digest))
    hashes = digests.select("doc_id", content_hash)
    duplicate_hashes = hashes.groupBy("hash").count().filter(col("count") > 1)
    candidate_ids, _ = materialize_ids(
        salted_lookup(hashes, duplicate_hashes, ["hash"], "count").dropna()
    )

    candidates = filter_by_ids(contents, candidate_ids).select("*", digest)
    candidates = materialize(candidates.select("doc_id", content_hash, "content"))
    groups = candidates.groupBy("hash", "content").agg(
        keep_agg("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified = salted_lookup(
        candidates, materialize(groups), ["hash", "content"], "group_size"
    )

    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(verified, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return one row per distinct text, as selected by `exact_duplicates`, with all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids, _ = materialize_ids(
        exact_duplicates(docs, keep, fold_case).filter(~col("kept"))
    )
    return exclude_ids(docs, duplicate_ids)
