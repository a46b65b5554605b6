"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input directory. All but the
last preserve the input columns, including any extra ones. Null text is treated as empty, and every
stage returns an empty DataFrame for empty input.

    python -m corpus_pipeline <folder with documents.parquet and labels.parquet> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from civiclake.llm import queries
from civiclake.llm.exact_dedup import drop_exact_duplicates
from civiclake.llm.jaccard_join import drop_near_duplicates
from civiclake.llm.mixing import mix_sources, compute_sampling_rates
from civiclake.llm.quality_rules import drop_low_quality
from civiclake.session import build_session
from civiclake.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row whose text is short, repetitive or unlike the documents labelled as good."""
    return drop_low_quality(docs, queries.fit_ratio_from_labels(docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the newest (largest id) of each group.

    Returns at most one row per non-null id.
    """
    return drop_exact_duplicates(docs, keep="largest", fold_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and all documents with no words.

    As with exact deduplication, returns at most one row per non-null id.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to weight each source, including null, by the square root of its size."""
    return mix_sources(docs, compute_sampling_rates(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, and return the pieces with positions and token ids."""
    return queries.build_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
