"""Mix sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from civiclake.algorithms.frames import create_local_dataframe, with_column_barrier
from civiclake.algorithms.joins import lookup_join, salted_lookup
from civiclake.llm.corpus import text_or_empty
from civiclake.storage import materialize

# Broadcast the rates (under 1 kB each) for up to this many sources; otherwise use a salted join.
BROADCAST_SOURCES = 10_000

# Higher rates are split into equal parts of at most this rate, whose sum is still Poisson. A part
# exceeds _PART_COUNT with probability below 2**-53, the resolution of the uniform sample.
_PART_RATE = 16
_PART_COUNT = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return `documents`, `size`, `target` fraction and `rate` (mean copies) for each `source`.

    Sizes are in characters, plus one for the end of each document. The mix is `epochs` times the
    corpus size, allocated by `weights` among the sources present; unlisted sources get weight 0.
    Without `weights`, a source's weight is its size raised to `exponent`: 1 preserves the original
    proportions and 0 weights all sources equally. Null is treated as its own source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    source_stats = materialize(
        docs.groupBy("source").agg(
            count("*").alias("documents"),
            F.sum(length(text_or_empty()) + 1).alias("size"),
        )
    )
    if weights is None:
        source_stats = source_stats.withColumn("weight", F.pow("size", exponent))
    else:
        weights_df = create_local_dataframe(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
        source_stats = lookup_join(source_stats, weights_df, ["source"]).fillna(
            0.0, "weight"
        )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum("weight")).first()
    # Round so that the result does not depend on floating-point summation order.
    target = col("weight") / float(f"{total_weight or 1:.12g}")
    rate = target * (epochs * (total_size or 0)) / col("size")
    return source_stats.select(
        "source", "documents", "size", target.alias("target"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = False
) -> DataFrame:
    """Replicate each row by a Poisson draw at its source's `rate` and randomise the row order.

    Draws use inverse transform sampling on a hash of the seed, id and text, so results are stable
    across partitionings and retries. Null ids and texts are sampled normally, and identical rows
    get the same draw. All columns are preserved. `numbered` adds or replaces `copy_id`, which
    distinguishes a row's copies, and `shuffle_key`, the sort key of the result.
    """
    num_sources, max_rate = rates.agg(count("*"), F.max("rate")).first()
    num_parts = greatest(ceil(col("rate") / _PART_RATE), lit(1))
    distributions = rates.select(
        xxhash64("source").alias("source"),
        "documents",
        num_parts.alias("parts"),
        _poisson_cdf(col("rate") / num_parts).alias("at_most"),
    )
    rows = docs.select(
        struct("*").alias("row"),
        xxhash64("source").alias("source"),
        xxhash64(lit(seed), "doc_id", "text").alias("seed"),
    )
    if num_sources <= BROADCAST_SOURCES:
        rows = rows.join(broadcast(distributions), "source")
    else:
        rows = salted_lookup(rows, distributions, ["source"], "documents")

    draws = rows.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    if (max_rate or 0) > _PART_RATE:
        # Avoid skew: a small, heavily upsampled source would be replicated by only a few tasks.
        draws = draws.repartition("seed", "part")
    uniform = shiftrightunsigned(xxhash64("seed", "part"), 11) / float(2**53)
    thresholds_met = F.filter("at_most", lambda cdf_value: cdf_value <= col("uniform"))
    mixed = (
        with_column_barrier(draws, "uniform", uniform)
        .select("row", "seed", "part", posexplode(thresholds_met))
        .withColumn("copy_id", col("part") * _PART_COUNT + col("pos"))
        .withColumn("shuffle_key", xxhash64("copy_id", "seed"))
        .orderBy("shuffle_key")
    )
    row = col("row")
    for name in ("copy_id", "shuffle_key") if numbered else ():
        row = row.withField(name, col(name))
    return mixed.select(row.alias("row")).select("row.*")


def _poisson_cdf(rate: Column) -> Column:
    """Return the Poisson CDF at 0, 1, 2..., evaluating each power series with Horner's rule."""

    def evaluate_cdf(num_terms: Column) -> Column:
        term_indices = sequence(num_terms, lit(1), lit(-1))
        return exp(-rate) * aggregate(
            term_indices, lit(0.0), lambda acc, k: 1 + acc * rate / k
        )

    return transform(sequence(lit(1), lit(_PART_COUNT)), evaluate_cdf)
