"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling request rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    trunc,
)

from civiclake import labels
from civiclake.algorithms.frames import select_with_barrier
from civiclake.functions.times import truncate_to_month
from civiclake.operators.performance import TAIL_PERCENTS, valid_closures


def monthly_address_sketches(staging: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count requests with an address and build a HyperLogLog address sketch per borough and month.

    The default precision has a standard error below 1% and takes 16 KB per row at most.
    """
    requests = select_with_barrier(
        staging,
        "bairro",
        truncate_to_month("data_criacao").alias("month_start"),
        "endereco_incidente",
    )
    return (
        requests.filter(
            col("month_start").isNotNull() & _has_text("endereco_incidente")
        )
        .groupBy("bairro", "month_start")
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("endereco_incidente", precision_bits).alias("sketch"),
        )
    )


def distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct addresses per borough by month, by year and overall."""
    period_starts = {
        "month": col("month_start"),
        "year": trunc("month_start", "year"),
        "all": None,
    }
    periods = [
        struct(lit(grain).alias("grain"), lit(start).cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("bairro", "grain", "period_start")
        .agg(
            F.sum("requests").alias("requests"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"),
        )
    )


def resolution_quantiles(
    fact: DataFrame, as_of: datetime, accuracy: int = 2000
) -> DataFrame:
    """Estimate median and tail resolution times per agency and year, to `1 / accuracy` in rank."""
    quantiles = [percent / 100 for percent in TAIL_PERCENTS.values()]
    estimates = (
        valid_closures(fact, as_of, "agencia", "ano")
        .groupBy("agencia", "ano")
        .agg(
            count("*").alias("closures"),
            percentile_approx("seconds", quantiles, accuracy).alias("estimates"),
        )
    )
    quantile_columns = {
        name: col("estimates")[index] for index, name in enumerate(TAIL_PERCENTS)
    }
    return estimates.withColumns(quantile_columns).drop("estimates")


def frequent_street_problems(
    staging: DataFrame, inverse_support: int = 2000
) -> DataFrame:
    """Find (street, complaint type) pairs that make up at least `1 / inverse_support` of requests.

    A frequent-items sketch of n counters overestimates by less than 2.7 / n of all requests and
    never underestimates. With 12 * `inverse_support` counters, there are no false negatives, and
    the count error is below a quarter of the threshold. Sketches are merged in two stages, so that
    no single task has to merge the sketches of all input splits.
    """
    num_counters = 12 * inverse_support
    num_buckets = 256
    pairs = (
        select_with_barrier(staging, "nome_rua", "tipo_reclamacao")
        .filter(col("tipo_reclamacao").isNotNull() & _has_text("nome_rua"))
        .select(
            to_json(array("nome_rua", "tipo_reclamacao")).alias("pair"),
            (spark_partition_id() % num_buckets).alias("merger"),
        )
    )
    partial_sketches = pairs.groupBy("merger").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(pair, {num_counters})").alias("sketch"),
    )
    # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
    merged = partial_sketches.groupBy(lit(True).alias("all")).agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_items = merged.selectExpr(
        "total_rows", f"inline(approx_top_k_estimate(sketch, {num_counters}))"
    )
    pair = from_json("item", "array<string>")
    return top_items.filter(col("count") * inverse_support >= col("total_rows")).select(
        pair[0].alias("nome_rua"),
        pair[1].alias("tipo_reclamacao"),
        col("count").alias("estimated_requests"),
        "total_rows",
    )


def _has_text(column_name: str) -> Column:
    return ~col(column_name).isin("", labels.NO_TEXT)
