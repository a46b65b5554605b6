"""Trusted-layer reports and the data quality checks that accompany a refresh.

Reports are returned unordered, like stored tables; use `sort_by_count_desc` to sort for display.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    col,
    count_if,
    desc,
    grouping_id,
    inline,
    lit,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from civiclake import labels
from civiclake.algorithms.frames import select_with_barrier
from civiclake.functions.durations import is_valid_closure
from civiclake.functions.numbers import rounded_mean, widen_integer
from civiclake.schema import KEY

TOTAL_COLUMN = "total_reclamacoes"
AGENCY_COLUMNS = ("agencia", "nome_agencia")

_DAYS_COLUMN = "dias_para_resolver"
_SPEED_COLUMN = "categoria_tempo_resolucao"
_CUBE_DIMENSIONS = ("ano", "bairro", "agencia", "tipo_canal_abertura")


def count_by(df: DataFrame, *keys: Column | str, name: str = TOTAL_COLUMN) -> DataFrame:
    """Count the rows for each combination of the keys, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def sort_by_count_desc(report: DataFrame, count: str = TOTAL_COLUMN) -> DataFrame:
    """Sort a report by descending count, with its other columns breaking ties."""
    return report.orderBy(
        desc(count), *(name for name in report.columns if name != count)
    )


def landing_profile(raw: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest valid creation time and the record count."""
    return raw.agg(
        F.min("data_criacao").alias("min_created_date"),
        F.max("data_criacao").alias("max_created_date"),
        F.count("*").alias("total_registros"),
    )


def count_by_type(staging: DataFrame) -> DataFrame:
    """Count requests per complaint type, excluding types that are null after cleaning."""
    types = select_with_barrier(staging, "tipo_reclamacao")
    return count_by(types.filter(col("tipo_reclamacao").isNotNull()), "tipo_reclamacao")


def count_by_borough(staging: DataFrame) -> DataFrame:
    """Count requests per borough."""
    return count_by(staging, "bairro")


def count_by_status(staging: DataFrame) -> DataFrame:
    """Count requests per status group."""
    return count_by(
        staging, col("status_analise").alias("status_reclamacao"), name="total"
    )


def count_by_agency(staging: DataFrame) -> DataFrame:
    """Count requests per agency code and name; one code may have several names."""
    return count_by(
        select_with_barrier(staging, *AGENCY_COLUMNS).filter(
            col("agencia").isNotNull()
        ),
        *AGENCY_COLUMNS,
    )


def resolution_with_agency(resolution: DataFrame, staging: DataFrame) -> DataFrame:
    """Join resolution and staging rows on their key, aggregated by key, agency code and name.

    A key that occurs n times matches n * n times, and null keys match nothing. Each side is
    pre-aggregated and the totals are multiplied, which avoids materializing the join fan-out.
    `pairs` counts the joined rows, `timed_pairs` those with non-null days, `slow_pairs` the slow
    ones, and `total_days` sums their days.
    """
    per_key = (
        select_with_barrier(resolution, KEY, _DAYS_COLUMN, _SPEED_COLUMN)
        .groupBy(KEY)
        .agg(
            F.count("*").alias("pairs"),
            F.count(_DAYS_COLUMN).alias("timed_pairs"),
            count_if(col(_SPEED_COLUMN) == labels.SLOW).alias("slow_pairs"),
            widen_integer(F.sum(_DAYS_COLUMN)).alias("total_days"),
        )
    )
    staging_counts = count_by(
        select_with_barrier(staging, KEY, *AGENCY_COLUMNS),
        KEY,
        *AGENCY_COLUMNS,
        name="copies",
    )
    metrics = [(col(name) * col("copies")).alias(name) for name in per_key.columns[1:]]
    # Use a sort-merge join: both sides scale with the requests, however small Spark's estimates.
    return staging_counts.join(per_key.hint("merge"), KEY).select(
        KEY, *AGENCY_COLUMNS, *metrics
    )


def agency_totals(resolution: DataFrame, staging: DataFrame) -> DataFrame:
    """Sum `resolution_with_agency` per agency code and name, as input to the two reports below."""
    per_key = resolution_with_agency(resolution, staging).drop(KEY)
    metrics = [name for name in per_key.columns if name not in AGENCY_COLUMNS]
    return per_key.groupBy(*AGENCY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def agency_volume_and_time(totals: DataFrame) -> DataFrame:
    """Return each agency's joined row count and mean days to resolve, including imputed zeros."""
    mean = rounded_mean(col("total_days"), col("timed_pairs"))
    return totals.filter(col("agencia").isNotNull()).select(
        *AGENCY_COLUMNS,
        col("pairs").alias(TOTAL_COLUMN),
        mean.alias("tempo_medio_resolucao_dias"),
    )


def agency_slow_cases(totals: DataFrame) -> DataFrame:
    """Count joined rows that are slow by elapsed days per agency, omitting agencies with none."""
    slow_count = col("slow_pairs")
    return totals.filter(slow_count > 0).select(
        *AGENCY_COLUMNS, slow_count.alias("casos_lentos")
    )


def filter_slow_cases(resolution: DataFrame) -> DataFrame:
    """Keep the slow resolution rows, the only ones that `agency_slow_cases` depends on."""
    return select_with_barrier(resolution, KEY, _DAYS_COLUMN, _SPEED_COLUMN).filter(
        col(_SPEED_COLUMN) == labels.SLOW
    )


def missing_type_audit(fact: DataFrame) -> DataFrame:
    """Count fact rows with a null or empty complaint type; return no rows if there are none."""
    types = select_with_barrier(fact, "tipo_reclamacao")
    is_missing = col("tipo_reclamacao").isNull() | (col("tipo_reclamacao") == "")
    return count_by(types.filter(is_missing), "tipo_reclamacao", name="quantidade")


def distinct_types(fact: DataFrame) -> DataFrame:
    """Return the distinct cleaned complaint types in ascending order, nulls first."""
    return (
        fact.select("tipo_reclamacao")
        .distinct()
        .orderBy(asc_nulls_first("tipo_reclamacao"))
    )


def count_by_channel(fact: DataFrame) -> DataFrame:
    """Count requests per intake channel, treating null as a separate channel."""
    return count_by(fact, "tipo_canal_abertura")


def volume_over_time(
    fact: DataFrame, grains: tuple[str, ...] = ("year", "month")
) -> DataFrame:
    """Count requests created per calendar period at each grain (year, quarter, month or week)."""
    daily_counts = count_by(fact, to_date("data_criacao").alias("day"))
    periods = [
        struct(lit(grain).alias("grain"), trunc("day", grain).alias("period_start"))
        for grain in grains
    ]
    return (
        daily_counts.select(inline(array(*periods)), TOTAL_COLUMN)
        .groupBy("grain", "period_start")
        .agg(F.sum(TOTAL_COLUMN).alias(TOTAL_COLUMN))
    )


def resolution_summary(
    fact: DataFrame, as_of: datetime, by: str = "tipo_reclamacao"
) -> DataFrame:
    """Compare the published mean days to resolve with the mean over valid closures only."""
    is_valid = is_valid_closure(as_of)
    days = col(_DAYS_COLUMN)
    return fact.groupBy(by).agg(
        F.count("*").alias(TOTAL_COLUMN),
        avg(days).alias("mean_days"),
        count_if(is_valid).alias("valid_closures"),
        avg(when(is_valid, days)).alias("mean_valid_days"),
    )


def days_distribution(resolution: DataFrame, as_of: datetime) -> DataFrame:
    """Count requests and valid closures by number of days to resolve."""
    return resolution.groupBy(_DAYS_COLUMN).agg(
        F.count("*").alias(TOTAL_COLUMN),
        count_if(is_valid_closure(as_of)).alias("valid_closures"),
    )


def count_by_speed(fact: DataFrame) -> DataFrame:
    """Count requests per year and speed class."""
    return count_by(fact, "ano", _SPEED_COLUMN)


def volume_by_borough_year(fact: DataFrame) -> DataFrame:
    """Count requests per year and borough, with each borough's share of the yearly total."""
    year_total = F.sum(TOTAL_COLUMN).over(Window.partitionBy("ano"))
    return count_by(fact, "ano", "bairro").withColumn(
        "year_share", col(TOTAL_COLUMN) / year_total
    )


def dashboard_extract(fact: DataFrame) -> DataFrame:
    """Aggregate request counts and total days to resolve by the dashboard's six dimensions."""
    return fact.groupBy(
        "ano",
        "agencia",
        "bairro",
        "status_reclamacao",
        _SPEED_COLUMN,
        "tipo_canal_abertura",
    ).agg(F.count("*").alias(TOTAL_COLUMN), F.sum(_DAYS_COLUMN).alias("total_days"))


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Compute dashboard metrics for every subset of the year, borough, agency and channel filters.

    `rolled_up` has a bit set for each omitted filter (8, 4, 2 and 1 in that order) to distinguish
    "all" from a null value. Rows are pre-aggregated before expanding into the 16 grouping sets.
    """
    base_totals = fact.groupBy(*_CUBE_DIMENSIONS).agg(
        F.count("*").alias(TOTAL_COLUMN),
        count_if(col("status_reclamacao") == labels.RESOLVED).alias("resolved"),
        count_if(col(_SPEED_COLUMN) == labels.SLOW).alias("casos_lentos"),
        F.sum(_DAYS_COLUMN).alias("days"),
        F.count(_DAYS_COLUMN).alias("timed"),
    )
    count_columns = (TOTAL_COLUMN, "resolved", "casos_lentos")
    cube = base_totals.cube(*_CUBE_DIMENSIONS).agg(
        grouping_id().alias("rolled_up"),
        *(F.sum(name).alias(name) for name in count_columns),
        try_divide(F.sum("days"), F.sum("timed")).alias("mean_days"),
    )
    return cube.select("rolled_up", *_CUBE_DIMENSIONS, *count_columns, "mean_days")
