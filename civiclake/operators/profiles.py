"""Data profiling of landing values and the results of casting and cleaning them.

Values are counted first, so each rule runs once per distinct value and not once per row.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    posexplode,
    substr,
    when,
)

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.functions import cleaning
from civiclake.functions.aggregates import most_frequent, sum_if
from civiclake.functions.casts import CASTS
from civiclake.functions.durations import resolution_days, speed_bucket
from civiclake.operators.reports import count_by
from civiclake.schema import FREE_TEXT_COLUMNS, LANDING_COLUMNS, TYPED_COLUMNS

_PLACEHOLDER_RULES = {
    "agency": cleaning.clean_agency,
    "borough": cleaning.clean_borough,
    "open_data_channel_type": cleaning.clean_channel,
}


def column_profile(
    landing: DataFrame, columns: Sequence[str] = LANDING_COLUMNS
) -> DataFrame:
    """Profile each string column: completeness, placeholders, cardinality, max length and mode."""
    value = col("raw_value")
    counts = _value_counts(landing, {name: name for name in columns})
    return _group_by_column(counts, columns).agg(
        sum_if(value.isNull(), "requests").alias("null_rows"),
        sum_if(value == "", "requests").alias("empty_rows"),
        sum_if(value.isin(*cleaning.PLACEHOLDERS), "requests").alias(
            "placeholder_rows"
        ),
        count(value).alias("distinct_values"),
        F.max(length(value)).cast("bigint").alias("max_length"),
        most_frequent(value, "requests").alias("top_value"),
        F.max(when(value.isNull(), 0).otherwise(col("requests"))).alias("top_rows"),
    )


def cast_failure_audit(landing: DataFrame) -> DataFrame:
    """Count missing, parsed and failed values per typed column, with the most frequent failure."""

    def encode_cast_result(name: str, data_type: str) -> Column:
        # Parsed values all map to "", and failed values keep their text with a "!" prefix.
        text = col(name)
        return when(CASTS[data_type](text).isNotNull(), "").otherwise(
            concat(lit("!"), text)
        )

    counts = _value_counts(
        landing,
        {
            name: encode_cast_result(name, data_type)
            for name, data_type in TYPED_COLUMNS.items()
        },
    )
    value = col("raw_value")
    failed_value = when(value != "", substr(value, lit(2)))
    return _group_by_column(counts, list(TYPED_COLUMNS)).agg(
        sum_if(value.isNull(), "requests").alias("missing"),
        sum_if(value == "", "requests").alias("parsed"),
        sum_if(value != "", "requests").alias("failed"),
        most_frequent(failed_value, "requests").alias("top_failure"),
    )


def placeholder_review(
    landing: DataFrame, columns: Sequence[str] = tuple(_PLACEHOLDER_RULES)
) -> DataFrame:
    """Return each raw agency, borough and channel with its cleaned value and request count."""
    clean_value = coalesce(
        *(
            when(col("column_name") == name, _PLACEHOLDER_RULES[name](col("raw_value")))
            for name in columns
        )
    )
    counts = _value_counts(landing, {name: name for name in columns})
    return counts.select(
        "column_name", "raw_value", clean_value.alias("clean_value"), "requests"
    )


def complaint_type_review(landing: DataFrame) -> DataFrame:
    """Return each raw complaint type with its cleaned value and validation result."""
    raw_type = col("complaint_type")
    return count_by(landing, raw_type, name="requests").select(
        raw_type,
        cleaning.clean_complaint_type(raw_type).alias("tipo_reclamacao"),
        cleaning.check_complaint_type(raw_type).alias("verdict"),
        "requests",
    )


def zip_review(landing: DataFrame) -> DataFrame:
    """Return each raw ZIP code with its standardized form."""
    raw_zip = col("incident_zip")
    return count_by(landing, raw_zip, name="requests").select(
        raw_zip.alias("cep_incidente"),
        cleaning.validate_zip(raw_zip).alias("cep_incidente_padrao"),
        "requests",
    )


def status_review(landing: DataFrame) -> DataFrame:
    """Return each raw status with its group and whether it was explicitly mapped or defaulted."""
    status = col("status")
    return count_by(landing, status, name="requests").select(
        status,
        cleaning.group_status(status).alias("status_analise"),
        cleaning.lookup_status_group(status).isNotNull().alias("listed"),
        "requests",
    )


def speed_class_review(staging: DataFrame, as_of: datetime) -> DataFrame:
    """Count requests by staging speed class and trusted speed class, which share a column name."""
    return count_by(
        staging,
        col("categoria_tempo_resolucao").alias("staging_class"),
        speed_bucket(resolution_days(as_of)).alias("trusted_class"),
        name="requests",
    )


def free_text_review(
    raw: DataFrame, columns: Sequence[str] = FREE_TEXT_COLUMNS
) -> DataFrame:
    """Count requests and distinct raw spellings per cleaned value of each free-text column."""
    clean_value = cleaning.fill_and_title_case(col("raw_value")).alias("clean_value")
    return (
        _value_counts(raw, {name: name for name in columns})
        .groupBy("column_name", clean_value)
        .agg(F.sum("requests").alias("requests"), count("raw_value").alias("spellings"))
    )


def _value_counts(df: DataFrame, column_exprs: Mapping[str, Column | str]) -> DataFrame:
    """Count `requests` per `column_name` and `raw_value` in a single scan."""
    unpivoted = df.select(
        posexplode(array(*column_exprs.values())).alias("index", "raw_value")
    )
    column_name = lit(list(column_exprs))[col("index")].alias("column_name")
    return count_by(unpivoted, "index", "raw_value", name="requests").select(
        column_name, "raw_value", "requests"
    )


def _group_by_column(counts: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group value counts by column, with a group for every column even if there are no rows."""
    zero_counts = [(name, None, 0) for name in columns]
    schema = "column_name string, raw_value string, requests bigint"
    return counts.union(
        create_local_dataframe(counts.sparkSession, zero_counts, schema)
    ).groupBy("column_name")
