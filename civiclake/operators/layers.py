"""The warehouse's row-level layers: raw, staging, and the resolution and fact tables.

Every layer has one row for each landed record, repeated and missing keys included. Only the fact
table's channel needs a shuffle; the rest are projections, which also work on streams.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, year

from civiclake.algorithms.joins import salted_lookup, materialized_lookup_join
from civiclake.functions import cleaning
from civiclake.functions.casts import CASTS
from civiclake.functions.durations import (
    resolution_days,
    speed_bucket,
    status_speed_class,
)
from civiclake.schema import (
    COLUMNS,
    FREE_TEXT_COLUMNS,
    KEY,
    LANDING_COLUMNS,
    TYPED_COLUMNS,
    WAREHOUSE_NAMES,
    require_columns,
)

CHANNEL = "tipo_canal_abertura"

_TYPED_STAGING_COLUMNS = (
    KEY,
    "data_criacao",
    "data_fechamento",
    "data_vencimento",
    "data_atualizacao_resolucao",
    "bbl",
    "coordenada_x_estado",
    "coordenada_y_estado",
    "latitude",
    "longitude",
)


def cast_columns(
    frame: DataFrame, types: Mapping[str, str] = TYPED_COLUMNS
) -> DataFrame:
    """Type text columns in place. Ill-formed text becomes null and the row stays."""
    return frame.withColumns(
        {name: _cast_column(name, kind) for name, kind in types.items()}
    )


def rename_columns(
    frame: DataFrame, names: Mapping[str, str] = WAREHOUSE_NAMES
) -> DataFrame:
    """Give columns their warehouse names, keeping their order."""
    return frame.toDF(*(names.get(name, name) for name in frame.columns))


def raw_table(landing: DataFrame, *carried: str) -> DataFrame:
    """The 41 landing columns typed and renamed, after the `carried` columns."""
    require_columns(landing, LANDING_COLUMNS)
    return landing.select(*carried, *_raw_columns())


def staging_table(raw: DataFrame, *carried: str, **rules: Column) -> DataFrame:
    """The 44 cleaned and classified columns, after the `carried` columns.

    A keyword argument replaces the rule of that column with an expression over the raw layer.
    """
    columns = _staging_rules() | {
        name: rule.alias(name) for name, rule in rules.items()
    }
    return raw.select(*carried, *columns.values())


def landing_to_staging(landing: DataFrame, *carried: str) -> DataFrame:
    """Take landed records through the raw layer to staging without storing either."""
    return staging_table(raw_table(landing, *carried), *carried)


def build_resolution_table(staging: DataFrame, as_of: datetime) -> DataFrame:
    """Each request's days to resolve and its speed class. Status plays no part."""
    return _with_resolution_speed(
        staging.select(KEY, "data_criacao", "data_fechamento"), as_of
    )


def build_fact_rows(staging: DataFrame, as_of: datetime, *carried: str) -> DataFrame:
    """The eleven fact columns that depend on the row alone, followed by the `carried` ones."""
    facts = staging.select(
        KEY,
        "agencia",
        "nome_agencia",
        "bairro",
        "tipo_reclamacao",
        col("status_analise").alias("status_reclamacao"),
        "data_criacao",
        "data_fechamento",
        year("data_criacao").cast("bigint").alias("ano"),
        *carried,
    )
    facts = _with_resolution_speed(facts, as_of)
    if not carried:
        return facts
    return facts.select(
        *(name for name in facts.columns if name not in carried), *carried
    )


def fact_table(staging: DataFrame, as_of: datetime) -> DataFrame:
    """The dashboard's twelve columns. Rows that share a key share its least channel.

    Rows without a key have no channel. Only keys that repeat are looked up.
    """
    repeated = _min_and_count_per_key(staging, KEY, CHANNEL).filter(col("copies") > 1)
    facts = materialized_lookup_join(
        build_fact_rows(staging, as_of, CHANNEL), repeated, [KEY], "copies"
    )
    channel = when(col(KEY).isNotNull(), coalesce("least", CHANNEL))
    return facts.withColumn(CHANNEL, channel).drop("least", "copies")


def min_value_per_key(frame: DataFrame, key: str, column: str) -> DataFrame:
    """The least non-null value of `column` for each key, a choice that every rerun repeats."""
    return _min_and_count_per_key(frame, key, column).select(
        key, col("least").alias(column)
    )


def backfill_column(
    target: DataFrame, source: DataFrame, key: str, column: str
) -> DataFrame:
    """Set `column` to the key's least value in `source`. Other rows and null keys keep theirs."""
    joined = salted_lookup(
        target, _min_and_count_per_key(source, key, column), [key], "copies"
    )
    is_matched = col(key).isNotNull() & col("copies").isNotNull()
    updated = when(is_matched, col("least")).otherwise(col(column))
    return joined.withColumn(column, updated).drop("least", "copies")


def _min_and_count_per_key(frame: DataFrame, key: str, column: str) -> DataFrame:
    return frame.groupBy(key).agg(
        F.min(column).alias("least"), count("*").alias("copies")
    )


def _cast_column(name: str, kind: str) -> Column:
    return col(name) if kind == "string" else CASTS[kind](col(name))


def _with_resolution_speed(frame: DataFrame, as_of: datetime) -> DataFrame:
    with_days = frame.withColumn("dias_para_resolver", resolution_days(as_of))
    return with_days.withColumn(
        "categoria_tempo_resolucao", speed_bucket(col("dias_para_resolver"))
    )


# Building these expressions takes thousands of calls into the JVM. They are immutable and belong
# to no session, so they are built once.
@cache
def _raw_columns() -> list[Column]:
    return [
        _cast_column(landed, kind).alias(stored) for landed, stored, kind in COLUMNS
    ]


@cache
def _staging_rules() -> dict[str, Column]:
    rules = {
        **{name: col(name) for name in _TYPED_STAGING_COLUMNS},
        "agencia": cleaning.clean_agency(col("agencia")),
        "tipo_reclamacao": cleaning.clean_complaint_type(col("tipo_reclamacao")),
        "cep_incidente": col("cep_incidente"),
        "cep_incidente_padrao": cleaning.validate_zip(col("cep_incidente")),
        "bairro": cleaning.clean_borough(col("bairro")),
        CHANNEL: cleaning.clean_channel(col(CHANNEL)),
        "status_analise": cleaning.group_status(col("status")),
        "categoria_tempo_resolucao": status_speed_class(col("status")),
        **{name: cleaning.fill_and_title_case(col(name)) for name in FREE_TEXT_COLUMNS},
    }
    return {name: rule.alias(name) for name, rule in rules.items()}
