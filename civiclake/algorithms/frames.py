"""Small DataFrame helpers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def select_with_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns behind an optimizer barrier so later filters and joins reuse their values.

    Catalyst pushes a filter below a projection by inlining the expression of every column it
    references. For columns parsed from text, a predicate such as "closed between created and now"
    would parse each row many times. Wrapping the columns in a generator blocks this pushdown.
    """
    return df.select(inline(array(F.struct(*columns))))


def with_column_barrier(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add one column behind a barrier, as in `select_with_barrier`; others can still be pruned."""
    return df.withColumn(name, explode(array(column)))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of job metadata, such as planned months, that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
