"""Lookup joins that handle key skew on the left side."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from civiclake.storage import materialize_with_count

# Broadcast threshold for `materialized_lookup_join`.
BROADCAST_BYTES = 32 * 2**20
# Row count above which a key is hot. Its salt bucket count grows with the square root of its row
# count, which limits both the rows per bucket and the replication of lookup rows.
HOT_ROWS = 10_000
_MIN_SALT_BUCKETS = 8
# Number of hash slots for keys. This bounds the broadcast size regardless of how many are hot.
_SLOTS = 2**22


def lookup_join(
    rows: DataFrame, values: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `values`, a lookup table with few rows per key, onto `rows` using null-safe equality.

    Spark broadcasts `values` if its runtime size is small, and otherwise splits the hot keys of
    `rows` across tasks. Skew splitting requires both sides to come directly from a shuffle, which
    is not true of an aggregate on the join keys. Null-safe equality hashes differently from
    grouping, so it forces that shuffle on `values`.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return rows.join(values.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame, values: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Run a left `lookup_join` with salting for hot keys.

    `values` has one row per key, and its `size` column holds that key's row count in `rows`.
    Each hot key is spread over a number of salt buckets based on that count, and the lookup rows
    in its hash slot are replicated to every bucket. This does not rely on Spark's skew detection.
    `values` is read twice, so materialize it if it is expensive to compute.
    """
    # Equal keys hash to the same value only if their types match.
    cast_keys = (col(key).try_cast(values.schema[key].dataType) for key in keys)
    slot = pmod(xxhash64(*cast_keys), lit(_SLOTS))
    hot_slots = (
        values.filter(col(size) > HOT_ROWS)
        .groupBy(slot.alias("_slot"))
        .agg(ceil(_MIN_SALT_BUCKETS * sqrt(F.max(size) / HOT_ROWS)).alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_slot", slot).join(
            broadcast(hot_slots), "_slot", "left"
        )
        return joined.withColumn("_salt", salt).drop("_slot", "_salts")

    salted_rows = add_salt(rows, pmod(spark_partition_id(), num_salts))
    replicated_values = add_salt(values, explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted_rows, replicated_values, [*keys, "_salt"]).drop("_salt")


def materialized_lookup_join(
    rows: DataFrame, values: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Materialize `values`, then broadcast it if it is small or fall back to `salted_lookup`.

    Intended for wide `rows`, which the broadcast avoids shuffling. `values` needs a flat schema.
    """
    string_columns = [name for name, dtype in values.dtypes if dtype == "string"]
    row_bytes = 16 * len(values.columns) + octet_length(concat_ws("", *string_columns))
    values, total_bytes = materialize_with_count(values, row_bytes)
    if total_bytes <= BROADCAST_BYTES:
        return lookup_join(rows, broadcast(values), keys)
    return salted_lookup(rows, values, keys, size)
