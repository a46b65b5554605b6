"""Fuzzy matching of complaint types that differ by a typo."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    sequence,
    sha2,
    substr,
    unhex,
)

from civiclake.algorithms.components import connected_components
from civiclake.algorithms.joins import lookup_join
from civiclake.functions.aggregates import most_frequent
from civiclake.functions.text import trim_whitespace
from civiclake.operators.reports import TOTAL_COLUMN
from civiclake.storage import materialize

_TYPE_COLUMN = "tipo_reclamacao"


def type_spelling_groups(type_counts: DataFrame) -> DataFrame:
    """Annotate each row of `count_by_type` with its group's most frequent spelling and size.

    Two types share an edge if their Levenshtein distance is at most 1, ignoring case and
    surrounding whitespace. Each group is a connected component of the resulting graph.
    """
    types = materialize(type_counts.withColumn("id", monotonically_increasing_id()))
    components = connected_components(_build_one_edit_edges(types)).toDF("id", "group")
    members = types.join(components, "id", "left").withColumn(
        "group", coalesce("group", "id")
    )
    groups = members.groupBy("group").agg(
        most_frequent(col(_TYPE_COLUMN), TOTAL_COLUMN).alias("canonical_type"),
        count("*").alias("group_types"),
        F.sum(TOTAL_COLUMN).alias("group_requests"),
    )
    return lookup_join(members, groups, ["group"]).drop("id", "group")


def _build_one_edit_edges(types: DataFrame) -> DataFrame:
    """Build edges that give the same connected components as all pairs within one edit.

    A pattern is a string with one wildcard that matches zero or one character. Two strings are
    within one edit if and only if they share a pattern, so each type is linked only to the minimum
    id of each of its patterns. A pattern is shuffled as a hash and an id, so the shuffle size is
    linear in the length of the strings.
    """
    text = col("text")
    wildcard_pos = col("gap")
    width = col("width")
    pattern_text = concat(
        left(text, wildcard_pos), substr(text, wildcard_pos + width + 1)
    )
    patterns = (
        types.select("id", lower(trim_whitespace(col(_TYPE_COLUMN))).alias("text"))
        .withColumn("width", explode(lit([0, 1])))
        .withColumn("gap", explode(sequence(lit(0), length(text) - width)))
        .select("id", wildcard_pos, unhex(sha2(pattern_text, 256)).alias("pattern"))
    )
    min_ids = (
        patterns.groupBy(wildcard_pos, "pattern")
        .agg(F.min("id").alias("least"), count("*").alias("fitting"))
        .filter(col("fitting") > 1)
    )
    return lookup_join(patterns, min_ids, ["gap", "pattern"], "inner").select(
        "id", "least"
    )
