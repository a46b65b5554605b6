"""Two models for high-cardinality categorical predictors with many rare values.

Both aggregate the training rows into cells, one per combination of predictor values, and fall back
to coarser cells where data is sparse. Training is one aggregation regardless of row count, the
model is stored as an inspectable table, and scoring is one join per level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from civiclake.algorithms.joins import lookup_join
from civiclake.functions.aggregates import most_frequent
from civiclake.sources.table import Table


@dataclass(frozen=True)
class NestedMean:
    """Regressor that predicts the cell mean, shrunk towards the parent cell (one predictor fewer).

    `prior_rows` is the row count at which a cell's mean and its parent's have equal weight.
    """

    predictors: tuple[str, ...]
    prior_rows: float

    def fit(self, training: DataFrame, target_col: str, model_table: Table) -> None:
        leaf_cells = training.groupBy(*self.predictors).agg(
            count(target_col).alias("rows"), F.sum(target_col).alias("total")
        )
        cells = _explode_levels(leaf_cells, self._levels).groupBy("level", "cell")
        model_table.replace(
            cells.agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        )

    def predict(self, requests: DataFrame, model_table: Table) -> DataFrame:
        """Add `prediction`, which is 0 if there were no training rows."""
        cells = model_table.read()
        root_cell = cells.filter(col("level") == 0).first()
        global_mean = root_cell.total / root_cell.rows if root_cell else 0.0
        scored = requests.withColumn("prediction", lit(global_mean))
        prior = col("prediction") * self.prior_rows
        smoothed_mean = (col("total") + prior) / (col("rows") + self.prior_rows)
        prediction = coalesce(smoothed_mean, "prediction")
        for level, predictors in enumerate(self._levels[1:], start=1):
            scored = _join_cell_stats(scored, cells, level, predictors)
            scored = scored.withColumn("prediction", prediction).drop("rows", "total")
        return scored

    @property
    def _levels(self) -> list[tuple[str, ...]]:
        return [self.predictors[:depth] for depth in range(len(self.predictors) + 1)]


@dataclass(frozen=True)
class BackoffVote:
    """Classifier that predicts the most frequent label in the first cell with enough training rows.

    `levels` holds (predictors, minimum row count) pairs, most specific first.
    """

    levels: tuple[tuple[tuple[str, ...], int], ...]

    def fit(self, training: DataFrame, label_col: str, model_table: Table) -> None:
        levels = [(), *(predictors for predictors, _ in self.levels)]
        min_rows = lit([1, *(minimum for _, minimum in self.levels)])[col("level")]
        label_counts = (
            _explode_levels(training, levels)
            .groupBy("level", "cell", label_col)
            .count()
        )
        cells = label_counts.groupBy("level", "cell").agg(
            most_frequent(col(label_col), "count").alias("vote"),
            F.sum("count").alias("rows"),
        )
        model_table.replace(cells.filter(col("rows") >= min_rows))

    def predict(self, requests: DataFrame, model_table: Table) -> DataFrame:
        """Add `prediction`, which is null only if there were no training rows."""
        cells = model_table.read().drop("rows")
        root_cell = cells.filter(col("level") == 0).first()
        vote_cols = [f"vote_{level}" for level in range(1, len(self.levels) + 1)]
        for level, (predictors, _) in enumerate(self.levels, start=1):
            cell_votes = cells.withColumnRenamed("vote", vote_cols[level - 1])
            requests = _join_cell_stats(requests, cell_votes, level, predictors)
        prediction = coalesce(*vote_cols, lit(root_cell.vote if root_cell else None))
        return requests.withColumn("prediction", prediction).drop(*vote_cols)


def _cell_key(predictors: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in predictors)).cast(
        "array<string>"
    )


def _explode_levels(df: DataFrame, levels: Sequence[Sequence[str]]) -> DataFrame:
    return df.select(
        "*", posexplode(array(*map(_cell_key, levels))).alias("level", "cell")
    )


def _join_cell_stats(
    df: DataFrame, cells: DataFrame, level: int, predictors: Sequence[str]
) -> DataFrame:
    level_cells = cells.filter(col("level") == level).drop("level")
    return lookup_join(
        df.withColumn("cell", _cell_key(predictors)), level_cells, ["cell"]
    ).drop("cell")
