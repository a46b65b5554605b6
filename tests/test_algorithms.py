"""Test the distributed algorithms against brute-force reference implementations."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from civiclake.algorithms import ordered
from civiclake.algorithms.chains import filter_reachable_steps
from civiclake.algorithms.components import connected_components
from civiclake.algorithms.frames import create_local_dataframe
from civiclake.algorithms.joins import salted_lookup
from civiclake.algorithms.percentiles import exact_percentiles
from tests.support import (
    sort_rows,
    reference_connected_components,
    collect_sorted_rows,
    settings,
)


@pytest.mark.parametrize(
    "merge_slices", ["false", "true"], ids=["many slices", "one slice"]
)
@pytest.mark.parametrize("keys", [("key",), ()], ids=["by key", "one sequence"])
def test_window_scans_match_sequential_reference(spark, keys, merge_slices):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 5, 5, 5, rng.randrange(30)]),
            n,
            rng.choice([None, rng.randrange(999)]),
        )
        for n in range(400)
    ]
    groups = defaultdict(list)
    for key, step, value in rows:
        groups[key if keys else None].append((step, value))
    expected = [
        (
            step,
            index + 1,
            group[index - 1][1] if index else None,
            group[index + 1][1] if index + 1 < len(group) else None,
            max(
                (value for _, value in group[:index] if value is not None), default=None
            ),
        )
        for group in groups.values()
        for index, (step, _) in enumerate(group)
    ]

    window = ordered.RangePartitionedWindow(keys, ("step",))
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "key long, step long, value long"
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_slices}
    ):
        prepared_df = window.prepare(df)
    scanned_df = window.scan(
        prepared_df,
        number=ordered.row_number_scan(),
        before=ordered.lag_scan("value"),
        after=ordered.lead_scan("value"),
        high=ordered.preceding_max_scan("value"),
    )
    result_df = scanned_df.selectExpr(
        "step", "number", "before.value AS b", "after.value AS a", "high"
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)
    assert (len(prepared_df.inputFiles()) > 1) == (merge_slices == "false")


@pytest.mark.parametrize("band_bits", [0, 3, 14])
def test_exact_percentiles_match_nearest_rank(spark, band_bits):
    rng = random.Random(2)
    groups = {
        None: [4],
        "ties": [7] * 50 + [9],
        "wide": rng.sample(range(-(10**5), 10**5), 300),
    }
    groups["hundred"] = list(range(1, 101))
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"p7": 7, "p50": 50, "p99": 99, "top": 100}
    df = create_local_dataframe(spark, rows, "key string, amount long")

    assert collect_sorted_rows(
        exact_percentiles(df, ["key"], "amount", percentiles, band_bits)
    ) == sort_rows(
        (
            key,
            len(v),
            *(sorted(v)[math.ceil(p * len(v) / 100) - 1] for p in percentiles.values()),
        )
        for key, v in groups.items()
    )


@pytest.mark.parametrize("kind", ["long", "string"])
def test_connected_components_on_path_star_and_random_graphs(spark, kind):
    rng = random.Random(3)
    path_nodes = rng.sample(range(2**62, 2**62 + 150), 150)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((900, leaf) for leaf in range(800, 860)),
    ]
    edges += [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(70)] + [
        (999, 999)
    ]
    if kind == "string":
        edges = [(f"é{a}", f"é{b}") for a, b in edges]
    edges_df = create_local_dataframe(spark, edges * 2, f"one {kind}, other {kind}")

    expected = reference_connected_components((a, b) for a, b in edges if a != b)
    assert collect_sorted_rows(connected_components(edges_df)) == sort_rows(
        expected.items()
    )


def test_filter_keeps_exactly_the_steps_reachable_from_zero(spark):
    rng = random.Random(4)
    groups = {
        "regular": {p: p + 3 for p in range(-6, 200)} | {150: None},
        "gap": {p: p + 5 for p in (0, 5, 10, 20, 25)},
        "mixed": {p: p + rng.randint(1, 3) for p in range(25)},
        "ends at once": {0: None, 1: 2},
        "no start": {2: 4, 4: None},
    }
    expected = []
    for name, successors in groups.items():
        position = 0
        while position in successors:
            expected.append((name, position, successors[position]))
            position = successors[position]
    rows = [(name, *step) for name, steps in groups.items() for step in steps.items()]
    steps_df = create_local_dataframe(
        spark, rows, "name string, position long, successor long"
    )

    assert collect_sorted_rows(filter_reachable_steps(steps_df, ["name"])) == sort_rows(
        expected
    )


def test_salted_lookup_spreads_every_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("civiclake.algorithms.joins.HOT_ROWS", 1)
    df = spark.range(192_000, numPartitions=16).selectExpr("id % 12000 AS key")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_lookup(df, df.groupBy("key").count(), ["key"], "count")
        distribution_df = (
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("key", "count")
            .agg(count("*"), F.min("task") < F.max("task"))
        )
        assert collect_sorted_rows(distribution_df) == [
            (key, 16, 16, True) for key in range(12_000)
        ]


def test_salted_lookup_matches_int_and_bigint_join_keys(spark, monkeypatch):
    monkeypatch.setattr("civiclake.algorithms.joins._SLOTS", 4)
    df = spark.range(50, numPartitions=5).selectExpr("int(id) AS key")
    lookup_df = spark.range(50).selectExpr(
        "id AS key", "if(id = 0, 1000000, 1) AS size"
    )
    assert collect_sorted_rows(
        salted_lookup(df, lookup_df, ["key"], "size")
    ) == collect_sorted_rows(lookup_df)
