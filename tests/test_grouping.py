"""Test the optimized grouping operators against brute-force pairwise comparison."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.operators.incidents import duplicate_incident_clusters
from civiclake.operators.layers import landing_to_staging
from civiclake.operators.lots import type_cooccurrence
from civiclake.operators.spellings import type_spelling_groups
from tests.support import (
    sort_rows,
    landing,
    reference_connected_components,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("feet", "hours", "extent"), [(300, 24, 5000), (5, 2, 80), (1, 1, 20)]
)
def test_incident_clusters_match_brute_force(spark, feet, hours, extent):
    rng = random.Random(feet)
    points = [
        [rng.randint(1, n) for n in (5000, extent, extent, 5 * hours)]
        for _ in range(500)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= feet**2
        and abs(a[3] - b[3]) <= hours
    ]
    cluster_by_key = reference_connected_components(
        edges + [(key, key) for key, *_ in points]
    )
    cluster_sizes = Counter(cluster_by_key.values())
    records = (
        {
            "unique_key": key,
            "complaint_type": "Noise",
            "created_date": datetime(1969, 12, 31, 21) + timedelta(hours=hour),
            "x_coordinate_state_plane": x,
            "y_coordinate_state_plane": y,
        }
        for key, x, y, hour in points
    )

    clusters_df = duplicate_incident_clusters(
        landing_to_staging(landing(spark, *records)), feet, hours
    )
    assert collect_sorted_rows(clusters_df) == sort_rows(
        (key, c, cluster_sizes[c]) for key, c in cluster_by_key.items()
    )
    assert 20 < len(cluster_sizes) < 400


def test_spelling_groups_match_brute_force(spark):
    def is_within_one_edit(a, b):
        a, b = sorted((a.strip().lower(), b.strip().lower()), key=len)
        return any(b[:i] + b[i + 1 :] in (a, a[:i] + a[i + 1 :]) for i in range(len(b)))

    rng = random.Random(0)
    base_words = (
        "".join(rng.choices("abcéÉ🚧", k=rng.randint(4, 7))) for _ in range(300)
    )
    words = {word + rng.choice(["", " "]) for word in base_words}
    group_by_word = reference_connected_components(
        (a, b) for a in words for b in words if is_within_one_edit(a, b)
    )
    group_sizes = Counter(group_by_word.values())
    schema = "tipo_reclamacao string, total_reclamacoes long"

    groups_df = type_spelling_groups(
        create_local_dataframe(spark, [(word, 1) for word in words], schema)
    )
    assert collect_sorted_rows(groups_df) == sort_rows(
        (w, 1, g, group_sizes[g], group_sizes[g]) for w, g in group_by_word.items()
    )


@pytest.mark.parametrize(("min_lots", "block_types"), [(1, 4), (3, 4), (3, 256)])
def test_cooccurrence_matches_brute_force_with_skewed_lots(
    spark, min_lots, block_types
):
    rng = random.Random(0)
    types = [f"type {number:02}" for number in range(25)]
    types_by_lot = [types, types, types[:20]] + [
        sorted(rng.sample(types, 3)) for _ in range(30)
    ]
    pair_counts = Counter(
        pair for lot_types in types_by_lot for pair in combinations(lot_types, 2)
    )
    rows = [
        (lot, name) for lot, lot_types in enumerate(types_by_lot) for name in lot_types
    ] * 2
    requests_df = create_local_dataframe(
        spark, rows, "bbl long, tipo_reclamacao string"
    )

    pairs_df = type_cooccurrence(requests_df, min_lots, block_types)
    assert collect_sorted_rows(
        pairs_df.select("type_a", "type_b", "lots_both")
    ) == sort_rows(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_lots
    )
