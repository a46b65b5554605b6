"""Test sketch error bounds, address matching and outcome classification."""

import math
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.operators.addresses import count_requests_by_place
from civiclake.operators.layers import raw_table, landing_to_staging
from civiclake.operators.outcomes import outcome_kind, outcomes_by_agency
from civiclake.operators.sketches import frequent_street_problems
from civiclake.plans import analytics
from tests.support import landing, collect_sorted_rows, run_sql


def assert_frequent_items(report_df, exact_counts, one_in):
    reported_rows = collect_sorted_rows(report_df)
    total = sum(exact_counts.values())
    assert {pair for pair, n in exact_counts.items() if n * one_in >= total} <= {
        row[:2] for row in reported_rows
    }
    for *pair, estimate, total_rows in reported_rows:
        assert total_rows == total
        assert exact_counts[tuple(pair)] >= total / one_in / 2
        assert abs(estimate - exact_counts[tuple(pair)]) <= total / one_in / 4


def test_approx_distinct_addresses_are_within_five_percent(spark, medium):
    exact_sql = """
        SELECT
            bairro, grain, if(grain = 'all', NULL, date_trunc(grain, data_criacao))::DATE,
            count(*), count(DISTINCT endereco_incidente)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM {{staging_table}})
        WHERE data_criacao IS NOT NULL AND endereco_incidente NOT IN ('', 'Não Informado')
        GROUP BY ALL
    """
    approx_rows = collect_sorted_rows(
        analytics.approx_distinct_addresses(spark, medium)
    )
    for approx_row, exact_row in zip(
        approx_rows, collect_sorted_rows(run_sql(medium, exact_sql)), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert abs(approx_row[4] - exact_row[4]) <= max(2, 0.05 * exact_row[4])


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, medium):
    exact_sql = """
        SELECT agencia, ano, count(*), list_sort(list(micros // 1000000))
        FROM {{timed_requests}} WHERE valid GROUP BY ALL
    """
    approx_rows = collect_sorted_rows(
        analytics.approx_resolution_quantiles(spark, medium)
    )
    exact_rows = collect_sorted_rows(run_sql(medium, exact_sql))
    for approx_row, (*group_key, n, seconds) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert approx_row[:3] == (*group_key, n)
        for q, value in zip((0.5, 0.9, 0.99), approx_row[3:], strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert seconds[min_rank - 1] <= value <= seconds[max_rank - 1]


def test_finds_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    street_expr = (
        "string(if(id % 2 = 0, floor(pow(id / 60000, 3) * 200), id)) AS nome_rua"
    )
    complaint_type = lit('a "b", é').alias("tipo_reclamacao")
    requests_df = (
        spark.range(60_000).repartition(8).select(expr(street_expr), complaint_type)
    )
    assert_frequent_items(
        frequent_street_problems(requests_df, 100),
        Counter(collect_sorted_rows(requests_df)),
        one_in=100,
    )


def test_reports_all_frequent_street_problems_and_excludes_rare_ones(spark, medium):
    exact_sql = """
        SELECT nome_rua, tipo_reclamacao, count(*) FROM {{staging_table}}
        WHERE tipo_reclamacao IS NOT NULL AND nome_rua NOT IN ('', 'Não Informado') GROUP BY ALL
    """
    exact_counts = {
        row[:2]: row[2] for row in collect_sorted_rows(run_sql(medium, exact_sql))
    }
    assert_frequent_items(
        analytics.approx_frequent_street_problems(spark, medium),
        exact_counts,
        one_in=2000,
    )


def test_address_and_intersection_variants_normalize_to_same_place(spark):
    address_variants = [
        "12 WEST ELM STREET",
        "12  W. Elm St. ",
        "012 west elm st, Flat 2B",
        "12 W ELM ST #4",
    ]
    other_addresses = [
        "14 WEST ELM STREET",
        "3 St Anne Road",
        "3 FLAT LANE",
        "N/A",
        "",
        None,
    ]
    intersections = [
        ("OAK LANE", "ASH RD."),
        ("Ash Road", "oak ln"),
        ("OAK LANE", None),
    ]
    records = [
        {"incident_address": a, "bbl": lot}
        for a, lot in zip(address_variants, [7, 7, 8, None])
    ]
    records += [{"incident_address": address} for address in other_addresses]
    records += [
        {"intersection_street_1": a, "intersection_street_2": b}
        for a, b in intersections
    ]

    assert collect_sorted_rows(
        count_requests_by_place(landing_to_staging(landing(spark, *records))).drop(
            "locality"
        )
    ) == [
        (None, None, None, 4, 4, 0),
        ("address", "12 WEST ELM STREET", 7, 4, 1, 4),
        ("address", "14 WEST ELM STREET", None, 1, 1, 1),
        ("address", "3 FLAT LANE", None, 1, 1, 1),
        ("address", "3 ST ANNE ROAD", None, 1, 1, 1),
        ("corner", "ASH ROAD & OAK LANE", None, 2, 2, 2),
    ]


def test_places_are_split_by_locality_and_matched_across_ordinals_and_fields(spark):
    borough_zip_pairs = [("A", "11111")] * 3 + [
        ("B", "11111"),
        (None, "11111"),
        (None, None),
        ("B", "22222"),
    ]
    address = {"incident_address": "10 MAIN ST"}
    records = [
        address | {"borough": borough, "incident_zip": zip_code}
        for borough, zip_code in borough_zip_pairs
    ]
    raw_addresses = [
        "1 W 5TH ST",
        "1 WEST 5 STREET",
        "OAK LN & ASH RD",
        "5th Ave",
        "5 AVENUE",
    ]
    records += [{"incident_address": address} for address in raw_addresses]
    intersection = {
        "intersection_street_1": "Ash Road",
        "intersection_street_2": "Oak Lane",
    }
    records += [intersection, intersection | {"incident_address": "OAK LANE"}]

    places_df = count_requests_by_place(landing_to_staging(landing(spark, *records)))
    assert collect_sorted_rows(
        places_df.select("place_kind", "place", "locality", "requests")
    ) == [
        ("address", "1 WEST 5 STREET", None, 2),
        ("address", "10 MAIN STREET", "A", 6),
        ("address", "10 MAIN STREET", "B", 1),
        ("corner", "ASH ROAD & OAK LANE", None, 3),
        ("street", "5 AVENUE", None, 2),
    ]


def test_outcome_classification_handles_negation(spark):
    expected = {
        "The light has not been repaired.": "not fixed",
        "The leak could not be fixed.": "not fixed",
        "The vehicle was not removed.": "not fixed",
        "Staff couldn't fix it.": "not fixed",
        "We were unable to remove the graffiti.": "not fixed",
        "No summons was issued.": "no penalty",
        "This is not a duplicate; the drain was cleaned.": "fixed",
        "The owner was not home but staff repaired the valve.": "fixed",
        "It was not referred. The cyclist was cautioned.": "warned",
        "The kerb will be repaired in spring.": "repair planned",
        "Officers issued a summons.": "penalty issued",
        "Entry was refused, so nothing was repaired.": "no access",
    }
    descriptions_df = create_local_dataframe(spark, zip(expected), "text string")
    assert (
        dict(
            collect_sorted_rows(
                descriptions_df.withColumn("kind", outcome_kind(col("text")))
            )
        )
        == expected
    )


def test_address_matching_rarely_splits_tax_lots(spark, medium):
    places_df = analytics.address_matching(spark, medium)
    total, places_with_lot, distinct_lots = places_df.select(
        F.sum("requests"), count("usual_bbl"), count_distinct("usual_bbl")
    ).first()
    assert [(total,)] == collect_sorted_rows(
        run_sql(medium, "SELECT count(*) FROM service_requests")
    )
    assert places_with_lot <= 1.01 * distinct_lots


def test_outcome_classification_covers_nearly_all_descriptions(spark, medium):
    outcomes_df = analytics.resolution_text_topics(spark, medium)
    outcome_counts = dict(
        collect_sorted_rows(outcomes_df.groupBy("outcome").sum("requests"))
    )
    total = sum(outcome_counts.values())
    assert [(total,)] == collect_sorted_rows(
        run_sql(medium, "SELECT count(*) FROM service_requests")
    )
    assert outcome_counts.get("other", 0) <= 0.01 * total
    assert (
        min(
            outcome_counts["fixed"],
            outcome_counts["nothing found"],
            outcome_counts["no access"],
        )
        >= 0.05 * total
    )


def test_descriptions_without_keywords_are_classified_by_similarity(spark):
    descriptions = [f"The road crew repaired pothole {n}." for n in range(3)]
    descriptions += [f"No access: the road gate {n} was locked." for n in range(3)]
    descriptions += [
        "A crew saw to the pothole.",
        "Gate locked again.",
        "Road noise noted.",
        None,
    ]
    raw_df = raw_table(
        landing(spark, *({"resolution_description": text} for text in descriptions))
    )
    assert collect_sorted_rows(outcomes_by_agency(raw_df).drop("agencia")) == [
        ("fixed", 4, 1, 0.4),
        ("no access", 4, 1, 0.4),
        ("no text", 1, 0, 0.1),
        ("other", 1, 0, 0.1),
    ]
