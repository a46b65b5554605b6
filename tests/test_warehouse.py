"""Tests for warehouse layers and reports: duplicate keys, sort order, validation and recovery."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import trim

from civiclake.cli import main
from civiclake.jobs.curation import QualityGate, dedupe_requests, repair_boroughs
from civiclake.jobs.ingest import write_landing
from civiclake.jobs.warehouse import (
    CONTROL_TOTALS,
    ReconciliationError,
    Warehouse,
    backfill_channel,
)
from civiclake.operators import layers, reports
from civiclake.plans import inputs, warehouse
from civiclake.plans.inputs import AS_OF
from civiclake.sources.landing import LandingZone
from civiclake.sources.published import PublishedTable
from tests.support import (
    assert_results_equal,
    landing,
    collect_sorted_rows,
    run_sql,
    stop_at_commit,
)


@pytest.fixture
def five_requests(spark):
    """Return staging rows for one agency, with a duplicate key, a null key and missing dates."""
    rows = [
        (1, "2024-01-01", "2024-01-03", "PHONE"),
        (1, "2024-01-01", "2024-02-10", "ONLINE"),
        (2, None, "2024-01-03", "MOBILE"),
        (3, "2024-01-01", None, None),
        (None, "2024-01-01", "2024-01-06", "PHONE"),
    ]
    columns = ("unique_key", "created_date", "closed_date", "open_data_channel_type")
    return layers.landing_to_staging(
        landing(spark, *(dict(zip(columns, row, strict=True)) for row in rows))
    )


def test_joined_reports_fan_out_duplicate_keys_and_drop_null_keys(five_requests):
    totals_df = reports.agency_totals(
        layers.build_resolution_table(five_requests, AS_OF), five_requests
    )
    agency = ("NÃO INFORMADO", "Não Informado")
    assert collect_sorted_rows(reports.count_by_agency(five_requests)) == [(*agency, 5)]
    assert collect_sorted_rows(reports.agency_volume_and_time(totals_df)) == [
        (*agency, 6, 16.8)
    ]
    assert collect_sorted_rows(reports.agency_slow_cases(totals_df)) == [(*agency, 3)]


def test_interrupted_backfill_preserves_rows_and_completes_on_rerun(
    spark, five_requests, tmp_path
):
    def open_fact_table():
        return PublishedTable(spark, str(tmp_path))

    open_fact_table().replace(layers.build_fact_rows(five_requests, AS_OF))
    with stop_at_commit(1):
        backfill_channel(open_fact_table(), five_requests)
    assert (
        collect_sorted_rows(open_fact_table().read().select(layers.CHANNEL))
        == [(None,)] * 5
    )

    for _ in range(2):
        backfilled_df = backfill_channel(open_fact_table(), five_requests).read()
        assert_results_equal(backfilled_df, layers.fact_table(five_requests, AS_OF))
    expected_channels = [
        (None, None),
        (1, "Online"),
        (1, "Online"),
        (2, "Mobile"),
        (3, None),
    ]
    assert (
        collect_sorted_rows(backfilled_df.select("chave_unica", layers.CHANNEL))
        == expected_channels
    )


def test_backfill_overwrites_matched_rows_even_with_null_and_preserves_unmatched_rows(
    spark,
):
    target_df = spark.sql("VALUES (1, 'old'), (2, 'old'), (3, 'old'), (NULL, 'old')")
    source_df = spark.sql("VALUES (1, 'b'), (1, 'a'), (2, NULL), (NULL, 'x')")
    backfilled_df = layers.backfill_column(target_df, source_df, "col1", "col2")
    assert collect_sorted_rows(backfilled_df) == [
        (None, "old"),
        (1, "a"),
        (2, None),
        (3, "old"),
    ]


def test_raw_layer_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="bbl, borough"):
        layers.raw_table(landing(spark).drop("bbl", "borough"))


def test_staging_rule_can_be_overridden(spark):
    raw_df = layers.raw_table(landing(spark, {"borough": " x "}))
    staging_df = layers.staging_table(raw_df, bairro=trim("bairro"))
    assert (staging_df.columns, staging_df.first().bairro) == (
        layers.staging_table(raw_df).columns,
        "x",
    )


@pytest.mark.parametrize(
    "name", [name for name in CONTROL_TOTALS if not name.endswith("_table")]
)
def test_reports_are_sorted_by_count_descending(spark, awkward, name):
    report_df = getattr(warehouse, name)(spark, awkward)
    count_column = next(
        column for column, dtype in report_df.dtypes if dtype == "bigint"
    )
    counts = [row[count_column] for row in report_df.collect()]
    assert counts == sorted(counts, reverse=True)


def test_distinct_types_are_sorted_ascending_nulls_first(spark, awkward):
    first, *rest = (
        row[0] for row in warehouse.distinct_types(spark, awkward).collect()
    )
    assert (first, rest) == (None, sorted(rest))


def test_cli_rerun_recovers_interrupted_refresh(spark, awkward, tmp_path):
    landing_arg = f"--landing={tmp_path}/zone"
    city_warehouse = Warehouse(spark, f"{tmp_path}/tables", "city")
    source_arg = f"--table={awkward}/service_requests.parquet"
    date_range_args = ["--start=1/1/2010", "--end=31/12/2024"]
    main(
        ["ingest", source_arg, landing_arg, *date_range_args, "--months-per-commit=170"]
    )
    warehouse_args = [f"--warehouse={city_warehouse.path}", "--database=city"]
    refresh_args = ["refresh", landing_arg, *warehouse_args, "--as-of=2025-01-01"]
    with stop_at_commit(4):
        main(refresh_args)
    main(refresh_args)

    for name in (
        *CONTROL_TOTALS,
        "landing_profile",
        "missing_type_audit",
        "distinct_types",
    ):
        sql_prefix = (
            "WITH kept AS {{window_filter}} FROM (WITH service_requests AS (FROM kept)"
        )
        assert_results_equal(
            city_warehouse.read(name),
            run_sql(awkward, sql_prefix + " FROM {{" + name + "}})"),
        )

    for name in ("raw_table", "fact_table"):
        assert_results_equal(
            spark.sql(f"SELECT * FROM city.{name}"), city_warehouse.read(name)
        )
    city_warehouse.create_views()
    city_warehouse.table("fact_table").replace(
        spark.sql("SELECT * FROM fact_table LIMIT 3")
    )
    with pytest.raises(ReconciliationError, match="fact_table"):
        city_warehouse.check_row_counts()


def test_refresh_fails_before_staging_on_missing_landing_zone_or_records(
    spark, tmp_path
):
    landing_zone = LandingZone(spark, f"{tmp_path}/zone")
    city_warehouse = Warehouse(spark, f"{tmp_path}/tables")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        city_warehouse.refresh(landing_zone)

    write_landing(landing(spark, {"created_date": "2024-01-05"}), landing_zone)
    landing_zone.record(
        replace(month, records=2) for month in landing_zone.months.values()
    )
    with pytest.raises(ReconciliationError, match="records 2 records, but 1"):
        city_warehouse.refresh(landing_zone)
    assert not city_warehouse.table("staging_table").exists


def test_cli_lists_and_runs_queries(spark, awkward, tmp_path, capsys):
    main(["list"])
    assert "count_by_status" in capsys.readouterr().out
    main(
        ["query", "group_status", f"--extract={awkward}", f"--output={tmp_path}/result"]
    )
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/result"), run_sql(awkward, "{{group_status}}")
    )
    with pytest.raises(SystemExit, match="as_of"):
        main(["query", "group_status", f"--extract={awkward}", "--as-of=2025-01-01"])


def test_quality_gate_passes_or_quarantines_every_row_unchanged(
    spark, awkward, tmp_path
):
    staging_df = inputs.read_staging(spark, awkward)
    quality_gate = QualityGate(spark, str(tmp_path)).run(staging_df, AS_OF)
    assert_results_equal(
        quality_gate.passed().union(quality_gate.quarantined().drop("reasons")),
        staging_df,
    )
    failure_counts_sql = """
        SELECT test, count(*) AS failures
        FROM (SELECT unnest(split(reasons, ',')) AS test FROM {{quality_gate}}) GROUP BY ALL
    """
    assert_results_equal(quality_gate.failures(), run_sql(awkward, failure_counts_sql))


def test_only_missing_boroughs_are_filled(spark, tmp_path):
    cases = [
        (1, "A"),
        (1, "A"),
        (1, "B"),
        (1, "N/A"),
        (2, None),
        (None, "C"),
        ("x", None),
    ]
    records = [
        {"unique_key": key, "incident_zip": zip_code, "borough": borough}
        for key, (zip_code, borough) in enumerate(cases)
    ]
    repair_boroughs(layers.landing_to_staging(landing(spark, *records)), str(tmp_path))
    repaired_rows = collect_sorted_rows(
        PublishedTable(spark, str(tmp_path)).read().select("chave_unica", "bairro")
    )
    assert [borough for _, borough in repaired_rows] == [
        *"AABA",
        "Não informado",
        "C",
        "Não informado",
    ]


def test_deduplication_keeps_latest_record_and_quarantines_invalid_keys(
    spark, tmp_path
):
    landing_df = landing(
        spark,
        {"unique_key": "7", "status": "Open"},
        {
            "unique_key": "007",
            "status": "Closed",
            "resolution_action_updated_date": "2024-01-01",
        },
        {"unique_key": "SR-7"},
    )
    deduplicated_df = dedupe_requests(landing_df, str(tmp_path)).read()
    assert collect_sorted_rows(
        deduplicated_df.select("chave_unica", "copies", "status")
    ) == [(7, 2, "Closed")]
    quarantine_df = PublishedTable(spark, f"{tmp_path}/quarantine").read()
    assert collect_sorted_rows(quarantine_df.select("unique_key")) == [("SR-7",)]
