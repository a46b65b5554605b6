"""Regression tests for the query plan properties that scalability depends on."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from civiclake.algorithms.joins import lookup_join
from civiclake.functions.cleaning import clean_agency, clean_borough
from civiclake.jobs.releases import Releases
from civiclake.jobs.warehouse import run_pipeline
from civiclake.operators import incidents, layers, reports, versions
from civiclake.plans import inputs
from civiclake.plans.catalog import QUERIES
from civiclake.plans.inputs import AS_OF
from civiclake.session import SETTINGS
from civiclake.sources.extract import stream_table
from civiclake.sources.folders import stream_files
from civiclake.streaming.deliveries import LateDeliveries
from civiclake.streaming.landing import LandingToStaging
from civiclake.streaming.transitions import StatusTransitions
from tests.support import (
    assert_results_equal,
    landing,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Disable auto-broadcast and lower the AQE thresholds so a few thousand rows count as skew.
TINY_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def generate_staging_rows(spark, num_rows: int, **column_exprs: str) -> DataFrame:
    """Generate staging rows from SQL expressions over `id`."""
    select_exprs = (f"string({expr}) AS {name}" for name, expr in column_exprs.items())
    generated_df = spark.range(num_rows, numPartitions=16).selectExpr(*select_exprs)
    return layers.landing_to_staging(
        generated_df.unionByName(landing(spark), allowMissingColumns=True)
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_staging_plan_has_no_shuffle_or_python_udf(spark, data_dir, size):
    staging_df = inputs.read_staging(spark, str(data_dir / size))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(staging_df))


def test_date_range_filter_is_pushed_down_to_source_scan(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            QUERIES["window_filter"](spark, awkward, "1/3/2024", "1/4/2024")
        )
    assert re.search(
        r"PushedFilters: .*created_date,2024-02-29.*created_date,2024-04-01", plan
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("volume_by_borough_year", "created_date borough"),
        ("resolution_percentiles", "created_date closed_date complaint_type"),
        ("top_types_per_borough", "created_date complaint_type borough"),
        ("chronic_lots", "created_date complaint_type bbl"),
        ("open_backlog_daily", "created_date closed_date agency status"),
    ],
)
def test_reports_use_single_scan_with_column_pruning(spark, awkward, name, columns):
    result_df = QUERIES[name](spark, awkward)
    result_df.collect()
    (scan,) = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(result_df))
    assert re.findall(r"(\w+)#", scan) == columns.split()


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_hot_key_is_distributed_across_partitions_without_aqe(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr("civiclake.algorithms.joins.BROADCAST_BYTES", 0)
    staging_df = generate_staging_rows(
        spark,
        20_000,
        unique_key=f"if(id % 4 = 0, id, {hot_key})",
        open_data_channel_type="id",
    )
    with settings(spark, TINY_CLUSTER_CONF | {"spark.sql.adaptive.enabled": "false"}):
        facts_df = layers.fact_table(staging_df, AS_OF)
        rows = facts_df.select(
            "chave_unica", layers.CHANNEL, spark_partition_id()
        ).collect()
    assert {row[:2] for row in rows if row[0] is None or row[0] % 4} in (
        {(1, "1")},
        {(None, None)},
    )
    assert len(rows) == 20_000
    assert max(Counter(row[2] for row in rows).values()) < 10_000


def test_lookup_join_against_aggregate_supports_aqe_skew_join(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "if(id % 9 = 0, id, 1) AS key", "md5(string(id)) AS text"
    )
    with settings(spark, TINY_CLUSTER_CONF):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_hot_key_pairs_are_counted_without_join_explosion(spark):
    staging_df = generate_staging_rows(
        spark,
        10**6,
        unique_key="1",
        created_date="'2024-01-01'",
        closed_date="'2024-01-04'",
    )
    totals_df = reports.agency_totals(
        layers.build_resolution_table(staging_df, AS_OF), staging_df
    )
    assert collect_sorted_rows(
        reports.agency_volume_and_time(totals_df).drop(*reports.AGENCY_COLUMNS)
    ) == [(10**12, 3.0)]


def test_complaints_at_one_location_form_one_incident_without_pairwise_join(spark):
    staging_df = generate_staging_rows(
        spark,
        100_000,
        unique_key="id + 5",
        created_date="timestamp_seconds(1700000000 + 300 * id)",
        complaint_type="'Noise'",
        x_coordinate_state_plane="1000",
        y_coordinate_state_plane="1000",
    )
    clusters_df = incidents.duplicate_incident_clusters(staging_df)
    assert collect_sorted_rows(
        clusters_df.groupBy("incident_id", "incident_size").count()
    ) == [(5, 10**5, 10**5)]


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (versions.status_history, "{{request_status_history}}"),
        (versions.field_change_audit, "{{field_change_audit}}"),
    ],
)
def test_history_matches_reference_sql_when_key_spans_partitions(
    spark, awkward, operator, statement
):
    with settings(spark, NO_COALESCE_CONF):
        result_df = operator(inputs.read_updates(spark, awkward))
    assert_results_equal(result_df, run_sql(awkward, statement))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (partial(LateDeliveries, range_rows=200), "{{stream_late_deliveries}}"),
        (StatusTransitions, "{{stream_status_transitions}}"),
    ],
)
def test_stream_matches_reference_sql_when_batch_spans_partitions(
    spark, awkward, tmp_path, job, statement
):
    updates_stream = stream_table(spark, awkward, "request_updates")
    with settings(spark, NO_COALESCE_CONF):
        completed_job = job(spark, str(tmp_path)).catch_up(updates_stream)
    assert_results_equal(completed_job.read(), run_sql(awkward, statement))


@pytest.mark.parametrize("broadcast_repeats", [0, 1])
def test_records_with_unique_keys_bypass_deduplication(
    spark, monkeypatch, broadcast_repeats
):
    monkeypatch.setattr(versions, "BROADCAST_REPEATS", broadcast_repeats)
    cases = [("07", "B"), ("7", "A"), ("7", "C"), ("8", None), (None, "D"), (None, "D")]
    source_df = landing(
        spark, *({"unique_key": key, "agency": agency} for key, agency in cases)
    )
    latest_df = versions.get_latest_records(source_df)
    assert ("LeftAnti" in get_physical_plan(latest_df)) == bool(broadcast_repeats)
    assert collect_sorted_rows(latest_df.select("chave_unica", "copies", "agency")) == [
        (7, 3, "C"),
        (8, 1, None),
    ]


def test_release_reads_source_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = landing(
        spark, {"unique_key": 1, "borough": "BRONX"}, {"borough": "bronx"}
    )
    releases = Releases(spark, str(tmp_path))
    releases.publish("first", source_df.mapInArrow(count_rows, source_df.schema), AS_OF)
    assert collect_sorted_rows(releases.read("first", "count_by_borough")) == [
        ("Bronx", 2)
    ]
    assert rows_read.value == 2


@pytest.mark.parametrize("prefers_icu", ["true", "false"])
def test_case_mapping_of_recent_unicode_letters_is_independent_of_icu_setting(
    spark, prefers_icu
):
    text = lit("\u0264\ua7cb aB")
    with settings(spark, {"spark.sql.icu.caseMappings.enabled": prefers_icu}):
        cleaned_df = (
            spark.range(1)
            .select(clean_borough(text), clean_agency(text))
            .toDF("a", "b")
        )
        assert cleaned_df.dtypes == [("a", "string"), ("b", "string")]
        assert collect_sorted_rows(cleaned_df) == [
            ("\ua7cb\u0264 Ab", "\ua7cb\ua7cb AB")
        ]


def test_small_file_backlog_does_not_create_one_task_per_file(untuned, tmp_path):
    class LandingToStagingSpy(LandingToStaging):
        def start(self, stream, **trigger):
            self.query = super().start(stream, **trigger)
            return self.query

    (tmp_path / "pages").mkdir()
    for key in range(200):
        (tmp_path / "pages" / f"{key}.csv").write_text(f"unique_key\n{key}\n")
    job = LandingToStagingSpy(untuned, str(tmp_path / "job"))
    job.catch_up(stream_files(untuned, str(tmp_path / "pages")))
    assert collect_sorted_rows(job.read().select("chave_unica")) == [
        (key,) for key in range(200)
    ]

    tracker = untuned.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job.query.runId))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for info in job_infos
            for stage_id in info.stageIds
        )
        < 200
    )


def test_pipeline_applies_tuning_and_restores_session_config(
    untuned, tmp_path, monkeypatch
):
    def get_current_conf():
        return {name: untuned.conf.get(name, None) for name in SETTINGS}

    def capture_conf_and_write(writer, path):
        captured_confs.append(get_current_conf())
        original_write(writer, path)

    captured_confs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_conf_and_write)
    source_df = landing(untuned, {"unique_key": 1, "created_date": "2024-01-05"})
    warehouse = run_pipeline(
        untuned, source_df, str(tmp_path), "1/1/2024", "1/2/2024", AS_OF
    )
    assert warehouse.read("fact_table").count() == 1
    assert captured_confs and all(conf == SETTINGS for conf in captured_confs)
    assert not any(get_current_conf().values())
