"""Planning, landing and auditing CSV pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from civiclake.jobs import curation, ingest
from civiclake.jobs.replies import LandedReplies
from civiclake.operators import landing_audits, pages, paging, planning
from civiclake.plans import inputs
from civiclake.schema import LANDING_COLUMNS
from civiclake.sources.extract import read_table
from civiclake.sources.landing import LandingZone
from civiclake.sources.portal import Portal

# Default backfill date range, in dd/MM/yyyy format. The end date is exclusive.
FIRST_DAY = "01/01/2010"
END_DAY = "31/12/2024"

# Page size used to load the files archived in the extract's `landing_files` table.
ARCHIVED_PAGE_SIZE = 25


def month_windows(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Split backfill runs into calendar-month windows. Write runs with invalid dates to `target`."""
    runs = read_table(spark, extract, "backfill_runs")
    inputs.write_and_read_back(planning.find_invalid_runs(runs), target)
    return planning.month_windows(runs)


def window_filter(
    spark: SparkSession, extract: str, start: str = FIRST_DAY, end: str = END_DAY
) -> DataFrame:
    """Return the source records created within the backfill date range."""
    date_range = ingest.parse_day(start), ingest.parse_day(end)
    return planning.filter_created_between(inputs.landing(spark, extract), *date_range)


def window_volumes(spark: SparkSession, extract: str) -> DataFrame:
    """Count source records and pages per planned window to estimate the backfill size."""
    return planning.window_volumes(
        _windows(spark, extract), inputs.read_raw(spark, extract)
    )


def pending_work(spark: SparkSession, extract: str) -> DataFrame:
    """Return the planned windows that are missing or incomplete in the landing zone."""
    files = inputs.landing_files(spark, extract)
    return planning.pending_work(_windows(spark, extract), files, ARCHIVED_PAGE_SIZE)


def paged_source(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Return the records from fully fetched windows. Write pending windows to `target`."""
    responses = read_table(spark, extract, "page_replies")
    response_chains = paging.build_reply_chains(responses)
    inputs.write_and_read_back(
        paging.pending_windows(responses, response_chains), target
    )
    return paging.parse_complete_windows(responses, response_chains)


def land_replies(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write each run's raw responses as flat CSV pages, then read back and list the pages."""
    response_store = LandedReplies(spark, inputs.folder(spark, target))
    return response_store.land(
        _windows(spark, extract), read_table(spark, extract, "page_replies")
    ).pages()


def paging_outcomes(spark: SparkSession, extract: str) -> DataFrame:
    """Report pagination progress for each run and window."""
    responses = read_table(spark, extract, "page_replies")
    return paging.paging_outcomes(
        _windows(spark, extract), responses, paging.build_reply_chains(responses)
    )


def coverage_gaps(spark: SparkSession, extract: str) -> DataFrame:
    """Return the requested date ranges that no run fetched completely."""
    response_chains = paging.build_reply_chains(
        read_table(spark, extract, "page_replies")
    )
    return paging.coverage_gaps(_windows(spark, extract), response_chains)


def write_landing(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write the requests as CSV pages partitioned by creation month, and read them back."""
    zone = LandingZone(spark, inputs.folder(spark, target))
    ingest.write_landing(inputs.landing(spark, extract), zone)
    return pages.accepted(zone.read()).selectExpr("year", "month", *LANDING_COLUMNS)


def ingest_range(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    start: str = FIRST_DAY,
    end: str = END_DAY,
) -> DataFrame:
    """Backfill a date range into monthly CSV pages, and report the stored pages."""
    zone = LandingZone(spark, inputs.folder(spark, target))
    ingest.ingest_range(inputs.landing(spark, extract), zone, start, end)
    return zone.page_report()


def ingest_resume(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    start: str = FIRST_DAY,
    end: str = "01/01/2025",
) -> DataFrame:
    """Resume the backfill from the archived landing zone, and report each month's outcome."""
    zone = inputs.restore_landing_zone(spark, extract, inputs.folder(spark, target))
    source = inputs.landing(spark, extract)
    ingest_report = ingest.ingest_range(
        source, zone, start, end, loose_page_size=ARCHIVED_PAGE_SIZE
    )
    return (
        _with_record_counts(ingest_report, zone)
        .filter((col("pages_before") > 0) | (col("records") > 0))
        .select("year", "month", "action", "pages_before", "records")
    )


def ingest_widen_period(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    first: tuple[str, str] = (FIRST_DAY, "15/06/2024"),
    then: tuple[str, str] = ("10/03/2024", "01/01/2025"),
    force: tuple[date, ...] = (date(2024, 4, 1),),
) -> DataFrame:
    """Ingest two overlapping date ranges in sequence, and report each month's outcome."""
    zone = LandingZone(spark, inputs.folder(spark, target))
    source = inputs.landing(spark, extract)
    ingest.ingest_range(source, zone, *first)
    ingest_report = ingest.ingest_range(source, zone, *then, force=force)
    return (
        _with_record_counts(ingest_report, zone)
        .filter(col("records") > 0)
        .selectExpr(
            "timestamp(window_start) AS window_start",
            "timestamp(window_end) AS window_end",
            "action",
            "records_before",
            "records",
        )
    )


def live_portal_backfill(
    spark: SparkSession, extract: str, portal: Portal, target: str | None = None
) -> DataFrame:
    """Fetch each backfill run's date range from the portal, and report the stored pages."""
    zone = LandingZone(spark, inputs.folder(spark, target))
    ingest.ingest_runs(portal, zone, read_table(spark, extract, "backfill_runs"))
    return zone.page_report()


def read_landing(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Read the archived landing zone into one DataFrame, quarantining overlong records."""
    target = inputs.folder(spark, target)
    zone = inputs.restore_landing_zone(spark, extract, target)
    return curation.read_landing(zone, f"{target}/records").accepted()


def ingest_audit(spark: SparkSession, extract: str) -> DataFrame:
    """Count records per landing file and month."""
    return landing_audits.ingest_audit(inputs.landing_files(spark, extract))


def header_drift_audit(spark: SparkSession, extract: str) -> DataFrame:
    """Report differences between landing file headers and the declared schema."""
    return landing_audits.header_drift_audit(inputs.landing_files(spark, extract))


def repair_drifted_pages(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Repair pages with reordered, added, dropped or renamed columns, and read them back."""
    files = inputs.landing_files(spark, extract)
    zone = curation.repair_landing(files, inputs.folder(spark, target))
    return pages.accepted(pages.parse_files(zone.files()))


def source_landing_reconciliation(spark: SparkSession, extract: str) -> DataFrame:
    """Reconcile landing files with the source to find missing, duplicate or stale requests."""
    files = inputs.landing_files(spark, extract)
    return landing_audits.source_landing_reconciliation(
        inputs.landing(spark, extract), files
    )


def compact_landing(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Compact the landed pages into one table partitioned by month, dropping exact duplicates."""
    records = pages.accepted(pages.parse_files(inputs.landing_files(spark, extract)))
    return curation.compact_landing(records, inputs.folder(spark, target))


def _windows(spark: SparkSession, extract: str) -> DataFrame:
    return planning.month_windows(read_table(spark, extract, "backfill_runs"))


def _with_record_counts(months: DataFrame, zone: LandingZone) -> DataFrame:
    """Add each month's current landing zone record count to an ingestion report."""
    record_counts = (
        pages.accepted(zone.read())
        .groupBy("year", "month")
        .agg(count("*").alias("records"))
    )
    report_with_keys = months.selectExpr(
        "*",
        "bigint(year(window_start)) AS year",
        "bigint(month(window_start)) AS month",
    )
    return report_with_keys.join(record_counts, ["year", "month"], "left").fillna(
        0, "records"
    )
