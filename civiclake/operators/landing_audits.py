"""Audits of landing files, given as rows of `file_name` and `content`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    make_date,
    posexplode,
    when,
)

from civiclake.algorithms.frames import select_with_barrier
from civiclake.functions.casts import to_bigint, to_timestamp
from civiclake.functions.csv_text import header_fields
from civiclake.functions.text import row_digest
from civiclake.functions.times import truncate_to_month
from civiclake.operators.pages import (
    PAGE_ID_COLUMNS,
    accepted,
    count_records,
    filter_csv_files,
    filter_page_files,
    parse_files,
    with_page_id,
)
from civiclake.schema import KEY, LANDING_COLUMNS
from civiclake.storage import materialize


def ingest_audit(files: DataFrame) -> DataFrame:
    """Count accepted and rejected records per CSV file, with totals for the month in its name.

    Counts are of parsed records, so a record with a quoted line break is counted once.
    """
    file_counts = materialize(
        with_page_id(count_records(filter_csv_files(files), "content", ["file_name"]))
    )
    # Safe to broadcast: four-digit years limit this to 120,000 rows.
    monthly_totals = file_counts.groupBy("year", "month").agg(
        count("*").alias("month_pages"), F.sum("records").alias("month_records")
    )
    return file_counts.join(
        broadcast(monthly_totals), ["year", "month"], "left"
    ).select(
        "file_name",
        *PAGE_ID_COLUMNS,
        "records",
        "rejected",
        "month_pages",
        "month_records"
    )


def header_drift_audit(files: DataFrame) -> DataFrame:
    """Return each position where a CSV file's header differs from the landing schema.

    Fields are read by position, so a `moved`, `missing` or `extra` column shifts values silently.
    """
    expected_header = lit(list(LANDING_COLUMNS))
    headers = select_with_barrier(
        filter_csv_files(files),
        "file_name",
        expected_header.alias("expected"),
        header_fields(col("content")).alias("found"),
    )
    expected = col("expected")
    found = col("found")
    fields = (
        headers.filter(expected != found)
        .select(
            "file_name", posexplode(arrays_zip(expected, found)).alias("index", "pair")
        )
        .select(
            "file_name", (col("index") + 1).cast("bigint").alias("position"), "pair.*"
        )
    )
    drift_type = (
        when(found.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .when(found.isin(*LANDING_COLUMNS), "moved")
        .otherwise("renamed")
    )
    return fields.filter(~expected.eqNullSafe(found)).withColumn("kind", drift_type)


def source_landing_reconciliation(source: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the landing files against the source and return the mismatched request keys.

    A key is `missing` if nothing landed although it was created in a month that has pages,
    `withdrawn` if the source no longer has it, `different` if a landed record matches no source
    record, and `repeated` if it has more landed rows than source rows.
    """
    key = to_bigint(col("unique_key")).alias(KEY)
    digest = row_digest(LANDING_COLUMNS).alias("digest")

    # Safe to broadcast: four-digit years limit this to 120,000 rows.
    landed_months = (
        filter_page_files(files.select("file_name"))
        .select(
            make_date("year", "month", lit(1)).alias("month"), lit(True).alias("due")
        )
        .distinct()
    )
    month = truncate_to_month(to_timestamp(col("created_date"))).alias("month")
    source_digests = source.select(key, digest, month).join(
        broadcast(landed_months), "month", "left"
    )
    landed_digests = accepted(parse_files(files)).select(
        key, digest, lit(True).alias("landed")
    )
    all_digests = source_digests.drop("month").unionByName(
        landed_digests, allowMissingColumns=True
    )

    source_rows = col("source_rows")
    landed_rows = col("landed_rows")
    key_counts = (
        select_with_barrier(all_digests, "*")
        .filter(col(KEY).isNotNull())
        .groupBy(KEY, "digest")
        .agg(
            count_if(col("landed").isNull()).alias("source_rows"),
            count("landed").alias("landed_rows"),
            bool_or("due").alias("due"),
        )
        .groupBy(KEY)
        .agg(
            F.sum(source_rows).alias("source_rows"),
            F.sum(landed_rows).alias("landed_rows"),
            bool_or("due").alias("due"),
            bool_or(source_rows == 0).alias("unmatched"),
        )
    )
    mismatch_type = (
        when((landed_rows == 0) & col("due"), "missing")
        .when(source_rows == 0, "withdrawn")
        .when(col("unmatched"), "different")
        .when(landed_rows > source_rows, "repeated")
    )
    results = key_counts.select(
        KEY, mismatch_type.alias("verdict"), source_rows, landed_rows
    )
    return results.filter(col("verdict").isNotNull())
