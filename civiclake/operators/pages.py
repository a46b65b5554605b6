"""Parsing of CSV pages stored as DataFrame rows, from landing files or portal responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from civiclake.algorithms.frames import select_with_barrier
from civiclake.functions.csv_text import (
    data_records,
    is_overlong,
    needs_escaping,
    parse_record,
)
from civiclake.schema import LANDING_COLUMNS

# Maximum number of records per portal request and per landing file.
PAGE_SIZE = 50_000

PAGE_ID_COLUMNS = ("year", "month", "page_offset")
PARSE_STATUSES = ("accepted", "rejected")

_PAGE_NAME_PATTERN = (
    r"\Arequests_((?!0000)[0-9]{4})_(0[1-9]|1[0-2])_offset_(0|[1-9][0-9]{0,17})\.csv\z"
)


def page_name() -> Column:
    """Build a page's file name from its `year`, `month` and `page_offset`."""
    year = lpad("year", 4, "0")
    month = lpad("month", 2, "0")
    stem = concat_ws("_", lit("requests"), year, month, lit("offset"), "page_offset")
    return concat(stem, lit(".csv"))


def with_page_id(files: DataFrame) -> DataFrame:
    """Add year, month and offset from names like `requests_2024_03_offset_0.csv`, else nulls."""
    return files.withColumns(
        {
            name: nullif(
                regexp_extract("file_name", _PAGE_NAME_PATTERN, group), lit("")
            ).cast("long")
            for group, name in enumerate(PAGE_ID_COLUMNS, start=1)
        }
    )


def page_month() -> Column:
    """Extract the month from `file_name`, e.g. `2024-03`; null if it is not a page file name."""
    name = col("file_name")
    return when(
        name.rlike(_PAGE_NAME_PATTERN),
        regexp_replace(name, _PAGE_NAME_PATTERN, "$1-$2"),
    )


def filter_page_files(files: DataFrame) -> DataFrame:
    """Keep files that match the page naming pattern and add their year, month and offset."""
    return with_page_id(files.filter(col("file_name").rlike(_PAGE_NAME_PATTERN)))


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep files with a `.csv` extension, all of which belong to the landing table."""
    return files.filter(col("file_name").endswith(".csv"))


def parse_pages(
    pages: DataFrame, text_column: str, passthrough: Sequence[str]
) -> DataFrame:
    """Parse pages into one row per record: `passthrough`, 41 string columns and `rejected_record`.

    The header is skipped and fields map by position. A record with a value beyond the 41st field
    may be misaligned, so its raw text is stored in `rejected_record`, which is otherwise null.
    """
    record = col("record")
    escaped = col("escaped")
    return (
        pages.select(
            *passthrough, explode(data_records(col(text_column))).alias("record")
        )
        .withColumn("escaped", needs_escaping(record))
        .select("*", inline(array(parse_record(record, escaped))))
        .withColumn("overlong", col("misfit").isNotNull() & is_overlong(record))
        .selectExpr(
            *passthrough,
            *(
                f"if(escaped, url_decode({name}), {name}) AS {name}"
                for name in LANDING_COLUMNS
            ),
            "if(overlong, record, NULL) AS rejected_record",
        )
    )


def parse_files(files: DataFrame, *passthrough: str) -> DataFrame:
    """Apply `parse_pages` to the `content` of every CSV file, keeping its `file_name`."""
    return parse_pages(filter_csv_files(files), "content", ["file_name", *passthrough])


def parse_status() -> Column:
    """Label a record with one of `PARSE_STATUSES`. Partition by it to write both in one pass."""
    return when(col("rejected_record").isNull(), PARSE_STATUSES[0]).otherwise(
        PARSE_STATUSES[1]
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that fit the landing schema."""
    return parsed.filter(col("rejected_record").isNull()).drop("rejected_record")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected records as raw text, with the columns that identify their source."""
    return parsed.filter(col("rejected_record").isNotNull()).drop(*LANDING_COLUMNS)


def count_records(pages: DataFrame, text_column: str, keys: Sequence[str]) -> DataFrame:
    """Count accepted (`records`) and `rejected` records by `keys`, without parsing their fields."""
    records = pages.select(
        *keys, explode_outer(data_records(col(text_column))).alias("record")
    )
    record_flags = select_with_barrier(
        records, *keys, is_overlong(col("record")).alias("overlong")
    )
    return record_flags.groupBy(*keys).agg(
        count_if(~col("overlong")).alias("records"),
        count_if("overlong").alias("rejected"),
    )
