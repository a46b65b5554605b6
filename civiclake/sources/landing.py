"""The landing zone: CSV pages partitioned by creation month, and a ledger of completed months.

    <zone>/requests_2024_03_offset_0.csv    loose (top-level) pages written by external loaders
    <zone>/_loads/<load>/pages/year=2024/month=3/page_offset=0/*.csv
    <zone>/_loads/<load>/index/             record count per page, read back after writing
    <zone>/_loads/<load>/rejected/          quarantined overlong records from the portal
    <zone>/_ledger/                         date range and load ID for each month

Each load writes to a new folder and becomes visible only once committed to the ledger. Readers then
ignore the month's older pages, so replacing a month is atomic and deletes nothing.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    element_at,
    lit,
    split,
    substring_index,
)

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.functions.csv_text import READ_OPTIONS
from civiclake.functions.times import truncate_to_month
from civiclake.operators.pages import (
    PAGE_ID_COLUMNS,
    page_month,
    page_name,
    parse_files,
    with_page_id,
)
from civiclake.schema import LANDING_COLUMNS, LANDING_SCHEMA
from civiclake.sources.folders import list_files, read_files, stream_files
from civiclake.storage import Journal, make_folder, glob_paths, unique_name

_INDEX_SCHEMA = "year bigint, month bigint, page_offset bigint, records bigint"
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class LandedMonth:
    """A ledger entry for the stored date range [`start`, `end`) within one month.

    `skipped` lists the days of the month in that range that were not requested.
    `load` is the ID of the load folder containing the pages. Both `load` and `records` are None
    for a month that was registered from existing loose pages.
    """

    start: date
    end: date
    load: str | None = None
    records: int | None = None
    skipped: tuple[int, ...] = ()

    @property
    def month(self) -> date:
        return self.start.replace(day=1)

    @property
    def days(self) -> set[date]:
        """The dates in the range, excluding skipped days."""
        date_range = map(
            date.fromordinal, range(self.start.toordinal(), self.end.toordinal())
        )
        return {day for day in date_range if day.day not in self.skipped}

    def to_json(self) -> dict:
        return asdict(self) | {"start": str(self.start), "end": str(self.end)}

    @classmethod
    def from_json(cls, entry: dict) -> "LandedMonth":
        bounds = {name: date.fromisoformat(entry[name]) for name in ("start", "end")}
        return cls(**entry | bounds | {"skipped": tuple(entry.get("skipped", ()))})


class LandingZone:
    """The landing zone at `path`. Ingestion creates it; reads fail if it does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._ledger = Journal(spark, f"{self.path}/_ledger")

    @property
    def months(self) -> dict[date, LandedMonth]:
        """The ledger entries, keyed by the first day of each month."""
        entries = map(
            LandedMonth.from_json, (self._ledger.latest or {}).get("months", [])
        )
        return {entry.month: entry for entry in entries}

    def record(self, entries: Iterable[LandedMonth]) -> None:
        """Upsert completed months into the ledger."""
        months = self.months | {entry.month: entry for entry in entries}
        if months != self.months:
            self._ledger.commit(
                {"months": [months[month].to_json() for month in sorted(months)]}
            )

    def superseded_folders(self) -> list[str]:
        """Return load folders not referenced by the ledger, safe to delete while no job runs."""
        active_load_ids = {entry.load for entry in self.months.values()}
        load_folders = glob_paths(self.spark, self._load_folder("*"))
        return [
            folder
            for folder in load_folders
            if folder.rpartition("/")[2] not in active_load_ids
        ]

    def loose_files(self) -> DataFrame:
        """Return the `file_name` of every top-level CSV file in the landing zone."""
        return list_files(self.spark, self.path)

    def write_load(self, paged_df: DataFrame) -> str:
        """Write records with page ID columns to a new load, index it, and return the load ID.

        Each page is written as one file by one task. The load is not visible until it is
        committed with `record`.
        """
        load_id = unique_name()
        folder = self._load_folder(load_id)
        writer = (
            paged_df.selectExpr(*LANDING_COLUMNS, *PAGE_ID_COLUMNS)
            .repartition(*PAGE_ID_COLUMNS)
            .write
        )
        writer.options(**_WRITE_OPTIONS).partitionBy(*PAGE_ID_COLUMNS).csv(
            f"{folder}/pages"
        )
        # Only record counts are needed here, for which Spark's built-in CSV reader is fastest.
        reader = self.spark.read.schema(LANDING_SCHEMA).options(
            **READ_OPTIONS, lineSep="\n"
        )
        records_df = reader.csv(
            f"{folder}/pages", header=True, multiLine=True, recursiveFileLookup=True
        )
        counts_df = (
            records_df.select("_metadata.file_path").groupBy("file_path").count()
        )
        index_df = (
            _parse_page_path(counts_df)
            .groupBy(*PAGE_ID_COLUMNS)
            .agg(F.sum("count").alias("records"))
        )
        index_df.write.parquet(f"{folder}/index")
        return load_id

    def quarantine(self, load_id: str, rejected_df: DataFrame) -> None:
        """Write a load's rejected rows (`day`, `rejected_record`) to its quarantine folder."""
        rejected_df.hint("rebalance").write.parquet(
            f"{self._load_folder(load_id)}/rejected"
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined records from each month's current load."""
        active_load_months = [
            f"{entry.load}/{month}" for month, entry in self.months.items()
        ]
        folders = glob_paths(self.spark, f"{self._load_folder('*')}/rejected")
        rejected_df = self.spark.read.schema(
            "day date, rejected_record string"
        ).parquet(*folders)
        load_id = element_at(split("_metadata.file_path", "/"), -3)
        return rejected_df.filter(
            concat_ws("/", load_id, truncate_to_month("day")).isin(active_load_months)
        )

    def load_index(self, load_id: str) -> DataFrame:
        """Return the number of `records` read back from each page of a load."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self._load_folder(load_id)}/index"
        )

    def page_report(self) -> DataFrame:
        """Return per-page record counts and monthly totals from each month's current load."""
        entries = [entry for entry in self.months.values() if entry.records]
        ledger_df = create_local_dataframe(
            self.spark,
            [(e.load, e.start.year, e.start.month, e.records) for e in entries],
            "load string, year bigint, month bigint, month_records bigint",
        )
        index_dfs = [
            self.load_index(load_id).withColumn("load", lit(load_id))
            for load_id in sorted({entry.load for entry in entries})
        ] or [create_local_dataframe(self.spark, [], f"{_INDEX_SCHEMA}, load string")]
        return (
            reduce(DataFrame.union, index_dfs)
            .join(ledger_df, ["load", "year", "month"])
            .select(*PAGE_ID_COLUMNS, "records", "month_records")
        )

    def read(self) -> DataFrame:
        """Read all current records, with their file name, page ID and `rejected_record`."""
        return parse_files(with_page_id(self.files()), *PAGE_ID_COLUMNS)

    def files(self) -> DataFrame:
        """Return the `file_name` and `content` of every current file."""
        loose_files_df = self.still_current(read_files(self.spark, self.path))
        return loose_files_df.union(self.loaded_files(self.months.values()))

    def stream(self) -> DataFrame:
        """Stream incoming loose files, plus a row with an empty `file_name` per ledger commit."""
        make_folder(self.spark, f"{self.path}/_ledger")
        reader = self.spark.readStream.option("pathGlobFilter", "*.json")
        commits_df = reader.text(f"{self.path}/_ledger", wholetext=True).select(
            lit(""), "value"
        )
        return stream_files(self.spark, self.path).union(commits_df)

    def still_current(self, loose_files_df: DataFrame) -> DataFrame:
        """Filter out loose pages whose month has been superseded by a load."""
        loaded_months = [
            str(month)[:7] for month, entry in self.months.items() if entry.load
        ]
        return loose_files_df.filter(~page_month().isin(loaded_months).eqNullSafe(True))

    def loaded_files(self, months: Iterable[LandedMonth]) -> DataFrame:
        """Read the `file_name` and `content` of these months' pages from their load folders."""
        folders = [
            f"{self._load_folder(e.load)}/pages/year={e.start.year}/month={e.start.month}"
            for e in months
            if e.records
        ]
        if not folders:
            return create_local_dataframe(
                self.spark, [], "file_name string, content string"
            )
        pages_df = self.spark.read.text(
            folders, wholetext=True, recursiveFileLookup=True
        )
        files_df = _parse_page_path(
            pages_df.select("_metadata.file_path", col("value").alias("content"))
        )
        return files_df.select("file_name", "content")

    def _load_folder(self, load_id: str) -> str:
        return f"{self.path}/_loads/{load_id}"


def _parse_page_path(df: DataFrame) -> DataFrame:
    """Replace `file_path` with the year, month, page offset and file name derived from it."""

    def extract_partition_value(name: str) -> Column:
        return substring_index(substring_index("file_path", f"/{name}=", -1), "/", 1)

    page_columns = {
        name: extract_partition_value(name).cast("bigint") for name in PAGE_ID_COLUMNS
    }
    return (
        df.withColumns(page_columns)
        .withColumn("file_name", page_name())
        .drop("file_path")
    )
