"""HTTP client for the open-data portal's paginated CSV API. Requests run on the executors."""

import csv
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from http.client import HTTPException
from itertools import count
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from civiclake.operators.pages import PAGE_SIZE, parse_pages
from civiclake.schema import LANDING_COLUMNS
from civiclake.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PortalError(OSError):
    """Raised when the portal does not return a valid page of service requests."""


def http_get(url: str, timeout: float) -> str:
    """Send a GET request and return the response body. Raise unless the status is 200."""
    with urlopen(url, timeout=timeout) as response:
        if response.status != 200:
            raise PortalError(f"status {response.status}")
        return response.read().decode("utf-8-sig")


@dataclass(frozen=True)
class Portal:
    """Client for a CSV endpoint supporting `$select`, `$where`, `$order`, `$limit` and `$offset`.

    `order` must be a unique sort key, or pages could overlap; `:id` is the row ID that such
    portals provide. `connections` limits the number of concurrent requests. `get` sends a single
    request; override it to add authentication or a proxy.
    """

    url: str
    page_size: int = PAGE_SIZE
    timeout: float = 120
    attempts: int = 4
    first_pause: float = 2
    connections: int = 16
    order: str = ":id"
    get: Callable[[str, float], str] = http_get

    def page_url(self, day: date, offset: int) -> str:
        """Build the URL for one page of the records created on `day`."""
        start, end = day, day + timedelta(days=1)
        query = {
            "$select": ",".join(LANDING_COLUMNS),
            "$where": f"created_date >= '{start}T00:00:00' AND created_date < '{end}T00:00:00'",
            "$order": self.order,
            "$limit": self.page_size,
            "$offset": offset,
        }
        return self.url + ("&" if "?" in self.url else "?") + urlencode(query)

    def pages(self, day: date) -> Iterator[str]:
        """Yield each CSV page of the records created on `day`, stopping at the first empty page."""
        for offset in count(0, self.page_size):
            body = self._fetch_page(self.page_url(day, offset))
            if body is None:
                return
            yield body

    def _fetch_page(self, url: str) -> str | None:
        """Fetch a page, retrying with exponential backoff. Return None if it has no records."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            try:
                body = self.get(url, self.timeout)
                header, _, records = body.partition("\n")
                if body and tuple(next(csv.reader([header]))) != LANDING_COLUMNS:
                    raise PortalError(
                        "the reply does not start with the requested header"
                    )
                return body if records.strip("\r\n") else None
            except (OSError, HTTPException) as error:
                last_error = error
        raise PortalError(f"gave up on {url}: {last_error}") from last_error


def read_portal(portal: Portal, days_df: DataFrame) -> DataFrame:
    """Fetch and parse the records created on each `day`, keeping `day` as an output column.

    Each day is paginated separately to keep offsets small. Only the fetch stage is limited by
    `portal.connections`; pages are then repartitioned across all tasks for parsing. Overlong
    records are flagged as in `parse_pages`. The result is materialized to avoid refetching. The
    job fails if any page exhausts its retries.
    """

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for day in batch["day"].to_pylist():
                for page_index, body in enumerate(portal.pages(day)):
                    yield pa.record_batch(
                        {"day": [day], "page": [page_index], "body": [body]}
                    )

    pages_df = (
        days_df.repartition(portal.connections, "day")
        .mapInArrow(fetch_pages, "day date, page bigint, body string")
        .repartition("day", "page")
    )
    return materialize(parse_pages(pages_df, "body", ["day"]))
