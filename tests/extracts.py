"""Test extract builders. All added values are synthetic, including corrupt and adversarial ones."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from civiclake.schema import LANDING_COLUMNS
from civiclake.sources.extract import TABLES


def _parse_value_pool(values: str) -> list[str | None]:
    return [None, *values.split("|")]


EDGE_CASE_TEXTS = _parse_value_pool(
    '| |N/A|UNKNOWN|Unspecified|OTHER|unspecified|"|""|,|\\|a\\|\\"|\n|\r|a\r\nb|end\r|\tpad '
    "|#first|null|o'BRAY's 5TH walk-in|ÉTAGE(ébène)|двор_дом|路灯 🚧|\ufeffmark|nul\0byte|～"
    "|Não informado|non\uffffcharacter|a\u2028b|\x85\x1c\x0b|\\N|$1"
)
EDGE_CASE_TIMESTAMPS = _parse_value_pool(
    "|2024|10:11:12|2024-02-30|2024-03-05T24:00:00|2024-03-05T10:11|2024-3-5|0000-01-01"
    "| 2024-03-05 10:11:12 |\t2024-03-05|2024-02-29T23:30:00-05:00|2024-04-01T00:30:00+02:00"
    "|2024-06-14T23:59:59.999999|2024-06-15|2024-12-31T00:00:00Z|2025-01-01"
    "|2025-01-01T00:00:00.000001|2201-01-01T00:00:00.000"
)
ANCIENT_TIMESTAMPS = [
    "1899-12-31T19:00:00.000",
    "1900-12-31T23:59:59.999999",
    "1901-01-01",
]
EDGE_CASE_NUMBERS = _parse_value_pool(
    "|0|-7|007|+7| 7 |7\n|7.0|1e3|.5|1e999|NaN|1.5d|７|9223372036854775807|1_0"
)
TYPES = _parse_value_pool(
    "Rodent|RODENT|Rodents|Rodnt|\xa0Rodent|Rodént|Noise|Noise|Noise|Gas|Gaps| ab |a b|A/C|EVAL(x)"
)
STATUSES = _parse_value_pool(
    "Closed|Closed|Closed - Testing|CLOSED|Open|Open |Assigned|Cancel|Unspecified|"
)

_START = datetime(2023, 12, 25)


def write_empty_extract(source_dir: Path, output_dir: Path) -> Path:
    for name in TABLES:
        table = parquet.read_table(source_dir / f"{name}.parquet")
        parquet.write_table(table.slice(0, 0), output_dir / f"{name}.parquet")
    return output_dir


def write_edge_case_extract(source_dir: Path, output_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    requests = [make_edge_case_record(rng) for _ in range(500)]
    requests += rng.choices(requests, k=60) + [{}]
    requests += [
        {"created_date": outlier} for outlier in ("1969-12-31T23:00:00", "9999-12-20")
    ]
    extra_rows_by_table = {
        "service_requests": requests,
        "request_updates": _make_updates(rng),
        "landing_files": _files(rng, requests),
        "backfill_runs": _make_runs(),
        "page_replies": _make_replies(rng, requests),
    }
    for name, rows in extra_rows_by_table.items():
        table = parquet.read_table(source_dir / f"{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        parquet.write_table(extended, output_dir / f"{name}.parquet")
    return output_dir


def make_edge_case_record(rng: random.Random) -> dict[str, str | None]:
    """Build a record on coarse time and coordinate grids, so gaps often hit thresholds exactly."""

    def maybe_inject_edge_case(
        value: object, edge_cases: list[str | None]
    ) -> str | None:
        return str(value) if rng.random() < 0.85 else rng.choice(edge_cases)

    created = _START + timedelta(
        hours=12 * rng.randrange(90), microseconds=rng.random() < 0.2
    )
    closed = created + timedelta(days=rng.choice([-1, 0, 0.5, 7, 7.5, 8, 30, 30.5, 31]))
    return {name: rng.choice(EDGE_CASE_TEXTS) for name in LANDING_COLUMNS} | {
        "unique_key": maybe_inject_edge_case(
            rng.choice([7, rng.randrange(400), rng.randrange(400)]), EDGE_CASE_NUMBERS
        ),
        "created_date": maybe_inject_edge_case(
            created.isoformat(), EDGE_CASE_TIMESTAMPS
        ),
        "closed_date": maybe_inject_edge_case(
            closed.isoformat(), EDGE_CASE_TIMESTAMPS + ANCIENT_TIMESTAMPS
        ),
        "due_date": maybe_inject_edge_case(
            created + timedelta(days=7), EDGE_CASE_TIMESTAMPS + ANCIENT_TIMESTAMPS
        ),
        "resolution_action_updated_date": rng.choice(EDGE_CASE_TIMESTAMPS),
        "agency": maybe_inject_edge_case(
            rng.choice(["MPAT", "dwel"]), EDGE_CASE_TEXTS[:9]
        ),
        "complaint_type": rng.choice(TYPES),
        "status": rng.choice(STATUSES),
        "incident_zip": rng.choice(
            _parse_value_pool("83|00083|\u200383\n|123456|10001-1234|８３|")
        ),
        "bbl": maybe_inject_edge_case(
            rng.choice([1, rng.randrange(12)]), EDGE_CASE_NUMBERS
        ),
        "x_coordinate_state_plane": maybe_inject_edge_case(
            60 * rng.randrange(1, 20), EDGE_CASE_NUMBERS
        ),
        "y_coordinate_state_plane": maybe_inject_edge_case(
            1500 + 60 * rng.randrange(12), EDGE_CASE_NUMBERS
        ),
        "latitude": rng.choice(EDGE_CASE_NUMBERS),
    }


def format_csv_line(values: list[str | None], rng: random.Random) -> str:
    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        if value and not set(value) & set('",\r\n') and rng.random() < 0.5:
            return value
        return '"' + value.replace('"', '""') + '"'

    return ",".join(map(format_field, values))


def make_edge_case_page(
    rng: random.Random, records: list[dict], header: list | None = None
) -> str:
    """Build a CSV page with mixed line endings, blank lines, and some missing or extra fields."""
    lines = [format_csv_line(header or list(LANDING_COLUMNS), rng)]
    for record in records:
        values = [record.get(name) for name in LANDING_COLUMNS]
        variants = [values] * 6 + [
            values[:6],
            [*values, None, ""],
            [*values, None, "extra"],
        ]
        lines.append(format_csv_line(rng.choice(variants), rng))
    text = "".join(rng.choice(["\n", "\r\n", "\n\r\n"]) + line for line in lines)
    return text + rng.choice(["", "\n", "\r\n"])


def _make_updates(rng: random.Random) -> list[dict]:
    weeks = [_START + timedelta(days=7 * week) for week in range(12)]
    cutoffs = [
        datetime(2021, 6, 1),
        datetime(2023, 1, 1),
        datetime(2024, 10, 1),
        datetime(2025, 1, 1),
    ]
    updates = [
        {"update_id": 3 * i - 50, "fetched_at": rng.choice(weeks[: 2 + i // 20])}
        for i in range(240)
    ]
    updates += [
        {"update_id": 10**12 + i, "fetched_at": rng.choice(cutoffs)} for i in range(30)
    ]
    updates = [update | make_edge_case_record(rng) for update in updates]
    return updates + rng.choices(updates, k=40)


def _files(rng: random.Random, requests: list[dict]) -> list[dict]:
    def make_page(header: list | None = None) -> str:
        return make_edge_case_page(rng, rng.choices(requests, k=12), header)

    columns = list(LANDING_COLUMNS)
    contents = {
        "requests_2022_05_offset_0.csv": "",
        "requests_2022_05_offset_25.csv": make_page(),
        "requests_2022_06_offset_25.csv": make_page(columns[::-1]),
        "requests_2022_07_offset_0.csv": make_page([*columns, None, 'say "x", y']),
        "requests_2022_07_offset_30.csv": "\n\r\n",
        "requests_2015_01_offset_999999999999999999.csv": make_page(columns[:39]),
        "requests_2009_12_offset_0.csv": make_page(
            ["Unique_Key", " created_date", *columns[2:]]
        ),
        "requests_2022_13_offset_0.csv": make_page(),
        "requests_2022_08_offset_025.csv": make_edge_case_page(rng, []),
        "requests_2022_09_offset_0.CSV": make_page(),
        "_hidden.csv": make_page(),
        "../a b+c%20[d]:é*.csv": make_page(),
    }
    return [
        {"file_name": name, "stored_at": _START, "content": text}
        for name, text in contents.items()
    ]


def _make_runs() -> list[dict]:
    periods = [("1/1/2024", "1/3/2024")] * 12 + [
        ("31/12/2023", "01/01/2024"),
        ("15/5/2022", "2/8/2022"),
        ("29/02/2023", "01/04/2023"),
        ("01/01/0000", "01/02/2024"),
        (" 1/1/2024", "1/2/2024\n"),
        ("20/03/2024", "10/03/2024"),
    ]
    return [
        {"run_id": 1000 + i, "started_at": _START, "start_text": start, "end_text": end}
        for i, (start, end) in enumerate(periods)
    ]


def _make_replies(rng: random.Random, requests: list[dict]) -> list[dict]:
    def make_body() -> str | None:
        if rng.random() < 0.8:
            return make_edge_case_page(rng, rng.choices(requests, k=2))
        return rng.choice([None, "", make_edge_case_page(rng, [])])

    return [
        {
            "reply_id": 10**10 + i,
            "run_id": 1000 + rng.randrange(13),
            "load_month": rng.choice(["2024-01"] * 5 + ["2024-02"] * 5 + ["2024-1"]),
            "page_offset": rng.randrange(-1, 8),
            "page_limit": rng.choice([1, 2, 3] * 8 + [0, -1, 2**63 - 1]),
            "received_at": _START,
            "http_status": rng.choice([200] * 20 + [None, 500]),
            "body": make_body(),
        }
        for i in range(600)
    ]
