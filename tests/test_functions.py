"""Test column functions against hand-computed results. Malicious inputs are synthetic."""

import random
import re
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.functions import casts, cleaning, text
from civiclake.functions.numbers import rounded_mean
from civiclake.functions.times import DAY, time_bucket
from civiclake.operators.layers import build_fact_rows, landing_to_staging
from civiclake.operators.outcomes import outcome_kind
from civiclake.plans.inputs import AS_OF
from tests.support import landing, collect_sorted_rows, settings


def null_cases(*values):
    return dict.fromkeys([None, *values])


CASES = {
    casts.to_bigint: {"12": 12, " 007 ": 7, "+5": 5, "-9223372036854775808": -(2**63)}
    | null_cases("", "12.7", "1e3", "SR-1", "\t1", "1\n", "１", "9223372036854775808"),
    casts.to_double: {"-73.9": -73.9, " 1e2 ": 100.0, ".5": 0.5, "5.": 5.0}
    | null_cases("", ".", "1,5", "1.5d", "NaN", "Infinity", "1e999", "0x1p3"),
    casts.to_timestamp: {
        "2024-03-05T10:11:12.000": datetime(2024, 3, 5, 10, 11, 12),
        " 2024-03-05 10:11:12.25Z ": datetime(2024, 3, 5, 10, 11, 12, 250000),
        "2024-02-29T23:30:00-05:00": datetime(2024, 3, 1, 4, 30),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
    }
    | null_cases(
        "",
        "2024",
        "10:11:12",
        "2023-02-29",
        "0000-01-01",
        "2024-3-5",
        "2024-03-05T10:11",
    )
    | null_cases(
        "2024-03-05T24:00:00", "2024-03-05T10:11:60", "2024-03-05T10:11:12.1234567"
    ),
    casts.day_month_year: {
        "5/3/2024": date(2024, 3, 5),
        "29/02/2024": date(2024, 2, 29),
    }
    | null_cases("", "31/11/2023", "06/06/22", "2024-01-01", " 5/3/2024", "5/3/2024\n"),
    text.trim_whitespace: {"\xa0\t a  b\u2003\n": "a  b", " \n": "", None: None},
    cleaning.clean_agency: {"dwel": "DWEL", "unknown": "UNKNOWN", "": ""}
    | dict.fromkeys([None, "N/A", "Unspecified", "UNKNOWN"], "NÃO INFORMADO"),
    cleaning.clean_borough: {"PELLUM ISLE": "Pellum Isle", "UNSPECIFIED": "Unspecified"}
    | dict.fromkeys([None, "", "N/A", "Unspecified", "UNKNOWN"], "Não informado"),
    cleaning.clean_channel: {"PHONE": "Phone", "other": "Other", None: None}
    | dict.fromkeys(["", "OTHER", "N/A", "Unspecified", "UNKNOWN"], "Não informado"),
    cleaning.clean_complaint_type: {" RODENT ": " Rodent ", "gas": "Gas", "a b": "A B"}
    | {"xphp": "Xphp"}
    | null_cases(
        "",
        "\xa0ab ",
        "🚧🚧",
        "HEAT/HOT WATER",
        "EVAL(x)",
        "compile(",
        "x.PHP",
        "&quot;x",
    ),
    cleaning.validate_zip: {" 11368\n": "11368", "00083": "00083", "83": "83"}
    | null_cases("", "10001-1234", "123456", "N/A", "10 01", "５８"),
    cleaning.fill_and_title_case: {
        None: "Não Informado",
        "": "",
        "N/A": "N/A",
        "walk-in (rear) door": "Walk-In (Rear) Door",
        "o'neil's 5TH ave": "O'neil's 5th Ave",
        " ÉTAGE\néTÉ, x ": " Étage\nÉté, X ",
    },
    outcome_kind: {
        "The office REPAIRED the lamp.": "fixed",
        "The lamp was not fixed; work is scheduled.": "repair planned",
        "We were unable to gain access. Note: the tenant says it is fixed.": "no access",
        "Officers found no evidence of the problem.": "nothing found",
        "We could not find the address.": "not located",
        "The caller sounded refined.": "other",
    }
    | dict.fromkeys([None, "", "N/A"], "no text"),
}


def apply(spark, rule, values):
    df = create_local_dataframe(spark, zip(values), "text string")
    return dict(
        collect_sorted_rows(df.select("text", rule(col("text")).alias("result")))
    )


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    assert apply(spark, rule, CASES[rule]) == CASES[rule]


def test_fuzzed_iso_timestamps_parse_only_if_well_formed(spark):
    rng = random.Random(0)
    values = set()
    for _ in range(40_000):
        characters = list("2024-03-05T10:11:12")
        for _ in range(rng.randint(1, 4)):
            del characters[rng.randrange(19)]
            characters.insert(rng.randrange(19), rng.choice("0012-+:.T Z\t"))
        values.add("".join(characters) + ".000")

    def parse_timestamp(value):
        if re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d\.000", value):
            with suppress(ValueError):
                return datetime.fromisoformat(value)

    values.add("0000-03-05T10:11:12.000")
    assert apply(spark, casts.to_timestamp, values) == {
        v: parse_timestamp(v) for v in values
    }


def test_complaint_type_blocklist_is_configurable(spark):
    def allow_all(column):
        return cleaning.clean_complaint_type(column, blocked=[])

    assert apply(spark, allow_all, ["HEAT/HOT WATER"]) == {
        "HEAT/HOT WATER": "Heat/Hot Water"
    }


@pytest.mark.parametrize("icu", ["true", "false"])
def test_title_case_handles_any_unicode_plane_with_or_without_icu(spark, icu):
    expected = {
        "\U00010428\U00010400 \U0001e922\U0001e900": "\U00010400\U00010428 \U0001e900\U0001e922",
        "\u01c6A-\u01c5a": "\u01c4a-\u01c4a",
        "ßA": "ßa",
        "o'BRAY's 5TH 'x": "O'bray's 5th 'x",
    }
    with settings(spark, {"spark.sql.icu.caseMappings.enabled": icu}):
        assert apply(spark, text.title_case, expected) == expected


def test_title_case_matches_reference_and_is_idempotent(spark):
    rng = random.Random(0)
    alphabet = text.WORD_DELIMITERS + "   aaabBBéÉдД路🚧'09=`\xa0" * 2
    values = {"".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(5000)}
    word_start = re.compile(f"(?s)(?:^|(?<=[ {re.escape(text.WORD_DELIMITERS)}])).")
    expected = {
        v: word_start.sub(lambda match: match[0].upper(), v.lower()) for v in values
    }

    assert apply(spark, text.title_case, values) == expected
    assert (
        apply(spark, lambda column: text.title_case(text.title_case(column)), values)
        == expected
    )


def test_row_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        ('a","', ""),
    ]
    df = create_local_dataframe(spark, pairs, "one string, two string")
    assert df.select(text.row_digest(df.columns)).distinct().count() == len(pairs)


def test_rounded_mean_uses_exact_half_up_rounding(spark):
    df = create_local_dataframe(
        spark, [(201, 200), (1, 3), (None, 0), (2**62, 2**61)], "t long, n long"
    )
    means_df = df.select(rounded_mean(col("t"), col("n")))
    assert collect_sorted_rows(means_df) == [(None,), (0.33,), (1.01,), (2.0,)]


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    def to_day_bucket(column):
        return time_bucket(casts.to_timestamp(column), DAY)

    expected = {"1969-12-31": -1, "1969-12-31T23:59:59": -1, "1970-01-01": 0}
    assert apply(spark, to_day_bucket, expected) == expected


# Inputs: status, created time, closed time.
# Expected: status group, staging speed category, days to resolve, trusted speed category.
SPEED_CASES = [
    ("Closed", "2024-01-01 10", "2024-01-08 10", "Resolvido", "Rápida", 7, "Rápida"),
    ("Closed", "2024-01-01 23", "2024-01-09 01", "Resolvido", "Média", 7, "Rápida"),
    (
        "Closed - Testing",
        "2024-01-01 10",
        "2024-01-31 10",
        "Resolvido",
        "Média",
        30,
        "Média",
    ),
    ("Closed", "2024-01-01 23", "2024-02-01 01", "Resolvido", "Lenta", 30, "Média"),
    ("Closed", "2024-01-01 10", "2024-02-01 10", "Resolvido", "Lenta", 31, "Lenta"),
    ("Closed", "2024-01-01 10", None, "Resolvido", "Lenta", 0, "Rápida"),
    ("Closed", "2024-01-01 10", "2023-12-30 10", "Resolvido", "Rápida", 0, "Rápida"),
    ("Closed", "2024-01-01 10", "2201-01-01 00", "Resolvido", "Lenta", 0, "Rápida"),
    ("Closed", None, "1900-01-01 00", "Resolvido", "Lenta", 0, "Rápida"),
    ("Closed", None, "2024-01-03 10", "Resolvido", "Lenta", None, "Lenta"),
    ("Open", "2024-01-01 10", None, "Em andamento", "Em andamento", 0, "Rápida"),
    (
        "Cancelled",
        "2024-01-01 10",
        "2024-02-10 10",
        "Cancelado",
        "Cancelado",
        40,
        "Lenta",
    ),
    (
        "Unspecified",
        "2024-01-01 10",
        None,
        "Não especificado",
        "Não especificado",
        0,
        "Rápida",
    ),
    (
        "CLOSED",
        "2024-01-01 10",
        "2024-01-09 10",
        "Em andamento",
        "Não especificado",
        8,
        "Média",
    ),
    (None, "2024-01-01 10", None, "Em andamento", "Não especificado", 0, "Rápida"),
]


def test_status_group_and_resolution_speed_categories(spark):
    records = [
        {
            "unique_key": key,
            "status": status,
            "created_date": created and f"{created}:00:00",
            "closed_date": closed and f"{closed}:00:00",
        }
        for key, (status, created, closed, *_) in enumerate(SPEED_CASES)
    ]
    staging_df = landing_to_staging(landing(spark, *records)).withColumn(
        "own", col("categoria_tempo_resolucao")
    )
    categories_df = build_fact_rows(staging_df, AS_OF, "own").select(
        "chave_unica",
        "status_reclamacao",
        "own",
        "dias_para_resolver",
        "categoria_tempo_resolucao",
    )
    assert collect_sorted_rows(categories_df) == [
        (key, *case[3:]) for key, case in enumerate(SPEED_CASES)
    ]
