"""Expressions for parsing a column that holds the text of a whole CSV page.

Portal pages mix LF and CRLF, contain quoted line breaks and vary in field count. Spark's file
reader infers one line ending per file and rewrites it inside quoted values, so this module splits
pages into records and parses each one with `from_csv`.
"""

from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_csv,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_substr,
    replace,
    transform,
    when,
)

from civiclake.schema import LANDING_COLUMNS

# An unquoted empty field is always read as null. Setting `nullValue` to a sentinel that never
# occurs in the data preserves quoted empty fields as empty strings.
READ_OPTIONS = {"escape": '"', "nullValue": "\uffff null \uffff"}

# Every repetition is possessive or atomic, so matching is linear and needs no stack.
_QUOTED_PATTERN = r'(?:"(?>[^"]*)")++'
_RECORD_PATTERN = rf'(?:(?>[^"\r\n]+)|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?>[^,]*)"
_LINE_ENDINGS_PATTERN = r"(?:\r?\n)*+"
_ONLY_EMPTY_FIELDS_PATTERN = r'(?:(?:"")?,)*+(?:"")?\z'
_EXTRA_FIELDS_PATTERN = rf"\A(?:{_FIELD_PATTERN},){{{len(LANDING_COLUMNS)}}}+(?!{_ONLY_EMPTY_FIELDS_PATTERN})"


def data_records(page: Column) -> Column:
    """Return the records after the header as an array of strings, skipping empty lines."""
    records = regexp_extract_all(page, lit(_RECORD_PATTERN), 0)
    return F.slice(records, 2, octet_length(page))


def has_data_records(page: Column) -> Column:
    """Check for data after the header without scanning the whole page. Never returns null."""
    has_data_pattern = (
        rf"(?s)\A{_LINE_ENDINGS_PATTERN}{_RECORD_PATTERN}{_LINE_ENDINGS_PATTERN}."
    )
    return coalesce(page.rlike(has_data_pattern), lit(False))


def header_fields(page: Column) -> Column:
    """Return all fields of the page's first record, or null if the page has no records."""
    return transform(raw_fields(regexp_substr(page, lit(_RECORD_PATTERN))), unquote)


def raw_fields(record: Column) -> Column:
    """Split a record into all of its fields, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def needs_escaping(record: Column) -> Column:
    """Check whether the record has a character that Spark's CSV parser treats as a terminator."""
    return record.contains("\0") | record.contains("\uffff")


def parse_record(record: Column, should_escape: Column) -> Column:
    """Parse a record by position into a struct of landing columns, padding short ones with nulls.

    Values are percent-encoded where `should_escape` is true. The additional `misfit` field is the
    corrupt record column, which is null unless the field count does not match the schema.
    """
    encoded = record
    for character in "%+\0\uffff":
        encoded = replace(encoded, lit(character), lit(quote(character)))
    schema = ", ".join(f"{name} string" for name in (*LANDING_COLUMNS, "misfit"))
    options = {**READ_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return from_csv(when(should_escape, encoded).otherwise(record), schema, options)


def is_overlong(record: Column) -> Column:
    """Check whether a record has a non-empty field beyond the landing schema's columns."""
    return record.rlike(_EXTRA_FIELDS_PATTERN)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `raw_fields` element and unescape doubled quotes."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
