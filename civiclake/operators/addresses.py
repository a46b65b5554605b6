"""Entity resolution for spelling variants of addresses and intersections.

Addresses are matched exactly after normalization. Street names that differ by one letter are often
different streets, so fuzzy matching is not used.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    create_map,
    initcap,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from civiclake import labels
from civiclake.algorithms.frames import select_with_barrier
from civiclake.algorithms.joins import lookup_join
from civiclake.functions.aggregates import most_frequent, sum_if
from civiclake.functions.cleaning import PLACEHOLDERS
from civiclake.operators.reports import count_by
from civiclake.storage import materialize

# Common abbreviations of street suffixes and leading directionals.
STREET_TYPES = {
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "BLVD": "BOULEVARD",
    "CT": "COURT",
    "DR": "DRIVE",
    "HWY": "HIGHWAY",
    "LN": "LANE",
    "PKWY": "PARKWAY",
    "PL": "PLACE",
    "RD": "ROAD",
    "SQ": "SQUARE",
    "ST": "STREET",
    "TER": "TERRACE",
}
DIRECTIONALS = {"N": "NORTH", "E": "EAST", "S": "SOUTH", "W": "WEST"}

_ADDRESS_COLUMNS = ("endereco_incidente", "intersecao_rua_1", "intersecao_rua_2")
_ZIP_COLUMN = "cep_incidente_padrao"
_UNIT_PATTERN = r"(?:[ ,](?:FLAT|APT|APARTMENT|UNIT|SUITE|FLOOR)\.? |#) ?(?:[A-Z]|[A-Z]?[0-9][\w-]*) ?\z"
_HOUSE_NUMBER_PATTERN = r"\A0*([0-9]+(?:-[0-9]+)?[A-Z]?) "
_INTERSECTION_SEPARATOR_PATTERN = r" ?[&@] ?| (?:/|AND|AT) "
_ORDINAL_PATTERN = r"\b0*([0-9]+)(?:ST|ND|RD|TH)\b"


def with_normalized_place(requests: DataFrame) -> DataFrame:
    """Add `place`, the request's normalized location, and its `place_kind`.

    In order of precedence, the kind is a numbered `address`, a `corner` from the address field or
    the two intersection fields, or a `street` alone. Normalization ignores case, whitespace,
    punctuation, abbreviations, ordinals, unit numbers and the order of intersecting streets. Both
    columns are null if no location is given.
    """
    cleaned = select_with_barrier(
        requests,
        "*",
        *(
            _normalize_address_text(col(name)).alias(f"_{name}")
            for name in _ADDRESS_COLUMNS
        ),
    )
    address, street_1, street_2 = (col(f"_{name}") for name in _ADDRESS_COLUMNS)
    address_parts = split(address, _INTERSECTION_SEPARATOR_PATTERN)
    is_intersection = size(address_parts) == 2
    street_name = regexp_replace(address, _HOUSE_NUMBER_PATTERN, "")
    # In "5 AVENUE" the number is part of the street name, not a house number.
    has_house_number = (
        (street_name != address)
        & ~is_intersection
        & ~street_name.isin(*STREET_TYPES, *STREET_TYPES.values())
    )
    cross_streets = when(is_intersection, address_parts).otherwise(
        array(street_1, street_2)
    )
    parsed = select_with_barrier(
        cleaned,
        *requests.columns,
        when(has_house_number, regexp_extract(address, _HOUSE_NUMBER_PATTERN, 1)).alias(
            "_number"
        ),
        _normalize_street(when(has_house_number, street_name).otherwise(address)).alias(
            "_street"
        ),
        sort_array(transform(cross_streets, _normalize_street)).alias("_corner"),
    )
    place_by_kind = {
        "address": concat("_number", lit(" "), "_street"),
        "corner": concat(col("_corner")[0], lit(" & "), col("_corner")[1]),
        "street": col("_street"),
    }
    kinds = (when(place.isNotNull(), kind) for kind, place in place_by_kind.items())
    return parsed.select(
        *requests.columns,
        coalesce(*kinds).alias("place_kind"),
        coalesce(*place_by_kind.values()).alias("place"),
    )


def count_requests_by_place(staging: DataFrame) -> DataFrame:
    """Count requests, requests without a tax lot and distinct spellings per place and `locality`.

    Also returns the most frequent tax lot. Boroughs reuse street names, so locality is part of the
    grouping key. Requests with no place are grouped into one row, so counts sum to the input total.
    """
    counts = count_by(
        staging, *_ADDRESS_COLUMNS, _ZIP_COLUMN, "bairro", "bbl", name="requests"
    )
    addresses = materialize(_with_locality(materialize(with_normalized_place(counts))))
    place_keys = ["place_kind", "place", "locality"]
    tax_lot = col("bbl")
    spelling = when(col("place_kind") == "corner", array(*_ADDRESS_COLUMNS)).when(
        col("place").isNotNull(), array(_ADDRESS_COLUMNS[0])
    )
    spelling_counts = addresses.groupBy(*place_keys).agg(
        count_distinct(spelling).alias("spellings")
    )
    lot_stats = (
        addresses.groupBy(*place_keys, tax_lot)
        .agg(F.sum("requests").alias("requests"))
        .groupBy(*place_keys)
        .agg(
            most_frequent(tax_lot, "requests").alias("usual_bbl"),
            F.sum("requests").alias("requests"),
            sum_if(tax_lot.isNull(), "requests").alias("requests_without_lot"),
        )
    )
    return lookup_join(lot_stats, spelling_counts, place_keys)


def _with_locality(addresses: DataFrame) -> DataFrame:
    """Add `locality`: the ZIP code's majority borough, falling back to the request's own borough.

    If both are missing, use the locality with the most requests for the same place.
    """

    def most_frequent_locality(df: DataFrame, key: str, name: str) -> DataFrame:
        non_null = df.dropna(subset=[key, "locality"])
        return (
            non_null.groupBy(key, "locality")
            .agg(F.sum("requests").alias("requests"))
            .groupBy(key)
            .agg(
                most_frequent(col("locality"), "requests").alias(name),
                (2 * F.max("requests") > F.sum("requests")).alias("is_majority"),
            )
        )

    normalized = addresses.withColumn(
        "locality", nullif("bairro", lit(labels.NOT_PROVIDED))
    )
    normalized = normalized.withColumn(
        "locality", initcap(_normalize_address_text(col("locality")))
    )
    # Five-digit ZIP codes limit the broadcast lookup to 99,999 rows.
    valid_zip_rows = normalized.filter(
        (length(_ZIP_COLUMN) == 5) & (col(_ZIP_COLUMN) != "00000")
    )
    zip_lookup = broadcast(
        most_frequent_locality(valid_zip_rows, _ZIP_COLUMN, "of_code")
        .filter("is_majority")
        .drop("is_majority")
    )
    zip_joined = lookup_join(normalized, zip_lookup, [_ZIP_COLUMN])
    zip_joined = zip_joined.withColumn("locality", coalesce("of_code", "locality"))
    place_joined = lookup_join(
        zip_joined, most_frequent_locality(zip_joined, "place", "of_place"), ["place"]
    )
    locality = when(col("place").isNotNull(), coalesce("locality", "of_place"))
    return place_joined.select(*addresses.columns, locality.alias("locality"))


def _normalize_address_text(text: Column) -> Column:
    """Uppercase, collapse whitespace, and strip unit numbers and punctuation; null if blank."""
    collapsed = regexp_replace(upper(text), r"(?U)\s+", " ")
    stripped = trim(
        regexp_replace(regexp_replace(collapsed, _UNIT_PATTERN, ""), "[ .,]+", " ")
    )
    null_values = [value.upper() for value in ("", labels.NO_TEXT, *PLACEHOLDERS)]
    return when(~stripped.isin(null_values), stripped)


def _normalize_street(name: Column) -> Column:
    """Expand the leading directional and the street suffix; `ST` elsewhere means "Saint"."""
    name = regexp_replace(name, _ORDINAL_PATTERN, "$1")
    prefix = regexp_extract(name, r"\A(\S+) \S+ ", 1)
    suffix = regexp_extract(name, r" (\S+)\z", 1)
    middle = name.substr(
        length(prefix) + 1, length(name) - length(prefix) - length(suffix)
    )
    return concat(
        _expand_abbreviation(prefix, DIRECTIONALS),
        middle,
        _expand_abbreviation(suffix, STREET_TYPES),
    )


def _expand_abbreviation(word: Column, abbreviations: dict[str, str]) -> Column:
    mapping = create_map(*map(lit, chain.from_iterable(abbreviations.items())))
    return coalesce(try_element_at(mapping, word), word)
