"""Column-level cleaning rules for the staging layer.

Placeholders and statuses are matched exactly (case-sensitive, untrimmed) against per-column lists.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, when

from civiclake import labels
from civiclake.functions.text import contains_any, title_case, upper_case

# Placeholders the portal uses for missing values.
PLACEHOLDERS = ("N/A", "Unspecified", "UNKNOWN")
BOROUGH_PLACEHOLDERS = (*PLACEHOLDERS, "")
CHANNEL_PLACEHOLDERS = (*PLACEHOLDERS, "OTHER", "")

# Substrings that indicate markup or code injection and invalidate a complaint type.
BLOCKED_SUBSTRINGS = ("eval(", "compile(", "<", ">", "&quot;", "-->", ".php", "/")

# The portal's raw statuses in each analysis group.
STATUS_GROUPS = {
    labels.RESOLVED: ("Closed", "Closed - Testing"),
    labels.CANCELLED: ("Cancel", "Cancelled"),
    labels.IN_PROGRESS: (
        "Open",
        "In Progress",
        "Started",
        "Assigned",
        "Pending",
        "Email Sent",
        "Unassigned",
        "Draft",
    ),
    labels.UNSPECIFIED: ("Unspecified",),
}

_MIN_TRIMMED_LENGTH_PATTERN = r"(?sU)\A\s*+\S.+?\S"
_PADDED_ZIP_PATTERN = r"(?U)\A\s*([0-9]{1,5})\s*\z"


def clean_agency(agency: Column, placeholders: Sequence[str] = PLACEHOLDERS) -> Column:
    """Upper-case the agency code and label nulls and placeholders. Empty strings are preserved."""
    is_missing = agency.isNull() | agency.isin(*placeholders)
    return when(is_missing, labels.NO_AGENCY).otherwise(upper_case(agency))


def clean_borough(
    borough: Column, placeholders: Sequence[str] = BOROUGH_PLACEHOLDERS
) -> Column:
    """Title-case the borough, replacing nulls and placeholders with a default label."""
    is_missing = borough.isNull() | borough.isin(*placeholders)
    return when(is_missing, labels.NOT_PROVIDED).otherwise(title_case(borough))


def clean_channel(
    channel: Column, placeholders: Sequence[str] = CHANNEL_PLACEHOLDERS
) -> Column:
    """Title-case the intake channel, replacing placeholders with a label. Nulls are preserved."""
    return when(channel.isin(*placeholders), labels.NOT_PROVIDED).otherwise(
        title_case(channel)
    )


def check_complaint_type(
    text: Column, blocked: Sequence[str] = BLOCKED_SUBSTRINGS
) -> Column:
    """Classify a complaint type as `kept` (valid), `missing`, `blocked` or `short`."""
    return (
        when(contains_any(text, blocked), "blocked")
        .when(text.isNull(), "missing")
        .when(text.rlike(_MIN_TRIMMED_LENGTH_PATTERN), "kept")
        .otherwise("short")
    )


def clean_complaint_type(
    text: Column, blocked: Sequence[str] = BLOCKED_SUBSTRINGS
) -> Column:
    """Return the title-cased, untrimmed complaint type, or null if it fails validation."""
    return when(check_complaint_type(text, blocked) == "kept", title_case(text))


def validate_zip(text: Column) -> Column:
    """Return the trimmed postal code if it is 1-5 ASCII digits; never pad or truncate it."""
    return nullif(regexp_extract(text, _PADDED_ZIP_PATTERN, 1), lit(""))


def lookup_status_group(
    status: Column, groups: Mapping[str, Sequence[str]] = STATUS_GROUPS
) -> Column:
    """Map a raw status to its analysis group, or null if it is unmapped."""
    return coalesce(
        *(when(status.isin(*members), group) for group, members in groups.items())
    )


def group_status(
    status: Column, groups: Mapping[str, Sequence[str]] = STATUS_GROUPS
) -> Column:
    """Map a raw status to its analysis group. Unmapped statuses default to in progress."""
    return coalesce(lookup_status_group(status, groups), lit(labels.IN_PROGRESS))


def fill_and_title_case(text: Column) -> Column:
    """Title-case free text, replacing only nulls with a default label."""
    return coalesce(title_case(text), lit(labels.NO_TEXT))
