"""Cleaning rule reviews and data quality audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.jobs import curation
from civiclake.operators import consistency, profiles
from civiclake.plans import inputs
from civiclake.plans.inputs import AS_OF
from civiclake.schema import KEY


def column_profile(spark: SparkSession, extract: str) -> DataFrame:
    """Profile the completeness, placeholders, cardinality and length of each landing column."""
    return profiles.column_profile(inputs.landing(spark, extract))


def cast_failure_audit(spark: SparkSession, extract: str) -> DataFrame:
    """Count string values that become null when cast to the raw layer's types."""
    return profiles.cast_failure_audit(inputs.landing(spark, extract))


def clean_placeholders(spark: SparkSession, extract: str) -> DataFrame:
    """Map each raw agency, borough and channel to its cleaned value."""
    return profiles.placeholder_review(inputs.landing(spark, extract))


def clean_agency(spark: SparkSession, extract: str) -> DataFrame:
    """Map each raw agency code to its cleaned value."""
    return profiles.placeholder_review(inputs.landing(spark, extract), ["agency"])


def clean_borough(spark: SparkSession, extract: str) -> DataFrame:
    """Map each raw borough to its cleaned value."""
    return profiles.placeholder_review(inputs.landing(spark, extract), ["borough"])


def clean_channel(spark: SparkSession, extract: str) -> DataFrame:
    """Map each raw intake channel to its cleaned value."""
    return profiles.placeholder_review(
        inputs.landing(spark, extract), ["open_data_channel_type"]
    )


def clean_complaint_type(spark: SparkSession, extract: str) -> DataFrame:
    """Map each raw complaint type to its cleaned value and the rule that applied."""
    return profiles.complaint_type_review(inputs.landing(spark, extract))


def validate_zip(spark: SparkSession, extract: str) -> DataFrame:
    """Map each raw ZIP code to its normalized form."""
    return profiles.zip_review(inputs.landing(spark, extract))


def group_status(spark: SparkSession, extract: str) -> DataFrame:
    """Map each raw status to the status group used for analysis."""
    return profiles.status_review(inputs.landing(spark, extract))


def status_speed_class(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report speed class mismatches between the staging and trusted layers."""
    return profiles.speed_class_review(inputs.read_staging(spark, extract), as_of)


def fill_and_title_case(spark: SparkSession, extract: str) -> DataFrame:
    """Report the cleaned free-text values and the raw variants that map to each."""
    return profiles.free_text_review(inputs.read_raw(spark, extract))


def zip_borough_repair(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write staging with boroughs imputed from ZIP codes and return a report by ZIP code."""
    return curation.repair_boroughs(
        inputs.read_staging(spark, extract), inputs.folder(spark, target)
    )


def quality_gate(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write valid and quarantined staging rows separately and return the latter with reasons."""
    gate = curation.QualityGate(spark, inputs.folder(spark, target))
    quarantined = gate.run(inputs.read_staging(spark, extract), as_of).quarantined()
    return quarantined.select(KEY, "data_criacao", "agencia", "reasons")


def duplicate_key_audit(spark: SparkSession, extract: str) -> DataFrame:
    """Report duplicate keys and whether their records conflict."""
    return consistency.duplicate_key_audit(inputs.landing(spark, extract))


def agency_report_reconciliation(spark: SparkSession, extract: str) -> DataFrame:
    """Reconcile the differing totals of the two agency reports."""
    return consistency.agency_report_reconciliation(inputs.read_staging(spark, extract))


def closure_audit(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report missing or invalid closure timestamps and bulk closures per agency."""
    return consistency.closure_audit(inputs.facts(spark, extract, as_of), as_of)
