"""Classification of request outcomes from agencies' resolution descriptions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)

from civiclake.algorithms.joins import lookup_join
from civiclake.functions.aggregates import most_frequent, sum_if
from civiclake.functions.cleaning import PLACEHOLDERS, clean_agency
from civiclake.functions.text import row_digest
from civiclake.operators.reports import count_by
from civiclake.storage import materialize

# The regular expression for each outcome, matched against lower-cased text.
OUTCOME_PATTERNS = {
    "duplicate": r"duplicate|(?:earlier|existing|previous) (?:ticket|request|complaint|report)"
    r"|already (?:been )?(?:reported|logged|known)",
    "no access": r"no access|(?:not|unable to) (?:(?:gain|get) (?:access|entry|in)|enter)"
    r"|(?:access|entry) (?:was )?(?:denied|refused)|no(?:body| one) (?:let|answered|was home)",
    "not located": r"(?:not|unable to) (?:find|locate) the (?:spot|address|location|site)",
    "nothing found": r"(?:saw|found) nothing|no (?:evidence|sign|trace)|not (?:find|observe)",
    "no violation": r"no (?:rule|violation|breach)s?|not (?:a violation|necessary)",
    "no penalty": r"unpunished|no (?:further )?action",
    "referred": r"referred|forwarded|transferred|jurisdiction|another (?:office|agency|department)",
    "penalty issued": r"penalty|summons(?:es)?|fined|citation|issued a violation"
    r"|violations? (?:was|were) issued",
    "warned": r"warned|warning|cautioned|spoke (?:to|with)",
    "repair planned": r"scheduled|planned|work order|(?:temporary|lasting|permanent) repair"
    r"|(?:will|to) be (?:fixed|repaired|corrected|removed|cleaned)",
    "not fixed": r"(?:unresolved|persists|still broken)(?!.{0,80}(?:scheduled|planned))",
    "fixed": r"fix(?:ed)?|repaired|corrected|removed?|cleaned|resolved|put (?:the \w+|it) right",
}

# Replacement text for a negated match, chosen to match another outcome's pattern. An empty string
# discards the match: a negated referral, for example, implies no outcome.
NEGATED_OUTCOMES = {
    "fixed": "unresolved",
    "repair planned": "unresolved",
    "penalty issued": "unpunished",
    "warned": "",
    "referred": "",
    "duplicate": "",
}

# Negation scope allows up to four intervening words and ends at a clause boundary.
_NEGATION_PATTERN = (
    r"\b(?:no|not|never|neither|nor|nothing|without|unable|failed)"
    r"(?: (?!(?:and|but|so|because|until|since|as)\b)\w+){0,4}? "
)

_UNMATCHED_OUTCOME = "other"
_NO_TEXT_OUTCOME = "no text"


def outcome_kind(text: Column, cues: Mapping[str, str] = OUTCOME_PATTERNS) -> Column:
    """Classify text by its earliest pattern match: `other` if none matches, `no text` if blank.

    Descriptions start with the finding, followed by boilerplate and free-text notes. Negated
    matches, as in "could not be fixed", are first rewritten using `NEGATED_OUTCOMES`.
    """
    normalized = regexp_replace(lower(text), r"n['’]t\b|(?<=\bcan)not\b", " not")
    for outcome, replacement in NEGATED_OUTCOMES.items():
        if outcome in cues:
            normalized = regexp_replace(
                normalized, rf"{_NEGATION_PATTERN}(?:{cues[outcome]})\b", replacement
            )

    def find_match(description: Column, outcome: str, pattern: str) -> Column:
        position = regexp_instr(description, lit(rf"\b(?:{pattern})\b"))
        return when(
            position > 0, struct(position.alias("at"), lit(outcome).alias("kind"))
        )

    def find_matches(description: Column) -> Column:
        return array(
            *(
                find_match(description, outcome, pattern)
                for outcome, pattern in cues.items()
            )
        )

    # Wrap the text in a single-element array so it is normalized once rather than once per pattern.
    first_match = array_min(transform(array(normalized), find_matches)[0])
    is_blank = text.isNull() | trim(text).isin("", *PLACEHOLDERS)
    return when(is_blank, _NO_TEXT_OUTCOME).otherwise(
        coalesce(first_match["kind"], lit(_UNMATCHED_OUTCOME))
    )


def outcomes_by_agency(
    raw: DataFrame, cues: Mapping[str, str] = OUTCOME_PATTERNS
) -> DataFrame:
    """Count requests per agency and outcome, with each outcome's share of the agency total.

    `inferred` counts requests that matched no pattern and were classified by `infer_outcomes`.
    Most descriptions are boilerplate, so they are aggregated first to avoid repeated matching.
    """
    text_counts = count_by(
        raw, "agencia", col("descricao_resolucao").alias("text"), name="requests"
    )
    derived_columns = {
        "id": row_digest(["text"]),
        "outcome": outcome_kind(col("text"), cues),
    }
    texts = materialize(text_counts.withColumns(derived_columns))
    inferred = infer_outcomes(texts.select("id", "text", "outcome").distinct())
    outcome_counts = (
        lookup_join(texts, inferred, ["id"])
        .groupBy(
            clean_agency(col("agencia")).alias("agencia"),
            coalesce("likely", "outcome").alias("outcome"),
        )
        .agg(
            F.sum("requests").alias("requests"),
            sum_if(col("likely").isNotNull(), "requests").alias("inferred"),
        )
    )
    agency_total = F.sum("requests").over(Window.partitionBy("agencia"))
    return outcome_counts.withColumn("share", col("requests") / agency_total)


def infer_outcomes(
    texts: DataFrame, min_texts: int = 3, min_purity: float = 0.9, min_votes: int = 2
) -> DataFrame:
    """Infer a `likely` outcome per `id` for unmatched texts from words shared with matched texts.

    A word predicts an outcome if it occurs in at least `min_texts` matched texts and at least
    `min_purity` of them have that outcome. Each predictive word casts one vote, and a text is
    assigned the outcome with the most votes, provided it has at least `min_votes`.
    """
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"\p{L}{4,}"), 0))
    occurrences = texts.withColumn("word", explode(words))
    labelled = occurrences.filter(
        ~col("outcome").isin(_UNMATCHED_OUTCOME, _NO_TEXT_OUTCOME)
    )
    predictive_words = (
        count_by(labelled, "word", "outcome", name="texts")
        .groupBy("word")
        .agg(
            most_frequent(col("outcome"), "texts").alias("likely"),
            F.sum("texts").alias("texts"),
            F.max("texts").alias("agreeing"),
        )
        .filter(
            (col("texts") >= min_texts) & (col("agreeing") >= min_purity * col("texts"))
        )
    )
    unlabelled = occurrences.filter(col("outcome") == _UNMATCHED_OUTCOME)
    votes = count_by(
        lookup_join(unlabelled, predictive_words, ["word"], "inner"),
        "id",
        "likely",
        name="votes",
    )
    return (
        votes.filter(col("votes") >= min_votes)
        .groupBy("id")
        .agg(most_frequent(col("likely"), "votes").alias("likely"))
    )
