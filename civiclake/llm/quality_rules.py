"""Quality rules in built-in functions alone: counts of repetition, and a likelihood ratio.

The ratio compares two multinomials over hashed words and word pairs, one of trusted documents and
one of the whole corpus, as in importance resampling (Xie et al., NeurIPS 2023). Fitting counts
each distinct text once into a fixed number of buckets, and takes the cut from the scores of trusted
texts that were held out. Judging is a projection without any shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    percentile,
    pmod,
    regexp_count,
    regexp_extract_all,
    rint,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from civiclake.algorithms.frames import with_column_barrier
from civiclake.algorithms.joins import materialized_lookup_join
from civiclake.llm.corpus import materialize_ids, text_or_empty
from civiclake.storage import materialize

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# A window's mark holds a hash in its upper half and the window's place in its lower half.
_POSITION_BITS = 32

_NUM_FOLDS = 5
# Fewer trusted texts do not show how far their scores spread.
_MIN_TRUSTED_DOCS = 30


@dataclass(frozen=True)
class Thresholds:
    """What a document needs in order to stay."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Mean log-ratio per n-gram, to overrule the cut that was fitted with the ratio.
    min_log_ratio: float | None = None


@dataclass(frozen=True)
class LikelihoodRatio:
    """log(trusted probability / corpus probability) per bucket of n-grams, in thousandths.

    Whole numbers add up alike in any order, so a verdict never depends on rounding. A text passes
    with a mean log-ratio of `cut` or more.
    """

    weights: tuple[int, ...]
    # Where none can be fitted: the average n-gram is a seventh less likely than in the corpus.
    cut: float = -0.15


def fit_likelihood_ratio(
    docs: DataFrame, trusted: DataFrame, buckets: int = 2**16, smoothing: float = 5.0
) -> LikelihoodRatio:
    """Count the n-grams of all `docs`, and of those whose `doc_id` is in `trusted`.

    Both multinomials are mixed with the same share of the uniform one, `smoothing` trusted
    occurrences per bucket, so n-grams too rare to judge weigh about 0. Without any trusted text
    all weights are 0. Equal texts count as one, which is trusted if any of them is, so adding
    copies changes nothing. The cut is fitted to all trusted texts, if there are 30 or more.
    """
    rows = _with_duplicate_counts(docs, trusted)
    grams = _let(
        _hash_words(_words(col("text"))),
        lambda words: concat(words, _hash_bigrams(words)),
    )
    occurrences = rows.withColumn("gram", explode_outer(grams)).select(
        "digest", "copies", "fold", pmod("gram", lit(buckets)).alias("bucket")
    )
    fitted = _bucket_weights(occurrences, smoothing)
    found = fitted.select("bucket", "weight").toArrow()
    weights = np.zeros(buckets, int)
    weights[found["bucket"].to_numpy()] = found["weight"].to_numpy()

    # The folds' weights are joined in. As a constant they would be part of every copy of the plan.
    fold = col("fold")
    total = coalesce(F.sum(col("held_out")[fold]), lit(0))
    scores = (
        occurrences.filter(fold.isNotNull())
        .join(broadcast(fitted.select("bucket", "held_out")), "bucket", "left")
        .groupBy("digest")
        .agg((total / (1000.0 * F.count("*"))).alias("score"))
    )
    return LikelihoodRatio(tuple(weights.tolist()), _cut_below(scores))


def evaluate_quality(
    docs: DataFrame, ratio: LikelihoodRatio, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Per row: `doc_id`, the measures below, `base_failed` and `kept`.

    - `n_words` and `word_chars`: runs of anything but ASCII white space, and their code points.
    - `n_symbols`: characters of `#*$%&|<>`.
    - `n_dup_lines`: lines with a word that equal an earlier line.
    - `n_repeat_words`: words in any three-word window that the text has twice or more.
    - `log_ratio`: mean weight of its words and word pairs; 0 without words.

    Too few or too many repeated words fail the base rules, as null and empty texts do. A value
    equal to its threshold passes. Rows with null or repeated ids are judged like any other.
    """
    verdict = _evaluate_rules(text_or_empty(), ratio, thresholds)
    return docs.select("doc_id", inline(array(verdict)))


def drop_low_quality(
    docs: DataFrame, ratio: LikelihoodRatio, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    rows = docs.select(struct("*").alias("row"))
    kept = _evaluate_rules(text_or_empty("row.text"), ratio, thresholds)["kept"]
    return with_column_barrier(rows, "kept", kept).filter("kept").select("row.*")


def _with_duplicate_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Each row's `text`, its `digest`, its number of `copies`, and its `fold` if the text is trusted."""
    listed, _ = materialize_ids(trusted.select("doc_id").distinct())
    text = text_or_empty().alias("text")
    digest = xxhash64(text_or_empty()).alias("digest")
    groups = (
        docs.select("doc_id", digest)
        .join(listed, col("doc_id") == col("listed_id"), "left")
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"), (F.count("listed_id") > 0).alias("is_trusted")
        )
        .filter("copies > 1 OR is_trusted")
    )
    return materialized_lookup_join(
        docs.select(text, digest), groups, ["digest"], "copies"
    ).select(
        "text",
        "digest",
        coalesce("copies", lit(1)).alias("copies"),
        when(col("is_trusted"), pmod("digest", lit(_NUM_FOLDS))).alias("fold"),
    )


def _bucket_weights(occurrences: DataFrame, smoothing: float) -> DataFrame:
    """The `weight` of each `bucket` that occurs, and in `held_out` its weight without each fold."""
    part = 1 / col("copies")
    names = [f"fold_{number}" for number in range(_NUM_FOLDS)]
    parts = {"raw": part} | {
        name: when(col("fold") == number, part).otherwise(0)
        for number, name in enumerate(names)
    }
    # The parts of a text add up to one, so rounding undoes the error of adding fractions.
    sums = (rint(F.sum(value)).alias(name) for name, value in parts.items())
    counts = materialize(
        occurrences.filter("bucket IS NOT NULL").groupBy("bucket").agg(*sums)
    )
    totals = counts.agg(*(F.sum(name).alias(name) for name in parts)).fillna(0).first()

    def weight(folds: Sequence[str]) -> Column:
        share = sum(totals[name] for name in folds) / max(1, totals["raw"])
        ratio = (sum(map(col, folds)) + smoothing) / (col("raw") * share + smoothing)
        return rint(1000 * log(ratio)).cast("int")

    held_out = array(
        *(weight([name for name in names if name != own]) for own in names)
    )
    return counts.select(
        "bucket", weight(names).alias("weight"), held_out.alias("held_out")
    )


def _cut_below(scores: DataFrame) -> float:
    """The score that hardly any text like the scored ones falls below.

    From the lowest tenth of the scores to the lowest hundredth their tail thins tenfold. Two more
    such steps leave one text in 10,000 of an exponential tail. Unlike the least score, this does
    not follow a stray text that was trusted by mistake.
    """
    # Rounding bounds the number of distinct values that an exact percentile holds.
    lowest = percentile(F.round("score", 4), [0.01, 0.1])
    count, percentiles = scores.agg(F.count("*"), lowest).first()
    if count < _MIN_TRUSTED_DOCS:
        return LikelihoodRatio.cut
    hundredth, tenth = percentiles
    return hundredth - 2 * (tenth - hundredth)


def _evaluate_rules(
    text: Column, ratio: LikelihoodRatio, thresholds: Thresholds
) -> Column:
    def measures(words: Column, hashes: Column, pairs: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_repeated_lines(text),
            "n_repeat_words": _repeated_words(words, hashes, pairs),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            _mean_weight(concat(hashes, pairs), ratio.weights).alias("log_ratio"),
        )

    def measure_words(words: Column) -> Column:
        return _let(
            _hash_words(words),
            lambda hashes: _let(
                _hash_bigrams(hashes), lambda pairs: measures(words, hashes, pairs)
            ),
        )

    def decide(found: Column) -> Column:
        failed = (found["n_words"] < thresholds.min_words) | (
            100 * found["n_repeat_words"]
            > thresholds.max_repeat_percent * found["n_words"]
        )
        cut = (
            ratio.cut if thresholds.min_log_ratio is None else thresholds.min_log_ratio
        )
        kept = ~failed & (found["log_ratio"] >= cut)
        return found.withField("base_failed", failed).withField("kept", kept)

    return _let(_let(_words(text), measure_words), decide)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once. Pasted into a lambda, it would be per element."""
    return transform(array(value), body)[0]


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"{_WORD_CHAR_PATTERN}+"), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _hash_bigrams(hashes: Column) -> Column:
    return transform(
        _drop_last(hashes), lambda first, i: xxhash64(first, hashes[i + 1])
    )


def _drop_last(values: Column) -> Column:
    return F.slice(values, 1, greatest(size(values) - 1, lit(0)))


def _mean_weight(grams: Column, table: Sequence[int]) -> Column:
    """The mean of the n-grams' weights in the table."""
    # Catalyst folds this into one array constant; a literal per weight would be slow to plan.
    weights = split(lit(",".join(map(str, table))), ",").cast("array<bigint>")

    def add(total: Column, gram: Column) -> Column:
        return total + weights[pmod(gram, lit(len(table)))]

    def mean(all_grams: Column) -> Column:
        total = aggregate(all_grams, lit(0).cast("bigint"), add)
        return total / (1000.0 * greatest(size(all_grams), lit(1)))

    return _let(grams, mean)


def _count_repeated_lines(text: Column) -> Column:
    filled = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))
    return _let(filled, lambda lines: size(lines) - size(array_distinct(lines)))


def _repeated_words(words: Column, hashes: Column, pairs: Column) -> Column:
    """Sorting hashes finds the few windows that may repeat; their words then decide."""

    def mark(pair: Column, place: Column) -> Column:
        return shiftleft(pair.bitwiseXOR(hashes[place + 2]), _POSITION_BITS) + place

    def spelled(marked: Column) -> Column:
        place = marked.bitwiseAND(2**_POSITION_BITS - 1)
        window = concat_ws(" ", words[place], words[place + 1], words[place + 2])
        return struct(window.alias("window"), place.alias("place"))

    suspects = _filter_duplicates_by_key(
        transform(_drop_last(pairs), mark),
        lambda marked: shiftright(marked, _POSITION_BITS),
    )
    repeated = _filter_duplicates_by_key(
        transform(suspects, spelled), lambda found: found["window"]
    )
    covered = transform(
        repeated["place"], lambda place: array(place, place + 1, place + 2)
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values whose key occurs more than once, for a key by which they sort first."""

    def beside_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, i: key(value).isin(
                *(key(get(ordered, i + step)) for step in (-1, 1))
            ),
        )

    return _let(sort_array(values), beside_equal)
