"""Ready-made corpus queries over a folder that holds `documents.parquet` and `labels.parquet`.

`documents` has `doc_id`, `text`, `lang` and `source`; `labels` has `doc_id`, `quality` and `toxic`
for some of them. The classifiers hold out a share of the documents, so that their results can be
scored against the labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from civiclake.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    packing,
    records,
    toxicity,
)
from civiclake.llm.quality_classifier import fit_quality_classifier, score_quality
from civiclake.llm.quality_rules import (
    LikelihoodRatio,
    fit_likelihood_ratio,
    evaluate_quality,
)
from civiclake.llm.substring_dedup import remove_repeated_passages
from civiclake.llm.tokens import load_vocabulary
from civiclake.storage import scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""

# DuckDB SQL equivalent of `near_duplicates`. Compares every pair of documents that share a shingle.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 4, 1) + 1),
        lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
    FROM words
    WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id)
GROUP BY ALL
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark the largest id in each group as kept."""
    return exact_dedup.exact_duplicates(
        read_documents(spark, folder), keep="largest", fold_case=True
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document on repetition and similarity to documents labelled high quality."""
    docs = read_documents(spark, folder)
    return evaluate_quality(docs, fit_ratio_from_labels(docs, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_join.near_duplicates(read_documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 75% of the documents."""
    docs = read_documents(spark, folder)
    held_out = _assign_fold(4) == 2
    classifier = language_id.fit_language_classifier(docs.filter(~held_out))
    return _with_held_out_flag(
        language_id.identify_languages(docs, classifier), held_out
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    return build_training_pieces(read_documents(spark, folder)).drop("copy", "ids")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_documents(spark, folder)
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs), numbered=True)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity with a classifier trained on 80% of the labels."""
    docs = read_documents(spark, folder)
    held_out = _assign_fold(5) == 0
    train_labels = _read_labels(spark, folder, "toxic").filter(~held_out)
    classifier = toxicity.fit_toxicity_classifier(docs, train_labels)
    return _with_held_out_flag(toxicity.score_toxicity(docs, classifier), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality with a classifier trained on 80% of the labels.

    Dropping good text costs more than keeping some bad text, so the threshold is only 0.3.
    """
    docs = read_documents(spark, folder)
    held_out = _assign_fold(5) == 0
    classifier = fit_quality_classifier(
        docs, _read_labels(spark, folder, "quality").filter(~held_out)
    )
    return _with_held_out_flag(score_quality(docs, classifier, threshold=0.3), held_out)


def token_records(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write token ids to `target` as binary records, then read them back and summarise them."""
    target = target or scratch_folder(spark, "records")
    vocabulary = load_vocabulary(spark, VOCABULARY_FILE, end_id=1)
    records.write_records(read_documents(spark, folder), vocabulary, target)
    checksums = records.read_records(spark, target).select(
        "doc_id", "n_tokens", crc32("ids").alias("ids_crc32")
    )
    return (
        records.read_index(spark, target)
        .select("doc_id", "start")
        .join(checksums, "doc_id")
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each text the passages that also occur in an earlier document."""
    return remove_repeated_passages(read_documents(spark, folder))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read `documents.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def fit_ratio_from_labels(docs: DataFrame, folder: str) -> LikelihoodRatio:
    """Fit the likelihood ratio on `docs`, trusting those labelled high quality in `folder`."""
    labels = _read_labels(docs.sparkSession, folder, "quality")
    return fit_likelihood_ratio(docs, labels.filter(col("label") == 1))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 4,096-token sequences and return the pieces with their token ids (EOS is 2)."""
    vocabulary = load_vocabulary(docs.sparkSession, VOCABULARY_FILE, end_id=2)
    return packing.explode_pieces(packing.pack_documents(docs, vocabulary)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def _read_labels(spark: SparkSession, folder: str, label_column: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.select("doc_id", col(label_column).alias("label"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _with_held_out_flag(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
