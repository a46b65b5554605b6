"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civiclake.algorithms.frames import create_local_dataframe

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "count",
        "hash",
        "content",
        "kept",
        "score",
        "label",
        "weight",
        "fold",
        "group",
    ),
    *(
        "item",
        "tag",
        "node",
        "size",
        "rate",
        "seed",
        "copy",
        "ids",
        "start",
        "listed_id",
        "a.b",
    ),
)

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ba ke mi to ru sa ne lo vi da"
) -> str:
    """Generate a text of random words with one to three syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, long or unusual text and null, extreme or duplicate ids."""
    long_text = random_text(random.Random(99), 60_000)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, long_text),
        (-5, "x" * 70_000),
        (-6, "Éé İß 𐐨🚧 nul\0 no\xa0break e\u0301 <|endoftext|> ~ a~ it's 42"),
        (-(2**63), "the least id"),
        (2**63 - 1, "The Least ID"),
        (None, "no id"),
        (None, None),
        (-7, "a repeated row"),
        (-7, "a repeated row"),
        (-8, "one id, first text"),
        (-8, "one id, second text"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame of `doc_id`, `text`, `extra_columns` and `CLASHING_COLUMNS`."""
    schema = ", ".join(
        ["doc_id bigint", *(f"{name} string" for name in ("text", *extra_columns))]
    )
    clashing_columns = (lit(name).alias(name) for name in CLASHING_COLUMNS)
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .select("*", *clashing_columns)
    )


def max_text_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Return the lexicographically largest text for each non-null id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def shingles_of(text: str, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def are_similar(left: set, right: set, threshold_pct: int = 75) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)
