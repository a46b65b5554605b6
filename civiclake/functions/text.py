"""Text helpers."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    collate,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sha2,
    to_json,
    transform,
    translate,
    unhex,
    upper,
    when,
)

# Word delimiters for title casing, in addition to the space.
WORD_DELIMITERS = '\t\n\f\r[](){}/|\\<>!?@"^#$&~_,.:;*%+-'

_DELIMITERS = "".join("\\" + character for character in WORD_DELIMITERS)
# Matches a word and its trailing delimiters; the first word may be empty.
_WORD_PATTERN = f"[^ {_DELIMITERS}]*[ {_DELIMITERS}]*"
# The range from space to "@" contains only digits and punctuation, which have no case.
_DELIMITER_BEFORE_WORD_PATTERN = f"[{_DELIMITERS}][^ -@]"


def lower_case(text: Column) -> Column:
    """Lower-case the text using ICU case mappings, regardless of session configuration."""
    return _apply_icu_mapping(lower, text)


def upper_case(text: Column) -> Column:
    """Upper-case the text using ICU case mappings, regardless of session configuration."""
    return _apply_icu_mapping(upper, text)


def title_case(text: Column) -> Column:
    """Lower-case the text and capitalise each word: `o'BRAY's walk-in` gives `O'bray's Walk-In`.

    Most values take the `initcap` fast path, which is only correct for space-delimited ASCII
    words. The rest are tokenised and capitalised word by word.
    """

    def capitalise(word: Column) -> Column:
        initial = upper_case(word.substr(1, 1))
        # Letters with no single-character upper case, such as ß, are left unchanged.
        return when(length(initial) == 1, overlay(word, initial, 1)).otherwise(word)

    words = regexp_extract_all(lower_case(text), lit(_WORD_PATTERN), 0)
    can_use_initcap = _is_ascii(text) & ~text.rlike(_DELIMITER_BEFORE_WORD_PATTERN)
    fallback = array_join(transform(words, capitalise), "")
    return when(can_use_initcap, initcap(text)).otherwise(fallback)


def lower_ascii(text: Column) -> Column:
    """Lower-case only the ASCII letters A-Z."""
    # `lower` is much faster, but would also change non-ASCII letters.
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(_is_ascii(text), lower(text)).otherwise(translated)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` strips only the ASCII space."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring case."""
    lowered = lower_case(text)
    matches = (lowered.contains(substring.lower()) for substring in substrings)
    return array_contains(array(lit(False), *matches), True)


def row_digest(columns: Iterable[str]) -> Column:
    """Hash string columns with SHA-256 so that comparing records shuffles only 32 bytes each.

    JSON encoding preserves field boundaries and distinguishes nulls from empty strings.
    """
    return unhex(sha2(to_json(array(*columns)), 256))


def _apply_icu_mapping(mapping: Callable[[Column], Column], text: Column) -> Column:
    # The JVM's case mappings lack the newest Unicode letters. This collation forces ICU's.
    return collate(mapping(collate(text, "UTF8_LCASE")), "UTF8_BINARY")


def _is_ascii(text: Column) -> Column:
    return length(text) == octet_length(text)
