"""Normalisation and matching of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_ABBREVIATION_LENGTH = 3


def normalise_name(name: Column) -> Column:
    """Lowercase ``name``, strip accents, collapse repeated spaces and trim."""
    # Spark has no Unicode normalisation function, but the ICU library behind its collations does (NFD).
    nfd_name = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), name, F.lit(False)
    )
    unaccented = F.when(
        F.octet_length(name) > F.length(name), F.regexp_replace(nfd_name, r"\p{M}+", "")
    ).otherwise(name)
    return F.trim(F.regexp_replace(F.lower(unaccented), " {2,}", " "))


def normalise_registration(registration: Column | str) -> Column:
    """A registration without surrounding spaces and leading zeros; null if nothing is left."""
    return null_if_empty(F.ltrim(F.trim(registration), F.lit("0")))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def name_similarity(left: Column, right: Column) -> Column:
    """Score the similarity of two column names from 0 to 1; 0 if either is null.

    The score is the maximum of Levenshtein similarity, which tolerates typos, and word overlap (exact or prefix
    matches), which tolerates variants such as ``gross_amount`` for ``amount`` and ``reg_no`` for
    ``registration``.
    """
    left_words, right_words = (
        F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\d]+"), 0)
        for name in (left, right)
    )
    left_text = F.array_join(left_words, "")
    right_text = F.array_join(right_words, "")
    max_length = F.greatest(F.length(left_text), F.length(right_text))
    edit_similarity = 1 - F.try_divide(F.levenshtein(left_text, right_text), max_length)
    n_matches = _count_matching_words(left_words, right_words) + _count_matching_words(
        right_words, left_words
    )
    word_overlap = F.try_divide(
        n_matches, F.array_size(left_words) + F.array_size(right_words)
    )
    return F.greatest(edit_similarity, word_overlap, F.lit(0.0))


def _count_matching_words(words: Column, other_words: Column) -> Column:
    def is_match(word: Column, other: Column) -> Column:
        meets_min_length = (
            F.least(F.length(word), F.length(other)) >= _MIN_ABBREVIATION_LENGTH
        )
        return (word == other) | (
            meets_min_length & (word.startswith(other) | other.startswith(word))
        )

    return F.array_size(
        F.filter(
            words,
            lambda word: F.exists(other_words, lambda other: is_match(word, other)),
        )
    )
