"""Segment concatenated names such as ``cheappills`` into their most likely words using a unigram model."""

from collections.abc import Collection
from math import inf, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywheel.operators.joins import lookup_join
from paywheel.storage.scratch import materialize_with_metrics

# Longer words are excluded from the vocabulary, but can still appear in a segmentation as unknown words.
MAX_WORD_LENGTH = 24

# An unknown word gets the probability of a word seen once, divided by 10 for each of its letters.
_UNKNOWN_LETTER_COST = log(10)


def letter_runs(text: Column) -> Column:
    """Lowercase ``text`` and extract each sequence of consecutive letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def count_words(
    df: DataFrame, text: Column, extra_words: Collection[str] = ()
) -> DataFrame:
    """Return ``word, count`` over ``text``. Each of ``extra_words`` gets one extra count, so it is never unknown."""
    extra_df = df.sparkSession.range(1).select(
        F.explode(F.lit(sorted(extra_words)).cast("array<string>"))
    )
    words = df.select(F.explode(letter_runs(text)).alias("word")).union(extra_df)
    return words.where(F.length("word") <= MAX_WORD_LENGTH).groupBy("word").count()


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return ``name, words`` for each distinct non-empty ``name``. Ties go to the split with the longer last word.

    The vocabulary stays in a DataFrame, so it can be arbitrarily large. Substrings of the names are joined to it, and
    the Viterbi search for each name receives only the words that occur in that name.
    """
    word_counts, metrics = materialize_with_metrics(word_counts, total=F.sum("count"))
    log_total = log((metrics["total"] or 0) + 1)
    names = (
        names.select("name")
        .where("name <> ''")
        .distinct()
        .withColumn("key", F.unhex(F.md5("name")))
    )
    char_windows = F.regexp_extract_all(
        "name", F.lit(f"(?s)(?=(.{{1,{MAX_WORD_LENGTH}}}))."), 1
    )
    substrings = (
        names.select("key", F.posexplode(char_windows).alias("start", "tail"))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.length("tail"))))
        .select(
            "key",
            (F.col("start") + F.col("size")).alias("end"),
            "start",
            F.left("tail", "size").alias("word"),
        )
    )
    edge = F.struct("end", "start", (log_total - F.log("count")).alias("cost"))
    # Single letters and common syllables occur in most names, which makes them hot keys.
    occurrences = lookup_join(substrings, word_counts, "word", "inner", isolate=True)
    edges = occurrences.groupBy("key").agg(F.collect_list(edge).alias("edges"))

    @F.arrow_udf("array<string>")
    def segment(texts: pa.Array, lattices: pa.Array) -> pa.Array:
        splits = [
            _viterbi(name, lattice or [], log_total)
            for name, lattice in zip(texts.to_pylist(), lattices.to_pylist())
        ]
        return pa.array(splits, pa.list_(pa.string()))

    return names.join(edges, "key", "left").select(
        "name", segment("name", "edges").alias("words")
    )


def _viterbi(name: str, edges: list[dict], unknown_cost: float) -> list[str]:
    edges_by_end = [[] for _ in range(len(name) + 1)]
    for edge in edges:
        edges_by_end[edge["end"]].append(edge)
    # Track (minimum cost, start of last word) for each prefix, and for the best path ending in an unknown word.
    best, best_unknown = [(0.0, 0)], (inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + unknown_cost, end - 1))
        best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
        known_candidates = [
            (best[edge["start"]][0] + edge["cost"], edge["start"])
            for edge in edges_by_end[end]
        ]
        best.append(min([best_unknown, *known_candidates]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
