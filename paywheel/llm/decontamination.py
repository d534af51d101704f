"""Detect benchmark contamination in documents, including copies with substituted numbers, units and names.

Items and documents are normalized to templates and joined on the hashes of their token windows. Windows that align an
item at the same document offset are then validated together: they only count as the same question if its placeholders
were substituted consistently. Only Spark built-in functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywheel.functions.bits import has_key, word_index
from paywheel.llm.columns import row_key, temp_column_name, exclude_keys
from paywheel.llm.templates import (
    NAME,
    is_placeholder,
    text_variants,
    template_windows,
    window_hash,
    with_template,
)
from paywheel.operators.packing import pack_keys
from paywheel.storage.scratch import materialize, materialize_with_metrics

# Size of the broadcast bitmap prefilter. Caps the broadcast at 2**20 rows of two longs for any benchmark.
_PREFILTER_BITS = 1 << 26


class BenchmarkIndex(NamedTuple):
    """A benchmark's materialized template windows and their distinct widths."""

    windows: DataFrame
    widths: list[int]


def index_benchmark(
    items: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_item_words: int = 5,
    item_id: str = "item_id",
    text: str = "text",
) -> BenchmarkIndex:
    """Index benchmark items by sliding windows of ``window`` tokens. A shorter item forms a single window.

    A document leaks an item if its matching windows cover at least ``min_tokens`` of the item's tokens, or the fraction
    ``min_coverage`` of them. Items with null text or fewer than ``min_item_words`` words are skipped to avoid false
    positives. Duplicate items count once. All ``text_variants`` of an item are indexed, to catch copies that differ in
    case or punctuation.
    """
    variant = F.explode(text_variants(F.col(text))).alias("text")
    items = items.select(
        F.col(item_id).alias("item_id"), row_key(item_id, text).alias("item"), variant
    )
    n_tokens = F.size("words")
    width = F.least(F.size("words"), F.lit(window))
    n_words = F.regexp_count(F.array_join("words", " "), F.lit("[^ ]+"))
    starts = with_template(items, F.col("text")).where(
        n_words >= max(min_item_words, 1)
    )
    starts = starts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), n_tokens - width))
    )
    windows = starts.select(
        F.coalesce(
            *(F.when(width == n, window_hash(n)) for n in range(1, window + 1))
        ).alias("window"),
        F.struct(
            "item_id",
            F.col("item").alias("key"),
            n_tokens.alias("tokens"),
            width.alias("width"),
            F.least(F.lit(min_tokens), F.ceil(n_tokens * min_coverage)).alias("needed"),
        ).alias("item"),
        F.col("start").alias("item_start"),
        F.slice("template", F.col("start") + 1, width).alias("kind"),
        F.slice("words", F.col("start") + 1, width).alias("was"),
    )
    materialized, metrics = materialize_with_metrics(
        windows.distinct(), widths=F.collect_set("item.width")
    )
    return BenchmarkIndex(materialized, sorted(metrics["widths"]) or [window])


def find_leaks(
    docs: DataFrame, index: BenchmarkIndex, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per document and benchmark item found anywhere in its text, ignoring case and punctuation.

    The output columns are the document id, ``item_id``, ``item_tokens``, ``matched_tokens`` and ``reparameterised``
    (true if some tokens only match with substituted placeholder values). Null or empty text never matches. Rows are
    deduplicated by id and text, and a null id is treated like any other id.
    """
    return (
        _find_leak_matches(docs, index, doc_id, text)
        .drop("row")
        .withColumnRenamed("id", doc_id)
    )


def flag_contaminated(
    docs: DataFrame, index: BenchmarkIndex, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Annotate each row with the ``find_leaks`` results for its own text.

    Adds ``contaminated`` and ``n_items``, plus the ``item_id``, ``matched_tokens`` and ``reparameterised`` of the
    longest match (ties go to the smallest ``item_id``). For a clean row, the last three are null, 0 and false.
    """
    longest = F.min(
        F.struct(
            (-F.col("matched_tokens")).alias("rank"),
            "item_id",
            "matched_tokens",
            "reparameterised",
        )
    )
    doc_key, leak_key, count_col, best_col = (temp_column_name() for _ in range(4))
    leaks = (
        _find_leak_matches(docs, index, doc_id, text)
        .groupBy("row")
        .agg(F.count("*"), longest)
        .toDF(leak_key, count_col, best_col)
    )
    flags = {
        "contaminated": F.isnotnull(leak_key),
        "n_items": F.zeroifnull(count_col),
        "item_id": F.col(best_col)["item_id"],
        "matched_tokens": F.zeroifnull(F.col(best_col)["matched_tokens"]),
        "reparameterised": F.coalesce(F.col(best_col)["reparameterised"], F.lit(False)),
    }
    joined = docs.withColumn(doc_key, row_key(doc_id, text)).join(
        materialize(leaks), F.col(doc_key) == F.col(leak_key), "left"
    )
    return joined.withColumns(flags).drop(doc_key, leak_key, count_col, best_col)


def drop_contaminated(
    docs: DataFrame, index: BenchmarkIndex, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop rows whose own text has a ``find_leaks`` match. Null texts and clean duplicates pass through unchanged."""
    contaminated_keys = materialize(
        _find_leak_matches(docs, index, doc_id, text).select("row")
    )
    return exclude_keys(docs, row_key(doc_id, text), contaminated_keys)


def _find_leak_matches(
    docs: DataFrame, index: BenchmarkIndex, doc_id: str, text: str
) -> DataFrame:
    keyed_docs = docs.select(
        F.col(doc_id).alias("id"),
        row_key(doc_id, text).alias("row"),
        F.col(text).alias("text"),
    )
    slots = F.filter(
        F.arrays_zip("kind", "was", "now"), lambda slot: is_placeholder(slot["kind"])
    )
    matches = _matching_windows(keyed_docs, index).withColumn("slots", slots)
    unchanged = F.forall("slots", lambda slot: slot["was"] == slot["now"])

    # Each collected set is bounded by the length of one item, however long or repetitive the document is.
    alignments = matches.groupBy(
        "row", "id", "item", F.col("start") - F.col("item_start")
    ).agg(
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        F.collect_set(F.struct("item_start", unchanged.alias("unchanged"))).alias(
            "windows"
        ),
    )
    verbatim_windows = F.filter("windows", lambda window: window["unchanged"])
    valid_windows = F.when(
        _is_consistent_substitution(F.col("slots")), F.col("windows")
    ).otherwise(verbatim_windows)
    coverage = (
        alignments.select("row", "id", "item", F.inline(valid_windows))
        .groupBy("row", "id", "item")
        .agg(
            F.collect_set("item_start").alias("starts"),
            F.collect_set(F.when(F.col("unchanged"), F.col("item_start"))).alias(
                "verbatim_starts"
            ),
        )
        .withColumn("matched_tokens", _count_covered_tokens("starts"))
    )
    # For each item, keep the text variant with the highest token coverage.
    match = F.struct(
        (F.col("matched_tokens") / F.col("item.tokens")).alias("share"),
        (_count_covered_tokens("verbatim_starts") == F.col("matched_tokens")).alias(
            "verbatim"
        ),
        F.col("item.tokens").alias("item_tokens"),
        "matched_tokens",
    )
    leaks = coverage.where("matched_tokens >= item.needed").groupBy(
        "row", "id", "item.item_id", "item.key"
    )
    return leaks.agg(F.max(match).alias("best")).selectExpr(
        "row",
        "id",
        "item_id",
        "best.item_tokens",
        "best.matched_tokens",
        "NOT best.verbatim AS reparameterised",
    )


def _matching_windows(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Join document windows to the index. A bitmap prefilter drops nearly all non-matches before the shuffle."""
    bit = F.col("window").bitwiseAND(_PREFILTER_BITS - 1)
    windows = template_windows(with_template(docs, F.col("text")), index.widths)
    in_bitmap = (word_index(bit) == F.col("word")) & has_key(F.col("bits"), bit)
    candidates = windows.join(F.broadcast(pack_keys(index.windows, bit)), in_bitmap)
    doc_words = F.slice("words", F.col("start") + 1, max(index.widths)).alias("now")
    return candidates.select("row", "id", "start", "window", doc_words).join(
        index.windows, "window"
    )


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that each original value maps to a single replacement and that distinct names stay distinct."""
    names = F.filter(slots, lambda slot: slot["kind"] == NAME)
    originals = F.array_distinct(
        F.transform(slots, lambda slot: slot.dropFields("now"))
    )
    return (F.size(originals) == F.size(slots)) & (
        F.size(F.array_distinct(names["now"])) == F.size(names)
    )


def _count_covered_tokens(starts_col: str) -> Column:
    positions = F.transform(
        starts_col, lambda start: F.sequence(start, start + F.col("item.width") - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))
