import random
import re
from math import inf

import pytest

from paywheel.llm.queries import repeated_passages
from paywheel.llm.statements import REPEATED_PASSAGES_SQL
from paywheel.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import as_multiset, executed_plan, make_df


def brute_force_deduplicate(rows, window):
    """Return the expected ``(doc_id, text, n_words, n_removed)`` rows by indexing every word n-gram."""
    tokenized_docs = [
        re.findall(r"([^ \t-\r]+)([ \t-\r]*)", text or "") for _, text in rows
    ]
    ngrams_by_doc = [
        list(zip(*([word for word, _ in words[offset:]] for offset in range(window))))
        for words in tokenized_docs
    ]
    ranks = [inf if doc_id is None else doc_id for doc_id, _ in rows]
    min_rank_by_ngram = {}
    for rank, ngrams in zip(ranks, ngrams_by_doc):
        min_rank_by_ngram.update(
            {ngram: min(rank, min_rank_by_ngram.get(ngram, inf)) for ngram in ngrams}
        )
    results = []
    for (doc_id, text), rank, words, ngrams in zip(
        rows, ranks, tokenized_docs, ngrams_by_doc
    ):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if min_rank_by_ngram[ngram] < rank
            for offset in range(window)
        }
        remaining_text = "".join(
            word + space
            for i, (word, space) in enumerate(words)
            if i not in removed_indices
        )
        results.append(
            (
                doc_id,
                text and re.match(r"[ \t-\r]*", text)[0] + remaining_text,
                len(words),
                len(removed_indices),
            )
        )
    return as_multiset(results)


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    ("window", "block_bytes"),
    [(1, 2000), (5, 2000), (13, 2000), (13, 1 << 22), (50, 9000)],
)
def test_removes_duplicates_at_any_offset_only_if_at_least_window_length(
    spark, window, block_bytes
):
    rng = random.Random(window)
    source_words = generate_text("source", 400).split()
    rows = []
    for doc_id in rng.sample(range(-100, 100), 120):
        start = rng.randrange(300)
        length = window + rng.choice([-1, 0, 0, 1, 9])
        words = [
            *generate_text(doc_id, rng.randrange(25)).split(),
            *source_words[start : start + length],
        ] * rng.randint(1, 2)
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)[
                    :-1
                ],
            )
        )
    deduplicated_df = remove_repeated_passages(
        make_df(spark, DOCUMENTS_SCHEMA, rows), window, block_bytes=block_bytes
    )
    assert as_multiset(deduplicated_df) == brute_force_deduplicate(rows, window)


def test_handles_edge_cases_long_text_and_heavy_duplication(spark):
    passage = generate_text("passage", 20)
    long_text = generate_text("long", 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, passage),
        (None, passage),
        (50, passage),
        (50, passage),
        (51, passage),
    ]
    rows += [
        (60, f"{long_text} {passage}"),
        (61, long_text[-500:]),
        (62, "ha " * 3000),
        (63, " ha" * 13),
        (64, "HA " * 13),
    ]
    rows += [(100 + i, generate_text("copy", 40)) for i in range(20)]
    deduplicated_df = remove_repeated_passages(
        make_df(spark, DOCUMENTS_SCHEMA, rows), block_bytes=20_000
    )
    assert as_multiset(deduplicated_df) == brute_force_deduplicate(rows, 13)


def test_preserves_extra_columns(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, ["a b", "a b c"]).toDF("number", "body")
    )
    deduplicated_df = remove_repeated_passages(docs_df, 2, doc_id="number", text="body")
    assert deduplicated_df.columns == docs_df.columns
    assert as_multiset(
        deduplicated_df.select("number", "body", "n_removed", "rest")
    ) == as_multiset([(0, "a b", 0, "mine"), (1, "c", 2, "mine")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_plan_scans_once_and_reuses_exchange(spark, small_dir):
    final_plan = executed_plan(repeated_passages(spark, small_dir)).partition(
        "== Initial Plan =="
    )[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_query_matches_reference_sql(spark, medium_dir, tmp_path):
    make_documents(spark, [*EDGE_CASE_TEXTS, " \x0bx\x0c" * 14] * 2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (medium_dir, str(tmp_path)):
        assert_matches_sql(
            repeated_passages(spark, data_dir),
            data_dir,
            "documents",
            REPEATED_PASSAGES_SQL,
        )
