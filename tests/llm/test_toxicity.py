import zlib
from itertools import product

import numpy as np
import pytest

from paywheel.llm.queries import document_toxicity, labelled_texts, read_corpus_table
from paywheel.llm.toxicity import (
    NGRAM_LENGTHS,
    document_frequencies,
    log_count_ratios,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import as_multiset, make_df

# Synthetic words used in place of real insults.
INSULTS = ["blorgwad", "snivvex", "quazzhog"]
LABELLED_SCHEMA = "text string, toxic int"


def generate_toxic_text(seed, n_words=60):
    return f"{generate_text(seed, n_words)} {INSULTS[seed % 3]} {generate_text(-seed, 5)} {INSULTS[seed // 3 % 3]}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((generate_toxic_text(seed), 1) for seed in range(60)),
        *((generate_text(seed, 66), 0) for seed in range(100, 400)),
    ]
    return train_toxicity_model(
        make_df(
            spark, LABELLED_SCHEMA, [*rows, (None, 0), (generate_toxic_text(1), None)]
        )
    )


def test_counts_each_ngram_once_per_document(spark):
    texts = [
        "ééééé",
        "Abc\nabc",
        "",
        "x",
        "z" * (2**19 - 5) + "across the border of two stretches",
    ]
    labelled_df = make_df(
        spark, "text string, target boolean", list(product(texts, (False, True, True)))
    )
    padded_texts = [f" {text.lower()} ".replace("\n", " ") for text in texts]
    ngrams = [
        {text[i : i + n] for n in NGRAM_LENGTHS for i in range(len(text) - n + 1)}
        for text in padded_texts
    ]
    clean_counts, toxic_counts = document_frequencies(labelled_df)
    assert clean_counts.sum() == sum(map(len, ngrams)) and np.array_equal(
        toxic_counts, 2 * clean_counts
    )


def test_log_count_ratios_reflect_counts_and_ignore_rare_ngrams():
    ratios = log_count_ratios(
        clean=np.array([1e6, 8e6, 1e6, 0, 0]), toxic=np.array([1e6, 1e6, 8e6, 1, 0])
    )
    assert ratios == pytest.approx([0, -np.log(8), np.log(8), 0, 0], abs=0.01)


def test_detects_insults_when_uppercase_inflected_or_at_end_of_long_text(spark, model):
    toxic_texts = [
        generate_toxic_text(1000),
        generate_toxic_text(1001).upper(),
        f"{generate_text(1, 20)} blorgwads and snivvexing",
        generate_toxic_text(1002, 50_000),
    ]
    scores = collect_ordered_by_id(
        score_toxicity(
            make_documents(
                spark,
                [*toxic_texts, generate_text(1003, 60), generate_text(1004, 50_000)],
            ),
            model,
        ),
        "score",
    )
    assert min(scores[:4]) > 0.8 and max(scores[4:]) < 0.2


def test_model_does_not_overfit_to_duplicated_toxic_text(spark):
    rows = [
        *((generate_toxic_text(seed), 1) for seed in range(60)),
        *((generate_text(seed, 66), 0) for seed in range(100, 400)),
    ]
    skewed_model = train_toxicity_model(
        make_df(spark, LABELLED_SCHEMA, rows + [(generate_toxic_text(0), 1)] * 180)
    )
    texts = [
        *(generate_toxic_text(seed) for seed in range(1000, 1020)),
        *(generate_text(seed, 60) for seed in range(2000, 2020)),
    ]
    scores = collect_ordered_by_id(
        score_toxicity(make_documents(spark, texts), skewed_model), "score"
    )
    assert min(scores[:20]) > 0.5 > max(scores[20:])


def test_scoring_handles_edge_cases_duplicates_and_column_collisions(spark, model):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS))
    scored_df = score_toxicity(docs_df.union(docs_df), model)
    scores = collect_ordered_by_id(scored_df, "score")
    assert (
        scores[::2] == scores[1::2]
        and scores[0] == scores[2]
        and all(0 <= score < 0.5 for score in scores)
    )
    assert as_multiset(scored_df.drop("score")) == as_multiset(
        docs_df.union(docs_df).drop("score")
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([None], 0.5), ([0], 0), ([1], 1), ([0, 1], 0.5)],
)
def test_insufficient_labels_yield_constant_score(spark, labels, expected):
    model = train_toxicity_model(
        make_df(spark, LABELLED_SCHEMA, [("same", label) for label in labels])
    )
    assert score_toxicity(
        make_documents(spark, ["other"]), model
    ).first().score == pytest.approx(expected, abs=0.01)


def test_joins_labels_to_documents_by_id(spark):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(-1, "a"), (0, "b"), (1, "c"), (64, "d"), (65, "e"), (None, "f")],
    )
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(-1, 1), (0, 0), (1, None), (64, 0), (64, 1), (None, 1)],
    )
    assert as_multiset(labelled_texts(docs_df, labels_df, "toxic")) == as_multiset(
        [("a", True), ("b", False), ("d", True)]
    )


def test_held_out_accuracy_and_precision_meet_thresholds(spark, large_dir):
    rows = (
        document_toxicity(spark, large_dir)
        .join(read_corpus_table(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted == row.toxic for row in rows if row.held_out]) >= 0.95
    assert np.mean([row.toxic for row in rows if row.held_out and row.predicted]) >= 0.9
