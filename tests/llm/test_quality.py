import numpy as np
import pyarrow as pa
import pytest

from paywheel.llm.quality import (
    LabelModel,
    fit_label_model,
    score_quality,
    train_quality_model,
)
from paywheel.llm.quality_labellers import LABELLERS, TextMeasures
from paywheel.llm.queries import document_quality, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import as_multiset


def make_corrupted_variants(text):
    """Return deliberately corrupted variants of ``text`` to use as low-quality examples."""
    words = text.split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        "### ".join(words),
        " ".join(sorted(words[:8] * 12)),
    ]


@pytest.fixture(scope="module")
def model(spark):
    corrupted_texts = [
        text
        for seed in range(15)
        for text in make_corrupted_variants(generate_text(-seed, 90))
    ]
    return train_quality_model(
        make_documents(
            spark,
            [
                *(generate_text(seed, 50 + seed) for seed in range(200)),
                *corrupted_texts,
                None,
            ],
        )
    )


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
        * (rng.random((50_000, 4)) < 0.8)
    )
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    is_positive = true_labels[:, 0] > 0
    assert np.mean((label_model.posterior(votes) > 0.5) == is_positive) > np.mean(
        (votes.sum(axis=1) >= 0) == is_positive
    )


def test_unipolar_labellers_do_not_cause_class_collapse():
    vote_patterns = np.array(
        [[1, 1, 0, 0, 0], [1, 1, 0, 0, -1], [0, 0, -1, -1, 0], [0, 0, -1, 0, -1]]
    )
    label_model = LabelModel.fit(vote_patterns, np.array([9000, 500, 300, 200]))
    assert label_model.posterior(vote_patterns).round(1).tolist() == [1, 1, 0, 0]
    assert label_model.accuracies == pytest.approx([1, 1, 1, 1, 2 / 7], abs=0.01)


def test_text_measures_are_independent_of_other_texts_in_batch():
    measures = TextMeasures.of(pa.array(["go", "go go GO 42 ##.", ""]))
    expected = (
        5,
        11 / 5,
        6 / 11,
        2 / 11,
        2 / 11,
        2 / 11,
        1 / 5,
        1 / 5,
        1 / 5,
        3 / 5,
        2 / 5,
    )
    assert [values[1] for values in measures] == pytest.approx(expected)
    assert not any(values[2] for values in measures)


def test_scores_unseen_prose_high_and_corrupted_text_low(spark, model):
    texts = [
        generate_text("new", 80),
        generate_text("long", 60_000),
        *make_corrupted_variants(generate_text("other", 70)),
    ]
    scores = collect_ordered_by_id(
        score_quality(make_documents(spark, texts), model), "score"
    )
    assert min(scores[:2]) > 0.8 and max(scores[2:]) < 0.2
    assert model.accuracies.keys() == LABELLERS.keys()


def test_scoring_handles_edge_cases_duplicates_and_column_collisions(spark, model):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS))
    scored_df = score_quality(docs_df.union(docs_df), model)
    scores = collect_ordered_by_id(scored_df, "score")
    assert (
        scores[::2] == scores[1::2]
        and scores[:8] == [0] * 8
        and all(0 <= score <= 1 for score in scores)
    )
    assert as_multiset(scored_df.drop("score")) == as_multiset(
        docs_df.union(docs_df).drop("score")
    )


def test_empty_training_set_yields_neutral_model(spark):
    neutral_model = train_quality_model(make_documents(spark, []))
    assert collect_ordered_by_id(
        score_quality(make_documents(spark, ["word", None]), neutral_model), "score"
    ) == [0.5, 0]
    assert score_quality(make_documents(spark, []), neutral_model).isEmpty()
    with pytest.raises(ValueError, match="labellers"):
        fit_label_model(make_documents(spark, []), {})


def test_predictions_agree_with_unseen_ground_truth_labels(spark, medium_dir):
    rows = (
        document_quality(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean([row.kept == quality for row in rows if row.quality == quality])
            >= 0.95
        )
