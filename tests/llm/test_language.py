import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paywheel.llm.byte_cnn import STRIDE, ByteCnn, split_into_windows
from paywheel.llm.language import (
    identify_language,
    keep_languages,
    train_language_model,
)
from paywheel.llm.queries import document_languages, read_corpus_table
from tests.llm.support import (
    SYLLABLES,
    collect_ordered_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import as_multiset, collect_sorted_column, make_df


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, language), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    invalid_rows = [(None, "null"), ("123 456", "digits"), (generate_text(0, 60), None)]
    return train_language_model(
        make_df(spark, "text string, lang string", rows + invalid_rows), steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(*(param.astype(float) for param in ByteCnn.untrained(3, 4, rng)))
    windows = rng.integers(256, size=(4, 128), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for param, gradient in zip(network, network.gradients(windows, labels)):
        delta = 1e-7 * rng.normal(size=param.shape) * (gradient != 0)
        loss_before = compute_loss()
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_windows_cover_every_byte_of_source_text():
    texts = ["", "x" * 5, generate_text(1, 100), "y" * STRIDE]
    windows, text_indices, _ = split_into_windows(pa.array(texts))
    assert [
        windows[text_indices == i, :STRIDE].tobytes().decode().rstrip()
        for i in range(4)
    ] == texts


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [
        (language, n_words) for language in SYLLABLES for n_words in (4, 40, 40_000)
    ]
    predictions_df = identify_language(
        make_documents(
            spark,
            [generate_text("new", n_words, language) for language, n_words in cases],
        ),
        model,
    )
    assert model.languages == tuple(SYLLABLES)
    assert collect_ordered_by_id(
        predictions_df.where("score > 0.9 AND score <= 1"), "lang_pred"
    ) == [language for language, _ in cases]


def test_predicts_dominant_language_of_mixed_text(spark, model):
    text = f"{generate_text(1, 2000, 'aa')} {generate_text(2, 6000, 'bb')}"
    row = identify_language(make_documents(spark, [text]), model).first()
    assert row.lang_pred == "bb" and 0.7 < row.score < 0.9


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_language(
        make_documents(spark, [None, "", " \n", "12 + 34 = 🙂"]), model
    )
    assert as_multiset(predictions_df.select("lang_pred", "score")) == {("und", 0.0): 4}


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = train_language_model(
        make_df(spark, "text string, lang string", [("word", None)])
    )
    assert identify_language(make_documents(spark, ["word"]), model).first()[2:] == (
        "und",
        0.0,
    )
    assert keep_languages(make_documents(spark, ["word"]), model).isEmpty()


def test_filter_preserves_matching_rows_and_extra_columns(spark, model):
    mixed_text = " ".join(
        generate_text(3, n_words, language)
        for language, n_words in zip(SYLLABLES, (300, 220, 160))
    )
    rows = [
        (None, generate_text(1, 30)),
        *[(1, generate_text(2, 30, "bb"))] * 2,
        (2, None),
        (3, mixed_text),
    ]
    docs_df = with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))
    assert as_multiset(keep_languages(docs_df, model)) == as_multiset(
        docs_df.where("doc_id IS NULL OR doc_id = 1")
    )
    assert collect_sorted_column(keep_languages(docs_df, model, ["aa"]), "doc_id") == [
        None
    ]
    assert identify_language(docs_df, model).columns == docs_df.columns
    assert identify_language(docs_df.limit(0), model).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    results = document_languages(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    )
    results = results.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in results
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in results if row.held_out]) >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs_df = make_documents(spark, [generate_text(seed, 20) for seed in range(20)])
    label_col = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "secret"
    ).otherwise("aa")
    docs_df.withColumn("lang", label_col).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert set(
        collect_sorted_column(document_languages(spark, str(tmp_path)), "lang_pred")
    ) == {"aa"}
