import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paywheel.storage.scratch import materialize
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import as_multiset, collect_sorted_column, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)


def write_tables(spark, data_dir, rows):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    with_clashing_columns(docs_df).withColumn("doc", F.lit("mine")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(20)}
    texts |= {
        20: None,
        21: "",
        22: "1 2 3",
        23: generate_text(23, 30_000),
        24: f"{generate_text(23, 30_000)} more",
        25: texts[0],
    }
    texts |= {
        26: f"{generate_text(26, 70)}\n{PASSAGE}",
        27: f"{PASSAGE}\n{generate_text(27, 70)}",
        28: PASSAGE,
    }
    texts |= {29: f"{generate_text(29, 50)} {ITEM}", None: generate_text("no id", 80)}
    rows = [
        (doc_id, text, None if doc_id == 1 else "aa", None)
        for doc_id, text in texts.items()
    ]
    docs_df = write_tables(spark, tmp_path, [*rows, rows[2]])
    input_dtypes = docs_df.dtypes
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        ids_before, docs_df = as_multiset(docs_df.select("doc_id")), materialize(
            stage(spark, docs_df, str(tmp_path))
        )
        dropped_by_stage[name] = sorted(
            doc_id for (doc_id,) in ids_before - as_multiset(docs_df.select("doc_id"))
        )
    assert list(dropped_by_stage.values()) == [
        [20, 21, 22],
        [2, 24, 25],
        [28],
        [29],
        [],
    ]
    assert [
        (row.doc_id, row.text)
        for row in docs_df.collect()
        if row.text != texts[row.doc_id]
    ] == [(27, generate_text(27, 70))]
    assert docs_df.where(
        "NOT (n_chars = length(text) AND round_trip AND n_tokens > 0 AND n_words = doc)"
    ).isEmpty()


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_languages, [None, 3, 3, 4]),
        (corpus_pipeline.drop_simhash_duplicates, [1, 3]),
        (corpus_pipeline.deduplicate_passages, [None, 1, 2, 3, 3]),
        (corpus_pipeline.drop_benchmark_leaks, [None, 1, 2]),
        (corpus_pipeline.encode_documents, [None, None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path, stage, kept):
    rows = [
        (None,) * 4,
        (1, None, "aa", "s"),
        (2, "", None, None),
        *((doc_id, ITEM, "aa", "s") for doc_id in (3, 3, 4, None)),
    ]
    assert (
        collect_sorted_column(
            stage(spark, write_tables(spark, tmp_path, rows), str(tmp_path)), "doc_id"
        )
        == kept
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.isEmpty() and dict(tokens_df.dtypes)["token_ids"] == "array<int>"
