import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paywheel.llm.arrays import Words, iter_slices
from paywheel.llm.batches import MemoizedFunction, apply_kernel
from paywheel.llm.groups import merge_roots
from paywheel.llm.sampling import balanced_sample
from paywheel.llm.tokenizing import pretokenize
from tests.llm.support import reference_components
from tests.support import as_multiset, physical_plan

TEXTS = st.lists(st.text("ab é\n\x00\xa0", max_size=40), max_size=6)


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 50))
def test_slicing_and_pretokenization_are_lossless(texts, size):
    assert [
        text
        for chunk in iter_slices(pa.array(texts, pa.string()), size)
        for text in chunk.to_pylist()
    ] == texts
    words, offsets = pretokenize(pa.array(texts, pa.string()))
    assert [
        "".join(words[start:end].to_pylist())
        for start, end in zip(offsets, offsets[1:])
    ] == texts


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_merge_roots_returns_min_node_per_component(edges):
    assert merge_roots(
        np.arange(20), *np.array(edges).T
    ).tolist() == reference_components(20, edges)


def test_memoized_function_computes_each_string_once_until_cache_is_full():
    computed_inputs = []

    def compute_lengths(strings):
        computed_inputs.extend(strings.to_pylist())
        return pa.array(map(len, strings.to_pylist()), pa.int64())

    memoized_fn = MemoizedFunction(compute_lengths, max_bytes=100)
    long_text = "x" * 200
    for batch in (["a", "bb", "a"], ["bb", long_text], ["a"]):
        assert memoized_fn(pa.array(batch)).to_pylist() == [
            len(string) for string in batch
        ]
    assert computed_inputs == ["a", "bb", long_text, "a"]


def test_apply_kernel_evaluates_udf_once_without_shuffle(spark):
    df = spark.range(3).selectExpr("string(id) AS text")
    result_df = apply_kernel(
        df, F.col("text"), lambda texts: (texts, texts), "x string, y string"
    ).where("x > '0'")
    assert as_multiset(result_df) == as_multiset([("1",) * 3, ("2",) * 3])
    assert physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result_df)


def test_sample_is_bounded_balanced_deduplicated_and_partition_independent(spark):
    df = spark.range(30_000).selectExpr(
        "string(greatest(id, 10000)) AS text", "id >= 29000 AS target"
    )
    sample = as_multiset(balanced_sample(df, max_rows=400, max_bytes=10**6))
    assert sample == as_multiset(
        balanced_sample(df.repartition(3), max_rows=400, max_bytes=10**6)
    )
    assert set(sample.values()) == {1} and 350 <= len(sample) <= 400
    assert 160 <= sum(target for _, target in sample) <= 240
    assert 70 <= balanced_sample(df, max_rows=400, max_bytes=500).count() <= 130
