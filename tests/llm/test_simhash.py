import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from paywheel.llm.queries import read_corpus_table, simhash_groups
from paywheel.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    reference_components,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import as_multiset, make_df


def fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance=3):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_components(len(fingerprints), edges)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        "one two three four",
        "ha " * 500,
        generate_text(1, 50_000),
    ]
    actual = collect_ordered_by_id(
        with_fingerprints(with_clashing_columns(make_documents(spark, texts)), size),
        "fingerprint",
    )
    assert [value % 2**64 for value in actual] == [
        fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "slice_size"), [(0, 512), (1, 512), (3, 512), (3, 8), (6, 512)]
)
def test_connected_components_match_brute_force(spark, max_distance, slice_size):
    rng, fingerprints = random.Random(max_distance), {0, 2**63, 2**64 - 1}
    for _ in range(200):
        base, n_flips = rng.getrandbits(64), max_distance + rng.randint(0, 1)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), n_flips)
            ),
        }
    hot_bucket_base = rng.getrandbits(64)
    fingerprints = sorted(
        fingerprints | {hot_bucket_base ^ rng.getrandbits(18) for _ in range(200)}
    )
    signed_rows = [(value - 2**64 * (value >> 63),) for value in fingerprints]
    links = fingerprint_links(
        make_df(spark, "fingerprint bigint", signed_rows), max_distance, slice_size
    ).collect()
    edges = [
        (fingerprints.index(a % 2**64), fingerprints.index(b % 2**64)) for a, b in links
    ]
    assert reference_components(len(fingerprints), edges) == brute_force_clusters(
        fingerprints, max_distance
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="0 to 6"):
        fingerprint_links(make_df(spark, "fingerprint bigint", []), 7)


def test_sample_document_clusters_match_brute_force(spark, medium_dir):
    docs = sorted(read_corpus_table(spark, medium_dir, "documents").collect())
    fingerprints = [fingerprint(doc.text) for doc in docs]
    cluster_ids = [docs[root].doc_id for root in brute_force_clusters(fingerprints)]
    expected = [
        (doc.doc_id, f"{value:016x}", cluster_id)
        for doc, value, cluster_id in zip(docs, fingerprints, cluster_ids)
    ]
    assert sorted(simhash_groups(spark, medium_dir).collect()) == expected


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text.upper()),
        (7, short_text),
        (7, short_text),
        (8, short_text),
        (3, generate_text(4, 50)),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (10, None), (9, ""), (11, " ")]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    expected = [(5, 3), (3, 3), (None, 3), (7, 7), (7, 7), (8, 7), (3, 3)]
    expected += [(None, None), (None, None), (10, 9), (9, 9), (11, 9)]
    assert as_multiset(
        near_duplicate_groups(docs_df).drop("fingerprint")
    ) == as_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert as_multiset(deduplicated_df.select("doc_id", "text")) == as_multiset(
        [rows[1], rows[3], rows[6], rows[7], rows[10]]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
