"""Tests that compare the generic operators with plain Python reference implementations."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from paywheel.functions.text import name_similarity, normalise_name
from paywheel.operators import ordered
from paywheel.operators.bloom import build_bloom_filter, filter_definitely_absent
from paywheel.operators.compare import (
    find_differing_groups,
    fingerprints,
    deduplicate_by_key,
)
from paywheel.operators.effects import Factor, fit_and_predict
from paywheel.operators.graphs import connected_components, find_roots
from paywheel.operators.key_ranges import find_missing_ranges, find_sequence_gaps
from paywheel.operators.ordered import MAX, MIN, SUM, OrderedGroups
from paywheel.operators.packing import pack_keys, unpack_keys
from paywheel.operators.similarity import find_one_edit_pairs
from paywheel.session import override_settings
from tests.support import as_multiset, collect_sorted_column, make_df


@pytest.fixture
def many_slices(spark):
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def keys(spark, values):
    return make_df(spark, "k bigint", [(value,) for value in values])


def generate_clustered_keys(seed):
    rng = random.Random(seed)
    centres = [-(2**63) + 200, -5, 1000, 2**40, 2**63 - 201]
    return [
        None,
        *(
            centre + rng.randint(-200, 200)
            for centre in centres
            for _ in range(rng.choice([3, 60, 900]))
        ),
    ]


def test_pack_unpack_round_trip_returns_distinct_keys(spark):
    values = [*generate_clustered_keys(0), -(2**63), 2**63 - 1]
    assert collect_sorted_column(
        unpack_keys(pack_keys(keys(spark, values), F.col("k")), "k"), "k"
    ) == sorted(set(values) - {None})


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_key_ranges(spark, many_slices, seed):
    left_keys = generate_clustered_keys(seed)
    right_keys = generate_clustered_keys(seed + 10)
    key_counts = Counter(left_keys)
    right_key_set = set(right_keys) - {None}
    sorted_keys = sorted(set(left_keys) - {None})
    missing_runs = [
        list(run)
        for is_present, run in groupby(sorted_keys, right_key_set.__contains__)
        if not is_present
    ]
    assert as_multiset(
        find_missing_ranges(keys(spark, left_keys), keys(spark, right_keys), "k")
    ) == as_multiset(
        [
            (run[0], run[-1], len(run), sum(map(key_counts.get, run)))
            for run in missing_runs
        ]
    )
    gaps = [(low, high) for low, high in pairwise(sorted_keys) if high - low > 1]
    assert as_multiset(
        find_sequence_gaps(keys(spark, left_keys), keys(spark, right_keys), "k")
    ) == as_multiset(
        [
            (low + 1, high - 1, sum(low < key < high for key in right_key_set))
            for low, high in gaps
        ]
    )


@pytest.mark.parametrize("largest_group", [5, 10_000], ids=["sliced", "whole"])
def test_running_aggregates(spark, many_slices, monkeypatch, largest_group):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", largest_group)
    rng = random.Random(4)
    groups = ["hot", "hot", "hot", None, "a", "z"]
    rows = [
        (rng.choice(groups), position, rng.choice([None] * 30 + [position]))
        for position in range(400)
    ]
    result = (
        OrderedGroups.of(
            make_df(spark, "g string, at int, v bigint", rows), ["g"], ["at"]
        )
        .before("last", MAX, F.col("v"))
        .before("sum", SUM, F.col("v"))
        .after("next", MIN, F.col("v"))
        .rows()
    )
    expected = []
    for group, position, value in rows:
        values = [v for g, _, v in rows if g == group and v is not None]
        preceding = [v for v in values if v < position]
        following = [v for v in values if v > position]
        aggregates = (
            max(preceding, default=None),
            sum(preceding) if preceding else None,
            min(following, default=None),
        )
        expected.append((group, position, value, *aggregates))
    assert as_multiset(result) == as_multiset(expected)


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [(500, 501), (501, 502), (502, 500), (503, 500), (504, 503), (600, 600)]
    result = find_roots(make_df(spark, "node bigint, parent bigint", chain + cycles))
    assert as_multiset(result) == as_multiset(
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles]
    )


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(5)
    path = list(pairwise(rng.sample(range(1000, 1200), 200)))
    star = [(3000, leaf) for leaf in range(2000, 2100)]
    edges = (
        path
        + star
        + [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
        + [(5000, 5000)]
    )
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert as_multiset(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == as_multiset(expected)


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aß𝔘", repeat=length)
    ]
    df = make_df(
        spark,
        "g int, t string",
        [(1, text) for text in texts * 2] + [(2, "aaaa"), (2, "ßßaa")],
    )
    actual = [
        (group, frozenset(pair))
        for group, *pair in find_one_edit_pairs(df, "g", "t").collect()
    ]
    assert as_multiset(actual) == as_multiset(
        [
            (1, frozenset(pair))
            for pair in combinations(texts, 2)
            if is_one_edit_apart(*pair)
        ]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    present_df = spark.range(0, 40_000, 2)
    absent_df = spark.range(1, 40_000, 2)
    bloom_filter = build_bloom_filter(present_df.union(present_df.limit(10)), "id")
    assert filter_definitely_absent(present_df, bloom_filter, "id").isEmpty()
    assert (
        filter_definitely_absent(absent_df, bloom_filter, "id").count()
        > 0.99 * absent_df.count()
    )
    assert collect_sorted_column(
        filter_definitely_absent(
            keys(spark, [1, None]), build_bloom_filter(keys(spark, []), "k"), "k"
        ),
        "k",
    ) == [1]


def test_fingerprints_detect_changes_and_ignore_row_order(spark):
    base = [(1, 10, "ab", "c"), (2, 20, "", None)]
    variants = {
        "base": base,
        "reordered": base[::-1],
        "amounts swapped": [(1, 20, "ab", "c"), (2, 10, "", None)],
        "text moved": [(1, 10, "a", "bc"), base[1]],
        "null moved": [base[0], (2, 20, None, "")],
        "added once": [*base, base[0]],
        "added twice": [*base, base[0], base[0]],
    }
    schema = "id bigint, amount bigint, x string, y string"
    hashes = {
        name: fingerprints(make_df(spark, schema, rows), []).first().fingerprint
        for name, rows in variants.items()
    }
    assert hashes.pop("reordered") == hashes["base"]
    assert len(set(hashes.values())) == len(hashes)
    changed_df = find_differing_groups(
        make_df(spark, schema, base),
        make_df(spark, schema, variants["null moved"]),
        ["id"],
    )
    assert collect_sorted_column(changed_df, "id") == [2]


def test_deduplication_flags_conflict_between_null_and_non_null_values(spark):
    df = make_df(spark, "v string, k int", [(None, 1), (None, 1), (None, 2), ("", 2)])
    assert as_multiset(deduplicate_by_key(df, "k")) == as_multiset(
        [(None, 1, 2, False), (None, 2, 2, True)]
    )


def test_effects_use_shrinkage_and_are_zero_for_unseen_groups(spark):
    df = make_df(
        spark,
        "g string, y double",
        [("a", 4.0), (None, 0.0), (None, None), ("unseen", None)],
    )
    predictions = fit_and_predict(df, "y", [Factor([]), Factor(["g"], prior_rows=1)])
    assert {row.g: row.prediction for row in predictions.collect()} == {
        "a": 3.0,
        None: 1.0,
        "unseen": 2.0,
    }


def test_normalise_name_strips_accents_and_preserves_non_ascii_base_letters(spark):
    expected = {
        "  JOÃO   d'Ávila ": "joao d'avila",
        "Conceição": "conceicao",
        "Łøﬁ\tß": "łøﬁ\tß",
        "\u0301": "",
    }
    names = make_df(spark, "name string", [(name,) for name in expected])
    assert (
        dict(names.select("name", normalise_name(F.col("name"))).collect()) == expected
    )


def test_name_similarity_tolerates_whitespace_prefixes_and_abbreviations(spark):
    pairs = [
        ("Registration ", "registration"),
        ("gross_amount", "amount"),
        ("reg_no", "registration"),
    ]
    pairs += [("department", "amount"), (None, "amount"), ("", "")]
    scores_df = make_df(spark, "a string, b string", pairs).select(
        name_similarity(F.col("a"), F.col("b"))
    )
    same, prefixed, abbreviated, unrelated, null_name, empty = (
        row[0] for row in scores_df.collect()
    )
    assert (
        same == 1
        and min(prefixed, abbreviated) > 0.6 > unrelated
        and null_name == empty == 0
    )
