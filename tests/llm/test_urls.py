"""Tests for URL segmentation and filtering. All hosts and pages are synthetic."""

import random
from itertools import product
from math import log

import pytest
from pyspark.sql import functions as F

from paywheel.llm import urls
from paywheel.llm.queries import URL_RULES, read_corpus_table, url_verdicts
from paywheel.llm.segmentation import count_words, segment_names
from paywheel.session import override_settings
from tests.llm.support import with_clashing_columns
from tests.support import as_multiset, make_df

WORD_COUNTS_SCHEMA = "word string, count bigint"
VOCABULARY = (
    "best cheap pills casino lucky town library news garden example com org net".split()
)


def run_url_filter(spark, page_urls, rules=()):
    pages_df = with_clashing_columns(
        make_df(spark, "page_id int, url string", list(enumerate(page_urls)))
    )
    segmented_df = urls.segment_urls(
        pages_df,
        make_df(spark, WORD_COUNTS_SCHEMA, [(word, 10) for word in VOCABULARY]),
    )
    model = urls.train_url_model(segmented_df, urls.has_unwanted_host())
    return sorted(
        urls.filter_urls(
            pages_df, segmented_df, model, urls.build_rule_table(spark, rules)
        ).collect()
    )


def test_counts_words_in_visible_text(spark):
    html = [
        '<p class="x">One <b>two</b></p><script>var y="</p>";</script> ONE',
        None,
        "<" * 50_000,
    ]
    pages_df = make_df(spark, "html string", [(page,) for page in html])
    counts_df = count_words(pages_df, urls.visible_text(F.col("html")), ["six"])
    assert dict(counts_df.collect()) == {"one": 2, "two": 1, "six": 1}


def test_segmentation_minimizes_cost(spark):
    rng = random.Random(0)
    counts = {
        "".join(rng.choices("abé", k=rng.randint(1, 4))): rng.randint(1, 900)
        for _ in range(25)
    }
    names = [("".join(rng.choices("aabbéx", k=rng.randint(1, 9))),) for _ in range(60)]
    log_total = log(sum(counts.values()) + 1)

    def compute_cost(words):
        return sum(
            (
                log_total - log(counts[word])
                if word in counts
                else log_total + len(word) * log(10)
            )
            for word in words
        )

    counts_df = make_df(spark, WORD_COUNTS_SCHEMA, list(counts.items()))
    for name, words in segment_names(
        make_df(spark, "name string", names), counts_df
    ).collect():
        segmentations = (
            "".join(map(str.__add__, name, separators)).split()
            for separators in product(["", " "], repeat=len(name))
        )
        assert "".join(words) == name and compute_cost(words) == pytest.approx(
            min(map(compute_cost, segmentations))
        )


def test_segmentation_preserves_known_words_and_handles_long_names(spark):
    counts_df = make_df(
        spark,
        WORD_COUNTS_SCHEMA,
        [("sussex", 5), ("sus", 5), ("sex", 50), ("news", 50), ("the", 5000)],
    )
    names_df = make_df(
        spark, "name string", [("sussexnews",), ("news" * 5000,), ("",), (None,)]
    )
    expected = {"sussexnews": ["sussex", "news"], "news" * 5000: ["news"] * 5000}
    assert dict(segment_names(names_df, counts_df).collect()) == expected


def test_model_blocks_concatenated_keywords_and_cooccurring_words(spark):
    spam_urls = [
        f"http://{name}.com/bonus/{page}"
        for name in ("luckycasino", "cheappills")
        for page in range(5)
    ]
    benign_urls = [
        f"http://{name}.com/about/{page}"
        for name in ("townlibrary", "bestgardennews")
        for page in range(20)
    ]
    rows = run_url_filter(
        spark,
        [
            "http://cheaplucky.com/bonus",
            "http://unheardof.com/about",
            *spam_urls,
            *benign_urls,
        ],
    )
    assert [row.verdict for row in rows] == [
        "block",
        "allow",
        *["block"] * 10,
        *["allow"] * 40,
    ]
    assert rows[0].host_words == ["cheap", "lucky", "com"] and rows[0].word == "mine"
    assert all(
        (row.score > 0.5) == (row.verdict == "block") and row.rule is None
        for row in rows
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/Page?x=/de/": (
            "www.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://badexample.net/en/#a": ("badexample.net", "/en/", "net/", "block"),
        "://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=http://example.com/de/": (
            "example.net",
            "",
            None,
            "allow",
        ),
        "http://example.com/de/\n1": (
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://ÉX.internet/": ("Éx.internet", "/", None, "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://tied.test/": ("tied.test", "/", "tied.test/", "block"),
        f"http://{'a.' * 5000}net/{'b/' * 5000}": (
            f"{'a.' * 5000}net",
            f"/{'b/' * 5000}",
            "net/",
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    conflicting_rules = [
        urls.UrlRule(verdict, "tied.test", "/") for verdict in (urls.ALLOW, urls.BLOCK)
    ]
    rows = run_url_filter(spark, [*cases, *cases], [*URL_RULES, *conflicting_rules])
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *cases.values()
    ] * 2


def test_rule_lookup_on_skewed_hosts_matches_brute_force_without_auto_broadcast(spark):
    rng = random.Random(0)
    hosts = ["test", "busy.test", "busy.test", "www.busy.test", "Éx.test"]

    def generate_host_and_path(max_length):
        return rng.choice(hosts), "/" + "".join(
            rng.choices("ab/é", k=rng.randint(0, max_length))
        )

    def resolve_rule(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict == urls.BLOCK,
            ),
        )
        return best_match.host + best_match.path, best_match.verdict

    rules = [
        urls.UrlRule(rng.choice([urls.ALLOW, urls.BLOCK]), *generate_host_and_path(5))
        for _ in range(2000)
    ]
    url_parts = [generate_host_and_path(12) for _ in range(6000)]
    pages_df = make_df(
        spark,
        "n int, url string",
        [(i, "http://" + "".join(parts)) for i, parts in enumerate(url_parts)],
    )
    incomplete_rules = [(None, *url_parts[0]), (urls.BLOCK, None, None)]
    rules_df = make_df(
        spark,
        "verdict string, host string, path string",
        [*map(tuple, rules), *incomplete_rules],
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        segmented_df = urls.segment_urls(
            pages_df,
            make_df(spark, WORD_COUNTS_SCHEMA, [("a", 9), ("ab", 5), ("busy", 1)]),
        )
        verdicts_df = urls.filter_urls(
            pages_df,
            segmented_df,
            urls.train_url_model(segmented_df, F.lit(False)),
            rules_df,
        )
        assert [(row.rule, row.verdict) for row in sorted(verdicts_df.collect())] == [
            resolve_rule(*parts) for parts in url_parts
        ]


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []) == []


def test_every_sample_page_gets_a_verdict(spark, medium_dir):
    rows = url_verdicts(spark, medium_dir).collect()
    assert as_multiset([row[:1] for row in rows]) == as_multiset(
        read_corpus_table(spark, medium_dir, "pages").select("page_id")
    )
    model_predictions = [row for row in rows if row.rule is None]
    assert {row.verdict for row in model_predictions} == {"allow", "block"}
    assert all(
        (row.verdict == "block") == bool({*row.host_words} & {*urls.UNWANTED_WORDS})
        for row in model_predictions
    )
