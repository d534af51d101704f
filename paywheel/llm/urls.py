"""Classify URLs using explicit rules, falling back to naive Bayes on host and path words when no rule matches."""

from collections.abc import Collection, Sequence
from math import log
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.llm.columns import temp_column_name
from paywheel.llm.segmentation import letter_runs, segment_names
from paywheel.operators.joins import lookup_join
from paywheel.storage.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult content, drug, advertising or abuse sites.
UNWANTED_WORDS = """
    bet bets betting bingo blackjack casino casinos gambling jackpot lottery poker roulette slots
    adult erotic escort escorts hentai nude porn porno sex xxx
    cialis pills steroids viagra
    ads adserver adverts clickbait popunder popup tracker
    keygen malware phishing scam spam warez
""".split()


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Multinomial naive Bayes model: the prior log odds of blocking, and an additive ``weight`` per ``token``."""

    prior: float
    weights: DataFrame


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if it is missing."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _lower_ascii(host), path


def visible_text(html: Column) -> Column:
    """Strip tags, scripts and styles from HTML."""
    return F.regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1>|$)|[^<>]*+>)", " "
    )


def build_rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from a short list. Prefer reading large blocklists from a file."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<verdict string, host string, path string>>"))
    )


def segment_urls(
    pages: DataFrame, word_counts: DataFrame, url: str = "url"
) -> DataFrame:
    """Materialize ``host, path, host_words, path_words`` per distinct address, segmenting each distinct name once."""
    addresses = pages.select(*host_and_path(F.col(url))).toDF("host", "path").distinct()
    addresses = materialize(
        addresses.withColumn("address", _address_key(F.col("host"), F.col("path")))
    )
    parts = addresses.select(
        "address", F.posexplode(F.array("host", "path")).alias("part", "text")
    )
    names = parts.select(
        "address",
        "part",
        F.posexplode(letter_runs(F.col("text"))).alias("place", "name"),
    )
    segmented = lookup_join(
        names, materialize(segment_names(names, word_counts)), "name", isolate=True
    )
    collect_exprs = (
        F.collect_list(F.when(F.col("part") == part, F.struct("place", "words")))
        for part in (0, 1)
    )
    words = segmented.groupBy("address").agg(
        *(F.flatten(F.sort_array(expr)["words"]) for expr in collect_exprs)
    )
    joined = addresses.join(
        words.toDF("address", "host_words", "path_words"), "address", "left"
    )
    coalesced_cols = {
        name: F.coalesce(name, F.array()) for name in ("host_words", "path_words")
    }
    return materialize(joined.withColumns(coalesced_cols).drop("address"))


def has_unwanted_host(keywords: Collection[str] = UNWANTED_WORDS) -> Column:
    """Flag segmented URLs whose host words include a keyword. Use as a weak label when no labelled URLs exist."""
    return F.arrays_overlap("host_words", F.lit(sorted(keywords)))


def train_url_model(segmented: DataFrame, is_blocked: Column) -> UrlModel:
    """Train naive Bayes on ``segment_urls`` output labelled by ``is_blocked``. Rows with null labels are ignored.

    Counts are smoothed with one pseudocount per word, split in proportion to the class totals, so unseen words have
    zero weight and rare words are not biased towards the minority class. With no blocked examples, all URLs are allowed.
    """
    examples = segmented.select(
        is_blocked.alias("blocked"), _url_tokens().alias("tokens")
    )
    count_exprs = F.count_if("blocked").alias("bad"), F.count_if(
        ~F.col("blocked")
    ).alias("good")
    url_counts = examples.agg(*count_exprs).first()
    counts = (
        examples.select("blocked", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(*count_exprs)
    )
    counts, totals = materialize_with_metrics(
        counts, **{name: F.zeroifnull(F.sum(name)) + 1 for name in ("bad", "good")}
    )
    log_blocked, log_allowed = (
        F.log1p(F.col(name) * (sum(totals.values()) / totals[name]))
        for name in ("bad", "good")
    )
    return UrlModel(
        log((url_counts.bad + 1) / (url_counts.good + 1)),
        counts.select("token", (log_blocked - log_allowed).alias("weight")),
    )


def filter_urls(
    pages: DataFrame,
    segmented: DataFrame,
    model: UrlModel,
    rules: DataFrame,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``host_words``, ``rule``, ``score`` and ``verdict`` to every row of ``pages``.

    ``segmented`` is the ``segment_urls`` output for ``pages``, and ``rules`` has the ``UrlRule`` schema. The longest
    matching rule applies, with ties broken by longer host and then block over allow. If no rule matches, ``rule`` is
    null and the URL is blocked when ``score``, the model's probability, exceeds 0.5.

    Null URLs and URLs without ``://`` have an empty host and path and are scored with the prior. Duplicate URLs are
    classified once. Rules with a null host or verdict are ignored.
    """
    segmented = segmented.withColumn(
        "address", _address_key(F.col("host"), F.col("path"))
    )
    tokens = segmented.select("address", F.explode(_url_tokens()).alias("token"))
    weight_sums = (
        lookup_join(tokens, model.weights, "token", isolate=True)
        .groupBy("address")
        .agg(F.sum("weight").alias("sum"))
    )
    log_odds = F.zeroifnull("sum") + model.prior
    result_fields = {
        "host_words": F.col("host_words"),
        "rule": F.col("rule"),
        "score": 0.5 + 0.5 * F.tanh(log_odds / 2),
        "verdict": F.coalesce("verdict", F.when(log_odds > 0, BLOCK).otherwise(ALLOW)),
    }
    join_key = temp_column_name()
    result_col = temp_column_name()
    classified = segmented.join(weight_sums, "address", "left").join(
        _match_best_rules(segmented, rules), "address", "left"
    )
    classified = classified.select(
        "address",
        F.struct(*(value.alias(name) for name, value in result_fields.items())),
    )
    host, path = host_and_path(F.col(url))
    joined = lookup_join(
        pages.withColumn(join_key, _address_key(host, path)),
        classified.toDF(join_key, result_col),
        join_key,
        isolate=True,
    )
    output_cols = {
        "host": host,
        "path": path,
        **{name: F.col(result_col)[name] for name in result_fields},
    }
    return joined.withColumns(output_cols).drop(join_key, result_col)


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``address, rule, verdict`` for each address's best matching rule, using only equi-joins.

    Each host suffix, up to the maximum rule depth, is joined to the distinct path prefix lengths of its rules. The
    path is then truncated to each length and looked up, which avoids a cross product of a site's rules and pages.
    """
    rules = rules.groupBy(
        _lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    rules = rules.agg(
        F.max_by("verdict", F.col("verdict") == BLOCK).alias("verdict")
    ).dropna()
    rules, metrics = materialize_with_metrics(
        rules, labels=F.max(F.regexp_count("domain", F.lit(r"\."))) + 1
    )
    domains = [
        F.substring_index("host", ".", -depth)
        for depth in range(1, (metrics["labels"] or 1) + 1)
    ]
    address_domains = addresses.select(
        "address",
        "path",
        F.explode(F.array_distinct(F.array(*domains))).alias("domain"),
    )
    lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefix_length = F.explode(
        F.filter("lengths", lambda length: length <= F.length("path"))
    )
    prefixes = lookup_join(
        address_domains, lengths, "domain", "inner", isolate=True
    ).withColumn("length", prefix_length)
    prefixes = prefixes.select(
        "address", "domain", F.left("path", "length").alias("prefix")
    )
    matches = lookup_join(prefixes, rules, ["domain", "prefix"], "inner", isolate=True)
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.length("domain"), rule.alias("rule"), "verdict"
    )
    return (
        matches.groupBy("address")
        .agg(F.max(priority).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _address_key(host: Column, path: Column) -> Column:
    """Hash the host and path into a compact join key, so exploded word rows do not carry the full URL."""
    return F.unhex(F.md5(F.concat(host, path)))


def _url_tokens() -> Column:
    """Return a segmented URL's tokens. Path words get a ``/`` prefix, as they may be a weaker signal than host words."""
    return F.concat(
        "host_words", F.transform("path_words", lambda word: F.concat(F.lit("/"), word))
    )
