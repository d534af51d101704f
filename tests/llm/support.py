"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import as_multiset, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Syllables used to generate words in three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "po"],
    "bb": ["sch", "ung", "ei", "ber", "zü", "ach", "eng"],
    "cc": ["ра", "но", "ви", "ст", "ка", "ль", "же"],
}

# Edge cases that a tokenizer or word splitter must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "  two  spaces   and a tail ",
    "CAPITALS É İ ΟΔΟΣ ß, it's 12345 o'clock; we'LL see",
    "no\xa0break\u2003em\u3000wide\x85next \xa0 \u2028 line\x1cfile\x00null",
    "e\u0301 combines, \u0301alone, 한글 \u1112\u1161\u11ab, 漢字かな, 🙂👍🏽 \U0010ffff",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "x\r\ny;\r\n\n\n  {\r" + " " * 37 + "z",
]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    a b address block bucket component component_id count fingerprint host id item_id key label lang_pred n_links
    n_removed n_tokens n_words node path rest row rule score start target template token_ids verdict window word words
""".split()


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        f"{word}." if i % 11 == 10 else word for i, word in enumerate(words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CLASHING_NAMES, "dotted.name"] if name not in df.columns
    ]
    return df.withColumns({name: F.lit("mine") for name in extra_columns})


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, sorted by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def reference_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parents[high] = low
    return [find(node) for node in range(n_nodes)]


def assert_matches_sql(df: DataFrame, data_dir: str, table: str, sql: str) -> None:
    with duckdb.connect() as connection:
        location = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            f"{location}/*.parquet" if location.is_dir() else str(location)
        ).create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert as_multiset([row.values() for row in actual.to_pylist()]) == as_multiset(
        [row.values() for row in expected.to_pylist()]
    )
