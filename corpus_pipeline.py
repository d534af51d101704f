"""From raw documents to training tokens: filter by language, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but the last
preserve the input columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.llm.decontamination import drop_contaminated, index_benchmark
from paywheel.llm.language import keep_languages, train_language_model
from paywheel.llm.piece_model import PieceModel
from paywheel.llm.pieces import encode_pieces
from paywheel.llm.queries import (
    MAX_BIT_DISTANCE,
    PASSAGE_WORDS,
    PIECE_TOKENIZER,
    SHINGLE_WORDS,
    read_corpus_table,
)
from paywheel.llm.simhash import drop_near_duplicates
from paywheel.llm.substrings import remove_repeated_passages
from paywheel.session import build_session
from paywheel.storage.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from ``lang``, regardless of their own label.

    Null texts and texts with no letters are dropped. If no document is labelled, all documents are dropped.
    """
    return keep_languages(docs, train_language_model(docs))


def drop_simhash_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) per SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and update ``n_chars`` for shortened texts.

    Documents that lose all their words are dropped; those that had none are kept. Rows with the same id are not
    deduplicated against each other.
    """
    # Nest the input columns in a struct to avoid name collisions with the columns the operator adds.
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("doc")
    )
    deduped_df = remove_repeated_passages(nested_df, PASSAGE_WORDS)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        deduped_df.where("n_removed < n_words OR n_words = 0")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, index_benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids``, ``n_tokens`` and ``round_trip``. A null text produces no tokens."""
    return encode_pieces(docs, PieceModel.load(PIECE_TOKENIZER))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_simhash_duplicates),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
