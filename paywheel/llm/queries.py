"""Queries that run each operator with production settings on a directory of tables, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.bits import bit_mask, has_key, word_index
from paywheel.llm import urls
from paywheel.llm.decontamination import flag_contaminated, index_benchmark
from paywheel.llm.embeddings import find_near_duplicate_vectors
from paywheel.llm.language import identify_language, train_language_model
from paywheel.llm.piece_model import PieceModel
from paywheel.llm.pieces import encode_pieces
from paywheel.llm.quality import score_quality, train_quality_model
from paywheel.llm.segmentation import count_words
from paywheel.llm.simhash import near_duplicate_groups
from paywheel.llm.substrings import remove_repeated_passages
from paywheel.llm.token_counts import BytePairModel, count_tokens
from paywheel.llm.toxicity import score_toxicity, train_toxicity_model
from paywheel.storage.scratch import materialize

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
PASSAGE_WORDS = 13
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_COSINE = 0.93
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold_index(n_folds: int) -> Column:
    """Assign each document to a fold by hashing ``doc_id``, for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Return ``text`` and the boolean ``label`` for each labelled document. Conflicts resolve to true if any is 1.

    The labels are packed into bitmaps, 64 per row, and materialized so that Spark knows their size. As long as they
    are small enough to broadcast, the join does not shuffle the texts.
    """
    doc_id = F.col("doc_id")
    bitmaps = (
        labels.where(F.isnotnull(label))
        .groupBy(word_index(doc_id).alias("word"))
        .agg(
            F.bit_or(bit_mask(doc_id)).alias("known"),
            F.bit_or(F.when(F.col(label) == 1, bit_mask(doc_id))).alias("ones"),
        )
    )
    joined = docs.select("doc_id", "text", word_index(doc_id).alias("word")).join(
        materialize(bitmaps), "word"
    )
    return joined.where(has_key(F.col("known"), doc_id)).select(
        "text", has_key(F.col("ones"), doc_id).alias(label)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold_index(4) == 2
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on heuristic labels only and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs)).selectExpr(
        "doc_id", "score", "score >= 0.5 AS kept"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold_index(5) == 0
    )
    labelled = labelled_texts(
        docs.where("NOT held_out"),
        read_corpus_table(spark, data_dir, "labels"),
        "toxic",
    )
    scored = score_toxicity(docs, train_toxicity_model(labelled))
    return scored.selectExpr(
        "doc_id", "held_out", "score", "CAST(score >= 0.5 AS int) AS predicted"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        docs, BytePairModel.load(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, PieceModel.load(PIECE_TOKENIZER, tokenizer_dir))
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, units and names."""
    index = index_benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    flagged = flag_contaminated(read_corpus_table(spark, data_dir, "documents"), index)
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "matched_tokens",
        "reparameterised",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and return a SHA-256 digest of the remaining words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs, PASSAGE_WORDS)
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of near duplicates with the same label, and the minimum id in its group."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE, within="label"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, using a vocabulary from the page text and training labels from host keywords."""
    pages = read_corpus_table(spark, data_dir, "pages")
    segmented = urls.segment_urls(
        pages, count_words(pages, urls.visible_text(F.col("html")), urls.UNWANTED_WORDS)
    )
    model = urls.train_url_model(segmented, urls.has_unwanted_host())
    verdicts = urls.filter_urls(
        pages.select("page_id", "url"),
        segmented,
        model,
        urls.build_rule_table(spark, URL_RULES),
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "score", "host_words"
    )
