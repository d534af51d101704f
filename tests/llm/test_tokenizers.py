"""Check token counts and SentencePiece IDs against the reference library for each vocabulary format."""

import json
import math
import struct
from base64 import b64decode
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from paywheel.llm.piece_lattice import (
    PieceFinder,
    WordSegmenter,
    code_points,
    suffix_array,
)
from paywheel.llm.piece_model import PieceModel
from paywheel.llm.pieces import decode_pieces, encode_pieces
from paywheel.llm.queries import (
    COUNTING_TOKENIZER,
    PIECE_TOKENIZER,
    document_pieces,
    document_token_counts,
    read_corpus_table,
)
from paywheel.llm.token_counts import BytePairModel, count_tokens
from paywheel.llm.tokenizing import pretokenize, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, physical_plan

LONG_TEXTS = [
    generate_text(1, 30_000, "bb"),
    "a" * 50_001,
    "漢字" * 10_000,
    " " * 5000,
    "=-" * 5000,
]
TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *LONG_TEXTS]
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
UNIGRAM_PIECES = "▁ ▁▁ a b k l o ka lo ▁ka kalo alo ▁kal loka ab ba aba".split()
UNIGRAM_SCORES = {
    piece: -math.sqrt(2 + i * 7 % 17) for i, piece in enumerate(UNIGRAM_PIECES)
}


@cache
def piece_model():
    return PieceModel.load(PIECE_TOKENIZER)


@cache
def segmenter():
    return WordSegmenter(piece_model())


@cache
def load_reference_processor():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_TOKENIZER))
    )


def reference_token_counts(name, texts):
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return [
        len(encoding)
        for encoding in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_varint(value):
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def encode_field(field_number, payload):
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


def nfkc_settings():
    """Return a normalizer spec to append to a model file to enable NFKC, as most published models do."""
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    return encode_field(
        3,
        SentencePieceNormalizer(
            rule_name="nmt_nfkc", **options
        ).serialized_normalizer_spec(),
    )


def write_unigram_model(
    model_dir, scores, squeeze_spaces=False, byte_fallback=True, nfkc=False
):
    """Write a synthetic SentencePiece model with the given pieces and optional byte fallback, and return its path."""

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(
            serialize_piece(f"<0x{byte:02X}>", 0, 6)
            for byte in range(256)
            if byte_fallback
        ),
    ]
    pieces += [serialize_piece(text, score, 1) for text, score in scores.items()]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    normalizer_spec = (
        nfkc_settings() if nfkc else encode_field(3, bytes([0x20, squeeze_spaces]))
    )
    (model_dir / "made_up.model").write_bytes(
        b"".join([*pieces, trainer_spec, normalizer_spec])
    )
    return str(model_dir / "made_up.model")


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_match_huggingface(spark, name):
    counts_df = count_tokens(
        with_clashing_columns(make_documents(spark, TEXTS)), BytePairModel.load(name)
    )
    assert collect_ordered_by_id(counts_df, "n_tokens") == reference_token_counts(
        name, TEXTS
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_counts_match_tiktoken(spark, name):
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    reference = Encoding(
        name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [*TEXTS, b"".join(ranks).decode(errors="ignore")]
    counts_df = count_tokens(make_documents(spark, texts), BytePairModel.load(name))
    assert collect_ordered_by_id(counts_df, "n_tokens") == [
        len(reference.encode_ordinary(text or "")) for text in texts
    ]


def test_ignore_merges_counts_vocabulary_word_as_one_token(tmp_path):
    config = json.loads(resolve_tokenizer_path("byte_bpe_50k.json").read_bytes())
    model_path = tmp_path / "whole.json"
    config["model"] |= {
        "ignore_merges": True,
        "merges": config["model"]["merges"][:100],
    }
    model_path.write_text(json.dumps(config))
    model = BytePairModel.load(str(model_path))
    text = "the international kalomi"
    counts = [model.count_word(word) for word in model.split(text)[0]]
    assert counts[1] == 1 and [sum(counts)] == reference_token_counts(
        str(model_path), [text]
    )


def test_token_counts_match_huggingface_across_unicode_code_points(spark):
    codes = [code for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [
        " ".join(f"a{chr(code)}\u0323b" for code in codes[i : i + 64])
        for i in range(0, len(codes), 64)
    ]
    counts_df = count_tokens(
        make_documents(spark, texts), BytePairModel.load(COUNTING_TOKENIZER)
    )
    assert collect_ordered_by_id(counts_df, "n_tokens") == reference_token_counts(
        COUNTING_TOKENIZER, texts
    )


def test_counts_sample_document_tokens_without_shuffle(spark, medium_dir):
    texts = collect_ordered_by_id(
        read_corpus_table(spark, medium_dir, "documents"), "text"
    )
    expected_counts = reference_token_counts(COUNTING_TOKENIZER, texts)
    counts_df = document_token_counts(spark, medium_dir)
    expected = [
        (len(text.encode()), count, count > 2048)
        for text, count in zip(texts, expected_counts)
    ]
    assert [row[1:] for row in sorted(counts_df.collect())] == expected
    assert "Exchange" not in physical_plan(counts_df)


def test_rejects_unsupported_tokenizer_settings(tmp_path):
    config = json.loads(resolve_tokenizer_path(COUNTING_TOKENIZER).read_bytes())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BytePairModel.load("random.json", str(tmp_path))
    with pytest.raises(ValueError, match="span words"):
        PieceModel.load(write_unigram_model(tmp_path, {"a▁b": -1}))


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 16))
def test_suffix_array_sorts_suffixes(symbols, depth):
    suffixes = [
        symbols[start : start + depth]
        for start in suffix_array(np.array(symbols), depth)
    ]
    assert suffixes == sorted(
        symbols[start : start + depth] for start in range(len(symbols))
    )


def test_piece_finder_returns_all_occurrences():
    text = " the theatre's   éther 🜁"
    model = piece_model()
    expected = [
        (start, start + len(piece), piece_id)
        for piece_id, piece in enumerate(model.pieces)
        for start in range(len(text))
        if piece and text.startswith(piece, start)
    ]
    edges = PieceFinder(model).edges(code_points(text), gaps=np.array([], int))
    assert sorted(zip(*edges)) == sorted(
        [*expected, (len(text) - 1, len(text), model.unknown_id)]
    )


@settings(deadline=None, derandomize=True, max_examples=40)
@given(
    st.lists(
        st.text("aaeelnrst  .=-*\r\nбé", max_size=60) | st.text(max_size=20),
        min_size=20,
        max_size=40,
    )
)
def test_lattice_segmentation_matches_reference_bpe(texts):
    texts = [text.replace("▁", " ") for text in texts if text]
    words, offsets = pretokenize(
        pa.array([f" {text}" for text in texts], pa.string()), never_before=b"\r"
    )
    ids_by_word = segmenter()(words).to_pylist()
    assert [
        sum(ids_by_word[start:end], []) for start, end in zip(offsets, offsets[1:])
    ] == load_reference_processor().encode(texts)


def test_token_ids_match_sentencepiece_and_round_trip(spark):
    texts = [*TEXTS, "the mark ▁ itself"]
    encoded_df = encode_pieces(
        with_clashing_columns(make_documents(spark, texts)), piece_model()
    )
    rows = sorted(
        decode_pieces(encoded_df, piece_model()).collect(), key=lambda row: row.doc_id
    )
    assert [row.token_ids for row in rows] == load_reference_processor().encode(
        [text or "" for text in texts]
    )
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row.round_trip for row in rows] == [True] * len(TEXTS) + [False]
    assert all(
        row.n_tokens == len(row.token_ids) and row.words == "mine" for row in rows
    )


def test_unigram_model_selects_highest_scoring_path(spark, tmp_path):
    model_path = write_unigram_model(tmp_path, UNIGRAM_SCORES)
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(1, 300), "kalo  kaloka abba"]
    encoded_df = encode_pieces(
        make_documents(spark, texts), PieceModel.load(model_path)
    )
    assert collect_ordered_by_id(
        encoded_df.where("round_trip"), "token_ids"
    ) == SentencePieceProcessor(model_file=model_path).encode(texts)


def assert_tokenization_matches_reference(spark, model_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 300),
        " ｋａlo  ﬁ ½ ​ abba▁ ",
        "漢",
        "字\n字",
        "",
        "字",
    ]
    model = PieceModel.load(model_path)
    reference = SentencePieceProcessor(model_file=model_path)
    expected_ids = reference.encode(texts)
    expected = [
        (ids, reference.decode(ids), reference.decode(ids) == text)
        for text, ids in zip(texts, expected_ids)
    ]
    rows = sorted(
        decode_pieces(
            encode_pieces(make_documents(spark, texts).coalesce(1), model), model
        ).collect()
    )
    assert [(row.token_ids, row.decoded, row.round_trip) for row in rows] == expected
    leading_space_ids = [
        reference.piece_to_id(pieces.split())
        for pieces in ("▁ ▁ ▁ka ▁", "▁▁ ▁ka", "▁", "▁ka")
    ]
    rows = make_df(
        spark, "n int, token_ids array<int>", list(enumerate(leading_space_ids))
    ).coalesce(1)
    assert collect_ordered_by_id(
        decode_pieces(rows, model), "decoded"
    ) == reference.decode(leading_space_ids)


@pytest.mark.parametrize(
    "losses",
    [
        {"squeeze_spaces": True},
        {"byte_fallback": False},
        {"byte_fallback": False, "nfkc": True},
    ],
)
def test_lossy_unigram_model_matches_sentencepiece(spark, tmp_path, losses):
    assert_tokenization_matches_reference(
        spark, write_unigram_model(tmp_path, UNIGRAM_SCORES, **losses)
    )


def test_nfkc_bpe_model_matches_sentencepiece(spark, tmp_path):
    (tmp_path / "nfkc.model").write_bytes(
        resolve_tokenizer_path(PIECE_TOKENIZER).read_bytes() + nfkc_settings()
    )
    assert_tokenization_matches_reference(spark, str(tmp_path / "nfkc.model"))


def test_decodes_special_null_and_out_of_range_ids(spark):
    word_id = load_reference_processor().piece_to_id("▁the")
    valid_sequences = [
        [],
        [1, word_id, word_id, 2],
        [0, word_id],
        [3 + 0x20, word_id],
        [3 + 0xFF],
        [1, 2],
    ]
    tokens_df = make_df(
        spark,
        "n int, token_ids array<int>",
        list(enumerate([*valid_sequences, None, [None, -1, 10**6]])),
    )
    expected = [*map(load_reference_processor().decode, valid_sequences), "", " ⁇ " * 3]
    assert (
        collect_ordered_by_id(decode_pieces(tokens_df, piece_model()), "decoded")
        == expected
    )


def test_encodes_sample_documents_without_shuffle(spark, medium_dir):
    encoded_df = document_pieces(spark, medium_dir).where("round_trip")
    texts = collect_ordered_by_id(
        read_corpus_table(spark, medium_dir, "documents"), "text"
    )
    assert collect_ordered_by_id(
        encoded_df, "token_ids"
    ) == load_reference_processor().encode(texts)
    assert "Exchange" not in physical_plan(encoded_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert count_tokens(empty_df, BytePairModel.load(COUNTING_TOKENIZER)).isEmpty()
    assert decode_pieces(
        encode_pieces(empty_df, piece_model()), piece_model()
    ).isEmpty()
