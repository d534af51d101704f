"""Count byte-level BPE tokens without emitting token ids, using a heap and a linked list to apply merges.

BPE merging is implemented here. Normalisation and pre-tokenization are delegated to the ``tokenizers`` library,
because their results for rare characters depend on the version of its Unicode tables.
"""

import json
import re
from base64 import b64decode
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from paywheel.llm.arrays import run_sums
from paywheel.llm.batches import MemoizedFunction, apply_kernel
from paywheel.llm.columns import text_or_empty
from paywheel.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    pretokenize,
    resolve_tokenizer_path,
)

_NO_SYMBOL = -1
_MAX_RANKS = 1 << 16
# Byte-level tokenizers map bytes with no visible Latin-1 character to code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class BytePairModel(NamedTuple):
    """The BPE data needed to count tokens, loaded from a ``tokenizers`` file or a ``.tiktoken`` rank file.

    ``ranks`` maps each mergeable pair, keyed by ``left << 32 | right``, to its rank, and ``merged`` maps each rank to
    the resulting symbol. ``symbols`` maps byte-level characters to symbols, and ``last_symbols`` does the same for
    word-final characters. Words in ``whole_words`` count as one token and skip merging.
    """

    ranks: dict[int, int]
    merged: list[int]
    symbols: dict[str, int]
    last_symbols: dict[str, int]
    whole_words: frozenset[str]
    special_strings: re.Pattern
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "BytePairModel":
        """Load the tokenizer file ``name`` from ``directory``. Raise on unsupported settings that affect token counts.

        Rank files do not specify a pre-tokenizer, so they use the byte-level pattern of the 50,000-token vocabularies
        and no special tokens. Larger rank files were built for a different pattern and raise ``ValueError``.
        """
        content = resolve_tokenizer_path(name, directory).read_text(encoding="utf-8")
        return (
            cls._of_ranks(name, content)
            if name.endswith(".tiktoken")
            else cls._of_merges(name, content)
        )

    @classmethod
    def _of_ranks(cls, name: str, content: str) -> "BytePairModel":
        """Parse a rank file. Two tokens can merge if their concatenation is a token, and the merge uses its rank."""
        lines = (line.split(" ") for line in content.splitlines() if line)
        vocab = {
            b64decode(token).decode("latin-1").translate(_BYTE_TO_CODE_POINT): int(rank)
            for token, rank in lines
        }
        if len(vocab) > _MAX_RANKS:
            raise ValueError(
                f"{name} has {len(vocab)} ranks, and the pattern that splits its words is not known"
            )
        pairs = (
            (token[:i], token[i:]) for token in vocab for i in range(1, len(token))
        )
        char_ids = {token: rank for token, rank in vocab.items() if len(token) == 1}
        return cls(
            ranks={
                vocab[a] << 32 | vocab[b]: vocab[a + b]
                for a, b in pairs
                if a in vocab and b in vocab
            },
            merged=list(range(max(vocab.values()) + 1)),
            symbols=char_ids,
            last_symbols=char_ids,
            whole_words=frozenset(vocab),
            special_strings=_compile_alternation([]),
            normalizer=None,
            pre_tokenizer=ByteLevel(add_prefix_space=False),
        )

    @classmethod
    def _of_merges(cls, name: str, content: str) -> "BytePairModel":
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        if unsupported := _unsupported_settings(config):
            raise ValueError(
                f"{name} has unsupported settings: {', '.join(unsupported)}"
            )
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        alphabet = [token for token in vocab if len(token) == 1]
        return cls(
            ranks={
                vocab[left] << 32 | vocab[right]: rank
                for rank, (left, right) in enumerate(merges)
            },
            merged=[vocab[left + right] for left, right in merges],
            symbols={char: vocab[char] for char in alphabet},
            last_symbols={char: vocab[char + suffix] for char in alphabet},
            whole_words=frozenset(vocab if model.get("ignore_merges") else ()),
            special_strings=_compile_alternation(
                [token["content"] for token in config["added_tokens"]]
            ),
            normalizer=tokenizer.normalizer,
            pre_tokenizer=tokenizer.pre_tokenizer,
        )

    def count_word(self, word: str) -> int:
        """Count a word's tokens as its initial symbols minus merges, applied by lowest rank and then left to right."""
        if word in self.whole_words:
            return 1
        get_rank = self.ranks.get
        merged = self.merged
        size = len(word)
        # The sentinel is the right neighbour of the last symbol and, at index -1, the left neighbour of the first.
        symbols = [
            *map(self.symbols.__getitem__, word[:-1]),
            self.last_symbols[word[-1]],
            _NO_SYMBOL,
        ]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = [
            (rank, i)
            for i in range(size - 1)
            if (rank := get_rank(symbols[i] << 32 | symbols[i + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            # Skip stale entries, where either symbol has already been consumed by another merge.
            if get_rank(symbols[pos] << 32 | symbols[right]) != rank:
                continue
            n_merges += 1
            symbols[pos], symbols[right] = merged[rank], _NO_SYMBOL
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank(symbols[left] << 32 | symbols[pos])) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank(symbols[pos] << 32 | symbols[right])) is not None:
                heappush(heap, (rank, pos))
        return size - n_merges

    def split(self, text: str) -> tuple[list[str], int]:
        """Return the normalised, byte-level encoded words of ``text`` and its number of special tokens."""
        parts = self.special_strings.split(text)
        words = []
        for part in parts:
            normalized = (
                self.normalizer.normalize_str(part) if self.normalizer else part
            )
            words += [
                word for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        return words, len(parts) - 1


def count_tokens(
    docs: DataFrame, model: BytePairModel, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text excluding BOS and EOS tokens. Requires no shuffle.

    Each special token in a text counts as one. Null and empty texts have zero tokens. Rows are counted independently.
    """

    def count_word_tokens(words: pa.Array) -> pa.Array:
        return pa.array(map(model.count_word, words.to_pylist()), pa.int64())

    def count_segment_tokens(segments: pa.Array) -> pa.Array:
        words, special_counts = pa.array(
            map(model.split, segments.to_pylist()), split_type
        ).flatten()
        counts = cached_word_counts(words.flatten()).to_numpy()
        return pa.array(
            run_sums(counts, words.offsets.to_numpy()) + special_counts.to_numpy()
        )

    def count_text_tokens(texts: pa.Array) -> tuple[np.ndarray]:
        segments, offsets = pretokenize(texts)
        return (run_sums(cached_segment_counts(segments).to_numpy(), offsets),)

    # Cache at two levels: "Word," and " word" are each pre-tokenized once, and BPE runs once on the word they share.
    split_type = pa.struct({"words": pa.list_(pa.string()), "specials": pa.int64()})
    cached_word_counts = MemoizedFunction(count_word_tokens)
    cached_segment_counts = MemoizedFunction(count_segment_tokens)
    return apply_kernel(
        docs,
        text_or_empty(text),
        count_text_tokens,
        "n_tokens long",
        TOKENIZER_SLICE_BYTES,
    )


def _compile_alternation(strings: list[str]) -> re.Pattern:
    return re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
    )


def _unsupported_settings(config: dict) -> list[str]:
    """List the settings that deviate from standard BPE or prevent counting each word independently."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [
        name for name in ("dropout", "continuing_subword_prefix") if model.get(name)
    ]
    unsupported += [
        name
        for name in ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[name] for token in added_tokens)
    ]
    unsupported += [
        step["type"]
        for step in _flatten_steps(config["normalizer"], "normalizers")
        if not _is_word_local(step)
    ]
    unsupported += (
        []
        if _splits_before_spaces(
            _flatten_steps(config["pre_tokenizer"], "pretokenizers")
        )
        else ["pre_tokenizer"]
    )
    return unsupported + ([] if model["type"] == "BPE" else [model["type"]])


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    return (
        [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
        if children_key in step
        else [step]
    )


def _is_word_local(normalizer: dict) -> bool:
    collapses_whitespace = normalizer == {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return collapses_whitespace or normalizer["type"] in ("NFC", "NFD", "Lowercase")


def _splits_before_spaces(steps: list[dict]) -> bool:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return True
        case [
            {"type": "Split", "behavior": "Removed"},
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return True
    return False
