"""Heuristic labelling functions for text quality. Each votes good or bad, or abstains; some target the same defect."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paywheel.llm.arrays import Words, byte_view, ragged_indices, run_sums
from paywheel.llm.linear import Features

SPACE, SMALL, CAPITAL, DIGIT, STOP, PAUSE, SYMBOL = range(7)


def _byte_classes() -> np.ndarray:
    """Build a lookup table from byte value to character class. Non-ASCII bytes are treated as lowercase letters."""
    classes = np.full(256, SYMBOL, np.uint8)
    classes[0x80:] = SMALL
    for byte_class, test in {
        SPACE: str.isspace,
        SMALL: str.islower,
        CAPITAL: str.isupper,
        DIGIT: str.isdigit,
    }.items():
        classes[[byte for byte in range(0x80) if test(chr(byte))]] = byte_class
    classes[list(b".!?")], classes[list(b",;:'\"()-")] = STOP, PAUSE
    return classes


BYTE_CLASSES = _byte_classes()


class TextMeasures(NamedTuple):
    """Per-text statistics used by the labellers. All but the first two are fractions of the text's bytes or words."""

    words: np.ndarray
    word_length: np.ndarray
    letters: np.ndarray
    capitals: np.ndarray
    digits: np.ndarray
    symbols: np.ndarray
    plain_words: np.ndarray
    sentence_ends: np.ndarray
    echoed_words: np.ndarray
    unique_words: np.ndarray
    commonest_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextMeasures":
        """Compute statistics over each full text. ``texts`` must not contain nulls."""
        words = Words.of(texts)
        classes = BYTE_CLASSES.take(words.data)
        byte_offsets = byte_view(texts)[1]
        text_idx, position = ragged_indices(words.counts)
        hashes = words.hashes()
        n_words = np.maximum(words.counts, 1)
        n_bytes = np.maximum(run_sums(words.ends - words.starts, words.offsets), 1)
        lowercase_ratio, uppercase_ratio, digit_ratio, symbol_ratio = (
            run_sums(classes == byte_class, byte_offsets) / n_bytes
            for byte_class in (SMALL, CAPITAL, DIGIT, SYMBOL)
        )
        first_class = classes[words.starts]
        last_class = classes[words.ends - 1]
        is_repeat = (hashes == np.roll(hashes, 1)) & (position > 0)
        term_counts = Features.counted(
            len(texts), text_idx, (hashes >> 32).view(np.int64)
        )
        max_term_count = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_term_count,
            ragged_indices(np.diff(term_counts.offsets))[0],
            term_counts.values,
        )
        return cls(
            words=words.counts,
            word_length=n_bytes / n_words * (words.counts > 0),
            letters=lowercase_ratio + uppercase_ratio,
            capitals=uppercase_ratio,
            digits=digit_ratio,
            symbols=symbol_ratio,
            plain_words=run_sums(
                (first_class == SMALL) & (last_class == SMALL) & ~is_repeat,
                words.offsets,
            )
            / n_words,
            sentence_ends=run_sums((last_class == STOP) & ~is_repeat, words.offsets)
            / n_words,
            echoed_words=run_sums(is_repeat, words.offsets) / n_words,
            unique_words=run_sums(term_counts.values == 1, term_counts.offsets)
            / n_words,
            commonest_word=max_term_count / n_words,
        )


Labellers = Mapping[str, Callable[[TextMeasures], np.ndarray]]


def vote(good: np.ndarray | bool = False, bad: np.ndarray | bool = False) -> np.ndarray:
    """Return -1 where ``bad``, 1 where ``good`` and 0 (abstain) elsewhere. ``bad`` takes precedence."""
    return np.where(bad, -1, np.where(good, 1, 0))


LABELLERS: Labellers = {
    "fragment": lambda stats: vote(bad=stats.words < 20),
    "word_length": lambda stats: vote(
        bad=(stats.word_length < 3) | (stats.word_length > 15)
    ),
    "few_letters": lambda stats: vote(bad=stats.letters < 0.85),
    "shouting": lambda stats: vote(bad=stats.capitals > 0.3),
    "figures": lambda stats: vote(bad=stats.digits > 0.25),
    "symbols": lambda stats: vote(bad=stats.symbols > 0.05),
    "stutter": lambda stats: vote(bad=stats.echoed_words > 0.2),
    "one_word_dominates": lambda stats: vote(
        bad=(stats.commonest_word > 0.2) & (stats.words >= 20)
    ),
    "few_plain_words": lambda stats: vote(
        bad=(stats.plain_words < 0.45) & (stats.words >= 20)
    ),
    "no_sentences": lambda stats: vote(
        bad=(stats.sentence_ends < 0.01) | (stats.sentence_ends > 0.6)
    ),
    "poor_vocabulary": lambda stats: vote(bad=stats.unique_words < 0.1),
    # Low-quality text usually has one defect and looks normal otherwise, so a good vote requires several signals.
    "running_text": lambda stats: vote(
        good=(stats.plain_words >= 0.5) & (stats.symbols < 0.05)
    ),
    "tidy_sentences": lambda stats: vote(
        good=(stats.sentence_ends > 0.03)
        & (stats.capitals < 0.3)
        & (stats.symbols < 0.02)
        & (stats.echoed_words < 0.1)
    ),
    "varied_prose": lambda stats: vote(
        good=(stats.unique_words > 0.5) & (stats.letters - stats.capitals > 0.88)
    ),
}
