"""Language identification with a byte-level CNN, applied to every window of each text."""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywheel.llm.arrays import run_offsets, run_sums
from paywheel.llm.batches import apply_kernel
from paywheel.llm.byte_cnn import STRIDE, WINDOW, ByteCnn, split_into_windows
from paywheel.llm.columns import text_or_empty, temp_column_name
from paywheel.llm.sampling import balanced_sample

UNDETERMINED = "und"

_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """Language labels and their classifier. Without training data, there are no labels and ``network`` is None."""

    languages: tuple[str, ...] = ()
    network: ByteCnn | None = None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, a length-weighted average over windows."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows, text_indices, lengths = split_into_windows(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        scores = run_sums(
            self.network.probabilities(windows) * lengths[:, None], offsets
        )
        totals = scores.sum(axis=1)
        predictions = np.where(
            totals > 0, np.array(self.languages)[scores.argmax(axis=1)], UNDETERMINED
        )
        return predictions, scores.max(axis=1) / np.where(totals > 0, totals, 1)


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_windows: int = 40_000,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier for the languages in ``label`` on windows sampled from anywhere in the labelled texts.

    ``max_windows`` caps the sample collected to the driver and is split evenly across languages. Rows with a null
    label or no letters are skipped, and windows are deduplicated. The defaults suit a handful of languages; use more
    windows, filters and training steps for many languages or closely related ones.
    """
    valid_df = labelled.where(F.isnotnull(label) & F.col(text).rlike(_LETTER))
    valid_df = valid_df.select(
        F.col(label).cast("string").alias("target"),
        F.col(text).cast("binary").alias("bytes"),
    )
    starts = valid_df.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("bytes"), F.lit(STRIDE)))
    )
    windows = starts.select(
        "target", F.substring("bytes", F.col("start"), WINDOW).alias("text")
    )
    sample = balanced_sample(windows, max_windows, max_windows * WINDOW).toArrow()
    if not sample.num_rows:
        return LanguageModel()
    languages, classes = np.unique(sample["target"].to_numpy(), return_inverse=True)
    padded, row_indices, _ = split_into_windows(sample["text"].combine_chunks())
    network = ByteCnn.fit(
        padded[run_offsets(row_indices)[:-1]], classes, filters_per_width, steps, seed
    )
    return LanguageModel(tuple(languages), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, between 0 and 1.

    For mixed-language text, the score approximates the fraction written in that language. A prediction depends only on
    the row's full text, so duplicate rows get the same result. Null texts and texts with no letters get ``und`` with
    score 0, as do all texts if the model has no languages. Ties go to the first language in alphabetical order.
    """
    return _with_language(docs, model, text, "lang_pred", "score")


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Filter to rows that ``identify_language`` classifies as one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages. Null texts and texts with no
    letters are always dropped.
    """
    language_col = temp_column_name()
    score_col = temp_column_name()
    is_allowed = F.col(language_col).isin(
        list(model.languages if languages is None else languages)
    )
    scored = _with_language(docs, model, text, language_col, score_col)
    return scored.where(is_allowed & (F.col(score_col) >= min_score)).drop(
        language_col, score_col
    )


def _with_language(
    docs: DataFrame, model: LanguageModel, text: str, language_col: str, score_col: str
) -> DataFrame:
    model_input = F.when(F.col(text).rlike(_LETTER), text_or_empty(text)).otherwise("")
    return apply_kernel(
        docs, model_input, model.predict, f"{language_col} string, {score_col} double"
    )
