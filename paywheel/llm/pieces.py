"""SentencePiece encoding and decoding that matches the ``sentencepiece`` library's token ids. Requires no shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywheel.llm.arrays import byte_view, from_bytes, sizes_to_offsets, ragged_indices
from paywheel.llm.batches import MemoizedFunction, apply_kernel
from paywheel.llm.columns import text_or_empty
from paywheel.llm.piece_lattice import WordSegmenter
from paywheel.llm.piece_model import SPACE_MARK, PieceModel
from paywheel.llm.tokenizing import TOKENIZER_SLICE_BYTES, pretokenize


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores it).

    No BOS or EOS token is added, and strings such as ``<s>`` are treated as plain text. Null and empty texts produce
    no tokens, and duplicate rows get identical tokens. With a lossless model, the round trip fails only for texts
    containing the space marker (U+2581), which decodes to a space. With other models, it also fails for texts that
    are changed by normalisation or contain unknown characters. Words are memoized, so each task only processes
    those it has not seen yet.
    """
    encode_words = MemoizedFunction(WordSegmenter(model))
    decode = _Decoder(model)
    inner_spaces = bytes(
        {
            byte
            for piece in model.pieces
            for byte in piece.encode().lstrip()
            if byte <= ord(" ")
        }
    )

    def encode(texts: pa.Array) -> tuple[pa.Array, ...]:
        words, offsets = pretokenize(_normalise_texts(texts, model), inner_spaces)
        ids_per_word = encode_words(words)
        ids = pa.ListArray.from_arrays(
            ids_per_word.offsets.take(offsets), ids_per_word.values
        )
        if not model.byte_ids:
            ids = _collapse_unknown_runs(ids, model.unknown_id)
        return ids, ids.value_lengths(), pc.equal(decode(ids), texts.cast(pa.binary()))

    output_schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return apply_kernel(
        docs, text_or_empty(text), encode, output_schema, TOKENIZER_SLICE_BYTES
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column. A null or empty list decodes to an empty string.

    Control ids produce no output. Null and out-of-vocabulary ids are treated as the unknown id, and invalid UTF-8
    bytes become replacement characters.
    """
    decode = _Decoder(model)
    id_lists = F.coalesce(F.col(ids).cast("array<long>"), F.array())
    decoded = apply_kernel(
        df, id_lists, lambda batch: (decode(batch),), "decoded binary"
    )
    return decoded.withColumn("decoded", text_or_empty("decoded"))


def _normalise_texts(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Apply the model's normalisation and dummy prefix, and replace space markers with plain spaces."""
    if model.normalizer:
        normalised = pa.array(
            model.normalizer.normalize(texts.to_pylist()), pa.string()
        )
        return pc.replace_substring(normalised, SPACE_MARK, " ")
    plain_texts = pc.replace_substring(texts, SPACE_MARK, " ").cast(pa.string())
    if not model.dummy_prefix:
        return plain_texts
    return pc.binary_join_element_wise(
        pc.if_else(pc.equal(plain_texts, ""), "", " "), plain_texts, ""
    )


def _collapse_unknown_runs(id_lists: pa.Array, unknown_id: int) -> pa.Array:
    """Collapse consecutive unknown ids within each text into a single id."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[offsets] = True
    return pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]
    )


class _Decoder:
    """Decodes id lists to bytes, stripping the prefix space from pieces up to and including the first visible one."""

    def __init__(self, model: PieceModel):
        has_prefix = [
            (model.dummy_prefix or model.squeezes_spaces) and piece.startswith(" ")
            for piece in model.pieces
        ]
        stripped = [
            surface[1:] if strip else surface
            for surface, strip in zip(model.surfaces, has_prefix)
        ]
        self._visible = np.array(
            [
                bool(surface)
                for surface in (stripped if model.squeezes_spaces else model.surfaces)
            ]
        )
        self._unknown_id = model.unknown_id
        self._surfaces = pa.array(model.surfaces + stripped, pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._visible)
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        visible_idx = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        text_idx, position = ragged_indices(
            np.minimum(first_visible + 1, offsets[1:]) - offsets[:-1]
        )
        ids[offsets[text_idx] + position] += vocab_size
        data, byte_offsets = byte_view(self._surfaces.take(ids))
        return from_bytes(data, byte_offsets[offsets], pa.binary())
