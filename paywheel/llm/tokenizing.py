"""Shared tokenizer utilities for locating vocabulary files and splitting text at safe token boundaries."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from paywheel.llm.arrays import Words, byte_view, from_bytes

# Tokenizers process only the distinct words in a slice, so they benefit from larger slices than other operators use.
TOKENIZER_SLICE_BYTES = 1 << 22

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory`` (default ``$TOKENIZER_DIR``). Only the driver reads the file."""
    return Path(directory or os.environ.get("TOKENIZER_DIR", "")) / name


def pretokenize(
    texts: pa.Array, never_before: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into words with their leading whitespace, and return the words and each text's word offsets.

    Splitting is lossless and keeps consecutive whitespace together, so words can be tokenized independently.
    ``never_before`` lists whitespace characters not to split before, as a token may join them to the preceding word.
    """
    data, text_offsets = byte_view(texts)
    ends = Words.of(texts).ends
    ends = ends[~np.isin(data.take(ends, mode="clip"), list(never_before))]
    multibyte_ends = ends[data[ends - 1] >= 0x80]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[ends] = True
    is_boundary[
        multibyte_ends[
            np.isin(
                data[multibyte_ends - 2].astype(np.int64) << 8
                | data[multibyte_ends - 1],
                _WIDE_SPACE_ENDS,
            )
        ]
    ] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, text_offsets
    )
