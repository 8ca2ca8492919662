"""Vectorised word splitting and n-gram construction for text batches of a few megabytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    sizes_to_offsets,
    run_ids_and_positions,
)

_LOWERCASE_TABLE = bytes(range(256)).lower()
_TERMINATOR = b"\n"


def split_words(
    texts: pa.Array, separators: bytes, phrase_delimiters: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as ASCII-lowercased bytes, and each text's offset into them. Null texts have no words.

    Words end at a line feed or any of the ASCII `separators` or `phrase_delimiters`. If `phrase_delimiters`
    is given, the offsets instead mark phrases, which end at those delimiters and at line feeds.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(b""),
        _binary_scalar(b""),
        _binary_scalar(_TERMINATOR),
    )
    data, offsets = to_flat_bytes(terminated)
    raw = data.tobytes()
    delimiters = separators + phrase_delimiters + _TERMINATOR
    boundaries = np.flatnonzero(
        np.diff(_byte_membership_mask(raw, delimiters), prepend=True)
    )
    starts, stops = boundaries[::2], boundaries[1::2]
    words = from_flat_bytes(
        np.frombuffer(raw.translate(_LOWERCASE_TABLE, delimiters), np.uint8),
        sizes_to_offsets(stops - starts),
    )
    ends = (
        np.flatnonzero(_byte_membership_mask(raw, phrase_delimiters + _TERMINATOR))
        if phrase_delimiters
        else offsets[1:]
    )
    return words, np.append(0, np.searchsorted(starts, ends))


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text or phrase."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def build_ngrams(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    """Build a space-separated n-gram of the given length at each index in `starts`."""
    lengths = np.broadcast_to(lengths, starts.shape)
    ngram_ids, positions = run_ids_and_positions(lengths)
    return join_with_spaces(
        words.take(starts[ngram_ids] + positions), sizes_to_offsets(lengths)
    )


def join_with_spaces(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the values between each pair of consecutive `offsets` with spaces."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, values), _binary_scalar(b" ")
    )


def _byte_membership_mask(raw: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        raw.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def _binary_scalar(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())
