"""Vectorized splitting of texts into sliding word windows, and of words into character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    sizes_to_offsets,
    run_ids_and_positions,
)

WINDOW = 32
STRIDE = 26

# Longer runs of letters, as in scripts without spaces, are split into several words.
_MAX_WORD_LENGTH = 32
# Widths in UTF-8 bytes. An n-gram of up to eight bytes packs directly into a 64-bit integer.
_NGRAM_WIDTHS = (4, 6, 8)
_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


@dataclass(frozen=True)
class WordWindows:
    """A batch of texts as windows of lowercase words. The windows cover every word, with at least one per text."""

    words: pa.Array
    # The tokens of all texts as indices into `words`, and each text's offset into them.
    tokens: np.ndarray
    token_bounds: np.ndarray
    # Each window's start and stop position in `tokens`, and each text's offset into the windows.
    starts: np.ndarray
    stops: np.ndarray
    window_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordWindows:
        data, offsets = to_flat_bytes(
            _pad_with_spaces(pc.utf8_lower(texts.fill_null("")))
        )
        word_mask = _IS_WORD_BYTE.take(data)
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        run_starts = edges[::2]
        lengths = edges[1::2] - edges[::2]
        run_ids, positions = run_ids_and_positions(-(-lengths // _MAX_WORD_LENGTH))
        lengths = np.minimum(
            lengths[run_ids] - positions * _MAX_WORD_LENGTH, _MAX_WORD_LENGTH
        )
        words = from_flat_bytes(
            data[word_mask], sizes_to_offsets(lengths)
        ).dictionary_encode()

        token_bounds = np.searchsorted(run_starts[run_ids], offsets)
        window_counts = 1 + -(-np.maximum(np.diff(token_bounds) - WINDOW, 0) // STRIDE)
        text_ids, positions = run_ids_and_positions(window_counts)
        stops = np.minimum(
            token_bounds[text_ids] + positions * STRIDE + WINDOW,
            token_bounds[text_ids + 1],
        )
        starts = np.maximum(stops - WINDOW, token_bounds[text_ids])
        tokens = np.append(words.indices.to_numpy(), len(words.dictionary)).astype(
            np.int32
        )
        return cls(
            words.dictionary,
            tokens,
            token_bounds,
            starts,
            stops,
            sizes_to_offsets(window_counts),
        )

    def grid(self, windows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and a validity mask, both shaped (step, window). The padding index is `len(words)`."""
        positions = self.starts[windows] + np.arange(WINDOW)[:, None]
        mask = positions < self.stops[windows]
        indices = self.tokens[np.where(mask, positions, -1)]
        mask[0] = True
        return indices, mask


def extract_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and packed bytes of every n-gram in the space-padded words."""
    data, offsets = to_flat_bytes(_pad_with_spaces(words))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    ngram_word_ids, ngrams = [], []
    for width in _NGRAM_WIDTHS:
        word_ids, positions = run_ids_and_positions(
            np.maximum(np.diff(offsets) - width + 1, 0)
        )
        ngram_word_ids.append(word_ids.astype(np.int32))
        ngrams.append(
            uint64_view[offsets[word_ids] + positions] & np.uint64(256**width - 1)
        )
    return np.concatenate(ngram_word_ids), np.concatenate(ngrams)


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    space, separator = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    return pc.binary_join_element_wise(
        space, texts.cast(pa.large_binary()), space, separator
    )
