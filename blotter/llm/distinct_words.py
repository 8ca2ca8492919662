"""Batch tokenisation that encodes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from blotter.llm.batches import from_flat_bytes, text_slices

_CHUNK_BYTES = 2**19

# The dictionary-encoded words of a batch of texts, and each text's offset into them.
Words = tuple[pa.DictionaryArray, np.ndarray]


def split_at_word_starts(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> Words:
    """Split the output of `to_flat_bytes` at the start of every word and text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_starts] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, offsets
    )


def encode_by_word(
    texts: pa.Array,
    split: Callable[[pa.Array], Words],
    encode_words: Callable[[pa.Array], pa.Array],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield small chunks of `texts` with their token id lists. Only distinct words are combined across chunks."""
    chunks = [(chunk, *split(chunk)) for chunk in text_slices(texts, _CHUNK_BYTES)]
    distinct_words = pa.concat_arrays(
        [words.dictionary for _, words, _ in chunks]
    ).dictionary_encode()
    token_ids = encode_words(distinct_words.dictionary)
    word_indices = distinct_words.indices.to_numpy()
    for chunk, words, text_offsets in chunks:
        chunk_indices, word_indices = np.split(word_indices, [len(words.dictionary)])
        encoded = token_ids.take(chunk_indices[words.indices.to_numpy()])
        yield chunk, pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values, mask=chunk.is_null()
        )
