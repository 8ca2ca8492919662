"""Byte-pair encoding (BPE) with a public vocabulary loaded from a tiktoken rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from blotter.llm.batches import to_flat_bytes, sizes_to_offsets, text_slices
from blotter.llm.distinct_words import Words, split_at_word_starts, encode_by_word

# Standard byte-level BPE pre-tokenisation. The group lets all but the look-ahead run in the fast regex engine.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# The Unicode White_Space property, which is what \s matches in the pattern above. Python's \s matches more.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Matches a long whitespace run as SPLIT_PATTERN would: the whole run, minus the last character if a word follows.
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"((?<![{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]{{1024,}}(?![^{_WHITESPACE_CHARS}]))"
)
_JOINED_BATCH_BYTES = 2**18
_MAX_JOINED_WORD_BYTES = 2**10
# True for UTF-8 lead bytes that are guaranteed not to start a whitespace character.
_IS_NON_WHITESPACE_LEAD_BYTE = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


@dataclass(frozen=True)
class BytePairVocabulary:
    """The contents of a rank file, serialised with each task. The end-of-text token id is the highest rank plus one."""

    rank_lines: bytes
    end_of_text: int

    @classmethod
    def load(cls, path: str) -> BytePairVocabulary:
        rank_lines = Path(path).read_bytes()
        return cls(rank_lines, max(map(int, rank_lines.split()[1::2])) + 1)

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_lines.splitlines())
        }


class BytePairEncoder:
    """A per-task BPE encoder. It has no special tokens, so input text can never produce the end-of-text token."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self._ranks = ranks = vocabulary.ranks()
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(vocabulary.end_of_text, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield small batches of token id lists, one list per text, in input order."""
        return (
            ids for _, ids in encode_by_word(texts, _pretokenise, self._encode_words)
        )

    def token_ids(self, text: str) -> np.ndarray:
        """Return the token ids of a single text of any length.

        The pre-tokeniser regex overflows on very long whitespace runs. These are split off at the
        boundaries it would have used, and each is encoded as a single piece.
        """
        encoded_parts = [
            (self._unsplit if i % 2 else self.encoding).encode_to_numpy(
                part, disallowed_special=()
            )
            for i, part in enumerate(_LONG_WHITESPACE_PATTERN.split(text))
        ]
        return np.concatenate(encoded_parts)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "one piece",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Space-prefixed words are concatenated and encoded in bulk, then split again using token byte lengths.
        """
        data, offsets = to_flat_bytes(words)
        sizes = np.diff(offsets)
        joinable = (
            _word_start_mask(data)[offsets[:-1]]
            & (1 < sizes)
            & (sizes <= _MAX_JOINED_WORD_BYTES)
        )
        chunks = (
            to_flat_bytes(part)[0].tobytes()
            for part in text_slices(words.filter(joinable), _JOINED_BATCH_BYTES)
        )
        id_arrays = [
            self.encoding.encode_to_numpy(chunk.decode(), disallowed_special=())
            for chunk in chunks
        ]
        id_arrays += [
            self.token_ids(word.decode())
            for word in words.filter(~joinable).to_pylist()
        ]

        ids = np.concatenate([np.empty(0, np.uint32), *id_arrays])
        order = np.argsort(~joinable, kind="stable")
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes[order])
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids).take(
            np.argsort(order)
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by non-whitespace. No token crosses these boundaries."""
    is_start = data == ord(" ")
    is_start[:-1] &= _IS_NON_WHITESPACE_LEAD_BYTE[data[1:]]
    is_start[-1:] = False
    return is_start


def _pretokenise(texts: pa.Array) -> Words:
    data, offsets = to_flat_bytes(texts)
    is_start = _word_start_mask(data)
    is_start[offsets[offsets > 0] - 1] = False
    return split_at_word_starts(data, offsets, np.flatnonzero(is_start))
