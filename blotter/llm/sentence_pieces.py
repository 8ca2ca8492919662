"""Encode text to SentencePiece ids and decode ids back to text.

Each task splits a few megabytes of text at a time into words prefixed with the space marker, segments
each distinct word once (see `viterbi`), and reassembles the results per text. No shuffle is needed. The
sentencepiece library is used only to load the model and normalise text; the ids match its output.
"""

from __future__ import annotations

import gc
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from blotter.llm.batches import (
    bounded_slices,
    to_flat_bytes,
    sizes_to_offsets,
    release_memory,
    text_slices,
)
from blotter.llm.distinct_words import Words, split_at_word_starts, encode_by_word
from blotter.llm.viterbi import SharedPrefixViterbi

SPACE_MARK = "▁"

_SLICE_BYTES = 2**23
_IDS_PER_BATCH = 2**18
_WORDS_PER_BATCH = 2**12


@dataclass(frozen=True)
class PieceModel:
    """A serialised unigram or BPE model, sent to executors in the task closure."""

    proto: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        return cls(Path(path).read_bytes())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each row's full `text` as `piece_ids`, with `round_trips` marking whether decoding restores it.

        Existing columns with those names are replaced, and duplicate rows get the same ids. Null text
        gives null ids and empty text an empty list; both round-trip. The round trip fails if the model's
        normaliser changes the text, or if it contains U+2581, which every SentencePiece model reads as a space.
        """

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from PieceCodec(self.proto).encode_checked(batches)
            gc.collect()
            release_memory()

        encoded = F.arrow_udf(
            encode_batches, "piece_ids array<int>, round_trips boolean"
        )("text")
        return docs.withColumns(
            {name: encoded[name] for name in ("piece_ids", "round_trips")}
        )

    def decode(self, df: DataFrame, output_col: str = "text") -> DataFrame:
        """Decode each row's `piece_ids` into `output_col`. A null list decodes to null.

        Control ids and null ids are skipped. Out-of-vocabulary ids decode as the unknown piece, and
        invalid UTF-8 bytes as U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(PieceCodec(self.proto).decode, batches)

        return df.withColumn(
            output_col, F.arrow_udf(decode_batches, "string")("piece_ids")
        )


class PieceCodec:
    """A per-task encoder and decoder for Arrow arrays. User-defined symbols are treated as ordinary pieces."""

    def __init__(self, proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=proto)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.IsByte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif model.IsControl(piece_id) or model.IsUnknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._ids):
            raise ValueError(
                "the model has pieces that span words, so words cannot be encoded on their own"
            )
        self._surfaces = pa.array(surfaces, pa.binary())
        # Track the ids whose leading space is the normaliser's dummy prefix when they start a text.
        adds_dummy_prefix = model.normalize("a").startswith(SPACE_MARK)
        self._openers = {
            piece_id
            for piece, piece_id in self._ids.items()
            if adds_dummy_prefix and piece[0] == SPACE_MARK
        }
        scores = {
            piece: model.GetScore(piece_id) for piece, piece_id in self._ids.items()
        }
        self._viterbi = SharedPrefixViterbi(scores, _is_unigram(model))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        return pa.concat_arrays(
            [
                ids
                for _, ids in encode_by_word(
                    texts, self._marked_words, self._encode_words
                )
            ]
        )

    def encode_checked(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield `piece_ids` and a `round_trips` flag for every text, in small batches that preserve input order."""
        for texts in (
            chunk for batch in batches for chunk in text_slices(batch, _SLICE_BYTES)
        ):
            for chunk, ids in encode_by_word(
                texts, self._marked_words, self._encode_words
            ):
                round_trips = pc.equal(self.decode(ids), chunk).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["piece_ids", "round_trips"]
                )
            release_memory()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = [
            text
            for batch_slice in bounded_slices(sizes, _IDS_PER_BATCH)
            for text in self._texts(id_lists[batch_slice])
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _marked_words(self, texts: pa.Array) -> Words:
        """Normalise the texts and split them into words, keeping each word's leading space markers."""
        normalised = (self._model.normalize(text.as_py() or "") for text in texts)
        data, offsets = to_flat_bytes(
            pa.array([text.encode() for text in normalised], pa.large_binary())
        )
        first, second, third = SPACE_MARK.encode()
        is_marker = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        return split_at_word_starts(
            data, offsets, np.flatnonzero(is_marker[3:] & ~is_marker[:-3]) + 3
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words).to_numpy()
        batches = (
            words.take(order[start : start + _WORDS_PER_BATCH])
            for start in range(0, len(words), _WORDS_PER_BATCH)
        )
        ids = array("i")
        offsets = array("i", [0])
        get_piece_id = self._ids.get
        for pieces in self._viterbi.segment(
            word for batch in batches for word in batch.cast(pa.string()).to_pylist()
        ):
            word_piece_ids = list(map(get_piece_id, pieces))
            ids.extend(
                self._with_unknown(pieces) if None in word_piece_ids else word_piece_ids
            )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        ).take(np.argsort(order))

    def _with_unknown(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids, using byte fallback if supported and otherwise one unknown id per run of unknowns."""
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += map(self._byte_ids.get, piece.encode())
            elif ids[-1:] != [self._model.unk_id()]:
                ids.append(self._model.unk_id())
        return ids

    def _texts(self, id_lists: pa.Array) -> Iterator[str]:
        ids = id_lists.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces))
        )
        data, piece_offsets = to_flat_bytes(
            self._surfaces.take(pc.if_else(in_vocabulary, ids, self._model.unk_id()))
        )
        text_offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_nonempty_indices = (
            np.searchsorted(piece_offsets, text_offsets, side="right") - 1
        )
        for start, stop, first_idx in zip(
            text_offsets, text_offsets[1:], first_nonempty_indices
        ):
            has_dummy_prefix = start < stop and ids[first_idx].as_py() in self._openers
            yield data[start + has_dummy_prefix : stop].tobytes().decode(
                errors="replace"
            )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding (unigram only), as the library does not expose the model type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
