"""Batch segmentation of words into vocabulary pieces, using Viterbi search with shared prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The forward scores of a prefix do
not depend on what follows it, so each word reuses the scores of its common prefix with the previous
word, and only its remaining characters are scored.

Under a unigram model the best path has the highest sum of piece scores. A BPE model's scores are merge
priorities, so their sum is meaningless. For BPE, a transition between two pieces is allowed only if
encoding their concatenation yields the same two pieces. Exactly one path consists of such transitions,
and it is the BPE segmentation (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from math import inf
from typing import Any

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10
_MEMO_ENTRIES = 2**18


class _Memo(dict):
    """Memoization cache that computes values on first access and is cleared when full."""

    def __init__(self, compute: Callable[[Any], Any]):
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class SharedPrefixViterbi:
    """Segments words into the pieces in `scores`. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], is_unigram: bool):
        self._scores = scores
        self._is_unigram = is_unigram
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._piece_starts = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._endings = _Memo(self._pieces_ending)
        self._may_follow = _Memo(self._stay_apart)
        self._merges = _Memo(self._merge_history)

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Unsorted input gives the same result but is slower."""
        endings = self._endings
        may_follow = self._may_follow
        is_unigram = self._is_unigram
        # One entry per prefix on the current trie path: (extendable suffix, best score, last piece).
        path, prev_word = [("", 0.0, "")], ""
        for word in sorted_words:
            prefix_len = min(len(word), len(prev_word))
            for i, (char, prev_char) in enumerate(zip(word, prev_word)):
                if char != prev_char:
                    prefix_len = i
                    break
            del path[prefix_len + 1 :]

            suffix = path[-1][0]
            for next_char in word[prefix_len:]:
                suffix, candidates = endings[suffix + next_char]
                best_score, best_piece = -inf, next_char
                for piece, length, piece_score in candidates:
                    _, score, prev_piece = path[-length]
                    if score + piece_score > best_score and (
                        is_unigram or may_follow[prev_piece, piece]
                    ):
                        best_score = score + piece_score
                        best_piece = piece
                path.append((suffix, best_score, best_piece))

            pieces, end = [], len(word)
            while end:
                pieces.append(path[end][2])
                end -= len(pieces[-1])
            pieces.reverse()
            yield pieces
            prev_word = word

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix of `text` that starts a piece, and the candidate last pieces, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        longest = next(
            (suffix for suffix in suffixes if suffix in self._piece_starts), ""
        )
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        if self._is_unigram:
            return longest, [
                (piece, len(piece), self._scores.get(piece, self._unknown_score))
                for piece in pieces
            ]
        return longest, [
            (piece, len(piece), 0.0)
            for piece in pieces
            if self._merges[piece][-1][1] == piece
        ]

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE merge step of `piece`."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                return history
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Replay two pieces' merges and check that no cross-boundary merge comes first. Leftmost wins ties."""
        if not pair[0]:
            return True
        left = iter(self._merges[pair[0]])
        right = iter(self._merges[pair[1]])
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(left), next(
            right
        )
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_score, _, left_symbol = next(left)
            else:
                right_score, right_symbol, _ = next(right)
