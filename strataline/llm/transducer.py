"""A SentencePiece model as a weighted finite-state transducer from characters to ids, over the tropical semiring.

The pieces form a trie that consumes normalised text. Failure arcs (Aho and Corasick, 1975) make it deterministic, so
each state lists all pieces that end there, and each of these is a weighted arc that emits an id. Out-of-vocabulary
characters get an arc that emits their bytes, or the unknown piece in a model without byte fallback. Weights are summed
along a path, and the shortest path is the encoding.

In a unigram model, a piece's weight is its negated score. A BPE model is defined by a merge order instead, but a
sequence of pieces is its encoding if and only if every adjacent pair, encoded in isolation, yields that same pair
(Berglund and van der Merwe, 2023). Its trie is therefore composed with an acceptor whose state is the previous piece
and whose arcs have infinite weight for all other pairs. The shortest path then gives the same ids as BPE merging.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from math import inf

from strataline.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

START_STATE = 0
NO_PIECE = -1
# A unigram model scores an unknown character this far below its least likely piece.
UNKNOWN_PENALTY = 10.0
JUNCTION_CACHE_SIZE = 500_000
# Maximum length of the common prefix for which a word reuses the previous word's lattice.
SHARED_CHARACTERS = 64


class _BpeMergeAcceptor:
    """Arc weights for an acceptor that allows only the adjacent piece pairs that BPE merging can produce."""

    def __init__(self, model: PieceModel):
        self.texts = model.texts
        self.scores = {
            text: model.scores[piece] for text, piece in model.ids_of(NORMAL).items()
        }
        self.history = cache(self._history)

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a piece's characters."""
        symbols, steps = list(self.texts[piece]), []
        while True:
            scores = [
                self.scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            steps.append(
                (symbols[0], symbols[-1], best_score := max(scores, default=-inf))
            )
            if best_score == -inf:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def weight(self, left: int, right: int) -> float:
        """Return 0 if BPE can emit `right` after `left`, otherwise infinity.

        Replays both pieces' merges, highest score and then leftmost first, to check whether one crosses the boundary.
        """
        right_history = self.history(right)
        if right_history[-1][0] != self.texts[right]:
            return inf
        if left == NO_PIECE:
            return 0.0
        left_history = self.history(left)
        left_step = 0
        right_step = 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self.scores.get(last + first, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return inf
            if left_score == right_score == -inf:
                return 0.0
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1


class Transducer:
    """A tokenizer that stores each state's `arcs` by character, failure arc, and pieces it `emits` (longest first)."""

    def __init__(self, model: PieceModel):
        pieces = {
            text.replace(SPACE_MARK, " "): piece
            for text, piece in model.ids_of(NORMAL).items()
        }
        self.arcs: list[dict[str, int]] = [{}]
        self.failures = [START_STATE]
        self.emits: list[tuple[tuple[int, int], ...]] = [()]
        self._add_states(pieces)
        self.known = {text for text in pieces if len(text) == 1}
        self.byte_ids = {
            model.surface(piece)[0]: piece for piece in model.ids_of(BYTE).values()
        }
        self.unknown_id = model.kinds.index(UNKNOWN)
        self.user_ids = model.ids_of(USER_DEFINED)
        self.user_pieces = re.compile(f"({model.user_pattern})")
        self.weights = [1.0 if model.is_bpe else -score for score in model.scores]
        self.fallback_weight = (
            max(self.weights[piece] for piece in pieces.values()) + UNKNOWN_PENALTY
        )
        self.merge_order = _BpeMergeAcceptor(model) if model.is_bpe else None
        # Lazily cached arc weights of the composition with the acceptor, keyed by piece and then previous piece.
        self.junctions: list[dict[int, float]] = [{} for _ in model.texts]
        self.n_junctions = 0

    def _add_states(self, pieces: dict[str, int]) -> None:
        """Add one state per piece prefix, with a failure arc to its longest proper suffix that is also a state."""
        states = {"": START_STATE}
        for text in sorted(
            dict.fromkeys(
                text[: end + 1] for text in pieces for end in range(len(text))
            ),
            key=len,
        ):
            failure = next(
                states[text[start:]]
                for start in range(1, len(text) + 1)
                if text[start:] in states
            )
            exact_match = ((pieces[text], len(text)),) if text in pieces else ()
            states[text] = self.arcs[states[text[:-1]]][text[-1]] = len(self.arcs)
            self.arcs.append({})
            self.failures.append(failure)
            self.emits.append(exact_match + self.emits[failure])

    def _expand_junction(self, prev_piece: int, piece: int) -> float:
        self.n_junctions += 1
        if self.n_junctions % JUNCTION_CACHE_SIZE == 0:
            for cached_weights in self.junctions:
                cached_weights.clear()
        weight = self.weights[piece] + (
            self.merge_order.weight(prev_piece, piece) if self.merge_order else 0.0
        )
        self.junctions[piece][prev_piece] = weight
        return weight

    def encode(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each normalised word."""
        return (
            map(self._through_user_pieces, words)
            if self.user_ids
            else self.shortest_paths(words)
        )

    def _through_user_pieces(self, word: str) -> list[int]:
        """Encode a word, searching only the segments between user-defined pieces, since those are always emitted."""
        parts = self.user_pieces.split(word.replace(" ", SPACE_MARK))
        ids, *remaining_paths = self.shortest_paths(
            part.replace(SPACE_MARK, " ") for part in parts[::2]
        )
        for piece, path in zip(parts[1::2], remaining_paths):
            ids += [self.user_ids[piece], *path]
        return ids

    def shortest_paths(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Compose each word with the transducer and yield the ids on the shortest path. Sorted input is fastest.

        For each position in the word, `lattice` stores the shortest path ending there: its weight, its last piece,
        that piece's length, and the current state. A BPE model's acceptor leaves only one finite path to each
        position, so the first one found is the shortest.
        """
        arcs = self.arcs
        failures = self.failures
        emits = self.emits
        junctions = self.junctions
        known_chars = self.known
        prev_word = ""
        lattice = [(0.0, NO_PIECE, 0, START_STATE)]
        is_unambiguous = self.merge_order is not None
        for word in words:
            prefix_len = min(len(prev_word), len(word), SHARED_CHARACTERS)
            while not word.startswith(prev_word[:prefix_len]):
                prefix_len -= 1
            del lattice[prefix_len + 1 :]
            prev_word, state = word, lattice[prefix_len][-1]
            for character in word[prefix_len:]:
                while (
                    target := arcs[state].get(character, START_STATE)
                ) == START_STATE and state != START_STATE:
                    state = failures[state]
                state = target
                last_piece = NO_PIECE
                last_length = 1
                min_weight = (
                    inf
                    if character in known_chars
                    else lattice[-1][0] + self.fallback_weight
                )
                for piece, length in emits[state]:
                    weight, prev_piece, _, _ = lattice[-length]
                    arc_weight = junctions[piece].get(prev_piece)
                    weight += (
                        self._expand_junction(prev_piece, piece)
                        if arc_weight is None
                        else arc_weight
                    )
                    if weight < min_weight:
                        min_weight = weight
                        last_piece = piece
                        last_length = length
                        if is_unambiguous:
                            break
                lattice.append((min_weight, last_piece, last_length, state))
            yield self._trace_back(word, lattice)

    def _trace_back(
        self, word: str, lattice: list[tuple[float, int, int, int]]
    ) -> list[int]:
        ids, position = [], len(word)
        while position:
            _, piece, length, _ = lattice[position]
            position -= length
            if piece != NO_PIECE:
                ids.append(piece)
            elif self.byte_ids:
                ids += [
                    self.byte_ids[byte]
                    for byte in reversed(
                        word[position].replace(" ", SPACE_MARK).encode()
                    )
                ]
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids[::-1]
