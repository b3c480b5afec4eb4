"""SentencePiece normaliser: a deterministic, unweighted transducer applied to text before tokenization.

The model stores its rewrite rules, such as NFKC, as a double-array trie over UTF-8 bytes (Aoe, 1989). Rules are applied
left to right by longest match. Depending on the model, repeated spaces are then collapsed and a prefix space is added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strataline.llm.piece_model import SPACE_MARK, PieceModel

# Number of byte offsets matched against the trie in one vectorized batch.
PLACES_PER_STEP = 2**18
# Sentinel byte that never occurs in valid UTF-8, so no rule can match past it.
_END_OF_TEXT = b"\xff"


class CharacterMap:
    """A double-array trie of rewrite rules.

    A byte transitions from a state to `bases[state] ^ byte` if the target state's label equals that byte. Text matching
    `protected_pattern` is copied unchanged.
    """

    def __init__(self, charsmap: bytes, protected_pattern: str):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        # Unpack the bit fields of each double-array unit.
        self.labels = units & 0x800000FF
        self.ends_rule = (units & 0x100) > 0
        self.bases = np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))
        self.output_starts = units & 0x7FFFFFFF
        self.outputs = charsmap[4 + trie_size :]
        self.protected = (
            re.compile(f"(?=({protected_pattern}))".encode())
            if protected_pattern
            else None
        )

    def _longest_rules(
        self, content: np.ndarray, places: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each offset in `places` where a rule matches to the length and replacement of the longest match."""
        states = np.zeros(len(places), np.int64)
        length = 0
        matches = {}
        while len(places):
            next_bytes = content[places + length]
            states = self.bases[states] ^ next_bytes
            has_transition = self.labels[states] == next_bytes
            places = places[has_transition]
            states = states[has_transition]
            length = length + 1
            is_final = self.ends_rule[states]
            for offset, start in zip(
                places[is_final].tolist(),
                self.output_starts[self.bases[states[is_final]]].tolist(),
            ):
                matches[offset] = (
                    length,
                    self.outputs[start : self.outputs.index(0, start)],
                )
        return matches

    def _matches(self, text: bytes) -> Iterator[tuple[int, tuple[int, bytes]]]:
        """Yield all matches in ascending offset order, including overlapping ones."""
        content = np.frombuffer(text + _END_OF_TEXT, np.uint8)
        protected_matches = (
            self.protected.finditer(text) if self.protected else iter(())
        )
        protected_match = next(protected_matches, None)
        for start in range(0, len(text), PLACES_PER_STEP):
            stop = min(start + PLACES_PER_STEP, len(text))
            matches = self._longest_rules(content, np.arange(start, stop))
            while protected_match and protected_match.start() < stop:
                matches[protected_match.start()] = (
                    len(protected_match[1]),
                    protected_match[1],
                )
                protected_match = next(protected_matches, None)
            yield from sorted(matches.items())

    def rewrite(self, text: bytes) -> bytes:
        rewritten, cursor = bytearray(), 0
        for offset, (length, replacement) in self._matches(text):
            if offset >= cursor:
                rewritten += text[cursor:offset] + replacement
                cursor = offset + length
        return bytes(rewritten) + text[cursor:]


class Normaliser:
    def __init__(self, model: PieceModel):
        self.squeezes_spaces = model.squeezes_spaces
        self.prefix = " " if model.adds_prefix else ""
        self.characters = (
            CharacterMap(model.character_map, model.user_pattern)
            if model.character_map
            else None
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for tokenization, replacing each `SPACE_MARK` with a plain space."""
        texts = texts.cast(pa.string())
        prefixes = pc.if_else(pc.equal(texts, ""), "", self.prefix)
        if self.characters:
            texts = pa.array(
                [
                    self.characters.rewrite(text.as_py())
                    for text in texts.view(pa.binary())
                ],
                pa.string(),
            )
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        texts = pc.replace_substring(
            pc.binary_join_element_wise(prefixes, texts, ""), SPACE_MARK, " "
        )
        return pc.utf8_rtrim(texts, " ") if self.squeezes_spaces else texts
