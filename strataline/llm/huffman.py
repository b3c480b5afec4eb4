"""Length-limited canonical Huffman coding, vectorized over batches of sequences."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from strataline.llm.text import as_binary, from_binary, sizes_to_offsets

# A code must fit in the four-byte window that starts at the byte containing its first bit.
MAX_CODE_LENGTH = 24


def compute_limited_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_length` bits using package-merge (Larmore and Hirschberg, 1990).

    Symbols that never occur get length 0.
    """
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(symbols) > 2**max_length:
        raise ValueError(
            f"{len(symbols)} symbols need another length limit than {max_length}, up to {MAX_CODE_LENGTH}"
        )
    leaves = counts[symbols]
    items = counts[:0]
    leaf_masks = []
    for _ in range(max_length):
        candidates = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(candidates, kind="stable")
        items = candidates[order]
        leaf_masks.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by per-symbol lengths. Codes are MSB-first and ordered by length, then symbol.

    Each encoded sequence is padded to a byte boundary. Its checkpoints hold the bit offset of each block of
    `block_size` symbols, so blocks can be decoded independently.
    """

    lengths: np.ndarray
    block_size: int

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each bit pattern of length `_width` to the symbol whose code is its prefix."""
        symbols = np.flatnonzero(self.lengths)
        symbols = symbols[np.argsort(self.lengths[symbols], kind="stable")]
        table = np.repeat(symbols, 1 << (self._width - self.lengths[symbols]))
        return np.resize(table, 1 << self._width).astype("<u4")

    @cached_property
    def codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        symbols, first_indices = np.unique(self._table, return_index=True)
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[symbols] = first_indices.astype(np.uint64) << (64 - self._width)
        return codes

    def _blocks(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sequence's block offset, and each block's sequence index and start position in that sequence."""
        offsets = sizes_to_offsets(-(-sizes // self.block_size))
        sequence_ids = np.repeat(np.arange(len(sizes)), np.diff(offsets))
        return (
            offsets,
            sequence_ids,
            (np.arange(len(sequence_ids)) - offsets[sequence_ids]) * self.block_size,
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, pa.ListArray]:
        """Encode the sequences concatenated in `symbols`, returning the payload and checkpoints of each."""
        sizes = np.diff(offsets)
        unpadded_offsets = sizes_to_offsets(self.lengths[symbols])
        byte_offsets = sizes_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - unpadded_offsets[offsets])[:-1], sizes
        )

        # Pack the codes that start in the same 32-bit word into 64 bits. The low half carries over to the next word.
        word_indices = bit_offsets >> 5
        group_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        packed = np.bitwise_or.reduceat(
            self.codes[symbols] >> (bit_offsets & 31).view(np.uint64), group_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[group_starts]] = packed >> 32
        words[word_indices[group_starts] + 1] |= packed.astype(np.uint32)

        block_offsets, sequence_ids, block_starts = self._blocks(sizes)
        checkpoints = (
            bit_offsets[offsets[sequence_ids] + block_starts]
            - 8 * byte_offsets[sequence_ids]
        )
        payloads = as_binary(words.astype(">u4").view(np.uint8), byte_offsets)
        return payloads, pa.ListArray.from_arrays(block_offsets, checkpoints)

    def decode_blocks(self, buffer: np.ndarray, start_bits: np.ndarray) -> np.ndarray:
        """Decode one row of `block_size` symbols from each bit offset, using table lookups vectorized across blocks."""
        padded = np.concatenate([buffer, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(buffer) + 1, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        decoded = np.empty((self.block_size, len(start_bits)), "<u4")
        bit_offsets = start_bits.astype(np.int64)
        for symbols in decoded:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") >> (
                32 - self._width - (bit_offsets & 7)
            )
            symbols[:] = self._table[lookahead & (len(self._table) - 1)]
            bit_offsets += self.lengths[symbols]
        return decoded.T

    def decode(
        self, payloads: pa.Array, checkpoints: pa.ListArray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the output of `encode`, given the number of symbols in each sequence."""
        buffer, byte_offsets = from_binary(payloads)
        _, sequence_ids, block_starts = self._blocks(sizes)
        blocks = self.decode_blocks(
            buffer, checkpoints.flatten().to_numpy() + 8 * byte_offsets[sequence_ids]
        )
        return blocks[
            np.arange(self.block_size) < (sizes[sequence_ids] - block_starts)[:, None]
        ]
