"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Standard MinHash treats a text as a set, so it barely detects repeated or reordered passages. Order MinHash tags each
k-mer with its occurrence number, and each signature slot hashes its lowest-ranked k-mers in text order. Two slots match
only if the texts share those k-mers in the same order, so signature similarity tracks edit distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.functions.hashing import SEED
from strataline.llm.text import let, text_or_empty
from strataline.models.batches import mix_seeds

BYTES_PER_SLOT = 2
# Rank k-mers in chunks small enough for the rank matrix to fit in the CPU cache.
RANKS_AT_ONCE = 2**18

_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_MAX_RANK = np.iinfo(np.uint32).max


def murmur3_fmix32(values: np.ndarray) -> np.ndarray:
    """Apply the 32-bit MurmurHash3 finalizer."""
    values = (values ^ values >> 16) * np.uint32(0x85EBCA6B)
    values = (values ^ values >> 13) * np.uint32(0xC2B2AE35)
    return values ^ values >> 16


def hash_kmers(text: str, k: int) -> np.ndarray:
    """Hash the k-mer ending at each code point. Leading k-mers are shorter than `k`, so short texts get hashes too."""
    char_hashes = murmur3_fmix32(np.frombuffer(text.encode("utf-32-le"), "<u4") + 1)
    hashes = char_hashes.copy()
    for lag in range(1, min(k, len(text))):
        char_hashes *= _GOLDEN_RATIO_32
        hashes[lag:] += char_hashes[:-lag]
    return hashes


def hash_kmer_occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an odd-valued hash of each (k-mer, occurrence number) pair, along with its position in the text."""
    indices = np.arange(len(hashes), dtype=np.uint32)
    sort_keys = hashes.astype(np.uint64) << 32 | indices
    sort_keys.sort()
    kmers = (sort_keys >> 32).astype(np.uint32)
    positions = sort_keys.astype(np.uint32)
    repeats = np.flatnonzero(kmers[1:] == kmers[:-1])
    run_starts = repeats.copy()
    run_starts[1:][repeats[1:] == repeats[:-1] + 1] = 0
    kmers[repeats + 1] += (repeats + 1 - np.maximum.accumulate(run_starts)).astype(
        np.uint32
    ) * _GOLDEN_RATIO_32
    return murmur3_fmix32(kmers) | 1, positions


def _bottom_k_indices(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the `count` lowest ranks in each row. Modifies `ranks` in place."""
    rows = np.arange(len(ranks))
    columns = np.empty((len(ranks), min(count, ranks.shape[1])), np.intp)
    for min_indices in columns.T:
        min_indices[:] = ranks.argmin(axis=1)
        ranks[rows, min_indices] = _MAX_RANK
    return columns


def _select_min_kmers(
    kmers: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the `count` lowest-ranked k-mers under each slot's permutation."""
    chunk_size = max(1, RANKS_AT_ONCE // len(multipliers))
    best = None
    for start in range(0, len(kmers), chunk_size):
        candidates = start + _bottom_k_indices(
            multipliers * kmers[start : start + chunk_size], count
        )
        if best is not None:
            candidates = np.hstack([best, candidates])
            candidates = np.take_along_axis(
                candidates,
                _bottom_k_indices(multipliers * kmers[candidates], count),
                axis=1,
            )
        best = candidates
    return best


def compute_signature(
    text: str, k: int, tuple_size: int, multipliers: np.ndarray
) -> str:
    """Return the text's signature as a hex string. An empty text has an all-zero signature."""
    slots = np.zeros(len(multipliers), np.uint32)
    if text:
        kmers, positions = hash_kmer_occurrences(hash_kmers(text, k))
        min_indices = _select_min_kmers(kmers, multipliers, tuple_size)
        ordered_kmers = np.sort(
            positions[min_indices].astype(np.uint64) << 32 | kmers[min_indices], axis=1
        ).astype(np.uint32)
        for kmer in ordered_kmers.T:
            slots = murmur3_fmix32(slots + kmer * multipliers[:, 0])
    return slots.astype(f">u{BYTES_PER_SLOT}").tobytes().hex()


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures with `n_slots` slots, each hashing `tuple_size` k-mers of `k` code points.

    Larger tuples are more sensitive to order and less tolerant of edits. Signatures are only comparable when computed
    with the same settings.
    """

    k: int = 8
    tuple_size: int = 2
    n_slots: int = 64
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.n_slots) < 1:
            raise ValueError("k, tuple_size and n_slots must be positive")

    def multipliers(self) -> np.ndarray:
        """Return a column vector of odd multipliers, each of which permutes the 32-bit hash space."""
        return (
            mix_seeds(mix_seeds(self.seed, 0), np.arange(self.n_slots)).astype(
                np.uint32
            )
            | 1
        )[:, None]

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the signature of the full text without normalisation. Null is treated as empty."""
        settings = self.k, self.tuple_size, self.multipliers()

        def compute_signatures(texts: pa.Array) -> pa.Array:
            return pa.array(
                [compute_signature(value.as_py() or "", *settings) for value in texts],
                pa.string(),
            )

        return F.arrow_udf(compute_signatures, "string")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching slots in two fingerprints: 1 for identical texts, about 0 if unrelated."""
        slot_starts = F.sequence(
            F.lit(1), F.lit(self.n_slots * BYTES_PER_SLOT), F.lit(BYTES_PER_SLOT)
        )

        def count_matching_slots(pair: Column) -> Column:
            def slot_matches(start: Column) -> Column:
                return F.substring(pair[0], start, BYTES_PER_SLOT) == F.substring(
                    pair[1], start, BYTES_PER_SLOT
                )

            return F.size(F.filter(slot_starts, slot_matches))

        return (
            let(F.array(F.unhex(left), F.unhex(right)), count_matching_slots)
            / self.n_slots
        )


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `n_chars` and `fingerprint` for every row, including duplicates, without a shuffle.

    A null text is treated as empty, and a text with fewer than `tuple_size` code points uses all its k-mers. Texts are
    never truncated and need about 40 bytes of memory per code point. Null ids pass through, other columns are ignored,
    and empty input returns no rows.
    """
    n_chars = F.length(text_or_empty()).cast("long").alias("n_chars")
    return docs.select(
        "doc_id", n_chars, hasher.fingerprint(text_or_empty()).alias("fingerprint")
    )
