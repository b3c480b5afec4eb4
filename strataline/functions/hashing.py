"""Deterministic pseudo-random values. They are hashes of the row key, so partitioning and task retries do not affect them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer per key. Different salts give independent values for the same seed."""
    return F.xxhash64(F.lit(f"{seed}|{salt}"), *keys)


def hash_to_fraction(hash_value: Column) -> Column:
    """Map a `seeded_hash` value to [0, 1], preserving order."""
    return hash_value / 2.0**64 + 0.5


def portable_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudo-random 52-bit integer that any system with MD5 can reproduce. Use it for values that affect shared ids."""
    digest = F.md5(F.concat_ws("|", F.lit(f"{seed}|{salt}"), *keys))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def window_id(file_name: Column | str, start_idx: Column | str) -> Column:
    """Return the `geology_id` of the window starting at the given grid index of a well."""
    return F.concat(
        F.lit("g_"), F.substring(F.md5(F.concat_ws("_", file_name, start_idx)), 1, 10)
    )


def is_window_id(value: Column) -> Column:
    return F.coalesce(value.rlike(r"\Ag_[0-9a-f]{10}\z"), F.lit(False))
