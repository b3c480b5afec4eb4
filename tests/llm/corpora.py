"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

from strataline.sources.tables import create_small_df

SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "copies",
    "present",
    "score",
    "digest",
    "fingerprint",
    "size",
    "dropped",
    "kept",
    "a.b",
]
SYLLABLES = "ba de ki lo mu na pe ri so tu".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "a"),
    (1, generate_text(1, 80), "a"),
    (1, generate_text(2, 80), "b"),
    (2, generate_text(1, 80), None),
    (None, generate_text(3, 60), "b"),
    (None, generate_text(1, 80), "a"),
    (None, None, None),
    (3, None, "a"),
    (4, "", "c"),
    (5, " \t\r\n\x0b\x0c ", "c"),
    (-6, "one", "b"),
    (2**62, "Two  WORDS", "b"),
    (
        7,
        "ÉCOLE école é ́ İ ΟΔΟΣ 漢字 🙂🦩 a b c d \x00\x1c It's 3.14 <|endoftext|>x <s>\n\n",
        "é",
    ),
    (8, generate_text(8, 30_000), "a"),
    (9, "x" * 20_000, "b"),
]


def corpus(spark, rows, n_partitions: int = 3):
    return create_small_df(spark, rows, SCHEMA).coalesce(n_partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS extra",
    )


def tally(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset, for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def collect_passthrough_rows(result, docs) -> Counter:
    """Assert that `result` preserves the schema and extra columns of `docs`, then count its (id, text, source) rows."""
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert all(
        row[3:] == (*["mine"] * len(CONFLICTING_COLUMNS), {1: 2}) for row in rows
    )
    return tally([row[:3] for row in rows])
