"""Tests for grouping spelling variants. All words and misspellings are synthetic test data."""

import random
from itertools import product

import pytest

from strataline.llm.spelling import (
    count_words,
    group_spellings,
    assign_blocks,
    extract_letter_runs,
)
from strataline.sources.tables import create_small_df
from tests.llm.corpora import corpus, tally, with_conflicting_columns

SCHEMA = "word string, n long"


def expected_groups(counts: dict[str, int], dominance: int = 5) -> list[tuple]:
    """Compute the expected groups by enumerating every single-character edit of every word."""
    alphabet = ["", *set("".join(counts))]
    neighbors = {}
    forms = {}
    for word, n in counts.items():
        edits = product(range(len(word) + 1), alphabet, (0, 1))
        neighbors[word] = (
            {
                word[:pos] + char + word[pos + n_deleted :]
                for pos, char, n_deleted in edits
            }
            - {word}
        ) & counts.keys()
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        if most_frequent and counts[most_frequent] >= dominance * n:
            forms[word] = most_frequent

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


@pytest.mark.parametrize("block_words, broadcast_bytes", [(1_024, 2**20), (6, 0)])
def test_groups_match_brute_force(
    spark, many_partitions, monkeypatch, block_words, broadcast_bytes
):
    monkeypatch.setattr("strataline.llm.corpus.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abÉ🙂", [5, 5, 1, 1], k=rng.randint(1, 9)))
        for _ in range(2_500)
    ]
    counts = {word: rng.choice([1, 1, 4, 5, 25, 125, 700]) for word in words}
    vocabulary = create_small_df(spark, list(counts.items()), SCHEMA).selectExpr(
        "*", "1 AS form", "2 AS size", "3 AS block"
    )
    assert tally(group_spellings(vocabulary, block_words=block_words)) == tally(
        expected_groups(counts)
    )


def test_words_with_common_prefix_are_split_into_small_blocks(spark):
    words = [
        ("commonstart" + "".join(suffix), 1) for suffix in product("abcde", repeat=5)
    ]
    block_sizes = (
        assign_blocks(create_small_df(spark, words, SCHEMA), 40)
        .groupBy("block")
        .count()
        .toPandas()["count"]
    )
    assert block_sizes.max() <= 40 and block_sizes.sum() <= 10 * len(words)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = corpus(
        spark,
        [
            (1, "ÉCOLEs, short Straße2cafés×ŁÓDZKIE", None),
            (None, "Repeat", None),
            (2, None, None),
        ]
        * 2,
    )
    expected = [
        (1, "Écoles"),
        (1, "straße"),
        (1, "cafés×"),
        (1, "Ódzkie"),
        (None, "repeat"),
    ]
    assert tally(extract_letter_runs(with_conflicting_columns(docs))) == tally(
        expected * 2
    )


def test_forms_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = {
        "colour": 125,
        "colours": 25,
        "coloursy": 5,
        "dolours": 4,
        "colou": 900,
        "colourz": 125,
    }
    docs = corpus(spark, [(1, f"{word} " * n, None) for word, n in counts.items()])
    assert tally(group_spellings(count_words(extract_letter_runs(docs)))) == tally(
        [
            ("colour", None, "colour", 125, 2, None),
            ("colourz", None, "colourz", 125, 2, None),
            ("colours", "colour", "colour", 25, 3, 125),
            ("coloursy", "colours", "colour", 5, 1, 25),
        ]
    )


def test_handles_null_empty_and_multi_megabyte_words(spark):
    long_word = "ab" * 10**6
    rows = [
        (None, 9),
        ("", 9),
        ("x", None),
        (long_word, 3),
        (long_word, 2),
        (long_word + "c", 1),
        ("ba" * 10**6, 1),
    ]
    actual = group_spellings(create_small_df(spark, rows, SCHEMA)).selectExpr(
        "right(word, 2)", "right(root, 2)", "n_near"
    )
    assert tally(actual) == tally([("ab", "ab", 1), ("bc", "ab", 1), ("ba", "ba", 0)])


def test_handles_edge_case_documents_and_empty_input(awkward, no_documents):
    vocabulary = count_words(extract_letter_runs(awkward))
    assert tally(group_spellings(vocabulary, 2)) == tally(
        expected_groups(dict(vocabulary.collect()), 2)
    )
    assert group_spellings(count_words(extract_letter_runs(no_documents))).isEmpty()
