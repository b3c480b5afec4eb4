import re
from collections import Counter

import numpy as np
import pytest

from strataline.llm import corpus as corpus_module
from strataline.llm import line_dedup
from strataline.llm.cuckoo import CuckooFilter
from strataline.llm.line_dedup import LineIndex, build_line_index
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    collect_passthrough_rows,
    tally,
    with_conflicting_columns,
)

FIRST_BATCH = EDGE_CASE_ROWS + [
    (11, "Footer\nalone\n\nÉTÉ\ntwice", "a"),
    (12, "  FOOTER\t\r\n\nété\nfooter\ntwice\ntwice", "a"),
    (None, "footer\n\nété", None),
    (13, "footer", "b"),
]
SHARED_LINES = "\n".join(f"line {n}" for n in range(200))
SECOND_BATCH = [
    (21, f"twice\n{SHARED_LINES}", "a"),
    (22, f"{SHARED_LINES}\nown", "a"),
    (23, SHARED_LINES, "b"),
]


def reference_line_dedup(rows, indexed_rows) -> list[tuple]:
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    texts = [
        text for _, text in {(doc_id, text or "") for doc_id, text, _ in indexed_rows}
    ]
    doc_counts = Counter(
        key for text in texts for key in set(map(normalize, text.split("\n"))) if key
    )
    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if doc_counts[normalize(line)] < 3
            ),
            source,
        )
        for doc_id, text, source in rows
    ]


def count_stored_tags(index) -> Counter:
    filters = index.filters.collect()
    return Counter(
        (shard, tag)
        for shard, slots in filters
        for tag in np.frombuffer(slots, "<u2")
        if tag
    )


@pytest.fixture(scope="module")
def index(spark):
    return LineIndex.empty(spark, min_documents=3, n_shards=2).insert(
        with_conflicting_columns(corpus(spark, FIRST_BATCH))
    )


def test_cuckoo_filter_retains_members_after_inserts_and_deletes():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 106_000)
    retained, deleted, inserted, non_members = np.split(hashes, [2_500, 5_000, 6_000])
    cuckoo = CuckooFilter.of([*retained.tolist(), *deleted.tolist()])
    assert all(map(cuckoo.insert, inserted.tolist())) and all(
        map(cuckoo.delete, deleted.tolist())
    )
    assert cuckoo.might_contain(retained).all() and cuckoo.might_contain(inserted).all()
    assert (
        cuckoo.might_contain(deleted).mean() < 0.002
        and cuckoo.might_contain(non_members).mean() < 0.0005
    )
    assert not all(map(cuckoo.insert, non_members.tolist()))


def test_strip_removes_common_lines_from_all_documents(spark, index):
    docs = with_conflicting_columns(corpus(spark, FIRST_BATCH))
    assert collect_passthrough_rows(index.strip(docs), docs) == tally(
        reference_line_dedup(FIRST_BATCH, FIRST_BATCH)
    )


def test_original_text_can_be_reconstructed_from_report(spark, index):
    def reconstruct_text(row):
        lines = row.kept_text.split("\n") if row.n_dropped < row.n_lines else []
        for line_no, line in row.removed:
            lines.insert(line_no, line)
        return "\n".join(lines)

    rows = index.report(with_conflicting_columns(corpus(spark, FIRST_BATCH))).collect()
    assert tally([(row.doc_id, reconstruct_text(row)) for row in rows]) == tally(
        [(row[0], row[1] or "") for row in FIRST_BATCH]
    )
    assert {row.doc_id: row[1:3] for row in rows if row.doc_id in (3, 12, 13)} == {
        3: (1, 0),
        12: (6, 2),
        13: (1, 1),
    }


def test_delete_reverts_insert(spark, index, tmp_path):
    all_docs = corpus(spark, FIRST_BATCH + SECOND_BATCH)
    index.save(str(tmp_path))
    expanded = LineIndex.load(spark, str(tmp_path)).insert(all_docs)
    assert tally(expanded.strip(all_docs)) == tally(
        reference_line_dedup(FIRST_BATCH + SECOND_BATCH, FIRST_BATCH + SECOND_BATCH)
    )

    reverted = expanded.delete(corpus(spark, [*SECOND_BATCH, (404, None, None)]))
    assert tally(reverted.references) == tally(index.references)
    assert (
        count_stored_tags(reverted) == count_stored_tags(index)
        and count_stored_tags(expanded).total()
        == count_stored_tags(index).total() + 201
    )
    assert tally(reverted.strip(all_docs)) == tally(
        reference_line_dedup(FIRST_BATCH + SECOND_BATCH, FIRST_BATCH)
    )


def test_small_updates_append_reversible_deltas_without_rewriting_counts(spark, index):
    new_row = (31, "twice", "a")
    updated = index.insert(corpus(spark, [new_row])).delete(
        corpus(spark, [FIRST_BATCH[-1]])
    )
    rows = [*FIRST_BATCH[:-1], new_row]
    assert tally(updated.strip(corpus(spark, rows))) == tally(
        reference_line_dedup(rows, rows)
    )
    for ledger_attr in ("member_ledger", "reference_ledger"):
        (original_run,), (base_run, delta_run) = (
            getattr(line_index, ledger_attr).runs for line_index in (index, updated)
        )
        assert base_run is original_run and delta_run.size == 2

    reverted = updated.insert(corpus(spark, [FIRST_BATCH[-1]])).delete(
        corpus(spark, [new_row])
    )
    assert tally(reverted.references) == tally(index.references)
    null_id_rows = [row for row in FIRST_BATCH if row[0] is None]
    assert (
        not index.delete(corpus(spark, null_id_rows))
        .members.filter("document.doc_id IS NULL")
        .count()
    )


def test_large_index_is_resharded_and_not_broadcast(spark, index, monkeypatch):
    monkeypatch.setattr(corpus_module, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 30)
    monkeypatch.setattr(line_dedup, "PROBE_ROWS", 40)
    expanded = index.insert(corpus(spark, SECOND_BATCH))
    rows = FIRST_BATCH + SECOND_BATCH
    assert expanded.n_shards == 8
    assert tally(expanded.strip(corpus(spark, rows))) == tally(
        reference_line_dedup(rows, rows)
    )


def test_strip_avoids_join_when_common_key_set_is_small(spark, index, capsys):
    index.strip(corpus(spark, FIRST_BATCH)).explain()
    assert "Join" not in capsys.readouterr().out
    blank_rows = [(1, None, "a"), (2, " \n", "a")]
    for line_index in (index, LineIndex.empty(spark)):
        assert tally(line_index.strip(corpus(spark, blank_rows))) == tally(blank_rows)


@pytest.mark.parametrize("broadcast_keys", [0, 1_000])
def test_filter_false_positives_do_not_drop_lines(
    spark, index, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(line_dedup, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(
        line_dedup, "_might_be_common", lambda keys, *_: np.ones(len(keys), bool)
    )
    assert tally(index.strip(corpus(spark, FIRST_BATCH))) == tally(
        reference_line_dedup(FIRST_BATCH, FIRST_BATCH)
    )


def test_empty_input_returns_empty_report(no_documents):
    assert build_line_index(no_documents).report(no_documents).isEmpty()
