"""Tests for peak memory usage and page faults in worker tasks."""

import platform
import resource
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from strataline.models import blocks
from strataline.models.batches import (
    iter_row_arrays,
    arrays_to_record_batch,
    from_matrix,
    to_matrix,
)
from strataline.models.trees import growth

requires_glibc = pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other allocators keep other rules"
)


def count_page_faults_after(task):
    """Run `task` in a subprocess, then count minor page faults from allocating 12 MB of temporary arrays 20 times."""

    def measure():
        task()
        faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
        for _ in range(20):
            assert len([np.ones(2**17) for _ in range(12)]) == 12
        return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before

    command = [
        sys.executable,
        "-c",
        "import pickle, sys; print(pickle.load(sys.stdin.buffer)())",
    ]
    return int(
        subprocess.run(
            command, input=cloudpickle.dumps(measure), capture_output=True, check=True
        ).stdout
    )


@requires_glibc
def test_block_iteration_reuses_temporary_array_memory():
    iter_blocks = blocks._iter_numbered_blocks
    assert count_page_faults_after(lambda: list(iter_blocks([]))) < 6_000


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_task_spills_wide_rows_over_memory_limit(monkeypatch):
    monkeypatch.setattr(growth, "HELD_ROW_BYTES", 2**19)
    bins = np.random.default_rng(0).integers(64, size=(40_000, 300), dtype=np.uint8)
    sample_counts = np.ones((1, 500), np.uint8)
    batches = [
        arrays_to_record_batch(
            [np.zeros(500), np.asfortranarray(chunk), sample_counts], True, key=0
        )
        for chunk in np.split(bins, 80)
    ]
    ((_, block, _),), peak = measure_peak_memory(
        lambda: list(growth._iter_routed_blocks(batches, bins.dtype))
    )
    np.testing.assert_array_equal(block.features, bins)
    assert peak < bins.nbytes / 4


@pytest.mark.parametrize("compressed", [False, True])
def test_reading_a_block_copies_it_only_once(compressed):
    bins = np.random.default_rng(0).integers(64, size=(40_000, 300), dtype=np.uint8)
    arrays = [np.arange(0), bins, np.array(7), np.asfortranarray(bins[:9])]
    record_batch = arrays_to_record_batch(arrays, compressed)
    (actual,), peak = measure_peak_memory(lambda: list(iter_row_arrays(record_batch)))
    np.testing.assert_equal(actual, arrays)
    assert all(array.flags.writeable for array in actual) and peak < 1.2 * bins.nbytes


def test_packing_a_block_holds_at_most_two_copies_of_features():
    bins = np.random.default_rng(0).integers(64, size=(200_000, 300), dtype=np.uint8)
    seeds = -np.arange(200_000)
    batches = pa.table(
        {"seed": seeds, "features": from_matrix(bins), "label": seeds}
    ).to_batches(10_000)
    (record_batch,), peak = measure_peak_memory(
        lambda: list(
            blocks._partition_to_block(
                batches, lambda features: to_matrix(features).copy()
            )
        )
    )
    np.testing.assert_equal(
        next(iter_row_arrays(record_batch)), [seeds[::-1], bins[::-1], seeds[::-1]]
    )
    assert peak < 2.75 * bins.nbytes
