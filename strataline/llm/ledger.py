"""An LSM-style table of exact counts, updated by appending signed deltas instead of rewriting the table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.operators.joins import join_summary
from strataline.sources.storage import materialize


class CountRun(NamedTuple):
    """A materialized table of counts with unique keys."""

    rows: DataFrame
    size: int


@dataclass(frozen=True)
class LsmCountTable:
    """A count table keyed by all columns except `counter`. Keys whose counts sum to zero are treated as deleted.

    Each of the `runs` is more than twice the size of the next. This keeps the number of runs logarithmic, and a large
    run is only compacted once newer deltas reach about half its size.
    """

    runs: tuple[CountRun, ...]
    counter: str

    @classmethod
    def of(cls, materialized_df: DataFrame, counter: str) -> LsmCountTable:
        return cls((CountRun(materialized_df, materialized_df.count()),), counter)

    def _netted(
        self, runs: Iterable[CountRun], among: DataFrame | None = None
    ) -> DataFrame:
        tables = [run.rows for run in runs]
        rows = reduce(DataFrame.unionByName, tables)
        if among is not None:
            rows = join_summary(rows, among, among.columns, "left_semi")
        if len(tables) == 1:
            return rows
        totals = rows.groupBy(*rows.drop(self.counter).columns).agg(
            F.sum(self.counter).alias(self.counter)
        )
        return totals.filter(F.col(self.counter) != 0)

    def totals(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current counts, optionally semi-joined with the materialized table `among`.

        A small `among` table is matched during the scan.
        """
        return self._netted(self.runs, among if self.runs[0].size else None)

    def plus(self, deltas: DataFrame) -> LsmCountTable:
        """Return a new table with `deltas` applied. `deltas` must be materialized and have unique keys."""
        runs = [run for run in self.runs if run.size]
        new_run = CountRun(deltas, deltas.count())
        runs_to_merge = [new_run]
        while runs and runs[-1].size <= 2 * sum(run.size for run in runs_to_merge):
            runs_to_merge.insert(0, runs.pop())
        if len(runs_to_merge) > 1:
            merged = materialize(self._netted(runs_to_merge))
            new_run = CountRun(merged, merged.count())
        return replace(self, runs=(*runs, new_run))
