"""Random forests, extremely randomised trees and bagged trees, for classes or for a numeric target."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.functions.arrays import arg_max
from strataline.functions.hashing import SEED
from strataline.models.base import TrainingSet
from strataline.models.batches import mix_seeds
from strataline.models.blocks import row_seed
from strataline.models.exact_sums import ExponentBins
from strataline.models.trees.binning import BinnedSet
from strataline.models.trees.growth import (
    MAX_BOOTSTRAP_DRAWS,
    BaggingSampler,
    grow_trees,
)
from strataline.models.trees.nodes import Nodes
from strataline.models.trees.splits import FOREST_BINS, SplitRules
from strataline.models.trees.voting import (
    SEED_COLUMN,
    VOTE_COLUMN,
    VotingConfig,
    vote_by_broadcast,
    vote_by_packed_trees,
    vote_by_shuffle,
    predict_classes_by_packed_trees,
)
from strataline.models.trees.waves import TreeEnsemble, Wave
from strataline.sources.storage import release, settle

UNLIMITED_DEPTH = 1000


def _label_exponents(binned: BinnedSet) -> list[int]:
    """The exponent bins in which any label has digits, highest first."""
    bins = ExponentBins.for_sums(
        MAX_BOOTSTRAP_DRAWS * binned.train.n_rows,
        np.abs(binned.train.score_range).max(),
    )
    occupied = binned.blocks.flat_map(
        lambda block: [(exponent, []) for exponent in bins.split(block.labels)]
    )
    return sorted(occupied.agg(F.collect_set("key")).first()[0], reverse=True)


@dataclass(frozen=True)
class Forest:
    """Settings of a tree ensemble whose members are averaged.

    `max_features` limits each split's choice to "sqrt", "log2", "all" or a share of the features.
    With `bootstrap`, each tree draws about `row_share` of the rows with replacement. It sees `feature_share` of the
    features. `random_cuts` tries one random threshold per feature instead of all. `balanced` applies to classes.
    Thresholds lie between `n_bins` quantile bins per feature, at most 256. Finer ones cost time in proportion.
    With `n_bins=None` they lie between any two values that single precision tells apart: half way for the best
    threshold, and anywhere from the node's least to its greatest value for a random one.
    """

    n_trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    max_features: str | float = "sqrt"
    bootstrap: bool = True
    row_share: float = 1.0
    feature_share: float = 1.0
    random_cuts: bool = False
    balanced: bool = True
    seed: int = SEED
    n_bins: int | None = FOREST_BINS

    @property
    def depth_limit(self) -> int:
        return UNLIMITED_DEPTH if self.max_depth is None else self.max_depth

    def features_per_tree(self, n_features: int) -> int:
        return max(1, int(self.feature_share * n_features))

    def features_per_split(self, n_features: int) -> int:
        seen = self.features_per_tree(n_features)
        named = {"sqrt": math.sqrt(seen), "log2": math.log2(seen), "all": seen}
        return max(
            1,
            int(
                named[self.max_features]
                if self.max_features in named
                else self.max_features * seen
            ),
        )

    def bags(self) -> BaggingSampler:
        return BaggingSampler(
            mix_seeds(mix_seeds(self.seed, 0), np.arange(self.n_trees)),
            self.row_share if self.bootstrap else None,
        )

    def fit(self, train: TrainingSet) -> ForestModel:
        return self._grow(BinnedSet.of(train, self.n_bins), settle)

    @contextmanager
    def on_trial(self, binned: BinnedSet) -> Iterator[ForestModel]:
        """Fit a forest that is cached instead of checkpointed, and let go afterwards, as a search needs hundreds."""
        model = self._grow(binned, lambda parts: parts.persist())
        try:
            yield model
            for wave in model.trees.waves:
                release(wave.parts)
        finally:
            model.trees.release()

    def _rules(self, binned: BinnedSet) -> SplitRules:
        """Each tree draws the features that it sees from those that vary."""
        usable = np.flatnonzero(binned.varies) if binned.varies.any() else np.arange(1)
        per_tree = self.features_per_tree(binned.train.n_features)
        tree_features = usable[
            mix_seeds(~self.bags().tree_seeds[:, None], usable).argsort(axis=1)[
                :, :per_tree
            ]
        ]
        return SplitRules(
            tree_features=tree_features,
            n_candidates=min(
                self.features_per_split(binned.train.n_features), tree_features.shape[1]
            ),
            class_weights=binned.train.class_weights(self.balanced),
            max_depth=self.depth_limit,
            min_split=self.min_split,
            min_leaf=self.min_leaf,
            random_cuts=self.random_cuts,
            n_bins=self.n_bins,
            label_exponents=[] if binned.train.n_classes else _label_exponents(binned),
        )

    def _grow(
        self, binned: BinnedSet, keep: Callable[[DataFrame], DataFrame]
    ) -> ForestModel:
        """Several waves are always checkpointed, so that one's copies of the rows are gone before the next begins."""
        roots, waves, first = [], [], 0
        for own, parts in grow_trees(binned, self.bags(), self._rules(binned)):
            roots.append(
                own._replace(tree=own.tree + first, children=own.children + first)
            )
            waves.append(
                Wave(
                    first,
                    own.size,
                    keep(parts) if own.size == self.n_trees else settle(parts),
                )
            )
            first += own.size
        return ForestModel(
            self,
            TreeEnsemble(binned.edges, Nodes.join(roots), waves),
            binned.train.score_range,
        )


@dataclass(frozen=True)
class ForestModel:
    settings: Forest
    trees: TreeEnsemble
    score_range: tuple[float, float]
    n_models: int = 1

    def one_of(self, n_models: int) -> ForestModel:
        """The same forest, scoring side by side with so many models in all, which share the driver's memory."""
        return replace(self, n_models=n_models)

    def cut_back(self, **limits: int | None) -> ForestModel:
        """The model that a lower `n_trees` or `max_depth`, or a higher `min_split`, would have given."""
        settings = replace(self.settings, **limits)
        grown = self.settings
        if (
            not limits.keys() <= {"n_trees", "max_depth", "min_split"}
            or settings.n_trees > grown.n_trees
            or settings.depth_limit > grown.depth_limit
            or settings.min_split < grown.min_split
        ):
            raise ValueError(f"{limits} cannot be reached by cutting back {grown}")
        return replace(self, settings=settings)

    def voters(self, out_of_bag: bool = False) -> VotingConfig:
        """A tree that drew no row at all, as can happen with very few rows, never votes."""
        settings = self.settings
        trees = np.flatnonzero(self.trees.roots.weight[: settings.n_trees])
        bags = settings.bags() if out_of_bag else None
        return VotingConfig(
            trees, settings.depth_limit, settings.min_split, bags, self.score_range
        )

    def score(
        self, rows: DataFrame, into: str = "scores", out_of_bag: bool = False
    ) -> DataFrame:
        """With `out_of_bag`, a training row is scored only by the trees that never drew its `key`; null if none."""
        trees = self.trees
        voters = self.voters(out_of_bag)
        seeded = rows.withColumn(SEED_COLUMN, row_seed() if out_of_bag else F.lit(0))
        if trees.travels_packed(self.n_models) and len(voters.trees):
            voted = vote_by_packed_trees(seeded, trees, voters)
        elif trees.whole is None:
            voted = vote_by_shuffle(seeded, trees, voters)
        else:
            voted = vote_by_broadcast(seeded, trees.edges, trees.whole, voters)
        scores = F.col(VOTE_COLUMN)
        return voted.withColumn(into, F.when(~F.isnan(scores[0]), scores)).drop(
            SEED_COLUMN, VOTE_COLUMN
        )

    def winners(
        self,
        rows: DataFrame,
        sizes: Sequence[Mapping[str, int]],
        out_of_bag: bool = False,
    ) -> DataFrame:
        """Add `winners`: the class code that the forest gives when `cut_back` to each size, or null without votes.

        The forest is descended once for all sizes. It stays on the executors even if it is small, because a search
        has dozens on trial at a time.
        """
        models = [self.cut_back(**size) for size in sizes]
        columns = [f"_scores_{n}" for n in range(len(sizes))]
        voters = [model.voters(out_of_bag) for model in models]
        if self.trees.can_be_packed and any(len(each.trees) for each in voters):
            seeded = rows.withColumn(
                SEED_COLUMN, row_seed() if out_of_bag else F.lit(0)
            )
            return predict_classes_by_packed_trees(seeded, self.trees, voters).drop(
                SEED_COLUMN
            )
        for model, column in zip(models, columns):
            rows = model.score(rows, column, out_of_bag)
        return rows.withColumn("winners", F.array(*map(arg_max, columns))).drop(
            *columns
        )
