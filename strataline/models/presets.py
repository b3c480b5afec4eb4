"""The standard line-ups of models. Trees take raw features; linear, kernel and neighbour models take scaled ones."""

from __future__ import annotations

from collections.abc import Sequence

from strataline.models.base import Learner, ScaledLearner
from strataline.models.ensembles import Stacking, Voting
from strataline.models.kernel import KernelSvm
from strataline.models.linear import Logistic
from strataline.models.mllib import Ridge
from strataline.models.neighbours import NearestNeighbours
from strataline.models.trees.boosting import Boosting
from strataline.models.trees.forest import Forest
from strataline.models.trees.single import DecisionTree

DECISION_TREE = DecisionTree(max_depth=10)
ROCK_FOREST = Forest()
ROCK_BOOSTING = Boosting(max_depth=5)
BALANCED_BOOSTING = Boosting(max_depth=6, balanced=True)
EXTRA_TREES = Forest(bootstrap=False, random_cuts=True, n_bins=None)
BAGGING = Forest(
    n_trees=50, max_depth=10, max_features="all", row_share=0.8, feature_share=0.8
)
SOFT_VOTE = Voting(
    {"forest": ROCK_FOREST, "tree": DECISION_TREE, "boosted": ROCK_BOOSTING}
)
STACKING = Stacking((ROCK_FOREST, EXTRA_TREES, Boosting(max_depth=4)), final=Logistic())
KERNEL_SVM = ScaledLearner(KernelSvm())

FULL_FORECAST_FOREST = Forest(max_features="all")
FORECAST_FOREST = Forest(max_depth=10, max_features="all")
QUICK_FORECAST_FOREST = Forest(n_trees=50, max_depth=10, max_features="all")
DEEP_BOOSTING = Boosting(max_depth=6)

CLASSIFIERS: dict[str, Learner] = {
    "boosted": ROCK_BOOSTING,
    "boosted_deep": DEEP_BOOSTING,
    "boosted_balanced": BALANCED_BOOSTING,
    "tree": DECISION_TREE,
    "forest": ROCK_FOREST,
    "logistic": ScaledLearner(Logistic()),
    "kernel_svm": KERNEL_SVM,
    "knn": ScaledLearner(NearestNeighbours()),
}

ENSEMBLES: dict[str, Learner] = {
    "stacking": STACKING,
    "stochastic_boosted": Boosting(
        n_steps=200, max_depth=4, rate=0.05, row_share=0.8, min_split=10
    ),
    "voting": SOFT_VOTE,
    "bagging": BAGGING,
}

FACIES_MODELS: dict[str, Learner] = {
    "boosted": DEEP_BOOSTING,
    "forest": ROCK_FOREST,
    "knn": NearestNeighbours(),
}

REGRESSORS: dict[str, Learner] = {
    "boosted": Boosting(max_depth=3),
    "boosted_deep": DEEP_BOOSTING,
    "tree": DECISION_TREE,
    "forest": FULL_FORECAST_FOREST,
    "ridge": ScaledLearner(Ridge()),
    "kernel_svm": KERNEL_SVM,
    "knn": ScaledLearner(NearestNeighbours()),
}


def get_classifiers(names: Sequence[str]) -> dict[str, Learner]:
    if unknown := set(names) - CLASSIFIERS.keys():
        raise ValueError(
            f"No classifier is named {', '.join(sorted(unknown))}; choose from {', '.join(CLASSIFIERS)}"
        )
    return {name: CLASSIFIERS[name] for name in names}
