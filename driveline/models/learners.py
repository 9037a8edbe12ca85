"""The regressor families the lifetime models are drawn from.

Each learner is a recipe: a name, a family, which feature vector it reads and
how to build the MLlib estimator. Boosted trees with absolute loss learn a
centred and scaled label (see ``ScaledLabel``), since sign-gradient steps of
0.1 barely move predictions measured in thousands of days.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from driveline.models.features import LINEAR_FEATURES, TREE_FEATURES
from driveline.models.trees import ExtraTrees

SEED = 42


@dataclass(frozen=True)
class Learner:
    name: str
    family: str
    features: str
    build: Callable[..., object]
    scaled_label: bool = False
    params: dict = field(default_factory=dict)


def linear(name: str = "linear") -> Learner:
    def build(category_slots: int = 2, **kw):
        return LinearRegression(regParam=0.1, maxIter=100, **kw)

    return Learner(name, "linear", LINEAR_FEATURES, build)


def boosted(
    name: str = "boosted_squared",
    rounds: int = 40,
    depth: int = 5,
    rate: float = 0.1,
    loss: str = "squared",
    subsample: float = 1.0,
) -> Learner:
    def build(category_slots: int = 2, **kw):
        return GBTRegressor(
            maxIter=rounds, maxDepth=depth, stepSize=rate, lossType=loss, subsamplingRate=subsample,
            maxBins=max(32, category_slots), seed=SEED, **kw,
        )

    return Learner(name, "boosted", TREE_FEATURES, build, scaled_label=(loss == "absolute"))


def random_forest(name: str = "random_forest", trees: int = 40, depth: int = 8) -> Learner:
    def build(category_slots: int = 2, **kw):
        return RandomForestRegressor(numTrees=trees, maxDepth=depth, maxBins=max(32, category_slots), seed=SEED, **kw)

    return Learner(name, "random_forest", TREE_FEATURES, build)


def extra_trees(name: str = "extra_trees", trees: int = 40, depth: int = 8) -> Learner:
    """Trees without bootstrap that split random thirds of the features at random points."""

    def build(category_slots: int = 2, **kw):
        return ExtraTrees(trees, depth, max(16, category_slots), SEED, **kw)

    return Learner(name, "extra_trees", TREE_FEATURES, build)


def default_candidates() -> list[Learner]:
    """Candidates for the lifetime model: three families.

    The boosted candidate takes 20 rounds at rate 0.2 rather than 40 at 0.1: the
    same total step, and each MLlib round carries a fixed scheduling cost.
    """
    return [linear(), boosted(rounds=20, rate=0.2), random_forest()]


def family_candidates() -> list[Learner]:
    """One learner per allowed family, with three boosted-tree variants."""
    return [
        linear(),
        boosted("boosted_squared", rounds=40, depth=5),
        boosted("boosted_absolute", rounds=40, depth=6, loss="absolute"),
        boosted("boosted_subsampled", rounds=40, depth=6, subsample=0.8),
        random_forest(),
        extra_trees(),
    ]


def light_candidates() -> list[Learner]:
    """Smaller members of the four families, for bagged and stacked ensembles."""
    return [
        linear(),
        boosted("boosted", rounds=15, depth=4),
        random_forest("random_forest", trees=20, depth=6),
        extra_trees("extra_trees", trees=20, depth=6),
    ]
