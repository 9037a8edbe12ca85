"""Feature encoding: categories and nullable numbers into model input vectors.

``model`` and ``capacity_bytes`` are categories: cast to text, null becomes
'missing', then indexed with a slot for values never seen in training.
Numbers are cast to double and null or NaN is replaced by the training
median. Two vectors come out: ``features_tree`` (category indices, which tree
learners split on as categories) and ``features_linear`` (one-hot categories).
The encoder is fitted on training rows only and saved inside each model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from driveline.operators.prepare import MISSING, kept_columns
from driveline.schema import CAPACITY, KEY, LABEL, MODEL

TREE_FEATURES = "features_tree"
LINEAR_FEATURES = "features_linear"
CATEGORIES = (MODEL, CAPACITY)
NOT_FEATURES = (KEY, LABEL, "date", "failure", "row_id", "file_path", "loaded_at")


@dataclass(frozen=True)
class FeatureSpec:
    """Which input columns feed the model, and as what."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [*self.categorical, *self.numeric]


def feature_spec(df: DataFrame, drop_sparse: bool = True, threshold: float = 0.5) -> FeatureSpec:
    """Feature columns of a training table: all but identifiers and label, sparse columns dropped."""
    cols = kept_columns(df, threshold) if drop_sparse else list(df.columns)
    cols = [c for c in cols if c not in NOT_FEATURES]
    cats = tuple(c for c in CATEGORIES if c in cols)
    nums = tuple(c for c in cols if c not in cats)
    return FeatureSpec(cats, nums)


def _cat(c: str) -> str:
    return "_cat_" + c


def _idx(c: str) -> str:
    return "_idx_" + c


def _num(c: str) -> str:
    return "_num_" + c


def encoder(spec: FeatureSpec) -> Pipeline:
    """Unfitted encoding pipeline for ``spec``."""
    casts = [f"coalesce(CAST(`{c}` AS STRING), '{MISSING}') AS `{_cat(c)}`" for c in spec.categorical]
    casts += [f"CAST(`{c}` AS DOUBLE) AS `{_num(c)}`" for c in spec.numeric]
    stages = [SQLTransformer(statement=f"SELECT *, {', '.join(casts)} FROM __THIS__")]
    idx = [_idx(c) for c in spec.categorical]
    imputed = ["_imp_" + c for c in spec.numeric]
    onehot = ["_oh_" + c for c in spec.categorical]
    if spec.categorical:
        stages.append(
            StringIndexer(
                inputCols=[_cat(c) for c in spec.categorical],
                outputCols=idx,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            )
        )
        stages.append(OneHotEncoder(inputCols=idx, outputCols=onehot, handleInvalid="keep"))
    if spec.numeric:
        stages.append(Imputer(inputCols=[_num(c) for c in spec.numeric], outputCols=imputed, strategy="median"))
    stages.append(VectorAssembler(inputCols=idx + imputed, outputCol=TREE_FEATURES))
    stages.append(VectorAssembler(inputCols=onehot + imputed, outputCol=LINEAR_FEATURES))
    return Pipeline(stages=stages)


def category_slots(fitted: PipelineModel) -> int:
    """Largest number of category values (plus the unseen slot) of a fitted encoder."""
    for stage in fitted.stages:
        if hasattr(stage, "labelsArray"):
            return max((len(labels) + 1 for labels in stage.labelsArray), default=2)
    return 2
