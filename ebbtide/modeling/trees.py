"""Spark ML tree models bundled with their feature encoding.

Random forests and decision trees are fitted as regressors on the 0/1 label. They split the same way
as classifiers, but preserve leaves that differ only in probability, which Spark ML's classifiers merge.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any, Self

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import complex_literal
from ebbtide.modeling.arrays import TreeEnsembleArrays
from ebbtide.modeling.encoding import TreeEncoding
from ebbtide.operators.checks import require_columns
from ebbtide.sources import files

BOOSTED_TREES = "boosted_trees"
RANDOM_FOREST = "random_forest"
DECISION_TREE = "decision_tree"

TREE_MODELS = {
    BOOSTED_TREES: classification.GBTClassificationModel,
    RANDOM_FOREST: regression.RandomForestRegressionModel,
    DECISION_TREE: regression.DecisionTreeRegressionModel,
}

# Temporary columns used by the Spark ML models; they never appear in the output.
_INPUTS = "_inputs"
_LABEL = "_label"
_WEIGHT = "_weight"
_OUTPUTS = _MARGINS, _PREDICTION, _LEAVES = "_margins", "_prediction", "_leaves"

_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Maximum tree depth supported by Spark ML.
DEEPEST_TREE = 30

# Boosting checkpoints its residuals at this interval to truncate their lineage.
_TREES_PER_CHECKPOINT = 20


@dataclass(frozen=True)
class TreeSettings:
    """Tree model hyperparameters. Each level of a boosted tree costs one pass over the data.

    ``row_share`` and ``feature_share`` are the sampling fractions per tree and per split. A split
    must reduce its node's variance by ``min_gain``, and ``max_leaves`` caps the leaves per tree.
    ``balanced`` weights both classes equally in every family, and ``ridge`` is the L2 penalty for
    logistic regression.

    A forest's samples depend on its size. If ``grown_trees`` exceeds ``n_trees``, that many trees
    are fitted and the forest is then truncated, so that one fit can serve several forest sizes.
    """

    n_trees: int = 10
    learning_rate: float = 0.3
    max_depth: int = 3
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    balanced: bool = False
    seed: int = 42
    ridge: float = 1.0
    max_leaves: int | None = None
    min_gain: float = 0.0
    grown_trees: int = 0

    def __post_init__(self) -> None:
        if self.max_depth > DEEPEST_TREE:
            raise ValueError(
                f"trees have at most {DEEPEST_TREE} levels, got {self.max_depth}"
            )
        if self.max_leaves is not None and self.max_leaves < 3:
            raise ValueError(f"max_leaves must be at least 3, got {self.max_leaves}")


@dataclass(frozen=True)
class TrainingData:
    """Labelled feature vectors that support fitting on any subset of their features."""

    encoding: TreeEncoding
    vectors: DataFrame

    @classmethod
    def of(cls, df: DataFrame, encoding: TreeEncoding, label: str) -> Self:
        label_col = F.col(label).alias(_LABEL, metadata=_TWO_CLASSES)
        return cls(encoding, df.select(_assemble_feature_vector(encoding), label_col))

    def checkpoint(self) -> Self:
        """Checkpoint the vectors, preserving partitioning, so later fits skip re-encoding."""
        return type(self)(self.encoding, self.vectors.checkpoint())

    def only(self, features: tuple[str, ...]) -> Self:
        if features == self.encoding.features:
            return self
        indices = [self.encoding.features.index(name) for name in features]
        slicer = VectorSlicer(inputCol="_all", outputCol=_INPUTS, indices=indices)
        vectors = slicer.transform(self.vectors.withColumnRenamed(_INPUTS, "_all"))
        return type(self)(self.encoding.only(features), vectors)


@dataclass(frozen=True)
class TreeClassifier:
    """A fitted tree model that accepts unencoded feature columns.

    ``kept_trees`` is set only for a truncated forest.
    """

    family: str
    encoding: TreeEncoding
    model: Model
    kept_trees: int | None = None

    @classmethod
    def fit(
        cls,
        family: str,
        settings: TreeSettings,
        training_data: TrainingData,
        class_weights: tuple[float, float],
    ) -> Self:
        """Fit a tree model, enforcing ``max_leaves`` through a minimum weight fraction per leaf.

        Spark ML has no leaf count limit. If a large sample still yields too many leaves, the model
        is refitted with a higher fraction.
        """
        weight_expr = "IF({} = 0, {!r}D, {!r}D) AS {}".format(
            _LABEL, *class_weights, _WEIGHT
        )
        weighted_df = training_data.vectors.selectExpr(_INPUTS, _LABEL, weight_expr)
        truncate = family == RANDOM_FOREST and settings.grown_trees > settings.n_trees
        leaf_share = 0.0
        if settings.max_leaves and settings.max_leaves < 2**settings.max_depth:
            subsampling_rate = 1 if family == DECISION_TREE else settings.row_share
            leaf_share = subsampling_rate / settings.max_leaves
        while True:
            model = _estimator(family, settings, leaf_share).fit(weighted_df)
            fitted = cls(
                family,
                training_data.encoding,
                model,
                settings.n_trees if truncate else None,
            )
            if (
                not leaf_share
                or max(map(len, fitted.arrays.leaf_values())) <= settings.max_leaves
            ):
                return fitted
            leaf_share = min(1.25 * leaf_share, (leaf_share + 0.5) / 2)

    @property
    def features(self) -> list[str]:
        return list(self.encoding.features)

    @property
    def output(self) -> str:
        """Name of the raw model output: log-odds for boosting, otherwise probability."""
        return "log_odds" if self.family == BOOSTED_TREES else "proba"

    @cached_property
    def arrays(self) -> TreeEnsembleArrays:
        debug_string = self.model.toDebugString
        if self.family == BOOSTED_TREES:
            # Spark's GBT margin is half the log-odds.
            weights = [2 * weight for weight in self.model.treeWeights]
            return TreeEnsembleArrays.parse(debug_string, weights, averaged=False)
        truncated = debug_string.partition(f"Tree {self.kept_trees} ")[0]
        return TreeEnsembleArrays.parse(
            truncated, [1.0] * (truncated.count("Tree ") + 1), averaged=True
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the churn probability as ``proba``, replacing any existing column of that name."""
        scored_df, output = self._apply(df)
        proba = 1 / (1 + F.exp(-output)) if self.family == BOOSTED_TREES else output
        return scored_df.withColumn("proba", proba).drop(_INPUTS, *_OUTPUTS)

    def with_output(self, df: DataFrame) -> DataFrame:
        """Add the raw model output in the column named by ``output``."""
        scored_df, output = self._apply(df)
        return scored_df.withColumn(self.output, output).drop(_INPUTS, *_OUTPUTS)

    def _apply(self, df: DataFrame) -> tuple[DataFrame, Column]:
        require_columns(df, self.features, "the table to score")
        scored_df = self.model.transform(
            df.select("*", _assemble_feature_vector(self.encoding))
        )
        if self.family == BOOSTED_TREES:
            return scored_df, 2 * vector_to_array(F.col(_MARGINS))[1]
        mean = F.col(_PREDICTION)
        if self.kept_trees:
            leaf_values = complex_literal(
                self.arrays.leaf_values(), "array<array<double>>"
            )
            leaf_indices = F.slice(vector_to_array(F.col(_LEAVES)), 1, self.kept_trees)
            tree_predictions = F.zip_with(
                leaf_values,
                leaf_indices,
                lambda tree, leaf: F.get(tree, leaf.cast("int")),
            )
            total = F.aggregate(tree_predictions, F.lit(0.0), lambda acc, x: acc + x)
            mean = total / self.kept_trees
        return scored_df, F.least(F.greatest(mean, F.lit(0.0)), F.lit(1.0))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total impurity reduction."""
        importances = self.model.featureImportances.toArray().tolist()
        return dict(zip(self.features, importances, strict=True))

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.save(f"{path}/trees")
        metadata = {
            "family": self.family,
            "encoding": asdict(self.encoding),
            "kept_trees": self.kept_trees,
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def from_dict(cls, metadata: Mapping[str, Any], path: str) -> Self:
        model = TREE_MODELS[metadata["family"]].load(f"{path}/trees")
        return cls(
            metadata["family"],
            TreeEncoding(**metadata["encoding"]),
            model,
            metadata["kept_trees"],
        )


def _estimator(family: str, settings: TreeSettings, leaf_share: float) -> Estimator:
    tree_params = {
        "featuresCol": _INPUTS,
        "labelCol": _LABEL,
        "weightCol": _WEIGHT,
        "predictionCol": _PREDICTION,
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf_rows,
        "minWeightFractionPerNode": leaf_share,
        "minInfoGain": settings.min_gain,
        "seed": settings.seed,
    }
    if family == DECISION_TREE:
        return regression.DecisionTreeRegressor(**tree_params)
    ensemble_params = {
        "subsamplingRate": settings.row_share,
        "featureSubsetStrategy": str(float(settings.feature_share)),
        **tree_params,
    }
    if family == RANDOM_FOREST:
        n_trees = max(settings.n_trees, settings.grown_trees)
        forest = regression.RandomForestRegressor(
            numTrees=n_trees, leafCol=_LEAVES, **ensemble_params
        )
        # Cache node IDs to avoid traversing every tree from the root for each row on every pass.
        return forest.setCacheNodeIds(True)
    gbt = classification.GBTClassifier(
        maxIter=settings.n_trees,
        stepSize=settings.learning_rate,
        checkpointInterval=_TREES_PER_CHECKPOINT,
        **ensemble_params,
    )
    return gbt.setRawPredictionCol(_MARGINS).setProbabilityCol("")


def _assemble_feature_vector(encoding: TreeEncoding) -> Column:
    """Assemble the features into a vector, with ML metadata marking the categorical ones."""
    attributes = {}
    for index, name in enumerate(encoding.features):
        if name in encoding.levels:
            n_categories = len(encoding.levels[name]) + 1
            attributes.setdefault("nominal", []).append(
                {"idx": index, "num_vals": n_categories}
            )
        else:
            attributes.setdefault("numeric", []).append({"idx": index})
    metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(encoding.features)}}
    inputs = F.expr(f"array({', '.join(encoding.inputs())})")
    return array_to_vector(inputs).alias(_INPUTS, metadata=metadata)
