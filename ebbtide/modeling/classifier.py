"""Fit and load churn classifiers by model family."""

from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import cache, cached_property, partial
from itertools import chain
from threading import Semaphore

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.modeling.encoding import TreeEncoding, find_retained_levels
from ebbtide.modeling.logistic import (
    LOGISTIC_REGRESSION,
    LogisticClassifier,
    LogisticProblem,
)
from ebbtide.modeling.trees import (
    BOOSTED_TREES,
    TREE_MODELS,
    TrainingData,
    TreeClassifier,
    TreeSettings,
)
from ebbtide.operators.checks import DataCheckError
from ebbtide.operators.reshape import text_columns
from ebbtide.session import MAX_CONCURRENT_JOBS, map_concurrently
from ebbtide.settings import TARGET
from ebbtide.sources import files

MODEL_FAMILIES = (*TREE_MODELS, LOGISTIC_REGRESSION)

type Classifier = TreeClassifier | LogisticClassifier


@dataclass(frozen=True)
class ModelSpec:
    """The features, hyperparameters and family of a model to fit."""

    features: Sequence[str]
    settings: TreeSettings = field(default_factory=TreeSettings)
    family: str = BOOSTED_TREES

    def __post_init__(self) -> None:
        if self.family not in MODEL_FAMILIES:
            raise ValueError(
                f"unknown model family {self.family!r}; choose from {MODEL_FAMILIES}"
            )
        object.__setattr__(self, "features", tuple(self.features))


class Trainer:
    """Fits any number of model specs on one labelled DataFrame without copying it."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._kept_levels = cache(partial(find_retained_levels, df))

    @cached_property
    def class_sizes(self) -> tuple[int, int]:
        """Counts of retained and churned sellers, in that order."""
        counts = (F.count_if(F.col(TARGET) == label) for label in (0, 1))
        return tuple(self.rows.agg(*counts).first())

    def fit(self, spec: ModelSpec) -> Classifier:
        if spec.family == LOGISTIC_REGRESSION:
            return self._fit_logistic([spec])[0]
        return self._fit_trees(self._examples(spec.features), spec)

    def fit_all(
        self,
        specs: Sequence[ModelSpec],
        max_workers: int = MAX_CONCURRENT_JOBS,
        semaphore: Semaphore | None = None,
    ) -> list[Classifier]:
        """Fit all specs, giving the same models as repeated ``fit`` calls at lower cost.

        Tree models share one encoded checkpoint and are fitted up to ``max_workers`` at a time.
        Each tree fit also acquires ``semaphore``, if given, which can limit concurrency across
        trainers. Logistic models share their passes over the data.
        """

        def fit_with_semaphore(
            training_data: TrainingData, spec: ModelSpec
        ) -> TreeClassifier:
            with semaphore or nullcontext():
                return self._fit_trees(training_data, spec)

        logistic_specs = [spec for spec in specs if spec.family == LOGISTIC_REGRESSION]
        tree_specs = [spec for spec in specs if spec.family != LOGISTIC_REGRESSION]
        models = self._fit_logistic(logistic_specs) if logistic_specs else []
        if tree_specs:
            encoded = self._examples(
                chain(*(spec.features for spec in tree_specs))
            ).checkpoint()
            fit = partial(fit_with_semaphore, encoded)
            models += map_concurrently(
                self.rows.sparkSession, fit, tree_specs, max_workers
            )
        models_by_spec = dict(zip([*logistic_specs, *tree_specs], models, strict=True))
        return [models_by_spec[spec] for spec in specs]

    def _examples(self, features: Iterable[str]) -> TrainingData:
        features = tuple(dict.fromkeys(features))
        levels = {
            name: self._kept_levels(name) for name in text_columns(self.rows, features)
        }
        return TrainingData.of(self.rows, TreeEncoding(features, levels), TARGET)

    def _fit_trees(
        self, training_data: TrainingData, spec: ModelSpec
    ) -> TreeClassifier:
        selected_data = training_data.only(spec.features)
        weights = self._class_weights(spec)
        return TreeClassifier.fit(spec.family, spec.settings, selected_data, weights)

    def _fit_logistic(self, specs: Sequence[ModelSpec]) -> list[LogisticClassifier]:
        problems = [
            LogisticProblem(
                spec.features, spec.settings.ridge, self._class_weights(spec)
            )
            for spec in specs
        ]
        return LogisticClassifier.fit_all(self.rows, TARGET, problems)

    def _class_weights(self, spec: ModelSpec) -> tuple[float, float]:
        if not (spec.settings.balanced and all(self.class_sizes)):
            return 1.0, 1.0
        return tuple(sum(self.class_sizes) / (2 * size) for size in self.class_sizes)


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a classifier of any family that was saved to ``path``."""
    if not files.exists(spark, f"{path}/model.json"):
        raise DataCheckError(f"no fitted model at {path}")
    model_dict = files.read_json(spark, f"{path}/model.json")
    if model_dict["family"] == LOGISTIC_REGRESSION:
        return LogisticClassifier.from_dict(model_dict)
    return TreeClassifier.from_dict(model_dict, path)
