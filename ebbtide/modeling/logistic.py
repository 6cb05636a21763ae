"""L2-regularised (ridge) logistic regression, used as the interpretable baseline.

Missing-value flags and one-hot indicators are nearly collinear, so Spark ML's L-BFGS takes about
75 passes over the data to converge. With a few dozen inputs, Newton's method needs fewer than
ten, and any number of models can be updated in the same pass.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import chain
from typing import Any, ClassVar, NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.modeling.arrays import LinearModelArrays, sigmoid
from ebbtide.modeling.encoding import LinearEncoding
from ebbtide.operators.checks import require_columns
from ebbtide.operators.matrices import sum_arrays_over_batches
from ebbtide.sources import files
from ebbtide.sources.scratch import materialize, cleanup_temp_tables

LOGISTIC_REGRESSION = "logistic_regression"

MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-6


class LogisticProblem(NamedTuple):
    """The features, ridge penalty and (retained, churned) class weights of a model to fit."""

    features: Sequence[str]
    ridge: float
    class_weights: tuple[float, float]


@dataclass(frozen=True)
class LogisticClassifier:
    """A fitted logistic regression with an intercept and one weight per encoded input."""

    encoding: LinearEncoding
    intercept: float
    weights: Sequence[float]
    family: ClassVar[str] = LOGISTIC_REGRESSION
    output: ClassVar[str] = "log_odds"

    @classmethod
    def fit_all(
        cls, df: DataFrame, label_col: str, problems: Sequence[LogisticProblem]
    ) -> list[Self]:
        """Fit each problem by minimising log loss plus ``ridge / 2`` times the squared weights.

        The intercept is not penalised.
        """
        features = list(
            dict.fromkeys(chain(*(problem.features for problem in problems)))
        )
        shared_encoding = LinearEncoding.learn(df, features)
        encodings = [shared_encoding.only(problem.features) for problem in problems]
        columns = [label_col, "1D", *shared_encoding.inputs()]
        solvers = [
            _NewtonSolver(
                [columns.index(sql) for sql in ["1D", *encoding.inputs()]], problem
            )
            for encoding, problem in zip(encodings, problems, strict=True)
        ]
        encoded_df = df.selectExpr(
            *(f"{sql} AS x{index}" for index, sql in enumerate(columns))
        )
        with cleanup_temp_tables(df.sparkSession):
            _run_solvers(materialize(encoded_df, "examples"), solvers)
        solutions = (solver.trial.tolist() for solver in solvers)
        return [
            cls(enc, coef[0], coef[1:])
            for enc, coef in zip(encodings, solutions, strict=True)
        ]

    @property
    def features(self) -> list[str]:
        return list(self.encoding.features)

    @property
    def arrays(self) -> LinearModelArrays:
        by_feature = self.encoding.inputs_by_feature()
        indices = [
            self.features.index(name)
            for name, inputs in by_feature.items()
            for _ in inputs
        ]
        return LinearModelArrays(
            self.intercept, np.array(self.weights), np.array(indices)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the churn probability as ``proba``, replacing any existing column of that name."""
        return df.withColumn("proba", 1 / (1 + F.exp(-self._log_odds(df))))

    def with_output(self, df: DataFrame) -> DataFrame:
        """Add the log-odds in the column named by ``output``."""
        return df.withColumn(self.output, self._log_odds(df))

    def contributions(self, baselines: Sequence[float]) -> list[Column]:
        """Return each feature's log-odds contribution relative to the per-input ``baselines``."""
        terms = [[] for _ in self.features]
        inputs = zip(
            self.arrays.owners,
            self.weights,
            self.encoding.inputs(),
            baselines,
            strict=True,
        )
        for feature_index, weight, sql, baseline in inputs:
            terms[feature_index].append(f"({weight!r}D) * ({sql} - ({baseline!r}D))")
        return [F.expr(" + ".join(feature_terms)) for feature_terms in terms]

    def _log_odds(self, df: DataFrame) -> Column:
        require_columns(df, self.features, "the table to score")
        return sum(self.contributions([0.0] * len(self.weights)), F.lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        model_dict = {"family": self.family, **asdict(self)}
        files.write_json(spark, f"{path}/model.json", model_dict)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Self:
        return cls(
            LinearEncoding(**data["encoding"]), data["intercept"], data["weights"]
        )


class _NewtonSolver:
    """Newton's method on selected input ``columns``; the first is the constant intercept term."""

    def __init__(self, columns: Sequence[int], problem: LogisticProblem):
        self.columns = columns
        self.class_weights = np.array(problem.class_weights)
        self.penalty = np.diag([0.0] + [problem.ridge] * (len(columns) - 1))
        self.weights = np.zeros(len(columns))
        self.step = np.zeros(len(columns))
        self.lowest, self.settled = math.inf, False

    @property
    def trial(self) -> np.ndarray:
        return self.weights + self.step

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Run one iteration, given the log loss, gradient and Hessian at ``trial``."""
        loss += self.trial @ self.penalty @ self.trial / 2
        if loss > self.lowest and not math.isclose(loss, self.lowest):
            self.step /= 2
            return
        self.weights, self.lowest = self.trial, loss
        negative_gradient = -gradient - self.penalty @ self.weights
        self.step = np.linalg.lstsq(hessian + self.penalty, negative_gradient)[0]
        self.settled = np.abs(self.step).max() < CONVERGENCE_TOLERANCE


def _run_solvers(encoded_df: DataFrame, solvers: Sequence[_NewtonSolver]) -> None:
    """Run all solvers to convergence, advancing each active one by one step per data pass."""
    for _ in range(MAX_ITERATIONS):
        for solver, sums in zip(
            solvers, _compute_loss_and_derivatives(encoded_df, solvers), strict=True
        ):
            solver.advance(sums[0, 0], sums[1], sums[2:])
        if not (solvers := [solver for solver in solvers if not solver.settled]):
            return
    raise RuntimeError(f"logistic regression did not settle in {MAX_ITERATIONS} passes")


def _compute_loss_and_derivatives(
    encoded_df: DataFrame, solvers: Sequence[_NewtonSolver]
) -> list[np.ndarray]:
    """Return each solver's log loss (row 0), gradient (row 1) and Hessian at its ``trial``."""
    trials = [
        (solver.columns, solver.trial, solver.class_weights) for solver in solvers
    ]

    def evaluate(
        batch: np.ndarray, columns: list, weights: np.ndarray, class_weights: np.ndarray
    ):
        label, inputs = batch[:, 0], batch[:, columns]
        sample_weight = class_weights[label.astype(int)]
        log_odds = inputs @ weights
        proba = sigmoid(log_odds)
        loss = sample_weight @ (np.logaddexp(0, log_odds) - label * log_odds)
        gradient = (sample_weight * (proba - label)) @ inputs
        hessian = inputs.T * (sample_weight * proba * (1 - proba)) @ inputs
        return np.vstack([np.full(len(weights), loss), gradient, hessian])

    shapes = [(len(solver.columns) + 2, len(solver.columns)) for solver in solvers]
    return sum_arrays_over_batches(
        encoded_df, lambda batch: [evaluate(batch, *trial) for trial in trials], shapes
    )
