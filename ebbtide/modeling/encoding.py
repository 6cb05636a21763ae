"""Encode feature columns as model inputs, using only statistics from the training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import finite_or_null, quoted, sql_string_literal
from ebbtide.functions.text import collapse_other_levels
from ebbtide.operators.reshape import numeric_columns, text_columns
from ebbtide.settings import MISSING_LEVEL, MISSING_NUMBER, RARE_LEVEL

# A level is rare if its training frequency is below 1 / RARE_LEVEL_DENOMINATOR (5%).
RARE_LEVEL_DENOMINATOR = 20

# Features with at most this many distinct levels retain all of them.
LOW_CARDINALITY_THRESHOLD = 10

_FLOAT32_MAX = float(np.finfo(np.float32).max)


def find_frequent_levels(
    rows: DataFrame, level: Column, keep_all_up_to: int = 0
) -> list[str | None]:
    """Return levels found in at least 5% of rows, or all if there are at most ``keep_all_up_to``.

    At most 20 levels can reach that frequency, so only the top 20 are collected.
    """
    counts_df = (
        rows.select(level.alias("level"))
        .rollup("level")
        .agg(F.count("*").alias("n"), F.grouping("level").alias("is_total"))
    )
    top_counts = counts_df.orderBy(F.desc("is_total"), F.desc("n"), "level").take(
        RARE_LEVEL_DENOMINATOR + 1
    )
    levels = top_counts[1:]
    if len(levels) > keep_all_up_to:
        levels = [
            row for row in levels if row.n * RARE_LEVEL_DENOMINATOR >= top_counts[0].n
        ]
    return [row.level for row in levels]


def find_retained_levels(rows: DataFrame, feature: str) -> list[str]:
    """Return the categorical levels that are not grouped as rare, treating null as 'Missing'."""
    return find_frequent_levels(
        rows, _fill_missing_level(feature), LOW_CARDINALITY_THRESHOLD
    )


def impute_and_flag_missing(
    rows: DataFrame, numeric_cols: Sequence[str], levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Group rare levels, impute missing numeric values and flag them in ``<feature>_na``."""
    flags = {
        f"{name}_na": finite_or_null(name).isNull().cast("int") for name in numeric_cols
    }
    imputed = {
        name: F.coalesce(finite_or_null(name), F.lit(MISSING_NUMBER))
        for name in numeric_cols
    }
    grouped = {
        name: collapse_other_levels(_fill_missing_level(name), retained, RARE_LEVEL)
        for name, retained in levels.items()
    }
    return rows.withColumns(flags).withColumns(imputed | grouped)


def _fill_missing_level(feature: str) -> Column:
    return F.coalesce(feature, F.lit(MISSING_LEVEL))


@dataclass(frozen=True)
class TreeEncoding:
    """Encodes each feature as a category index (0 if rare) or a number (imputed if missing).

    Values are rounded to single precision so that trees do not split on the floating-point noise
    that summation order introduces into aggregates.
    """

    features: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    def only(self, features: Sequence[str]) -> Self:
        return type(self)(features, _select_feature_entries(self.levels, features))

    def inputs(self) -> list[str]:
        """Return the SQL expression for each model input."""
        return [
            self._category(name) if name in self.levels else self._number(name)
            for name in self.features
        ]

    def _category(self, name: str) -> str:
        known_levels = ", ".join(map(sql_string_literal, [*self.levels[name], None]))
        level = f"coalesce({quoted(name)}, {sql_string_literal(MISSING_LEVEL)})"
        return f"double(array_position(array({known_levels}), {level}))"

    @staticmethod
    def _number(name: str) -> str:
        value = quoted(name)
        return f"IF(abs({value}) <= {_FLOAT32_MAX}D, double(float({value})), {MISSING_NUMBER}D)"


@dataclass(frozen=True)
class LinearEncoding:
    """Standardises numeric features, flags their missing values, one-hot encodes frequent levels.

    A feature's remaining levels share one additional indicator. ``moments`` holds each numeric
    feature's mean and population standard deviation.
    """

    features: Sequence[str]
    levels: Mapping[str, Sequence[str | None]]
    moments: Mapping[str, Sequence[float | None]]

    @classmethod
    def learn(cls, rows: DataFrame, features: Sequence[str]) -> Self:
        numeric_cols = numeric_columns(rows, features)
        moments = (
            F.array(F.avg(finite_or_null(name)), F.stddev_pop(finite_or_null(name)))
            for name in numeric_cols
        )
        return cls(
            features,
            {
                name: find_frequent_levels(rows, F.col(name))
                for name in text_columns(rows, features)
            },
            dict(
                zip(numeric_cols, rows.agg(F.array(*moments)).first()[0], strict=True)
            ),
        )

    def only(self, features: Sequence[str]) -> Self:
        stats = _select_feature_entries(self.levels, features), _select_feature_entries(
            self.moments, features
        )
        return type(self)(features, *stats)

    def inputs(self) -> list[str]:
        """Return the SQL expression for each model input."""
        return list(chain.from_iterable(self.inputs_by_feature().values()))

    def inputs_by_feature(self) -> dict[str, list[str]]:
        inputs = {}
        for name, (mean, stddev) in self.moments.items():
            is_finite = f"abs({quoted(name)}) < double('inf')"
            scaled = f"({quoted(name)} - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"
            inputs[name] = [
                f"IF({is_finite}, 0D, 1D)",
                f"IF({is_finite}, {scaled}, 0D)",
            ]
        for name, retained in self.levels.items():
            conditions = [
                f"{quoted(name)} <=> {sql_string_literal(level)}" for level in retained
            ]
            conditions.append(f"NOT ({' OR '.join(conditions) or 'false'})")
            inputs[name] = [f"double({condition})" for condition in conditions]
        return inputs


def _select_feature_entries[Value](
    mapping: Mapping[str, Value], features: Sequence[str]
) -> dict[str, Value]:
    return {name: mapping[name] for name in features if name in mapping}
