"""Declarative feature specs: derived columns, named aggregates and formulas over them."""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column

AGGREGATE_FUNCTIONS = (
    "count",
    "sum",
    "mean",
    "std",
    "min",
    "max",
    "median",
    "nunique",
    "approx_nunique",
    "active_months",
    "slope",
)


def words(sql: str) -> set[str]:
    """Return the tokens in a SQL expression that could be column names."""
    return set(re.findall(r"\w+", sql))


@dataclass(frozen=True)
class Aggregate:
    """A built-in aggregate of the SQL expression ``column`` over an entity's rows in a window.

    Nulls are ignored, and an all-null sum is 0. ``where`` filters the rows; the feature is null
    if no row in the window matches. ``std`` is the sample standard deviation and
    ``active_months`` counts the months with at least one row. ``slope`` is the least-squares
    slope of the monthly sum, over the months of the window in which any entity has rows.
    """

    name: str
    function: str
    column: str = "1"
    where: str = "true"

    def __post_init__(self) -> None:
        if self.function not in AGGREGATE_FUNCTIONS:
            raise ValueError(
                f"{self.name}: {self.function!r} is not one of {AGGREGATE_FUNCTIONS}"
            )

    @property
    def value(self) -> str:
        """SQL for the aggregate's input: ``column``, or null for rows that fail ``where``."""
        return _null_unless(self.column, self.where)


@dataclass(frozen=True)
class CustomAggregate:
    """A user-defined aggregate, specified by three functions over Columns.

    ``partial`` aggregates the SQL expressions in ``columns`` into one state per entity and month;
    the state may be a struct. ``merge`` combines a window's monthly states, and ``finish``
    converts the merged state to the feature value. ``partial`` and ``merge`` must ignore nulls,
    like Spark's built-in aggregates. ``where`` works as in ``Aggregate``: rows that fail it are
    passed as nulls.

    State size should not grow with the row count. If that requires a separate state per product
    or day, for example, set ``per`` to that grouping expression. States are then built and merged
    for each of its non-null values, distributed across tasks, and ``finish`` must aggregate them.
    """

    name: str
    columns: Sequence[str]
    partial: Callable[..., Column]
    merge: Callable[[Column], Column]
    finish: Callable[[Column], Column]
    per: str | None = None
    where: str = "true"

    @property
    def values(self) -> list[str]:
        """SQL for the arguments of ``partial``, followed by ``per`` if set."""
        return [
            _null_unless(sql, self.where)
            for sql in filter(None, [*self.columns, self.per])
        ]


def _null_unless(sql: str, condition: str) -> str:
    return sql if condition == "true" else f"IF({condition}, {sql}, NULL)"


@dataclass(frozen=True)
class Formula:
    """A SQL expression over a window's aggregates, ``window_months`` and ``cohort_start``."""

    name: str
    sql: str


@dataclass(frozen=True)
class FeatureSpec:
    """The features to compute for each entity, cohort and trailing window.

    ``features`` are output in the order given. Names with a leading underscore are formula inputs
    and are excluded from the output. ``where`` is a SQL filter on the facts, and ``derived`` adds
    columns to them from SQL expressions.

    ``as_of`` adds point-in-time columns that depend on ``cohort_start``, such as a delay that is
    still ongoing when the cohort starts. ``settled_at`` is SQL for the time after which those
    columns are final, or null if they never are. After that time, a fact is evaluated once and
    reused for all later cohorts.
    """

    features: Sequence[Aggregate | CustomAggregate | Formula]
    where: str = "true"
    derived: Mapping[str, str] = field(default_factory=dict)
    as_of: Mapping[str, str] = field(default_factory=dict)
    settled_at: str = "CAST(NULL AS date)"

    def __post_init__(self) -> None:
        names = [feature.name for feature in self.features]
        if len(set(names)) < len(names):
            raise ValueError(f"feature names repeat in {names}")

    @property
    def aggregates(self) -> list[Aggregate]:
        return [feature for feature in self.features if isinstance(feature, Aggregate)]

    @property
    def custom_aggregates(self) -> list[CustomAggregate]:
        return [
            feature for feature in self.features if isinstance(feature, CustomAggregate)
        ]

    @property
    def formulas(self) -> list[Formula]:
        return [feature for feature in self.features if isinstance(feature, Formula)]

    @property
    def names(self) -> list[str]:
        """Names of the features included in the output."""
        return [
            feature.name
            for feature in self.features
            if not feature.name.startswith("_")
        ]

    def only(self, names: Collection[str]) -> Self:
        """Return a copy pruned to ``names`` and the features their formulas reference."""
        required_names = set(names).union(
            *(words(f.sql) for f in self.formulas if f.name in names)
        )
        return replace(
            self, features=[f for f in self.features if f.name in required_names]
        )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Self:
        """Build a spec from parsed JSON. Features with an ``sql`` key are parsed as formulas."""
        features = [
            Formula(**feature) if "sql" in feature else Aggregate(**feature)
            for feature in config["features"]
        ]
        return cls(**{**config, "features": features})
