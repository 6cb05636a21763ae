"""Compute a feature specification for all cohorts and trailing windows at once.

Facts are first reduced to mergeable partial aggregates per entity and month. This step uses
map-side aggregation, which limits skew: even an entity with a third of all facts is reduced to a
few dozen rows. Only the partials are then exploded, within their partition, to the cohorts and
windows that include them, and a single aggregation merges them.

A row's *lag* is the number of months from its own month to a cohort. Every row carries a *span*,
the range of lags it contributes to, which covers the longest window unless noted otherwise.
"""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.features.spec import Aggregate, CustomAggregate, FeatureSpec, words
from ebbtide.functions.columns import as_column, quoted
from ebbtide.functions.months import (
    to_cohort,
    cohort_to_month,
    cohort_start_date,
    to_month_number,
    month_to_cohort,
    shift_cohort,
)
from ebbtide.operators.ordered import bounded_running_totals, running_totals
from ebbtide.operators.quantiles import quantile
from ebbtide.operators.reshape import union_all
from ebbtide.settings import COHORT
from ebbtide.sources.scratch import materialize

# A window's active months are tracked in a 64-bit bitmask, which limits its length.
LONGEST_WINDOW = 63

# Entities with more facts than this are hot keys; their medians use a distributed ranking.
HOT_ENTITY_ROWS = 100_000

# Approximate maximum number of rows per task, after exploding to cohorts and windows.
SPREAD_ROWS_PER_TASK = 1_000_000

_SPAN = ["_entity", "_month", "_first_lag", "_last_lag"]
_ALL_ROWS = Aggregate("rows", "count")

# SQL templates for the partial aggregates of a value column {v} per entity and month.
_PARTIALS = {
    "n": "count({v})",
    "sum": "sum({v})",
    "squares": "regr_sxx({v}, {v})",
    "min": "min({v})",
    "max": "max({v})",
    "sketch": "hll_sketch_agg(IF({v} IS NULL, NULL, xxhash64({v})), 14)",
}

# SQL templates that merge the partials of one window, keyed by aggregate function.
_MERGES = {
    "count": "sum(n_{v})",
    "sum": "coalesce(sum(sum_{v}), 0)",
    "mean": "try_divide(sum(sum_{v}), sum(n_{v}))",
    "min": "min(min_{v})",
    "max": "max(max_{v})",
    "std": """CASE WHEN sum(n_{v}) < 2 THEN NULL WHEN min(min_{v}) = max(max_{v}) THEN 0
        ELSE sqrt(abs(sum(squares_{v} + n_{v} * shift_{v} * shift_{v})
            - sum(n_{v} * shift_{v}) * sum(n_{v} * shift_{v}) / sum(n_{v})
        ) / (sum(n_{v}) - 1)) END""",
    "median": "max(medians_{v}[_nth_window])",
    "nunique": "sum(latest_{v})",
    "approx_nunique": "hll_sketch_estimate(hll_union_agg(sketch_{v}))",
    "active_months": "bigint(bit_count(bit_or(IF(n_{v} > 0, shiftleft(1L, _lag), 0))))",
    "slope": "try_divide(coalesce(sum(_centred_rank * sum_{v}), 0), max(_rank_spread))",
}

_NEEDS = {
    "count": ["n"],
    "sum": ["sum"],
    "mean": ["n", "sum"],
    "min": ["min"],
    "max": ["max"],
    "std": ["n", "sum", "squares", "min", "max"],
    "median": [],
    "nunique": [],
    "approx_nunique": ["sketch"],
    "active_months": ["n"],
    "slope": ["sum"],
}


def compute_trailing_features(
    facts_df: DataFrame,
    spec: FeatureSpec,
    *,
    entity: str,
    month: Column | str,
    cohorts: Sequence[int],
    windows: Sequence[int],
    audience: DataFrame | None = None,
    facts_are_stored: bool = False,
    partitions: int | None = None,
    states: DataFrame | None = None,
) -> DataFrame:
    """Return one row per entity, cohort and ``window_months``, with a column for each feature.

    A window of w months covers the facts whose ``month`` (YYYYmm) is one of the w months before
    the cohort; its features are null if there are none. The result contains every window for each
    (entity, cohort) row of ``audience`` or, without an audience, only the windows that have facts.

    The facts are scanned more than once, so the required columns are first materialized to the
    shared folder unless ``facts_are_stored`` is set. The result is hash-partitioned by entity into
    ``partitions`` partitions; by default their number is derived from the row count.

    If ``states`` holds the output of ``compute_monthly_states`` for all lookback months, facts are
    read only for exact distinct counts, medians and ``per``-value aggregates.
    """
    builder = _TrailingFeatureBuilder(spec, cohorts, windows)
    values_df = builder.value_rows(facts_df, entity, month, builder.visible)
    if not facts_are_stored:
        values_df = materialize(values_df, "facts")
    monthly_df = builder.monthly_partials(values_df, states)
    partial_dfs = [
        monthly_df,
        *builder.medians(values_df),
        *builder.per_value_results(values_df),
    ]
    if audience is not None:
        members_df = audience.select(
            F.col(entity).alias("_entity"), cohort_to_month(COHORT).alias("_cohort")
        )
        partial_dfs.append(
            _with_single_cohort_span(members_df).withColumn("_member", F.lit(True))
        )
    source_df = values_df if states is None else states
    # Repartition before the explode so the window function and the aggregation share one shuffle.
    partials_df = union_all(partial_dfs).repartition(
        partitions or builder.tasks_for(source_df), "_entity"
    )
    merged_df = builder.merge(partials_df, source_df, members_only=audience is not None)
    return builder.finish(merged_df).withColumnRenamed("_entity", entity)


def compute_monthly_states(
    facts_df: DataFrame,
    spec: FeatureSpec,
    *,
    entity: str,
    month: str,
    months: Sequence[int],
    windows: Sequence[int],
) -> DataFrame:
    """Return the partial aggregates for ``months``, with a ``month`` column to partition them by.

    A month's partials do not depend on other months or on any cohort, so they remain valid until
    that month's facts change.
    """
    builder = _TrailingFeatureBuilder(spec, (), windows)
    states_df = (
        builder.value_rows(facts_df, entity, month, months)
        .groupBy(*_SPAN)
        .agg(*builder.states())
    )
    return states_df.withColumn(month, month_to_cohort("_month"))


def state_signature(spec: FeatureSpec, windows: Sequence[int]) -> str:
    """Hash everything ``compute_monthly_states`` depends on, except the facts and their keys."""
    builder = _TrailingFeatureBuilder(spec, (), windows)
    hash_inputs = (
        replace(spec, features=()),
        builder.reach,
        builder.columns,
        builder.states(),
    )
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]


def get_lookback_months(cohorts: Sequence[int], max_lag: int) -> list[int]:
    """Return the sorted months (YYYYmm) that are 1 to ``max_lag`` months before any cohort."""
    return sorted(
        {
            shift_cohort(cohort, -lag)
            for cohort in cohorts
            for lag in range(1, max_lag + 1)
        }
    )


def pivot_windows(features: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Pivot the output of ``compute_trailing_features`` to one row per entity and cohort.

    Feature columns are named ``<feature>_m<window>``.
    """
    entity, cohort, _, *feature_names = features.columns
    # Pivot each window as one struct to keep the generated code small for any number of features.
    packed_df = features.select(
        entity, cohort, "window_months", F.struct(*feature_names).alias("features")
    )
    struct_exprs = {
        f"m{w}": f"first(IF(window_months = {w}, features, NULL), true)"
        for w in windows
    }
    feature_exprs = {
        f"{name}_m{w}": f"m{w}.{quoted(name)}"
        for w in windows
        for name in feature_names
    }
    pivoted_df = packed_df.groupBy(entity, cohort).agg(
        *_alias_expressions(struct_exprs)
    )
    return pivoted_df.select(entity, cohort, *_alias_expressions(feature_exprs))


class _TrailingFeatureBuilder:
    """Builds the stages of one trailing feature computation.

    Each distinct aggregated expression is assigned a value column named v0, v1, ...
    """

    def __init__(
        self, spec: FeatureSpec, cohorts: Sequence[int], windows: Sequence[int]
    ):
        if not windows or not all(1 <= window <= LONGEST_WINDOW for window in windows):
            raise ValueError(
                f"windows must be 1 to {LONGEST_WINDOW} months long, got {windows}"
            )
        for aggregate in spec.aggregates:
            as_of_cols = spec.as_of.keys() & words(aggregate.value)
            if aggregate.function == "nunique" and as_of_cols:
                raise ValueError(
                    f"{aggregate.name}: nunique cannot use as_of columns {as_of_cols}"
                )
        self.spec = spec
        self.windows = list(windows)
        self.reach = max(windows)
        self.cohort_months = set(map(to_month_number, cohorts))
        self.visible = get_lookback_months(cohorts, self.reach)
        spec_aggregates = [*spec.aggregates, *spec.custom_aggregates]
        self.aggregates = [
            _ALL_ROWS,
            *spec.aggregates,
            *map(_row_count_aggregate, spec_aggregates),
        ]
        self.custom = {
            f"state{index}": agg for index, agg in enumerate(spec.custom_aggregates)
        }
        expressions = [aggregate.value for aggregate in self.aggregates]
        expressions += [
            sql for custom_agg in spec.custom_aggregates for sql in custom_agg.values
        ]
        self.columns = {
            sql: f"v{index}" for index, sql in enumerate(dict.fromkeys(expressions))
        }

    def values_for(self, function: str) -> list[str]:
        """Return the value columns that ``function`` is applied to."""
        value_cols = (
            self.columns[agg.value]
            for agg in self.aggregates
            if agg.function == function
        )
        return list(dict.fromkeys(value_cols))

    def tasks_for(self, df: DataFrame) -> int:
        """Estimate the number of tasks needed to explode the aggregates of a stored DataFrame.

        Adaptive query execution would size the tasks by shuffle bytes, before the explode.
        """
        num_tasks = math.ceil(df.count() * sum(self.windows) / SPREAD_ROWS_PER_TASK)
        return max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)

    def value_rows(
        self,
        facts_df: DataFrame,
        entity: str,
        month: Column | str,
        months: Sequence[int],
    ) -> DataFrame:
        """Filter the facts to ``months`` and project them to their span and value columns."""
        df = facts_df.filter(self.spec.where)
        for name, sql in self.spec.derived.items():
            df = df.withColumn(name, F.expr(sql))
        df = df.filter(F.col(entity).isNotNull() & as_column(month).isin(list(months)))
        df = df.withColumns(
            {"_entity": F.col(entity), "_month": cohort_to_month(month)}
        )
        if self.spec.as_of:
            df = self._evaluate_as_of(df)
        else:
            df = df.withColumns(
                {"_first_lag": F.lit(1), "_last_lag": F.lit(self.reach)}
            )
        return df.selectExpr(
            *_SPAN, *(f"{sql} AS {name}" for sql, name in self.columns.items())
        )

    def _evaluate_as_of(self, df: DataFrame) -> DataFrame:
        """Evaluate the point-in-time (``as_of``) columns of each fact.

        A fact gets one row for each lag before its ``settled_at`` time and one for all later lags.
        """
        settled_month = cohort_to_month(to_cohort(F.expr(self.spec.settled_at)))
        # ``least`` skips nulls, so a fact with a null ``settled_at`` gets a row for every lag.
        settled_lag = F.least(settled_month - F.col("_month") + 1, F.lit(self.reach))
        first_lag = F.col("_first_lag")
        last_lag = F.when(first_lag < F.col("_settled"), first_lag).otherwise(
            self.reach
        )
        cohort_start = _month_start(F.col("_month") + first_lag)
        return (
            df.withColumn("_settled", F.greatest(settled_lag, F.lit(1)))
            .withColumn("_first_lag", F.expr("explode(sequence(1, _settled))"))
            .withColumns({"_last_lag": last_lag, "cohort_start": cohort_start})
            .withColumns({name: F.expr(sql) for name, sql in self.spec.as_of.items()})
        )

    def monthly_partials(
        self, values_df: DataFrame, states_df: DataFrame | None
    ) -> DataFrame:
        """Return partial aggregates per entity, month and span, reusing ``states_df`` if given."""
        nunique_cols = self.values_for("nunique")
        occurrence_dfs = (
            [self._latest_sightings(values_df, nunique_cols)] if nunique_cols else []
        )
        count_exprs = {
            f"latest_{value}": f"count(is_latest_{value})" for value in nunique_cols
        }
        if states_df is None:
            by_span = union_all([values_df, *occurrence_dfs]).groupBy(*_SPAN)
            return by_span.agg(*self.states(), *_alias_expressions(count_exprs))
        count_dfs = (
            df.groupBy(*_SPAN).agg(*_alias_expressions(count_exprs))
            for df in occurrence_dfs
        )
        return union_all(
            [
                states_df.select(
                    "*", *_alias_expressions(dict.fromkeys(count_exprs, "0L"))
                ),
                *count_dfs,
            ]
        )

    def states(self) -> list[Column]:
        """Return the partial aggregate expressions that depend only on a single month's facts."""
        partial_exprs = {}
        for aggregate in self.aggregates:
            value = self.columns[aggregate.value]
            for kind in _NEEDS[aggregate.function]:
                partial_exprs[f"{kind}_{value}"] = _PARTIALS[kind].format(v=value)
        custom_states = [
            self._state(agg).alias(name)
            for name, agg in self.custom.items()
            if not agg.per
        ]
        return [*_alias_expressions(partial_exprs), *custom_states]

    def _state(self, custom_agg: CustomAggregate) -> Column:
        arguments = custom_agg.values[: len(custom_agg.columns)]
        return custom_agg.partial(*(F.col(self.columns[sql]) for sql in arguments))

    def per_value_results(self, values_df: DataFrame) -> list[DataFrame]:
        """Compute the final ``per``-value aggregates for each entity, cohort and window.

        Their states are partitioned by entity and value, which distributes an entity across tasks.
        """
        result_dfs = []
        for name, custom_agg in self.custom.items():
            if not custom_agg.per:
                continue
            value = self.columns[custom_agg.values[-1]]
            group_keys = ["_entity", "_cohort", "_nth_window"]
            by_span_and_value = values_df.dropna(subset=value).groupBy(*_SPAN, value)
            states_df = by_span_and_value.agg(self._state(custom_agg).alias(name))
            states_df = states_df.repartition(
                self.tasks_for(values_df), "_entity", value
            )
            result_df = (
                self._in_windows(self._spread(states_df))
                .groupBy(*group_keys, value)
                .agg(custom_agg.merge(F.col(name)).alias(name))
                .groupBy(*group_keys)
                .agg(custom_agg.finish(F.col(name)).alias("result"))
                .select(
                    "_entity", "_cohort", F.struct("_nth_window", "result").alias(name)
                )
            )
            result_dfs.append(_with_single_cohort_span(result_df))
        return result_dfs

    def _latest_sightings(
        self, values_df: DataFrame, value_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per distinct value and month, with a span ending at its next occurrence.

        Each cohort then counts a value once, in the latest month it occurred, which makes distinct
        counts additive across months.
        """
        values_sql = ", ".join(f"string({value})" for value in value_cols)
        return (
            values_df.selectExpr(
                "_entity", "_month", f"posexplode(array({values_sql})) AS (slot, value)"
            )
            .filter("value IS NOT NULL")
            .groupBy("value", "_entity", "slot")
            .agg(_collect_distinct_months(self.visible).alias("months"))
            .selectExpr(
                "_entity", "slot", "months", "posexplode(months) AS (at, _month)"
            )
            .selectExpr(
                "_entity",
                "_month",
                "1 AS _first_lag",
                f"least(get(months, at + 1) - _month, {self.reach}) AS _last_lag",
                *(
                    f"IF(slot = {i}, true, NULL) AS is_latest_{v}"
                    for i, v in enumerate(value_cols)
                ),
            )
        )

    def medians(self, values_df: DataFrame) -> list[DataFrame]:
        """Compute final medians per entity and cohort, as monthly medians are not mergeable."""
        value_cols = self.values_for("median")
        if not value_cols:
            return []
        entity_counts_df = values_df.groupBy("_entity").count()
        hot_keys_df = materialize(
            entity_counts_df.filter(F.col("count") > HOT_ENTITY_ROWS).select("_entity"),
            "hot",
        )
        has_hot_keys = not hot_keys_df.isEmpty()
        num_tasks = self.tasks_for(values_df)
        median_dfs = []
        for value in value_cols:
            counts_df = (
                values_df.dropna(subset=value)
                .groupBy(*_SPAN, F.col(value).cast("double").alias("value"))
                .agg(F.count("*").alias("n"))
            )
            if has_hot_keys:
                hot_counts_df = counts_df.join(hot_keys_df, "_entity", "semi")
                median_dfs.append(self._median(hot_counts_df, value, running_totals))
                counts_df = counts_df.join(hot_keys_df, "_entity", "anti")
            counts_df = counts_df.repartition(num_tasks, "_entity")
            median_dfs.append(self._median(counts_df, value, bounded_running_totals))
        return median_dfs

    def _median(
        self,
        counts_df: DataFrame,
        value: str,
        running_totals_fn: Callable[..., DataFrame],
    ) -> DataFrame:
        window_counts = {
            f"n_m{w}": F.expr(f"IF(_lag <= {w}, n, 0)") for w in self.windows
        }
        exploded_df = self._spread(counts_df).select(
            "_entity", "_cohort", "value", *_alias_columns(window_counts)
        )
        ranked_df = running_totals_fn(
            exploded_df, ["_entity", "_cohort"], ["value"], list(window_counts)
        )
        window_medians = F.array(
            *(quantile(Fraction(1, 2), count_col) for count_col in window_counts)
        )
        by_cohort = ranked_df.groupBy("_entity", "_cohort")
        return _with_single_cohort_span(
            by_cohort.agg(window_medians.alias(f"medians_{value}"))
        )

    def _spread(self, spans: DataFrame) -> DataFrame:
        """Explode each row into one row per requested cohort within its span."""
        return (
            spans.withColumn("_lag", F.expr("explode(sequence(_first_lag, _last_lag))"))
            .withColumn("_cohort", F.expr("_month + _lag"))
            .filter(_among("_cohort", self.cohort_months))
        )

    def _in_windows(self, exploded_df: DataFrame) -> DataFrame:
        """Explode each row into one row per window that covers its lag."""
        windows = F.posexplode(F.lit(self.windows)).alias(
            "_nth_window", "window_months"
        )
        return exploded_df.select("*", windows).filter("_lag <= window_months")

    def merge(
        self, partials_df: DataFrame, source_df: DataFrame, members_only: bool
    ) -> DataFrame:
        """Merge partial aggregates into one row per entity, cohort and window."""
        feature_exprs = {
            agg.name: f"IF({self._merged(_row_count_aggregate(agg))} > 0, {self._merged(agg)}, NULL)"
            for agg in self.spec.aggregates
        }
        has_facts = f"{self._merged(_ALL_ROWS)} > 0"
        feature_exprs["_wanted"] = "bool_or(_member)" if members_only else has_facts
        return (
            self._in_windows(
                self._spread(partials_df).select(
                    "*", *_alias_expressions(self._mean_shifts())
                )
            )
            .select("*", *_alias_expressions(self._trend_axis(source_df)))
            .groupBy("_entity", "_cohort", "window_months")
            .agg(
                *_alias_expressions(feature_exprs),
                *map(self._merged_custom, self.custom),
            )
            .filter("_wanted")
        )

    def _merged_custom(self, name: str) -> Column:
        custom_agg, state = self.custom[name], F.col(name)
        if custom_agg.per:
            window_result = F.when(
                state["_nth_window"] == F.col("_nth_window"), state["result"]
            )
            result = F.first(window_result, ignorenulls=True)
        else:
            result = custom_agg.finish(custom_agg.merge(state))
        return F.when(
            F.expr(self._merged(_row_count_aggregate(custom_agg))) > 0, result
        ).alias(custom_agg.name)

    def _merged(self, aggregate: Aggregate) -> str:
        return _MERGES[aggregate.function].format(v=self.columns[aggregate.value])

    def _mean_shifts(self) -> dict[str, str]:
        """Return SQL for each month's mean minus the mean of the cohort's latest month with values.

        That month is in every window that has values, so centring on it keeps the merged variance
        numerically stable even when the values are far from zero.
        """
        window_spec = (
            "PARTITION BY _entity, _cohort ORDER BY _lag ROWS UNBOUNDED PRECEDING"
        )
        means = {
            value: f"try_divide(sum_{value}, n_{value})"
            for value in self.values_for("std")
        }
        return {
            f"shift_{value}": f"{mean} - first({mean}, true) OVER ({window_spec})"
            for value, mean in means.items()
        }

    def _trend_axis(self, source_df: DataFrame) -> dict[str, str]:
        """Return SQL for the x-axis terms of the slope regression.

        These are each month's centred rank among the window's months with facts, and the sum of
        squares of those ranks.
        """
        if not self.values_for("slope"):
            return {}
        start_month = min(self.cohort_months, default=0) - self.reach
        month_range = range(start_month, max(self.cohort_months, default=0))
        fact_months = {
            row["_month"] for row in source_df.select("_month").distinct().collect()
        }
        prefix_sums = ", ".join(
            map(str, accumulate((m in fact_months for m in month_range), initial=0))
        )

        def count_months_before(month: str) -> str:
            return f"double(get(array({prefix_sums}), {month} - ({start_month})))"

        start_rank = count_months_before("_cohort - window_months")
        end_rank = count_months_before("_cohort")
        return {
            "_centred_rank": f"{count_months_before('_month')} - ({start_rank} + {end_rank} - 1) / 2",
            "_rank_spread": "{0} * ({0} * {0} - 1) / 12".format(
                f"({end_rank} - {start_rank})"
            ),
        }

    def finish(self, merged_df: DataFrame) -> DataFrame:
        """Evaluate formulas and select the features in specification order."""
        formulas = {formula.name: formula.sql for formula in self.spec.formulas}
        feature_exprs = {
            name: formulas.get(name, quoted(name)) for name in self.spec.names
        }
        cohort_cols = {
            COHORT: month_to_cohort("_cohort"),
            "cohort_start": _month_start(F.col("_cohort")),
        }
        keys = ["_entity", COHORT, "window_months"]
        return merged_df.withColumns(cohort_cols).select(
            *keys, *_alias_expressions(feature_exprs)
        )


def _row_count_aggregate(aggregate: Aggregate | CustomAggregate) -> Aggregate:
    """Return a count of the rows matching an aggregate's filter; with none, its result is null."""
    return replace(_ALL_ROWS, where=aggregate.where)


def _collect_distinct_months(lookback_months: Sequence[int]) -> Column:
    """Collect the distinct ``_month`` numbers that occur in ``lookback_months``, in that order.

    The aggregation buffer is one bitmask per 64 months. Unlike ``collect_set`` it has a fixed
    width, so the aggregation stays in whole-stage codegen and avoids the sort-based fallback.
    """

    def month_if_present(month: int) -> Column:
        mask = (
            f"bit_or(IF(_month div 64 = {month // 64}, shiftleft(1L, _month % 64), 0))"
        )
        return F.expr(f"IF(getbit({mask}, {month % 64}) = 1, {month}, NULL)")

    months = F.array(
        *(month_if_present(to_month_number(month)) for month in lookback_months)
    )
    return F.array_compact(months.cast("array<int>"))


def _among(column: str, months: set[int]) -> Column:
    """Test whether ``column`` is in ``months``, using a range predicate if they are contiguous."""
    if months and max(months) - min(months) + 1 == len(months):
        return F.col(column).between(min(months), max(months))
    return F.col(column).isin(sorted(months))


def _with_single_cohort_span(df: DataFrame) -> DataFrame:
    """Replace ``_cohort`` with a span that explodes to exactly that cohort."""
    span_cols = {
        "_month": F.col("_cohort") - 1,
        "_first_lag": F.lit(1),
        "_last_lag": F.lit(1),
    }
    return df.withColumns(span_cols).drop("_cohort")


def _month_start(month: Column) -> Column:
    return cohort_start_date(month_to_cohort(month)).cast("timestamp_ntz")


def _alias_expressions(expressions: dict[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
