"""Additional aggregates implemented with the public ``CustomAggregate`` API."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.features.spec import CustomAggregate


def weighted_mean(
    name: str, value: str, weight: str, where: str = "true"
) -> CustomAggregate:
    """Build a weighted mean over rows with a non-null value and weight.

    The result is null if the weights sum to 0.
    """

    def sum_state(weighted_values: Column, weights: Column) -> Column:
        return F.struct(
            F.sum(weighted_values).alias("weighted"), F.sum(weights).alias("weights")
        )

    return CustomAggregate(
        name,
        [value, weight],
        partial=lambda x, w: sum_state(x * w, F.when(x.isNotNull(), w)),
        merge=lambda state: sum_state(state["weighted"], state["weights"]),
        finish=lambda state: F.try_divide(state["weighted"], state["weights"]),
        where=where,
    )


def latest_value(
    name: str, value: str, time: str, where: str = "true"
) -> CustomAggregate:
    """Build an aggregate for the latest non-null value, breaking ties by the highest value."""
    return CustomAggregate(
        name,
        [value, time],
        partial=lambda x, t: F.max(
            F.when(x.isNotNull(), F.struct(t, x.alias("value")))
        ),
        merge=F.max,
        finish=lambda state: state["value"],
        where=where,
    )


def concentration(name: str, value: str, where: str = "true") -> CustomAggregate:
    """Build a Herfindahl-Hirschman index: the sum of each value's squared share of rows.

    The result is 1 if all rows have the same value.
    """
    return CustomAggregate(
        name,
        [value],
        per=value,
        partial=F.count,
        merge=F.sum,
        finish=lambda count: F.sum(F.pow(count, 2)) / F.pow(F.sum(count), 2),
        where=where,
    )


def longest_gap(name: str, time: str, where: str = "true") -> CustomAggregate:
    """Build an aggregate for the longest gap in whole days between consecutive timestamps.

    The result is null if there is only one distinct timestamp. Gaps within a date are 0 days, so
    each date's state only needs its first and last timestamp. This bounds the number of states by
    the days in the window, regardless of row count.
    """

    def time_bounds(first: Column, last: Column) -> Column:
        return F.struct(F.min(first).alias("first"), F.max(last).alias("last"))

    def compute_max_gap(state: Column) -> Column:
        first_times, last_times = (
            F.sort_array(F.collect_list(state[bound])) for bound in ("first", "last")
        )
        next_first_times = F.slice(first_times, 2, F.size(first_times))
        interday_gaps = F.zip_with(
            last_times, next_first_times, lambda a, b: F.timestamp_diff("DAY", a, b)
        )
        intraday_gap = F.when(F.bool_or(state["first"] < state["last"]), 0)
        return F.coalesce(F.array_max(interday_gaps), intraday_gap).cast("bigint")

    return CustomAggregate(
        name,
        [time],
        per=f"date({time})",
        partial=lambda t: time_bounds(t, t),
        merge=lambda state: time_bounds(state["first"], state["last"]),
        finish=compute_max_gap,
        where=where,
    )
