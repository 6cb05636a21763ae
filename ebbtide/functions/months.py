"""Calendar arithmetic.

A *cohort* is a month encoded as the integer YYYYmm. A *month number* counts months since the
year 0, so shifting and subtracting months is plain integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.functions.columns import as_column

MICROSECONDS_PER_DAY = 86_400_000_000


def to_month_number(cohort: int) -> int:
    """Convert a cohort to its month number."""
    year, month = divmod(cohort, 100)
    if not 1 <= month <= 12:
        raise ValueError(f"{cohort} is not a month written as YYYYmm")
    return year * 12 + month - 1


def shift_cohort(cohort: int, months: int) -> int:
    """Shift a cohort forward by ``months``, or backward if negative."""
    year, month = divmod(to_month_number(cohort) + months, 12)
    return year * 100 + month + 1


def cohort_range(start: int, end: int) -> list[int]:
    """Return all cohorts from ``start`` to ``end``, inclusive."""
    month_diff = to_month_number(end) - to_month_number(start)
    if month_diff < 0:
        raise ValueError(f"cohort range starts at {start}, after its end {end}")
    return [shift_cohort(start, offset) for offset in range(month_diff + 1)]


def to_cohort(time_col: Column | str) -> Column:
    """Convert a date or timestamp column to cohorts."""
    return F.year(time_col) * 100 + F.month(time_col)


def cohort_to_month(cohort: Column | str) -> Column:
    """Convert a cohort column to month numbers."""
    cohort = as_column(cohort)
    return (cohort / 100).cast("int") * 12 + cohort % 100 - 1


def month_to_cohort(month_number: Column | str) -> Column:
    """Convert a month number column to cohorts."""
    month_number = as_column(month_number)
    return (month_number / 12).cast("int") * 100 + month_number % 12 + 1


def cohort_start_date(cohort: Column | str) -> Column:
    """Return the first day of a cohort."""
    cohort = as_column(cohort)
    return F.make_date((cohort / 100).cast("int"), cohort % 100, F.lit(1))


def months_between_cohorts(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from one cohort to another."""
    return cohort_to_month(end) - cohort_to_month(start)


def days_between_cohorts(start: Column | str, end: Column | str) -> Column:
    """Return the number of days between the start dates of two cohorts."""
    return F.datediff(cohort_start_date(end), cohort_start_date(start))


def elapsed_days_sql(start: str, end: str) -> str:
    """Return SQL for the days between two timestamps, rounded down (minus one hour gives -1)."""
    return f"floor(timestampdiff(MICROSECOND, {start}, {end}) / {MICROSECONDS_PER_DAY})"


def elapsed_days(start: str, end: str) -> Column:
    """Return the days elapsed between two timestamp columns, rounded down."""
    return F.expr(elapsed_days_sql(start, end))
