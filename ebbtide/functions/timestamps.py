"""Conversion of spreadsheet serial dates and timezone-naive values to UTC timestamps."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ebbtide.functions.columns import as_column

# Spreadsheets count days from 1899-12-30.
UNIX_EPOCH_SERIAL = (date(1970, 1, 1) - date(1899, 12, 30)).days
MILLISECONDS_PER_DAY = 86_400_000
SERIAL_PATTERN = r"\A[0-9]{1,5}(\.[0-9]+)?\z"


def serial_to_timestamp(serial: Column | str) -> Column:
    """Convert a spreadsheet serial date to a UTC timestamp, rounded to the nearest millisecond."""
    days = as_column(serial).try_cast("decimal(28, 22)")
    milliseconds = F.round(days * MILLISECONDS_PER_DAY).cast("bigint")
    return F.timestamp_millis(milliseconds - UNIX_EPOCH_SERIAL * MILLISECONDS_PER_DAY)


def to_instant(
    column: Column | str, data_type: DataType, time_zone: str = "UTC"
) -> Column:
    """Convert a column of ``data_type`` to UTC timestamps, reading naive values in ``time_zone``.

    Numbers and strings are parsed as spreadsheet serial dates; strings that do not match
    ``SERIAL_PATTERN`` become null.
    """
    column = as_column(column)
    match data_type:
        case TimestampType():
            return column
        case StringType():
            local_time = serial_to_timestamp(
                F.when(column.rlike(SERIAL_PATTERN), column)
            )
        case NumericType():
            local_time = serial_to_timestamp(column)
        case TimestampNTZType() | DateType():
            epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
            epoch_micros = F.timestamp_diff(
                "MICROSECOND", epoch, column.cast("timestamp_ntz")
            )
            local_time = F.timestamp_micros(epoch_micros)
        case _:
            raise TypeError(f"cannot read {data_type.simpleString()} as a time")
    return F.to_utc_timestamp(local_time, time_zone)
