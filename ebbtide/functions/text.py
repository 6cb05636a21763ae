"""Cleaning and validation of identifiers, names and spreadsheet values."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.functions.columns import as_column

ZIP_LENGTH = 5

# Tax ids have 11 digits for a person and 14 for a company; the last two are check digits.
TAX_ID_LENGTHS = (11, 14)
CHECK_DIGITS = 2


def pad_zip(column: Column | str) -> Column:
    """Left-pad a zip code with zeros, without truncating longer values."""
    return F.lpad(column, F.greatest(F.length(column), F.lit(ZIP_LENGTH)), "0")


def to_ascii(column: Column | str) -> Column:
    """Normalise text (NFKD), drop non-ASCII characters and trim whitespace.

    Spark has no Unicode normalisation, so this uses a pandas UDF; apply it to distinct values.
    """

    def ascii_fold(text: str) -> str:
        return (
            unicodedata.normalize("NFKD", text)
            .encode("ascii", "ignore")
            .decode()
            .strip()
        )

    @F.pandas_udf("string")
    def ascii_fold_udf(texts: pd.Series) -> pd.Series:
        return texts.map(ascii_fold, na_action="ignore")

    return ascii_fold_udf(column)


def collapse_other_levels(
    column: Column | str, levels: Sequence[str], other_label: str
) -> Column:
    """Replace values not in ``levels``, including null, with ``other_label``."""
    column = as_column(column)
    return F.when(column.isin(list(levels)), column).otherwise(other_label)


def tax_id_status(column: Column | str) -> Column:
    """Classify a tax id as 'missing', 'not_numeric', 'bad_length' or 'ok'.

    Check digits are not verified.
    """
    column = as_column(column)
    return (
        F.when(column.isNull(), "missing")
        .when(~column.rlike(r"\A[0-9]+\z"), "not_numeric")
        .when(~F.length(column).isin(*TAX_ID_LENGTHS), "bad_length")
        .otherwise("ok")
    )


def drop_check_digits(column: Column | str) -> Column:
    """Remove the trailing check digits from a tax id."""
    return F.left(column, F.length(column) - CHECK_DIGITS)
