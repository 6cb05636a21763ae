"""Cleans the seller registry, a spreadsheet export of sellers' business details."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.text import (
    drop_check_digits,
    collapse_other_levels,
    tax_id_status,
)
from ebbtide.functions.timestamps import to_instant
from ebbtide.operators.checks import DataCheckError

logger = logging.getLogger(__name__)

# Business types kept as separate categories, and the fallback label for all others.
BUSINESS_TYPES = ("retailer", "maker", "importer", "wholesaler")
OTHER_BUSINESS_TYPE = "OUTROS"


def check_tax_ids(registry: DataFrame, strict: bool = False) -> dict[str, int]:
    """Count and log invalid tax IDs by error type; raise instead if ``strict``."""
    status_counts = registry.groupBy(tax_id_status("tax_id").alias("fault")).count()
    error_counts = dict(status_counts.filter("fault <> 'ok'").collect())
    if error_counts:
        if strict:
            raise DataCheckError(f"invalid tax ids: {error_counts}")
        logger.warning("invalid tax ids: %s", error_counts)
    return error_counts


def clean_registry(registry: DataFrame) -> DataFrame:
    """Derive the tax ID status and root, business group and opening timestamp for each row."""
    status = tax_id_status("tax_id")
    return registry.select(
        "row_id",
        "seller_id",
        status.alias("tax_status"),
        F.when(status == "ok", drop_check_digits("tax_id")).alias("tax_root"),
        collapse_other_levels(
            "business_type", BUSINESS_TYPES, OTHER_BUSINESS_TYPE
        ).alias("business_group"),
        to_instant("opened_serial", registry.schema["opened_serial"].dataType).alias(
            "opened_at"
        ),
    )
