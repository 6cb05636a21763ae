"""Record-level CSV validation that reports errors that would fail ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import complex_literal
from ebbtide.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS

# Matches one RFC 4180 field and its leading comma, anchored at the end of the previous match.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'\G,((?:"[^"]*+")++|[^",\r\n]*+)'

INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
DOUBLE = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)

_COLUMN_SPECS = {
    table: [
        {"name": name, "type": data_type, "required": name in REQUIRED_COLUMNS}
        for name, data_type in columns.items()
    ]
    for table, columns in RAW_SCHEMAS.items()
}


def validate_records(records: DataFrame) -> DataFrame:
    """Validate each ``csv_text`` record against the schema of the table named in ``dataset``.

    ``verdict`` is 'shape' for malformed quoting, a wrong field count, missing text or an unknown
    dataset. Otherwise it is 'missing' or 'cast' for the first invalid field, named in
    ``bad_column``, or 'ok' if all fields are valid. Spark's CSV parser is unsuitable here: it
    repairs quotes, trims numbers and does not report which field it rejected.
    """
    specs_by_dataset = complex_literal(
        _COLUMN_SPECS,
        "map<string, array<struct<name: string, type: string, required: boolean>>>",
    )
    fields = F.col("fields")
    columns = F.col("columns")
    well_formed = (F.array_join(fields, ",") == F.col("csv_text")) & (
        F.array_size(fields) == F.array_size(columns)
    )
    first_error = F.get(F.array_compact(F.zip_with(fields, columns, _field_error)), 0)
    return (
        records.withColumns(
            {
                "fields": F.regexp_extract_all(
                    F.concat(F.lit(","), "csv_text"), F.lit(FIELD_PATTERN)
                ),
                "columns": F.try_element_at(specs_by_dataset, "dataset"),
            }
        )
        .withColumn("well_formed", well_formed)
        .withColumn("fault", F.when(F.col("well_formed"), first_error))
        .select(
            "record_id",
            "dataset",
            F.expr("IF(well_formed, coalesce(fault.verdict, 'ok'), 'shape')").alias(
                "verdict"
            ),
            F.col("fault.name").alias("bad_column"),
        )
    )


def _field_error(field: Column, column: Column) -> Column:
    """Return a (verdict, name) error struct for an invalid field, or null if it is valid."""
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    text = F.when(field.startswith('"'), unquoted).otherwise(field)
    matches_type = (
        F.when(column["type"] == "string", True)
        .when(column["type"] == "double", text.rlike(DOUBLE))
        .when(column["type"].isin("int", "bigint"), text.rlike(INTEGER_PATTERN))
        .otherwise(
            text.rlike(TIMESTAMP_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()
        )
    )
    verdict = F.when(text == "", F.when(column["required"], "missing")).when(
        ~matches_type, "cast"
    )
    error = F.struct(verdict.alias("verdict"), column["name"].alias("name"))
    return F.when(verdict.isNotNull(), error)
