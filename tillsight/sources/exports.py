"""CSV and JSON exports. Each is a folder of part files, and an existing folder is never overwritten."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType, StructType

from tillsight.runtime import filesystem

_ISO_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON_OPTIONS = {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}

# Use standard quoting and no trimming so that strings round-trip unchanged. An empty cell represents null.
_CSV_OPTIONS = {
    **_ISO_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Fail fast with ``FileExistsError`` if the output folder is not empty."""
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"The output folder {folder} is not empty.")


def write_csv(rows: DataFrame, path: str, schema: str | None = None) -> None:
    """Write CSV with a header, keeping only the columns in ``schema`` if given. Nested values are serialized as JSON."""
    if schema:
        rows = rows.select(*StructType.fromDDL(schema).names)
    nested_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    serialized_df = rows.withColumns(
        {name: to_json(name, JSON_OPTIONS) for name in nested_columns}
    )
    serialized_df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export with the given schema, failing on any header or value that does not match it."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    # Empty cells are read as this sentinel and then become null. The default, "", would turn empty strings into null too.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, nullValue=null_sentinel)
        .csv(path)
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write rows as JSON Lines, including null fields."""
    rows.write.options(**JSON_OPTIONS).json(path)
