"""Read the shop's Parquet tables from a data folder, each at ``<folder>/<name>.parquet``."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight import schemas
from tillsight.runtime import filesystem

SCHEMAS = {
    "customer_feed": schemas.CUSTOMER_FEED,
    "order_feed": schemas.ORDER_FEED,
    "customer_files": schemas.DELIVERED_FILES,
    "order_files": schemas.DELIVERED_FILES,
    "stored_customers": schemas.STORED_CUSTOMERS,
    "stored_orders": schemas.STORED_ORDERS,
    "issue_reports": schemas.ISSUE_REPORTS,
}

# By default, Spark's file streams skip files a week older than the newest one; late files must still be ingested.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class UnreadableInputError(Exception):
    """Raised when a job's input is missing or inaccessible."""


@contextmanager
def opening(what: str) -> Iterator[None]:
    """Re-raise an ``AnalysisException`` as an ``UnreadableInputError`` that names the input."""
    try:
        yield
    except AnalysisException as error:
        raise UnreadableInputError(
            f"Cannot read {what}: {error.getMessage()}"
        ) from error


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its predefined schema."""
    with opening(f"the table {name} in {folder}"):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def require_columns(spark: SparkSession, path: str, schema: str) -> None:
    """Raise if a Parquet table is missing schema columns, which Spark would silently read as nulls."""
    with opening(f"the table at {path}"):
        actual_columns = spark.read.parquet(path).columns
    if missing := [
        name for name in StructType.fromDDL(schema).names if name not in actual_columns
    ]:
        raise UnreadableInputError(
            f"The table at {path} lacks these columns: {', '.join(missing)}."
        )


def validate_folder(spark: SparkSession, folder: str) -> None:
    """Raise if any known table in the data folder is missing required columns."""
    existing_names = filesystem.list_names(spark, folder)
    for name, schema in SCHEMAS.items():
        if f"{name}.parquet" in existing_names:
            require_columns(spark, f"{folder}/{name}.parquet", schema)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in columns
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up Parquet files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{folder}/{name}.parquet"
    # A file stream needs a directory or a glob, so use a glob pattern for a single-file table.
    with opening(f"the table {name} in {folder}"):
        return reader.parquet(
            f"{folder}/{{{name}}}.parquet" if filesystem.is_file(spark, path) else path
        )
