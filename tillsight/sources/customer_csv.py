"""Parser for customer CSV files whose delimiter and column order vary per file.

Spark's CSV reader applies one delimiter and column order to all files in a read, so these files are parsed
with regexes built from each file's header, using only built-in expressions. One task splits a file into
rows, which are then repartitioned in blocks so that large files are parsed in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    floor,
    get,
    least,
    length,
    lit,
    nullifzero,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillsight.functions.text import is_blank
from tillsight.operators.projection import with_columns_evaluated_once
from tillsight.schemas import CUSTOMER_FIELDS
from tillsight.sources.deliveries import file_rejection_reason

# Supported delimiters, in tie-break order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "bar": "|"}

# Regex templates with @ as the delimiter placeholder. A cell may start with a quoted section, which extends
# to the end of the file if unterminated. Any quotes after that section are treated as literals.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
_CELL = rf"(?:{_QUOTED})?+(?:[^@\r\n]++|\r(?!\n))*+"
_ROW = rf"(?!\r?\n|\z)({_CELL}(?:[@]{_CELL})*+)(?:\r?\n|\z)"
_DELIMITED_CELL = rf"[@]({_CELL})"
_QUOTED_CELL = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'
_FIRST_LINE = r"^(?:[^\r\n]++|\r(?!\n))*+"

_ROWS_PER_BLOCK = 1000


def audit_customer_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its detected delimiter, missing header columns and validation verdict."""
    delimiter = when(col("verdict") != "empty", col("delimiter.name"))
    return _with_header(files).select(
        "file_id", delimiter.alias("delimiter"), "missing_columns", "verdict"
    )


def split_customer_files(files: DataFrame) -> DataFrame:
    """Parse accepted files into raw records. Each rejected file yields one placeholder row with a ``file_fault``.

    ``record_id`` is the row number within the file, counting the header as 1. Fields are untrimmed strings,
    and are empty if missing from a short row. Rows with all four fields blank are dropped as padding.
    """
    delimiter = col("delimiter.mark")
    is_accepted = col("verdict") == "accepted"
    body = substr("file_text", length("first_line") + 1)
    lines = when(
        is_accepted, regexp_extract_all(body, _build_pattern(_ROW, delimiter), 1)
    )
    rows_df = (
        _with_header(files)
        .withColumn("cell_pattern", _build_pattern(_DELIMITED_CELL, delimiter))
        .withColumn("columns", transform(_cells("first_line"), _unquote))
        .withColumns(
            {
                "width": size("columns"),
                **{f"{name}_at": _last_column_index(name) for name in CUSTOMER_FIELDS},
            }
        )
        .select("*", posexplode_outer(lines).alias("position", "row"))
        .repartition("file_id", floor(col("position") / _ROWS_PER_BLOCK))
        .withColumn("cells", _cells("row"))
    )
    records_df = with_columns_evaluated_once(
        rows_df,
        {name: _unquote(get("cells", f"{name}_at")) for name in CUSTOMER_FIELDS},
    )
    return records_df.filter(
        ~is_accepted | ~is_blank(*map(col, CUSTOMER_FIELDS))
    ).select(
        "file_id",
        col("file_name").alias("source_file"),
        "delivered_at",
        file_rejection_reason(files),
        (col("position") + 2).cast("bigint").alias("record_id"),
        *CUSTOMER_FIELDS,
        (size("cells") < col("width")).alias("is_short"),
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``first_line``, ``delimiter``, ``header`` names, ``missing_columns`` and ``verdict``."""
    text = coalesce("file_text", lit(""))
    # The most frequent delimiter is the one whose removal leaves the shortest line.
    candidates = [
        struct(
            length(replace("first_line", lit(delimiter))).alias("rest"),
            lit(preference).alias("preference"),
            lit(delimiter).alias("mark"),
            lit(name).alias("name"),
        )
        for preference, (name, delimiter) in enumerate(DELIMITERS.items())
    ]
    header_names = split("first_line", concat(lit("\\"), "delimiter.mark"))
    verdict = (
        when(text == "", "empty")
        .when(size("missing_columns") > 0, "missing_columns")
        .otherwise("accepted")
    )
    return (
        files.withColumn("first_line", regexp_extract(text, _FIRST_LINE, 0))
        .withColumn("delimiter", least(*candidates))
        .withColumn(
            "header",
            transform(
                header_names, lambda name: regexp_replace(name, r'(?s)^"(.*)"\z', "$1")
            ),
        )
        .withColumn(
            "missing_columns", array_except(lit(list(CUSTOMER_FIELDS)), "header")
        )
        .withColumn("verdict", verdict)
    )


def _build_pattern(template: str, delimiter: Column) -> Column:
    return replace(lit(template), lit("@"), delimiter)


def _cells(line_column: str) -> Column:
    return regexp_extract_all(
        concat("delimiter.mark", line_column), col("cell_pattern"), 1
    )


def _last_column_index(name: str) -> Column:
    """Return the zero-based index of the last column with the given name, or null if there is none."""
    return (
        size("columns") - nullifzero(array_position(reverse("columns"), name))
    ).cast("int")


def _unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes. A missing cell becomes an empty string."""
    quoted_text = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    trailing_text = regexp_extract(cell, _QUOTED_CELL, 2)
    return coalesce(
        when(cell.startswith('"'), concat(quoted_text, trailing_text)), cell, lit("")
    )
