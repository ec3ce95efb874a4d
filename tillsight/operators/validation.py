"""Validate and clean raw customer and order records.

A *validated* record keeps its lineage columns. Each field holds the cleaned value, or null if it
failed validation. The following columns are added:

- ``is_valid``: whether the record passed all rules;
- ``errors``: an error code for each failed rule, in field order;
- ``raw``: the original field values, kept only for invalid records.

A placeholder row for a rejected file (see ``tillsight.sources``) has the file-level error as its only error.
"""

import operator
from datetime import datetime
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    split,
    struct,
    when,
)

from tillsight.functions import fields
from tillsight.functions.text import is_blank, trim_whitespace
from tillsight.functions.times import timestamp_ntz_lit
from tillsight.operators.projection import with_columns_evaluated_once
from tillsight.schemas import (
    CUSTOMER_FIELDS,
    MAX_UNIT_PRICE,
    MIN_UNIT_PRICE,
    ORDER_FIELDS,
)

# Columns derived during order validation: the original timestamp string and the unit price.
DERIVED_ORDER_COLUMNS = ("order_date_time_str", "unit_price")


def validate_customers(raw_df: DataFrame) -> DataFrame:
    """Validate customer records, dropping padding rows in which all four fields are blank."""
    return (
        _apply_rules(raw_df, CUSTOMER_FIELDS, _customer_rules())
        .filter("NOT is_padding")
        .drop("is_padding")
    )


def validate_orders(raw_df: DataFrame, since: datetime | None = None) -> DataFrame:
    """Validate order records and add the ``DERIVED_ORDER_COLUMNS``.

    If ``since`` is given, return only records at or after that time. For the rest, only the timestamp is parsed.
    """
    rules = _order_rules()
    if since is None:
        return _apply_rules(raw_df, ORDER_FIELDS, rules)
    recent_df = with_columns_evaluated_once(
        raw_df, {"_when": rules.parsed["_time"]}
    ).filter(col("_when") >= timestamp_ntz_lit(since))
    return _apply_rules(
        recent_df,
        ORDER_FIELDS,
        rules._replace(parsed=rules.parsed | {"_time": col("_when")}),
    ).drop("_when")


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the valid, cleaned records without the validation metadata columns."""
    return validated_df.filter("is_valid").drop("is_valid", "errors", "raw")


def filter_invalid(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed at least one rule."""
    return validated_df.filter("NOT is_valid")


def error_counts(validated_df: DataFrame) -> DataFrame:
    """Count the records that failed each rule."""
    errors_df = filter_invalid(validated_df).select(explode("errors").alias("rule"))
    return errors_df.groupBy("rule").agg(F.count("*").alias("error_count"))


def find_price_outliers(raw_df: DataFrame) -> DataFrame:
    """Return the raw orders whose unit price is too ``low`` or too ``high``, regardless of other errors."""
    parsed_cols = {
        "_count": fields.quantity(col("sku_count")),
        "_amount": fields.amount(col("total_amount")),
    }
    unit_price = col("_amount") / col("_count")
    return (
        with_columns_evaluated_once(raw_df, parsed_cols)
        .filter(~unit_price.between(MIN_UNIT_PRICE, MAX_UNIT_PRICE))
        .select(
            "record_id",
            "order_id",
            col("_count").alias("sku_count"),
            col("_amount").alias("total_amount"),
            unit_price.alias("unit_price"),
            when(unit_price < MIN_UNIT_PRICE, "low").otherwise("high").alias("side"),
        )
    )


def coerce_orders(raw_df: DataFrame) -> DataFrame:
    """Cast raw order fields leniently, without rejecting any records.

    Unparseable timestamps become null, non-numeric quantities default to 1 and non-numeric amounts to 0.
    ``count_defaulted`` and ``amount_defaulted`` flag the rows where a default was applied.
    """
    count = fields.number(col("sku_count"))
    amount = fields.number(col("total_amount"))
    return raw_df.withColumns(
        {
            "order_date_time": fields.order_time(col("order_date_time")),
            "sku_count": coalesce(count, lit(1.0)),
            "total_amount": coalesce(amount, lit(0.0)),
            "count_defaulted": count.isNull(),
            "amount_defaulted": amount.isNull(),
        }
    )


class _FieldCheck(NamedTuple):
    """A field's validity predicate and the cleaned value to use when it is valid."""

    is_good: Column
    cleaned: Column


class _ValidationRules(NamedTuple):
    """Expensive parsing expressions to evaluate once per record, and the output columns derived from them.

    Building these expressions takes longer than running them on a small input, so the rules are cached.
    """

    parsed: dict[str, Column]
    checked: list[Column]


@cache
def _customer_rules() -> _ValidationRules:
    parsed_cols = {
        "_has_id": fields.has_prefix(col("customer_id"), "CUST-"),
        "_has_name": fields.is_valid_name(col("customer_name")),
        "_mobile": fields.mobile_number(col("mobile_number")),
        "_region": fields.parse_region(col("region")),
    }
    field_checks = {
        "customer_id": _FieldCheck(col("_has_id"), trim_whitespace(col("customer_id"))),
        "customer_name": _FieldCheck(
            col("_has_name"), fields.person_name(col("customer_name"))
        ),
        "mobile_number": _require_not_null("_mobile"),
        "region": _require_not_null("_region"),
    }
    is_padding = (
        ~col("_has_id")
        & col("file_fault").isNull()
        & is_blank(*map(col, CUSTOMER_FIELDS))
    )
    return _ValidationRules(
        parsed_cols,
        [*_validation_columns(field_checks, {}), is_padding.alias("is_padding")],
    )


@cache
def _order_rules() -> _ValidationRules:
    parsed_cols = {
        "_has_id": fields.has_prefix(col("order_id"), "ORD-"),
        "_mobile": fields.mobile_number(col("mobile_number")),
        "_time": fields.order_time(col("order_date_time")),
        "_has_sku": fields.has_prefix(col("sku_id"), "SKU-"),
        "_count": fields.quantity(col("sku_count")),
        "_amount": fields.amount(col("total_amount")),
    }
    field_checks = {
        "order_id": _FieldCheck(col("_has_id"), trim_whitespace(col("order_id"))),
        "mobile_number": _require_not_null("_mobile"),
        "order_date_time": _require_not_null("_time"),
        "sku_id": _FieldCheck(col("_has_sku"), trim_whitespace(col("sku_id"))),
        "sku_count": _require_not_null("_count"),
        "total_amount": _require_not_null("_amount"),
    }
    unit_price = col("_amount") / col("_count")
    is_price_in_range = coalesce(
        unit_price.between(MIN_UNIT_PRICE, MAX_UNIT_PRICE), lit(True)
    )
    derived_cols = trim_whitespace(col("order_date_time")).alias(
        "order_date_time_str"
    ), unit_price.alias("unit_price")
    return _ValidationRules(
        parsed_cols,
        [
            *_validation_columns(
                field_checks, {"suspicious_unit_price": is_price_in_range}
            ),
            *derived_cols,
        ],
    )


def _require_not_null(column: str) -> _FieldCheck:
    return _FieldCheck(col(column).isNotNull(), col(column))


def _validation_columns(
    field_checks: dict[str, _FieldCheck], cross_field_checks: dict[str, Column]
) -> list[Column]:
    """Build the columns of a validated record. ``cross_field_checks`` maps error codes to validity predicates."""
    is_valid = reduce(
        operator.and_,
        [check.is_good for check in field_checks.values()]
        + list(cross_field_checks.values()),
    )
    error_codes = [
        when(check.is_good, None)
        .when(is_blank(col(name)), f"missing_{name}")
        .otherwise(f"invalid_{name}")
        for name, check in field_checks.items()
    ] + [when(~predicate, code) for code, predicate in cross_field_checks.items()]
    # Concatenating and splitting drops nulls within codegen, whereas ``array_compact`` would fall out of codegen.
    joined_codes = coalesce(
        concat(lit("file_"), "file_fault"), concat_ws(",", *error_codes)
    )
    return [
        *[
            when(check.is_good, check.cleaned).alias(name)
            for name, check in field_checks.items()
        ],
        is_valid.alias("is_valid"),
        when(is_valid, array()).otherwise(split(joined_codes, ",")).alias("errors"),
        when(~is_valid & col("file_fault").isNull(), struct(*field_checks)).alias(
            "raw"
        ),
    ]


def _apply_rules(
    df: DataFrame, field_names: tuple[str, ...], rules: _ValidationRules
) -> DataFrame:
    lineage_cols = [
        name for name in df.columns if name not in (*field_names, "file_fault")
    ]
    if "file_fault" not in df.columns:
        df = df.withColumn("file_fault", lit(None).cast("string"))
    return with_columns_evaluated_once(df, rules.parsed).select(
        *lineage_cols, *rules.checked
    )
