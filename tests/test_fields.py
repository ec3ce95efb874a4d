"""Tests for field-level cleaning. All names, numbers and secrets are synthetic, and many are deliberately invalid."""

import random
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from tests import by_hand
from tests.shops import NBSP
from tests.support import create_df
from tillsight.functions import fields, masking, text, times
from tillsight.operators.periods import Lookback
from tillsight.operators.validation import validate_customers, validate_orders
from tillsight.schemas import CUSTOMERS, ORDER_FIELDS, build_string_schema

GOOD_ORDER = dict(
    zip(ORDER_FIELDS, ("ORD-1", "9876543210", "2025-07-01", "SKU-1", "1", "100"))
)


def assert_column_mapping(
    spark, func: Callable[[Column], Column], expected: dict, data_type: str = "string"
) -> None:
    df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", func(col("value"))).collect()) == expected


def mutate_strings(seeds: list[str], alphabet: str, count: int = 4000) -> set[str]:
    """Return variants of the seed strings with up to three random character insertions, replacements or deletions."""
    rng, variants = random.Random(1), set()
    for _ in range(count):
        characters = list(rng.choice(seeds))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        variants.add("".join(characters))
    return variants


def test_normalizes_mobile_numbers(spark):
    expected = {
        "9876543210": "9876543210",
        "+91 (98765) 43210": "9876543210",
        "9123456789": "9123456789",
        "911234567890": "1234567890",
        "9109876543210": "09876543210",
        "9876543210\n": "9876543210",
        **dict.fromkeys(
            ["5876543210", "09876543210", "987654321", "९८७६५४३२१०", "", None]
        ),
    }
    assert_column_mapping(spark, fields.mobile_number, expected)


def test_strict_mobile_number_requires_valid_national_number(spark):
    expected = {
        "919876543210": "9876543210",
        "911234567890": None,
        "9109876543210": None,
    }
    assert_column_mapping(
        spark, lambda raw: fields.mobile_number(raw, strict=True), expected
    )


def test_parses_numbers(spark):
    expected = {
        "₹1,250.50": 1250.5,
        "Rs.500": 0.5,
        "-5": -5.0,
        "7.": 7.0,
        "1e3": 13.0,
        "9" * 400: float("inf"),
    }
    assert_column_mapping(
        spark,
        fields.number,
        expected | dict.fromkeys(["1-2", "900/-", "1.2.3", ".", "-", "NaN", "", None]),
    )


def test_parses_quantities(spark):
    expected = {
        "2.9": 2,
        "2147483647.9": 2147483647,
        **dict.fromkeys(["0.5", "0", "-1", "2147483648", "9" * 400]),
    }
    assert_column_mapping(spark, fields.quantity, expected)


def test_parses_order_timestamps(spark):
    expected = {
        "2025-07-01T10:20:30": datetime(2025, 7, 1, 10, 20, 30),
        "2025-07-01T10:20:30.5": datetime(2025, 7, 1, 10, 20, 30, 500_000),
        f"{NBSP}2025-7-1 1:2:3\n": datetime(2025, 7, 1, 1, 2, 3),
        "2024-02-29": datetime(2024, 2, 29),
        "1-7-2025 10:20:30": datetime(2025, 7, 1, 10, 20, 30),
        "09/03/2025 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "2025-02-29",
        "2025-07-01T24:00:00",
        "2025-07-01T10:20:60",
        "2025-07-01T10:20:30Z",
        "01-07-2025",
    ]
    invalid += [
        "2025-07-01 10:20:30.5",
        "2025-07-01T10:20",
        "0000-01-01",
        "25-07-01",
        "now",
        "",
        None,
    ]
    assert_column_mapping(spark, fields.order_time, expected | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("cleaner", "plain", "seeds", "alphabet"),
    [
        (
            fields.mobile_number,
            by_hand.mobile,
            ["9876543210", "+91 6123456789"],
            "0159 -\n९x",
        ),
        (fields.number, by_hand.number, ["1,250.50", "-7", ".5"], "019.-, e\n₹"),
        (
            fields.order_time,
            by_hand.order_time,
            ["2024-02-29T23:59:59.12345", "1/12/2025 3:04:05"],
            "0136-/:.T \n",
        ),
    ],
)
def test_cleaners_match_python_reference_on_fuzzed_input(
    spark, cleaner, plain, seeds, alphabet
):
    assert_column_mapping(
        spark, cleaner, {raw: plain(raw) for raw in mutate_strings(seeds, alphabet)}
    )


def test_normalizes_person_names(spark):
    expected = {
        "Asha Rao": "Asha Rao",
        f"  RAVI{NBSP}\tkumar\n": "Ravi Kumar",
        "o'NEIL d-Souza": "O'neil D-souza",
        "ÉMILE öz": "Émile Öz",
        "ǆon ﬁona ანა ΑΣ İPEK": "Ǆon FIona Ანა Ας İpek",
        "आशा  राव": "आशा राव",
        "Ab " * 50_000: ("Ab " * 50_000).strip(),
    }
    assert_column_mapping(spark, fields.person_name, expected)


def test_maps_skus_to_categories(spark):
    expected = {"SKU-1001": "Electronics", "SKU-4": "Home", "SKU-xSKU-2": "Clothing"}
    assert_column_mapping(
        spark,
        fields.sku_category,
        expected | dict.fromkeys(["SKU-5001", "SKU-GC1", "sku-1", None]),
    )


def test_masking_preserves_length_and_is_idempotent(spark):
    expected = {
        "9876543210": "98******10",
        "1234": "1234",
        "123": "***",
        "": "",
        None: None,
        "😀😀😀😀😀": "😀😀*😀😀",
    }
    assert_column_mapping(spark, masking.masked, expected)
    assert_column_mapping(
        spark, lambda value: masking.masked(masking.masked(value)), expected
    )


def test_truncates_long_labels(spark):
    assert_column_mapping(
        spark,
        lambda name: text.truncate_label(name, 4),
        {"Asha": "Asha", "Asha Rao": "Asha..."},
    )


def test_elapsed_days_floors_to_24_hour_periods(spark):
    end = datetime(2025, 3, 10, 6)
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    expected = {
        end: 0,
        end - day + microsecond: 0,
        end - 2 * day: 2,
        end + microsecond: -1,
        end + day: -1,
    }
    assert_column_mapping(
        spark,
        lambda start: times.elapsed_days(start, times.timestamp_ntz_lit(end)),
        expected,
        "timestamp_ntz",
    )


def test_lookback_uses_utc_and_rejects_negative_days():
    as_of_ist = datetime(
        2025, 4, 1, 11, 30, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    assert Lookback(as_of_ist, days=30).cutoff == datetime(2025, 3, 2, 6)
    with pytest.raises(ValueError, match="negative"):
        Lookback(as_of_ist, days=-1)


def test_validate_orders_reports_every_failed_rule(spark):
    cases = [
        ({"total_amount": "10"}, []),
        ({"total_amount": "100000"}, []),
        ({"total_amount": "9.99"}, ["suspicious_unit_price"]),
        (
            {"total_amount": "100000.01", "order_id": " "},
            ["missing_order_id", "suspicious_unit_price"],
        ),
        (
            {"sku_count": "0.5", "sku_id": "sku-1"},
            ["invalid_sku_id", "invalid_sku_count"],
        ),
        (dict.fromkeys(ORDER_FIELDS), [f"missing_{name}" for name in ORDER_FIELDS]),
    ]
    df = create_df(
        spark,
        build_string_schema(ORDER_FIELDS),
        [tuple((GOOD_ORDER | overrides).values()) for overrides, _ in cases],
    )
    assert validate_orders(df).select("is_valid", "errors").collect() == [
        (not errors, errors) for _, errors in cases
    ]


def test_validate_customers_skips_blank_rows(spark):
    df = create_df(
        spark, CUSTOMERS, [(None, "", NBSP, "\t"), (None, "x", None, "north")]
    )
    errors = [
        "missing_customer_id",
        "invalid_customer_name",
        "missing_mobile_number",
        "invalid_region",
    ]
    assert validate_customers(df).select("errors", "raw").collect() == [
        (errors, (None, "x", None, "north"))
    ]
