"""Explicit schemas for every dataset the library reads, plus domain constants."""

CUSTOMER_FIELDS = ("customer_id", "customer_name", "mobile_number", "region")
ORDER_FIELDS = (
    "order_id",
    "mobile_number",
    "order_date_time",
    "sku_id",
    "sku_count",
    "total_amount",
)

# Valid customer sales regions.
REGIONS = ("North", "South", "East", "West", "Central", "Northeast")

# Product categories keyed by the first digit of the SKU number.
SKU_CATEGORIES = {"1": "Electronics", "2": "Clothing", "3": "Books", "4": "Home"}

# Plausible unit price range in rupees (inclusive).
MIN_UNIT_PRICE = 10
MAX_UNIT_PRICE = 100_000

# Used for sums with retractions. Decimals subtract exactly, whereas doubles leave rounding errors.
MONEY_DECIMAL_TYPE = "decimal(32, 10)"

# Placeholder for customer details when a mobile number has no matching customer.
UNKNOWN = "Unknown"


def build_string_schema(fields: tuple[str, ...]) -> str:
    """Build a DDL schema with every field typed as a string."""
    return ", ".join(f"{field} string" for field in fields)


CUSTOMERS = build_string_schema(CUSTOMER_FIELDS)
ORDERS = (
    "order_id string, mobile_number string, order_date_time timestamp_ntz, "
    "sku_id string, sku_count int, total_amount double"
)

_FEED_METADATA = "record_id bigint, drop_date date, source_file string"
CUSTOMER_FEED = f"{_FEED_METADATA}, {build_string_schema(CUSTOMER_FIELDS)}"
ORDER_FEED = f"{_FEED_METADATA}, {build_string_schema(ORDER_FIELDS)}"

DELIVERED_FILES = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, file_text string"
)

_AUDIT_TIMESTAMPS = "created_at timestamp_ntz, updated_at timestamp_ntz"
STORED_CUSTOMERS = f"{CUSTOMERS}, {_AUDIT_TIMESTAMPS}"
STORED_ORDERS = f"{ORDERS}, {_AUDIT_TIMESTAMPS}"

KPI_SUMMARY = (
    "kpi_name string, calculation_date timestamp_ntz, parameters string, "
    "result_count bigint, result_value double, result_json string"
)

KPI_ENTRIES = "kpi_name string, item string, order_count bigint, revenue double, calculation_date timestamp_ntz, snapshot string"

REJECTIONS = (
    "source string, source_file string, file_id string, record_id bigint, "
    "stage string, errors array<string>, fields map<string, string>"
)
STORED_REJECTIONS = f"{REJECTIONS}, rejected_at timestamp_ntz"

ISSUE_REPORTS = (
    "logged_at timestamp_ntz, issue_type string, "
    "details array<struct<detail_key: string, detail_value: string>>"
)

CLEANED_ORDERS = f"{ORDERS}, order_date_time_str string, order_date date, order_month string, unit_price double"
ENRICHED_ORDERS = (
    f"{ORDERS}, order_date date, order_month string, unit_price double, customer_id string, "
    "customer_name string, region string, days_since_order bigint, sku_category string"
)
