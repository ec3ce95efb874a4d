"""Mask phone numbers and redact secrets before records are logged or shared."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, repeat, substring, transform, when

# Values under SECRET_KEYS are fully redacted; values under PHONE_KEYS are partially masked.
SECRET_KEYS = ("password", "token", "key", "secret")
PHONE_KEYS = ("mobile_number", "phone")
MASK_PLACEHOLDER = "[MASKED]"


def masked(text: Column, mask: str = "*") -> Column:
    """Mask all but the first two and last two characters. Strings under four characters are fully masked."""
    length = F.length(text)
    masked_middle = repeat(lit(mask), length - 4)
    return when(length < 4, repeat(lit(mask), length)).otherwise(
        concat(substring(text, 1, 2), masked_middle, substring(text, -2, 2))
    )


def sanitize_details(details: Column) -> Column:
    """Redact secrets and mask phone numbers in an array of ``(detail_key, detail_value)`` structs."""

    def sanitize_entry(entry: Column) -> Column:
        key = lower(entry["detail_key"])
        value = entry["detail_value"]
        sanitized = (
            when(key.isin(*SECRET_KEYS), MASK_PLACEHOLDER)
            .when(key.isin(*PHONE_KEYS), masked(value))
            .otherwise(value)
        )
        return entry.withField("detail_value", sanitized)

    return transform(details, sanitize_entry)
