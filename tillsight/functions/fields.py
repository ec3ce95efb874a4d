"""Column expressions for parsing and validating raw input fields.

Each parser takes a raw string and returns the normalized value, or null if the input is invalid.
Malformed input never fails a job. Most values are already clean, so each parser checks for that
as a fast path and normalizes only the rest.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    initcap,
    left,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    upper,
    when,
)

from tillsight.functions.text import WHITE_SPACE, trim_whitespace
from tillsight.schemas import REGIONS, SKU_CATEGORIES

_NORMALIZED_NAME = r"^[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"
_NATIONAL_MOBILE = r"[6-9]\d{9}"
_DECIMAL = r"^-?(?:\d++\.?\d*+|\.\d++)\z"
_TIME = r"\d\d?:\d\d?:\d\d?"
_PADDING = f"[{WHITE_SPACE}]*+"
_YEAR_FIRST = rf"(?!0000)\d{{4}}-\d\d?-\d\d?(?:T{_TIME}(?:\.\d{{1,6}})?| {_TIME})?"
_DAY_FIRST = (
    rf"^{_PADDING}(\d\d?)([-/])(\d\d?)\2((?!0000)\d{{4}}) ({_TIME}){_PADDING}\z"
)
_INT_LIMIT = 2**31


def has_prefix(raw: Column, prefix: str) -> Column:
    """Check whether a trimmed ID starts with ``prefix``. Never returns null."""
    return coalesce(
        raw.startswith(prefix) | ltrim(raw, lit(WHITE_SPACE)).startswith(prefix),
        lit(False),
    )


def is_valid_name(raw: Column) -> Column:
    """Check whether the trimmed name has at least two characters."""
    return length(trim_whitespace(raw)) >= 2


def person_name(raw: Column) -> Column:
    """Normalize a name: collapse whitespace, uppercase each word's first character and lowercase the rest."""

    def capitalize_word(word: Column) -> Column:
        first_char = left(word, lit(1))
        return concat(
            upper(first_char), substr(lower(word), length(lower(first_char)) + 1)
        )

    single_spaced = regexp_replace(trim_whitespace(raw), f"[{WHITE_SPACE}]+", " ")
    # ``initcap`` uses title case, which can differ from uppercase for non-ASCII characters.
    return (
        when(raw.rlike(_NORMALIZED_NAME), raw)
        .when(length(raw) == octet_length(raw), initcap(single_spaced))
        .otherwise(
            array_join(transform(split(single_spaced, " "), capitalize_word), " ")
        )
    )


def parse_region(raw: Column) -> Column:
    """Return the trimmed region if it exactly matches one of ``REGIONS``, otherwise null."""
    trimmed = trim_whitespace(raw)
    return when(raw.isin(*REGIONS), raw).when(trimmed.isin(*REGIONS), trimmed)


def mobile_number(raw: Column, strict: bool = False) -> Column:
    """Normalize an Indian mobile number to digits only, stripping the country code 91.

    By default, any 10 or 11 digits are accepted after the country code. With ``strict``, they must also
    match the national format: ten digits, the first from 6 to 9.
    """
    subscriber_pattern = _NATIONAL_MOBILE if strict else r"\d{10,11}"
    digits = regexp_replace(raw, r"\D+", "")
    extracted = regexp_extract(
        digits, rf"^(?:(?={_NATIONAL_MOBILE}$)|91(?={subscriber_pattern}$))(\d+)", 1
    )
    return when(raw.rlike(rf"^{_NATIONAL_MOBILE}\z"), raw).when(
        extracted != "", extracted
    )


def number(raw: Column) -> Column:
    """Parse a double after stripping all characters except digits, dots and minus signs."""
    stripped = regexp_replace(raw, r"[^\d.-]+", "")
    return (
        when(raw.rlike(_DECIMAL), raw)
        .when(stripped.rlike(_DECIMAL), stripped)
        .cast("double")
    )


def quantity(raw: Column) -> Column:
    """Parse an item count, truncating any fraction. Return null unless the result is a positive 32-bit integer."""
    value = number(raw)
    return when((value >= 1) & (value < _INT_LIMIT), value.cast("int"))


def amount(raw: Column) -> Column:
    """Parse a monetary amount, returning null unless it is positive."""
    value = number(raw)
    return when(value > 0, value)


def order_time(raw: Column) -> Column:
    """Parse a year-first or day-first date string as ``timestamp_ntz``.

    Supported formats are ``Y-M-D``, ``Y-M-D h:m:s``, ``Y-M-DTh:m:s``, ``Y-M-DTh:m:s.f``, ``D-M-Y h:m:s`` and
    ``D/M/Y h:m:s``. The regexes validate the format; the cast rejects invalid calendar dates.
    """
    year_first = (
        when(raw.rlike(rf"^{_YEAR_FIRST}\z"), raw)
        .when(raw.rlike(_DAY_FIRST), regexp_replace(raw, _DAY_FIRST, "$4-$3-$1 $5"))
        .when(raw.rlike(rf"^{_PADDING}{_YEAR_FIRST}{_PADDING}\z"), trim_whitespace(raw))
    )
    return year_first.try_cast("timestamp_ntz")


def sku_category(sku_id: Column) -> Column:
    """Look up the product category by the first digit after ``SKU-``, returning null if there is no match."""
    category_map = create_map(
        *[lit(item) for entry in SKU_CATEGORIES.items() for item in entry]
    )
    return try_element_at(category_map, regexp_extract(sku_id, r"SKU-(\d)", 1))
