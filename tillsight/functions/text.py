"""Column expressions for trimming and truncating strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    ltrim,
    substring,
    when,
)

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace, converting null to an empty string."""
    # Fast path: most strings start and end with a visible ASCII character, and checking is much cheaper than trimming.
    is_trimmed = text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(
        btrim(coalesce(text, lit("")), lit(WHITE_SPACE))
    )


def is_blank(*columns: Column) -> Column:
    """Check whether all columns are null, empty or whitespace-only."""
    return ltrim(concat_ws("", *columns), lit(WHITE_SPACE)) == ""


def truncate_label(text: Column, max_len: int) -> Column:
    """Truncate text longer than ``max_len`` characters and append an ellipsis, to fit a chart axis."""
    return when(
        length(text) > max_len, concat(substring(text, 1, max_len), lit("..."))
    ).otherwise(text)
