"""Text in and out: strict number parsing for feed fields and plain number printing for feed lines.

Parsing is strict on purpose: Spark's casts trim blanks, accept Java suffixes such as `1d` and the words
`NaN` and `Infinity`, which a feed reader must reject.  Each field is first matched against an ASCII
pattern, then cast; decimals must also be finite.

Printing follows the feed format: integers in base 10, doubles as the shortest decimal that reads back to
the same value, with at least one digit after the point and never an exponent.  The JVM's double-to-text
conversion already gives round-trip digits; exponent forms are expanded here with string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed ASCII base-10 integer.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Optionally signed ASCII decimal with optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_int(tok: Column, kind: str = "int") -> Column:
    """Strictly parsed integer (`kind` is 'int' or 'bigint'); null when the text is not one."""
    return F.when(tok.rlike(INT_PATTERN), tok.try_cast(kind))


def parse_decimal(tok: Column) -> Column:
    """Strictly parsed finite double; null when the text is not a finite ASCII decimal."""
    v = F.when(tok.rlike(DECIMAL_PATTERN), tok.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def format_double(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, without exponent and with a digit after the point."""
    s = c.cast("string")
    mant = F.regexp_extract(s, r"^(-?)([0-9]+)\.([0-9]+)E(-?[0-9]+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)", 1)
    int_digits = F.regexp_extract(s, r"^-?([0-9]+)\.", 1)
    frac_digits = F.regexp_extract(s, r"\.([0-9]+)E", 1)
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    # Java prints one digit before the point in exponent form; drop a trailing lone zero fraction.
    digits = F.concat(int_digits, F.regexp_replace(frac_digits, r"^0$", ""))
    nd = F.length(digits)
    # Positive exponent: move the point right, padding with zeros.
    pos_int = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp + 1 - nd, F.lit(0))))
    pos_whole = F.substring(pos_int, 1, exp + 1)
    pos_rest = F.when(nd > exp + 1, F.substring(digits, exp + 2, 1 << 30)).otherwise(F.lit("0"))
    positive = F.concat(sign, pos_whole, F.lit("."), pos_rest)
    # Negative exponent: leading zeros after the point.
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), F.greatest(-exp - 1, F.lit(0))), digits)
    expanded = F.when(exp >= 0, positive).otherwise(negative)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(mant == "", s).otherwise(expanded)


def format_value(c: Column, dtype: str) -> Column:
    """Feed text of a typed value: doubles through `format_double`, integers in base 10."""
    if dtype == "double":
        return format_double(c)
    return c.cast("string")
