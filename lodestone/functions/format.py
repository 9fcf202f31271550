"""Number formatting as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Float.toString in scientific form: sign, leading digit, fraction digits, exponent.
_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_float_text(value: Column) -> Column:
    """A float as the shortest decimal that reads back to the same float, never in
    scientific notation and with at least one digit after the point (``4.0``,
    ``3.5``, ``0.0005``, ``12345678.0``)."""
    text = value.cast("float").cast("string")
    sign = F.regexp_extract(text, _SCIENTIFIC, 1)
    digits = F.concat(F.regexp_extract(text, _SCIENTIFIC, 2), F.regexp_extract(text, _SCIENTIFIC, 3))
    exp = F.regexp_extract(text, _SCIENTIFIC, 4).try_cast("int")
    n = F.length(digits)
    # Negative exponent: 0.<zeros><digits>, trailing zeros of the digits dropped.
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), F.regexp_replace(digits, "0+$", ""))
    # Positive exponent: the point moves right by exp places, padding with zeros if needed.
    padded = F.concat(sign, digits, F.repeat(F.lit("0"), exp - (n - 1)), F.lit(".0"))
    split = F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2, n))
    big = F.when(n - 1 <= exp, padded).otherwise(split)
    return F.when(exp.isNull(), text).when(exp < 0, small).otherwise(big)
