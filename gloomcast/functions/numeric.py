"""Numeric expressions for missing-value checks, clamping and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit, rint, signum


def is_present(*col_names: str) -> Column:
    """Check that none of the given columns is null or NaN."""
    return expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)" for name in col_names
        )
    )


def clamp(
    value: Column, low: Column | float = 0.0, high: Column | float = 1.0
) -> Column:
    """Clamp a non-null value to ``[low, high]``. Null bounds are ignored."""
    return least(greatest(value, lit(low)), lit(high))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, scale back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_half_up(value: Column, decimals: int) -> Column:
    """Round the value's decimal representation, with ties away from zero."""
    return F.round(value, decimals)


def round_to_tenth(col_name: str) -> Column:
    """Round a column to one decimal place, matching Python's ``round(value, 1)``."""
    return expr(round_to_tenth_sql(f"`{col_name}`"))


def round_to_tenth_sql(value: str) -> str:
    """Build the SQL expression for ``round_to_tenth``.

    Only exact ties such as 0.25 round to even. 0.35 is stored slightly below the tie and rounds to
    0.3, even though multiplying it by ten gives 3.5. Writing the product as 8x + 2x, whose terms
    are exact, recovers the multiplication's rounding error, and its sign resolves these cases.
    """
    scaled = f"({value} * 10)"
    error = f"(({value} * 8 - {scaled}) + {value} * 2)"
    return f"rint({scaled} + IF(abs({scaled} % 1) = 0.5D, sign({error}) / 4, 0)) / 10"


def round_to_nine_decimals(value: Column) -> Column:
    """Round to nine decimals so floating-point error does not affect ties or boundary checks."""
    shifted = value * 1e9 + signum(value) / 2
    return (shifted - shifted % 1) / 1e9
