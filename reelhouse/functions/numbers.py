"""Number parsing and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A whole number once thousands separators are removed.
WHOLE_NUMBER = r"^-?[0-9]+\z"

# Measures are summed as decimals with twelve fractional digits, so a mean does
# not depend on how rows are split across partitions or on summation order. This
# is the widest type whose sums still leave room for exact rounding.
MEASURE_TYPE = "decimal(23,12)"
# Sums of such sums go back to this type, as wider ones would lose digits in ``half_up_mean``.
TOTAL_TYPE = "decimal(33,12)"


def parse_rating(raw: Column) -> Column:
    """Rating text to double. NULL for NULL, "N/A", empty, NaN, padded or other text."""
    return F.when(raw.rlike(PLAIN_DECIMAL), raw.try_cast("double"))


def parse_vote_count(raw: Column) -> Column:
    """Vote text such as "1,234" to a long. NULL for "N/A", fractions or other text."""
    digits = F.regexp_replace(raw, ",", "")
    return F.when(digits.rlike(WHOLE_NUMBER), digits.try_cast("long"))


def exact_measure(measure: Column) -> Column:
    """The measure as a fixed-scale decimal, summable without rounding error.

    NULL for NaN, infinity and values of 10^11 or more.
    """
    return measure.try_cast(MEASURE_TYPE)


def measure_sums(measure: Column) -> Column:
    """Aggregate of a measure from which ``rounded_mean`` and ``mean_order`` follow. NaN counts as missing."""
    value = measure.cast("double")
    value = F.when(~F.isnan(value), value)
    exact = exact_measure(value)
    return F.struct(
        F.sum(exact).alias("total"), F.count(exact).alias("exact"), F.count(value).alias("n"), F.avg(value).alias("mean")
    )


def rounded_mean(sums: Column, digits: int = 2) -> Column:
    """The mean rounded half-up: exact, or a floating-point mean if some value is too large to sum exactly."""
    return F.when(sums["exact"] == sums["n"], half_up_mean(sums["total"], sums["n"], digits)).otherwise(
        F.round(sums["mean"], digits)
    )


def mean_order(sums: Column) -> list[Column]:
    """Sort keys that order groups by their unrounded mean."""
    exact = F.when(sums["exact"] == sums["n"], exact_mean_key(sums["total"], sums["n"]))
    return [F.coalesce(exact.cast("double"), sums["mean"]), exact]


def half_up_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``digits`` decimals.

    ``total`` is the exact decimal sum of ``exact_measure`` values. The rounding
    is exact integral division, k = (2 * 10^d * |S| + n) div (2n), so it holds
    for any group size, where a float mean can miss a .xx5 boundary. NULL when
    ``count`` is zero.
    """
    n = count.cast("decimal(20,0)")
    numer = F.abs(total) * F.lit(2 * 10**digits) + n
    k = F.call_function("div", numer, n * F.lit(2))
    signed = F.when(total < 0, -k).otherwise(k)
    return F.when(count > 0, signed.cast("double") / F.lit(float(10**digits)))


def exact_mean_key(total: Column, count: Column) -> Column:
    """The unrounded mean as a high-precision decimal, for ordering groups."""
    return F.when(count > 0, total / count.cast("decimal(20,0)"))
