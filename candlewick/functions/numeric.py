"""Exact rounding of decimal quantities, as Spark SQL expressions.

Prices are ``decimal(12,4)``. Most indicator values are ratios of integers
once prices are read in whole units of 0.0001: a mean is a sum of units
over a row count, RSI is a ratio of unit sums, a return is a unit
difference over a unit price. ``half_away`` rounds such a ratio of longs to
an integer, half away from zero, with integral division only, so the result
equals exact-fraction rounding and stays on Spark's long arithmetic instead
of 38-digit decimal division.

A few quantities are means of non-terminating fractions (the MACD signal
averages nine differences of two means). They are computed as decimals with
17 or more fractional digits; ``snapped_round`` first rounds to 12 places,
which restores an exact tie that the truncated digits left a hair below,
and a genuine non-tie value of these formulas is at least 1e-8 from a tie.

The builders return SQL text for ``selectExpr``: a whole layer of
expressions then costs one call into the JVM.
"""

from __future__ import annotations

PRICE_SCALE = 4
SNAP_SCALE = 12


def half_away(numerator: str, denominator: str) -> str:
    """Integer ratio of two long expressions (denominator > 0), rounded half
    away from zero."""
    n, d = numerator, denominator
    return (
        f"CASE WHEN {n} < 0 THEN -((2 * abs({n}) + {d}) div (2 * {d})) "
        f"ELSE (2 * {n} + {d}) div (2 * {d}) END"
    )


def from_units(expr: str, precision: int, scale: int = PRICE_SCALE) -> str:
    """Whole 10^-scale units as ``decimal(precision, scale)``.

    The long-to-double quotient is the correctly rounded value, whose
    shortest decimal form (what Spark casts) is the exact decimal.
    """
    return f"CAST(CAST({expr} AS DOUBLE) / {10**scale}D AS DECIMAL({precision},{scale}))"


def snapped_round(expr: str, places: int, snap_scale: int = SNAP_SCALE) -> str:
    """Round half away from zero after snapping to ``snap_scale`` places."""
    return f"round(CAST({expr} AS DECIMAL(38,{snap_scale})), {places})"
