"""Numeric expressions for measurements, where NaN and infinity represent missing values."""

# Differences below this threshold are treated as floating-point noise.
TOLERANCE = 1e-9
DECIMALS = 9


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above all numbers.

    Null input gives null.
    """
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null so that aggregates skip them."""
    return f"if({is_finite(value)}, {value}, NULL)"


def round_for_comparison(value: str) -> str:
    """Round a value so that comparisons do not depend on summation order."""
    return f"round({value}, {DECIMALS})"


def differs(old: str, new: str) -> str:
    """Check whether a value changed by more than `TOLERANCE`, relative to its old magnitude."""
    return f"(abs({new} - {old}) > {TOLERANCE} * greatest(1, abs({old})))"


def root_mean_square(error: str) -> str:
    """Build an aggregate that computes the root mean square of the non-null errors."""
    return f"sqrt(avg(pow({error}, 2)))"


def has_multiple_values(value: str) -> str:
    """Build an aggregate that checks whether a group has more than one distinct value."""
    return f"(min({value}) < max({value}))"
