"""Represent thresholds as exact fractions so that boundary values compare consistently."""

from fractions import Fraction


def parse_exact_fraction(name: str, value: float) -> Fraction:
    """Convert a parameter such as 0.85 to an exact fraction. The value must be in (0, 1]."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, got {value}")
    return Fraction(value).limit_denominator(10**6)
