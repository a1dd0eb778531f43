"""Exact arithmetic."""


def rounded_mean(value: str, weight: str = "1") -> str:
    """Aggregate integers into a weighted mean, rounded to an integer with ties away from zero.

    Uses integer arithmetic throughout. A floating-point or fixed-scale average is subject to double
    rounding, which can give the wrong result for means close to a tie.
    """
    weighted_sum = f"sum(CAST({value} AS decimal(18, 0)) * {weight})"
    total_weight = f"sum({weight})"
    return f"(2 * {weighted_sum} + IF({weighted_sum} < 0, -{total_weight}, {total_weight})) div (2 * {total_weight})"
