"""Validation of arguments that Spark would accept but that give empty or misleading results."""

import math


def check_between(low: float, high: float = math.inf, /, **arguments: float) -> None:
    """Raise ``ValueError`` unless every named value is between ``low`` and ``high``, inclusive."""
    for name, value in arguments.items():
        if not low <= value <= high:
            allowed_range = (
                f"at least {low}" if high == math.inf else f"from {low} to {high}"
            )
            raise ValueError(f"{name} must be {allowed_range}, not {value}")
