"""Column expressions shared by the operators and analyses."""

from cinestat.functions.columns import (
    decade_label,
    exact_mean,
    hash_unit,
    nan_to_null,
    poisson_count,
    row_marks,
    scaled_sum,
)

__all__ = [
    "decade_label",
    "exact_mean",
    "hash_unit",
    "nan_to_null",
    "poisson_count",
    "row_marks",
    "scaled_sum",
]
