"""Column expressions shared by every operator."""

from outlay.functions.numeric import (
    exact_mean,
    exact_sum,
    mean_from_sum,
    parse_year,
    round_scaled,
    to_money,
    to_whole_even,
)
from outlay.functions.text import (
    SPACE_CHARS,
    blank_to_null,
    canonical_label,
    is_blank,
    label_or_default,
    strip_suffix,
    trim_spaces,
    upper_label,
)

__all__ = [
    "SPACE_CHARS",
    "blank_to_null",
    "canonical_label",
    "exact_mean",
    "exact_sum",
    "is_blank",
    "label_or_default",
    "mean_from_sum",
    "parse_year",
    "round_scaled",
    "strip_suffix",
    "to_money",
    "to_whole_even",
    "trim_spaces",
    "upper_label",
]
