"""Column-expression helpers shared by the operators (all JVM-side, no Python UDFs)."""

from marketlens.functions.columns import (
    collapse_spaces,
    exact_mean,
    normal_city,
    pct,
    ratio,
    rounded,
    title_case,
    trim_spaces,
)

__all__ = [
    "collapse_spaces", "exact_mean", "normal_city", "pct", "ratio", "rounded", "title_case",
    "trim_spaces",
]
