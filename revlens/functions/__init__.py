"""Column-level helpers."""

from revlens.functions.expressions import (
    GRAINS, MONEY_TOTAL, REVENUE, anchor_year, country_key, half_year, in_region,
    in_year, mean, mean_money, money, month_index, name_key, name_like,
    name_matches, period_start, quarter_label, ratio, rounded_quotient, since_years_back, total,
)

__all__ = [
    "GRAINS", "MONEY_TOTAL", "REVENUE", "anchor_year", "country_key", "half_year",
    "in_region", "in_year", "mean", "mean_money", "money", "month_index", "name_key",
    "name_like", "name_matches", "period_start", "quarter_label", "ratio", "rounded_quotient",
    "since_years_back", "total",
]
