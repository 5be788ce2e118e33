"""Column expressions shared by the analyses."""

from depotflow.functions.expressions import (
    delivered_flag,
    failed_flag,
    minutes_between,
    overrun_pct,
    pct,
    round_half_away,
    tenure_bucket,
    weekday_label,
    year_week,
)

__all__ = [
    "delivered_flag",
    "failed_flag",
    "minutes_between",
    "overrun_pct",
    "pct",
    "round_half_away",
    "tenure_bucket",
    "weekday_label",
    "year_week",
]
