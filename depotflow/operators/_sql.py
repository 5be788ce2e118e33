"""Building blocks for the DuckDB reference SQL kept beside each analysis.

The reference SQL states what an analysis returns in plain set-based form,
row-level joins first and aggregates after, so that tests can compare the
Spark plan (which aggregates early and joins late) against it.
"""

from __future__ import annotations


def rnd(expr: str, places: int) -> str:
    """Half-away-from-zero rounding, the same formula the Spark side uses."""
    scale = f"{10 ** places}.0"
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale})"


def year_week(d: str) -> str:
    """'YYYY-WW' with Monday-based weeks, days before the first Monday in 00."""
    return f"strftime({d}, '%Y-%W')"


# Current attempts: per attempt_id, the row with the latest recorded_at.
CURRENT_ATTEMPTS_CTE = """cur AS (
    SELECT * FROM delivery_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY recorded_at DESC) = 1
)"""
