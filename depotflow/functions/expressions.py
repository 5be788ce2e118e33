"""Column expressions shared by the analyses.

All of them are built from Spark built-ins, so they stay inside whole-stage
code generation and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.schema import DELIVERED, FAILED, TENURE_BOUNDS, TENURE_LABELS

# Weekday labels indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
WEEKDAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as a double.

    Written out as sign * floor(|x| * 10^d + 0.5) / 10^d so that every engine
    evaluating the same formula gets the same answer on ties; the native
    ``round`` of different engines disagrees on values such as 1.005.
    """
    c = _col(c).cast("double")
    scale = float(10**places)
    return F.signum(c) * F.floor(F.abs(c) * scale + 0.5) / scale


def pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(_col(part).cast("double") * 100.0, _col(whole).cast("double"))


def delivered_flag(status: Column | str = "status") -> Column:
    """1 when the status is exactly 'delivered' (case- and space-sensitive), else 0."""
    return F.when(_col(status) == DELIVERED, 1).otherwise(0)


def failed_flag(status: Column | str = "status") -> Column:
    """1 when the status is exactly 'failed', else 0."""
    return F.when(_col(status) == FAILED, 1).otherwise(0)


def year_week(d: Column | str) -> Column:
    """'YYYY-WW' of a date: calendar year and a Monday-based week number.

    Days before the year's first Monday are week 00, so a week that spans New
    Year splits in two (2025-12-29 is '2025-52', 2026-01-01 is '2026-00').
    Spark's weekday() is 0 for Monday, which gives
    week = floor((dayofyear + 6 - weekday) / 7).
    """
    d = _col(d)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7)
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), week))


def monday_of(d: Column | str) -> Column:
    """The Monday on or before a date (weeks that do not split at New Year)."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def weekday_label_of(dow: Column | str) -> Column:
    """'Sun' ... 'Sat' for Spark's dayofweek number (1 = Sunday); null for null.

    The null guard is explicit: element_at with a null index does not
    reliably give null.
    """
    dow = _col(dow)
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.when(dow.isNotNull(), F.element_at(labels, dow))


def weekday_label(ts: Column | str) -> Column:
    """'Sun' ... 'Sat' for a date or timestamp; null for null."""
    return weekday_label_of(F.dayofweek(_col(ts)))


def tenure_bucket(tenure_days: Column | str, bounds: tuple[int, int] = TENURE_BOUNDS) -> Column:
    """Tenure label: below bounds[0] days (negative included) is a rookie,
    below bounds[1] is developing, the rest experienced; null stays null."""
    t = _col(tenure_days)
    lo, hi = bounds
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t < lo, F.lit(TENURE_LABELS[0]))
        .when(t < hi, F.lit(TENURE_LABELS[1]))
        .otherwise(F.lit(TENURE_LABELS[2]))
    )


def overrun_pct(actual: Column | str = "actual_duration_min",
                planned: Column | str = "planned_duration_min") -> Column:
    """(actual / planned - 1) * 100; null when actual is null or planned is 0."""
    return (F.try_divide(_col(actual).cast("double"), _col(planned).cast("double")) - 1.0) * 100.0


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole minutes from ``earlier`` to ``later``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(earlier), _col(later))
