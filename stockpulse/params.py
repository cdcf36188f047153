"""Argument checks shared by all reports.

The limits are inclusive: a report year lies in 2000-2100, N lies in 1-200 for
the per-group reports and in 1-1000 for the per-month reports.
"""

from __future__ import annotations

YEAR_MIN, YEAR_MAX = 2000, 2100
GROUP_TOP_MAX = 200
MONTH_TOP_MAX = 1000


def _is_int(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def check_year(year) -> int:
    if not _is_int(year) or not YEAR_MIN <= year <= YEAR_MAX:
        raise ValueError(f"year must be an integer in {YEAR_MIN}-{YEAR_MAX}, got {year!r}")
    return year


def check_group_n(top_n) -> int:
    if not _is_int(top_n) or not 1 <= top_n <= GROUP_TOP_MAX:
        raise ValueError(f"N per group must be an integer in 1-{GROUP_TOP_MAX}, got {top_n!r}")
    return top_n


def check_month_n(top_n) -> int:
    if not _is_int(top_n) or not 1 <= top_n <= MONTH_TOP_MAX:
        raise ValueError(f"N per month must be an integer in 1-{MONTH_TOP_MAX}, got {top_n!r}")
    return top_n


def check_share(share) -> float:
    if not isinstance(share, (int, float)) or isinstance(share, bool) or not 0 < share <= 1:
        raise ValueError(f"share must lie in (0, 1], got {share!r}")
    return float(share)
