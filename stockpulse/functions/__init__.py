"""Column expressions used across the reports."""

from stockpulse.functions.columns import clean_code, nan_to_null, utc_date, utc_month, utc_month_start, utc_year
from stockpulse.functions.labels import cell_label, file_safe, sheet_base

__all__ = [
    "clean_code", "nan_to_null", "utc_date", "utc_month", "utc_month_start", "utc_year",
    "cell_label", "file_safe", "sheet_base",
]
