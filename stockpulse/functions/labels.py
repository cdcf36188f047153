"""Names and labels shown in reports: tab names, file names, cell texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a spreadsheet tab name may not hold: these characters, those that XML cannot hold, an apostrophe at an end.
TAB_ILLEGAL = r"[:\\/?*\[\]\x00-\x1f\ufffe\uffff]|\A'|'\z"
# Characters a file name may not hold on common file systems.
FILE_ILLEGAL = r'[/\\:*?"<>|]'
# Longest tab name a spreadsheet accepts.
TAB_MAX = 31


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sheet_base(c) -> Column:
    """A group name made legal as a tab name: illegal characters become '_',
    then the first 31 characters (not bytes) are kept."""
    cut = F.substring(_col(c).cast("string"), 1, TAB_MAX)
    return F.when(cut == "", F.lit("_")).otherwise(F.regexp_replace(cut, TAB_ILLEGAL, "_"))


def file_safe(c) -> Column:
    """A group name made usable inside a file name."""
    return F.regexp_replace(_col(c).cast("string"), FILE_ILLEGAL, "_")


def cell_label(c) -> Column:
    """The whole-number text of a heatmap cell: round half to even, no decimals.

    ``bround`` gives 2 for 2.5 and -2 for -2.5; the cast to a long drops the
    sign of a negative zero, so zero always prints as '0'.
    """
    return F.bround(_col(c), 0).cast("long").cast("string")
