"""Column expressions and storage helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.session import run_folder

#: Word separators: blank, and the control characters tab to carriage return.
SEPARATORS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_of(text: str | Column) -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with the letters A-Z, and only those, in lower case."""
    return F.translate(text, _UPPER, _LOWER)


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs of characters that are no separators."""
    inner = F.btrim(text, F.lit(SEPARATORS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \\t-\\r]+"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where ``body``
    uses it inside another lambda and would otherwise compute it per element."""
    return F.transform(F.array(value), body)[0]


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared checkpoint folder and read back.

    Later stages then start from files that every executor reaches, so a lost
    executor never makes Spark repeat the work before this point.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
