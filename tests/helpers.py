"""Building small usage sheets and comparing results in tests."""

import math

from pyspark.sql import types as T

SHEET_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("workbook_id", T.LongType()),
    T.StructField("site_code", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("src_row", T.LongType()), T.StructField("item_group", T.StringType()),
    T.StructField("item_code", T.StringType()), T.StructField("month", T.IntegerType()),
    T.StructField("usages", T.DoubleType()), T.StructField("remark", T.StringType()),
])


def sheet(spark, rows, workbook_id=1, year=2024, site="S1"):
    """rows: (src_row, item_group, item_code, month, usages)."""
    data = [(workbook_id * 1000 + r, workbook_id, site, year, r, g, c, m,
             None if u is None else float(u), None) for r, g, c, m, u in rows]
    return spark.createDataFrame(data, SHEET_SCHEMA)


def group_rows(spark, rows, **kw):
    """rows of one group: (item_code, month, usages) in input order."""
    return sheet(spark, [(i + 1, "G", c, m, u) for i, (c, m, u) in enumerate(rows)], **kw)


def tuples(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
