"""stockpulse: product-usage reporting on Spark.

The package ranks how often articles were taken from stock, per month and per
article group, and turns the winners into heatmap grids, trend series and
spreadsheet reports.  Every report is a DataFrame-to-DataFrame function, so a
single Spark job can cover all sites, workbooks and years at once.

Subpackages:

* ``functions``  column expressions (UTC calendar parts, labels, code cleaning)
* ``operators``  reusable relational steps (ranking, reshaping, counting, sketches)
* ``sources``    table loading, the XLSX reader and the XLSX writer
* ``plans``      the reports and batch jobs, each also callable as ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
