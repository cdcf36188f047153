"""Reading inputs and writing outputs: Parquet tables, XLSX workbooks."""
