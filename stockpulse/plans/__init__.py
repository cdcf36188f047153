"""Reports and jobs: each is a DataFrame function plus an entry point taking (spark, data_dir)."""
