"""Ready-to-run jobs: each takes (spark, tables_dir), reads the tables it needs from that folder
and returns a DataFrame. The folder holds one Parquet file per table (``order_lines.parquet`` ...)."""
