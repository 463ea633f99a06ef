"""Complete jobs. Each public job takes a SparkSession and the folder that
holds the tables (``<folder>/<table>.parquet``), plus its parameters, and
returns a DataFrame; jobs that write return what they wrote, read back."""
