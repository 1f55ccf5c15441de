"""Load, audit, clean and explore very large survey tables on Apache Spark."""
