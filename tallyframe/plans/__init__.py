"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take an ``output_dir``. Each job is self-contained: it cleans the raw responses itself,
selecting only the columns it needs. To share one persisted clean table across jobs, set
``spark.tallyframe.cleanStore``.
"""
