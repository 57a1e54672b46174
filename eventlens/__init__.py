"""eventlens: audit, clean, reconcile and meter multi-tenant JSONL event logs on Spark.

Every operator is a function from DataFrames to a DataFrame. Row rules are
Column expressions shared by batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
