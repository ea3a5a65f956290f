"""tidemark: change-data-capture on Spark.

Turns landed database change logs (row changes and schema changes, as JSON
records) into up-to-date analytical replicas, target schema statements,
load batches and monitoring tables.  Every operator is a DataFrame
transformation built from Spark built-ins, so the same code runs in batch
and in Structured Streaming.
"""

__all__ = ["session"]
