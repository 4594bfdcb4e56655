"""sirenflow: incident analytics on Spark.

Lands records from a paged JSON API, validates and upserts them into a raw
incident table, maintains a staging table, a date dimension, an incident fact
and a daily rollup, and reports response times per district and battalion.
Every job is a DataFrame-to-DataFrame function; I/O happens only at the edges
(`sirenflow.sources`, `sirenflow.warehouse`).
"""

__version__ = "0.1.0"
