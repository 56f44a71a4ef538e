"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new, empty location in
the cluster's shared folder by default. Given a ``target`` folder, they resume from the state of earlier runs there.

Where a query can be expressed in plain SQL, the equivalent DuckDB statement is defined next to it, and the tests
check that their results match.
"""

TOPICS = (
    "jobs",
    "rfm",
    "features",
    "fitting",
    "scoring",
    "runs",
    "trends",
    "audits",
    "upkeep",
    "transfer",
    "streams",
)
