"""Built-in reports over a snapshot folder, each a function of ``(spark, data_dir)``.

Queries never modify the snapshot. A query that wraps a job performs a dry run: it runs the job in a
scratch warehouse and returns the stored output. ``sql/`` has DuckDB equivalents of most queries.
"""
