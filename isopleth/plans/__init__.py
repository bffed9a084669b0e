"""Reports and batch jobs for the station network, grouped by subject.

Each job has two parts: a DataFrame transformation that holds the logic, and a ``(spark, data_dir)`` entry point
that runs it on the tables in a directory. Jobs that can be expressed in SQL have a ``.sql`` file of the same name
alongside them: a deliberately naive DuckDB reference implementation used as an independent check.
"""
