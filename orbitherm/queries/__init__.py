"""Predefined queries over a folder of input tables, each taking `(spark, data_dir)`.

Queries connect the input tables to the jobs and reports in the other packages. Any data a query
persists goes to a new folder under `spark.checkpoint.dir`. Where a query can be expressed in plain
SQL, `sql/` has a reference statement of the same name, and the tests compare their results.
"""
