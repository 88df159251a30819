"""Builders for scalar and aggregate expressions. None of them reads data or triggers a job.

The helpers take and return Spark SQL strings for `selectExpr`, `where` and `sql.aliased_columns`.
Feature plans have hundreds of expressions, and each needs one JVM call as a string instead of dozens.
"""
