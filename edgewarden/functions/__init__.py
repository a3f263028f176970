"""Spark SQL expression builders for row-level logic.

Each builder takes a SQL string (usually a column name) and returns a SQL string. Expressions can be
nested and used in ``selectExpr``, ``where`` or ``spark.sql``. They run entirely in the JVM.
"""
