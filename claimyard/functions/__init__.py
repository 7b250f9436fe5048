"""Spark SQL expression builders for row-level rules and measures.

Each function takes SQL expression strings, usually column names, and returns a new one. They compose
through string formatting and work with ``where``, ``selectExpr``, ``expr`` and ``spark.sql``. Each
rule is sent to the JVM in a single call regardless of size, and uses only built-in expressions.
"""
