"""Built-in queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a directory of raw tables or a built warehouse and is treated as read-only. Queries
that write tables use their optional ``output_dir``, falling back to ``spark.checkpoint.dir``, where
the output is temporary like any intermediate result. Dashboard reports take a ``selection``.

Each query has an accompanying ``.sql`` file with a reference definition in plain SQL; see
:mod:`claimyard.queries.definitions`.
"""
