"""The queries, one function per result.

Every query has a DataFrame-level function (reports in, result out) and a
``*_query(spark, tables_dir)`` wrapper that reads the tables below
``tables_dir`` and calls it.
"""
