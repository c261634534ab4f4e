"""Batch queries: cleaning, marts, business questions, audits, cost reports and the volume plan.

Each module defines DataFrame transformations, followed by entry points with the signature
``(spark, data_dir)`` that apply them to a directory of input tables. Each ``*_sql`` module provides
DuckDB reference SQL for its corresponding Spark module, and the tests compare their results.
"""
