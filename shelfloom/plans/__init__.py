"""Predefined queries over a folder of export tables.

Each query is a function of ``(spark, folder)`` that returns a DataFrame. Those that write datasets
or models also take an ``output`` folder. When rerun with the same ``output``, a batch query
overwrites its results, and an incremental or streaming query resumes. If ``output`` is omitted,
each run writes to a new folder under ``spark.checkpoint.dir``.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use
as a reference.
"""
