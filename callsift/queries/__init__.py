"""Predefined queries that take ``(spark, data_dir)`` and read the standard input tables.

Queries that write data use a scratch workspace that lasts only as long as the application. To
persist the output, call the job in ``callsift.plans`` or ``callsift.streaming``. Each ``*_sql``
module defines equivalent DuckDB SQL, which the tests use as a reference.
"""
