"""Batch jobs and reports, organised by subject area.

Most are plain DataFrame transformations. Each subject area's ``queries`` module binds them to a
data directory as ``query(spark, data_dir)``, and its ``sql`` folder contains the equivalent SQL
that the tests validate them against.
"""
