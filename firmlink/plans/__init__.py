"""Batch jobs.

Each module contains DataFrame transformations, which implement the logic, and job entry points
taking ``(spark, data_dir, ...)``, which read the source tables and apply them. Jobs that write
tables take an output directory as ``destination``, defaulting to scratch space. Equivalent plain
SQL queries are kept alongside the modules, and the tests compare job output against them.
"""
