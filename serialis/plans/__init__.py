"""Predefined jobs that run on a directory of tables.

Each job is a function ``job(spark, data_dir, ...)`` that returns a DataFrame. Any other arguments
are optional. Jobs that write output take a ``target`` directory and default to scratch space.
"""
