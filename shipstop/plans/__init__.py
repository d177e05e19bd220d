"""Batch jobs.

Each module contains DataFrame transformations and the jobs that apply them to a directory of
tables. Every job can be called as ``job(spark, data_dir)``.
"""
