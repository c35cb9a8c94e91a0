"""Batch jobs, organised into one package per domain.

A job is a function ``job(spark, data_dir, ...)`` that returns a DataFrame. Jobs that also persist
stages, models or reports take an ``out_dir``. If a job can be expressed in plain SQL, a ``.sql`` file
of the same name sits alongside it, and the tests check the job's output against that reference query.
"""
