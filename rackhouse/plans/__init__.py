"""Jobs: each builds one lazy plan from landed tables (or from other jobs' results).

Every job has a pure form taking DataFrames and a `*_job(spark, base_dir, ...)` form that reads the
landed tables stored under `base_dir`.
"""
