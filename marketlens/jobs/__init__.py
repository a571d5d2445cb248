"""Runnable jobs: each reads the tables under a base folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir, **parameters)`` and applies
the library's operators with documented default parameters. Where the result
can be stated in SQL, the module also holds that statement (DuckDB dialect,
over views named like the tables) as a constant named after what it computes;
the tests compare the job with it.
"""
