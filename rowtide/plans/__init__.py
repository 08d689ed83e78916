"""Built-in jobs that run on a data directory. Each is called as ``job(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables take an output directory, ``out``, which defaults to a new directory under the session's
``spark.checkpoint.dir``. A ``.sql`` file next to a job defines its expected result in DuckDB SQL.
"""
