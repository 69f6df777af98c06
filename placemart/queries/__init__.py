"""Expose each job as a ``(spark, data_dir) -> DataFrame`` function over a directory of input tables.

Queries that write data use a new directory under ``spark.checkpoint.dir``. To persist a
warehouse between runs, call the jobs in ``placemart.plans`` and ``placemart.streaming`` instead.
"""
