"""Job entry points.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Jobs
that write tables also take ``out_dir``, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
