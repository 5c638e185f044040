"""End-to-end jobs and reports. Each public function takes ``(spark, source_dir)``.

``source_dir`` holds the input tables as ``<name>.parquet``. Jobs write their
stage tables under ``output_dir`` (by default a folder under
``spark.checkpoint.dir``) and return what they wrote, read back.
"""
