"""Jobs: functions of ``(spark, data_dir)`` that read the tables they need from ``data_dir/<name>.parquet``
and return a DataFrame, with reference SQL beside the jobs whose result SQL can state."""
