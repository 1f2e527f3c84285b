"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take ``out``, the run's output folder. Rerunning with the same folder
resumes the run, and fails if the parameters or input have changed. If ``out`` is omitted, the job
writes to a new folder under ``spark.checkpoint.dir``.

``sql/`` contains reference SQL for the reporting jobs, which the tests compare results against.
"""
