"""Named jobs.  Each is a function ``(spark, data_dir) -> DataFrame`` over the
input tables in ``data_dir``; the returned DataFrame is lazy unless the job's
purpose is to write a table, in which case it reads the written table back."""
