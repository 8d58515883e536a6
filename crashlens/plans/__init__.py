"""End-to-end jobs.  Functions named after a table take ``(spark, data_dir)``."""
