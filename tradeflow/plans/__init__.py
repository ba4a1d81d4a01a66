"""Composed jobs.  Each ``*_job(spark, data_dir, ...)`` reads the tables of a
data folder, runs one job of the pipeline and returns its result as a
DataFrame (for jobs that write, the written table read back)."""
