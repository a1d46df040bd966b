"""Complete jobs.  Each takes ``(spark, data_dir)``, reads the landed tables
of ``data_dir`` and returns its result as a DataFrame."""
