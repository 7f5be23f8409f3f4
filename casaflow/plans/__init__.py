"""End-to-end jobs. Each public job takes ``(spark, base_dir)`` plus optional
parameters, reads the stored tables under ``base_dir`` and returns a
DataFrame."""
