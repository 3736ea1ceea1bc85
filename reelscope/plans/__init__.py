"""End-to-end jobs of (spark, data_dir) that read the tables and compose the operators."""
