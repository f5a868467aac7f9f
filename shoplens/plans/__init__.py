"""End-to-end jobs over a data folder: each takes (spark, data_dir, ...)."""
