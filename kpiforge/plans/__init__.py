"""Report jobs: each ``*_report``/``*_table`` function takes (spark, dataset_dir) and returns a DataFrame."""
