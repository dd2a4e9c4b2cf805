"""DataFrame -> DataFrame operators: ranking, profiling, outliers and statistical tests."""
