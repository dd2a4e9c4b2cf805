"""kpiforge: product-analytics operators and report jobs on Apache Spark.

Every public operator is a pure function from DataFrames (plus column names
and parameters) to a lazy DataFrame; report jobs in :mod:`kpiforge.plans`
read the raw tables of a dataset folder and compose those operators.
"""

__version__ = "0.1.0"
