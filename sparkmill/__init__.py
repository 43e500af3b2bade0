"""sparkmill: composable PySpark DataFrame operators for purchase analytics,
model training and continuous-integration (CI) history analysis.

Every operator takes and returns DataFrames and leaves planning to Catalyst.
Query plans in :mod:`sparkmill.plans` read tables from a directory of Parquet
files; operators in :mod:`sparkmill.operators` know nothing of where data lives.
"""

__version__ = "0.1.0"
