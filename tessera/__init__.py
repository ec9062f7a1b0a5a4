"""tessera: Spark-native jobs for planar point data, airfield JSON records and shop tables.

The library is a set of functions that take and return DataFrames.  Heavy work
(joins, aggregations, scans) is declared with the DataFrame API so that
Catalyst plans it; only single-row statistics and small centroid lists ever
reach the Spark driver.
"""

__version__ = "0.1.0"
