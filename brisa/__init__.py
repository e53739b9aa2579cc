"""brisa: ingestion and reporting of air-quality station data on Spark.

Landed API responses are decoded, validated, pivoted and loaded into a station
dimension and a day-partitioned readings table, which feed a daily report.
"""

__version__ = "0.1.0"
