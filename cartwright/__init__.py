"""cartwright: a Spark-native cleaning and analytics layer for e-commerce orders.

Raw orders, order lines, customers and returns are loaded under declared
schemas, cleaned, joined into a line-grain enriched table and analysed
(spend rankings, rolling order counts, monthly category revenue, refund
analysis, quality gates), with partitioned Parquet and CSV outputs.  Landed
order files are parsed, quarantined, ingested and merged in batch or as a
stream.
"""

__version__ = "0.1.0"
