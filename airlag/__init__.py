"""airlag: airline punctuality analytics on Apache Spark.

Stages raw monthly on-time report files into a typed flight table, computes
departure and arrival delay reports per carrier under two sets of counting
rules, keeps a current version of every flight as revisions arrive, checks
raw and typed records, and shapes report rows for charts. Every job is a
composition of DataFrame operators, so Catalyst plans the scans, shuffles and
aggregations.
"""

__version__ = "0.1.0"
