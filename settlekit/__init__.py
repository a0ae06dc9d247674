"""settlekit: a Spark-native courier settlement warehouse.

Raw API polls are landed as text (stg layer), typed and deduplicated into
dimension and fact tables (dds layer), checked, and turned into a monthly
payout ledger per courier (cdm layer), in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
