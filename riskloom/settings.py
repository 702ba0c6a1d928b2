"""Constants and configuration defaults shared across jobs."""

from datetime import date

# Default logical run date. Jobs never take the date from the system clock, so runs are reproducible.
DEFAULT_RUN_DATE = date(2025, 6, 30)

# The ETF used as a proxy for the overall market.
MARKET_TICKER = "SPY"

NEWS_TOPIC = "news-ingestion"
MARKET_TOPIC = "market-data"

SEED = 42

# The grain of nearly every table.
TICKER_DATE_KEYS = ["ticker", "date"]

# Micro-batch size limits for file and Kafka sources, as (config key, default) pairs.
BATCH_BYTES_CONF = ("spark.riskloom.batchBytes", str(32 << 30))
BATCH_MESSAGES_CONF = ("spark.riskloom.batchMessages", str(100_000_000))

# Target number of rows per task for stages that must sort or deduplicate a whole partition.
TASK_ROWS_CONF = ("spark.riskloom.taskRows", str(500_000))

# Bucket count for the news, scores and price histories. Defaults to the number of shuffle partitions.
BUCKETS_CONF = "spark.riskloom.buckets"
# Maximum rows per row group in a bucketed table. A lookup reads one row group for each matching key.
ROW_GROUP_ROWS_CONF = ("spark.riskloom.rowGroupRows", str(100_000))
# Retention period for superseded data, in seconds, so that in-flight queries can finish reading it.
RETENTION_SECONDS_CONF = ("spark.riskloom.retentionSeconds", str(6 * 3600))
