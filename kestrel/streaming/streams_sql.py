"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs,
computed over the whole input as one batch; used by tests."""

from kestrel.plans.ip_location_sql import LOCATED_ACCESS_SQL
from kestrel.plans.orders_sql import LOCATED_ORDERS_CTE, VALID_ORDERS_CTE
from kestrel.plans.text_sql import TOKENS_CTE

LOCATED_ACCESS_STREAM_SQL = LOCATED_ACCESS_SQL

FIVE_SECOND_WORD_COUNTS_SQL = f"""WITH {TOKENS_CTE}
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 5000000) AS BIGINT) * 5000000) AS batch_start,
       word, count(*) AS counts
FROM tokens GROUP BY 1, 2"""

SLIDING_WORD_COUNTS_SQL = f"""WITH {TOKENS_CTE},
starts AS (
  SELECT word, CAST(floor(epoch_us(arrived_at) / 6000000) AS BIGINT) * 6000000 AS s FROM tokens
  UNION ALL
  SELECT word, CAST(floor(epoch_us(arrived_at) / 6000000) AS BIGINT) * 6000000 - 6000000 FROM tokens)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 12000000) AS window_end, word, count(*) AS counts
FROM starts GROUP BY s, word"""

RUNNING_WORD_COUNTS_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*) AS counts FROM tokens GROUP BY word"

LANDED_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", "key", value
FROM order_messages"""

ORDER_DASHBOARD_SQL = f"""WITH {VALID_ORDERS_CTE}, {LOCATED_ORDERS_CTE}
SELECT 'total' AS metric, 'TOTAL_INCOME' AS key, sum(amount) AS amount FROM located
UNION ALL SELECT 'category', category, sum(amount) FROM located GROUP BY category
UNION ALL SELECT 'province', province, sum(amount) FROM located GROUP BY province"""

RUNNING_REVENUE_TOTAL_SQL = f"""WITH {VALID_ORDERS_CTE}
SELECT 'TOTAL_INCOME' AS key, sum(amount) AS amount FROM orders"""

RUNNING_REVENUE_BY_CATEGORY_SQL = f"""WITH {VALID_ORDERS_CTE}
SELECT category, sum(amount) AS amount FROM orders GROUP BY category"""

RUNNING_REVENUE_BY_PROVINCE_SQL = f"""WITH {VALID_ORDERS_CTE}, {LOCATED_ORDERS_CTE}
SELECT province, sum(amount) AS amount FROM located GROUP BY province"""

HOURLY_CATEGORY_REVENUE_SQL = f"""WITH {VALID_ORDERS_CTE},
timed AS (SELECT o.category, o.amount, m."timestamp" FROM orders o
          JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM order_messages) m
          USING (topic, "partition", "offset"))
SELECT CAST(date_trunc('hour', "timestamp") AS TIMESTAMP) AS window_start, category,
       sum(amount) AS amount, count(*) AS orders
FROM timed GROUP BY 1, 2"""

RELAYED_MESSAGES_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key, '>>>>:' || coalesce(value, 'null') AS value FROM order_messages"""

HOURLY_PROVINCE_REVENUE_SQL = f"""
WITH {VALID_ORDERS_CTE}, {LOCATED_ORDERS_CTE}
SELECT date_trunc('hour', "timestamp") AS hour_start, province, sum(amount) AS amount, count(*) AS orders
FROM located GROUP BY ALL
"""

ROUTED_ORDERS_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT CASE WHEN (topic, "partition", "offset") IN (SELECT (topic, "partition", "offset") FROM orders)
            THEN 'orders_checked' ELSE 'orders_rejected' END AS topic, "key", value
FROM order_messages
"""
