"""Reference SQL (DuckDB dialect) for the jobs on buyers, used by tests."""

from kestrel.plans.orders_sql import LOCATED_ORDERS_CTE, VALID_ORDERS_CTE

BUYER_RETENTION_SQL = f"""
WITH {VALID_ORDERS_CTE},
days AS (SELECT DISTINCT "user", CAST("timestamp" AS DATE) AS day FROM orders),
won AS (SELECT *, min(day) OVER (PARTITION BY "user") AS first_day FROM days),
sizes AS (SELECT first_day, count(DISTINCT "user") AS n FROM won GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_since, count(*) AS buyers, count(*) / any_value(n) AS share
FROM won JOIN sizes USING (first_day) GROUP BY ALL
"""

SILENT_BUYERS_SQL = f"""
WITH {VALID_ORDERS_CTE},
steps AS (SELECT "user", "timestamp" AS t, coalesce(lead("timestamp") OVER w, (SELECT max("timestamp") FROM order_messages)) AS back,
                 row_number() OVER w AS n
          FROM orders WINDOW w AS (PARTITION BY "user" ORDER BY "timestamp", topic, "partition", "offset"))
SELECT "user", t AS last_order_at, t + INTERVAL 48 HOUR AS alert_at, n AS orders FROM steps WHERE back > t + INTERVAL 48 HOUR AND n >= 5
"""

#: Exact numbers, from which estimates may differ by two percent.
EXACT_BUYERS_CUBE_SQL = f"""
WITH {VALID_ORDERS_CTE}, {LOCATED_ORDERS_CTE}
SELECT CAST("timestamp" AS DATE) AS day, category, province, count(DISTINCT "user") AS buyers
FROM located GROUP BY CUBE (CAST("timestamp" AS DATE), category, province)
"""

RESTATED_REVENUE_SQL = f"""
WITH {VALID_ORDERS_CTE},
seen AS (SELECT topic, "partition", "offset",
                max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
         FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM order_messages)),
timed AS (SELECT date_trunc('hour', "timestamp") AS hour_start, amount,
                 coalesce(latest >= date_trunc('hour', "timestamp") + INTERVAL 61 MINUTE, false) AS late
          FROM orders JOIN seen USING (topic, "partition", "offset"))
SELECT hour_start, coalesce(sum(amount) FILTER (NOT late), 0) AS first_amount, coalesce(sum(amount) FILTER (late), 0) AS late_amount,
       count_if(late) AS late_orders, sum(amount) AS amount
FROM timed GROUP BY 1
"""
