"""Reference SQL (DuckDB dialect) for the order-message jobs, used by tests."""

from kestrel.plans.ip_location_sql import VALID_RULES_CTE

VALID_ORDERS_CTE = r"""
order_fields AS (
  SELECT topic, "partition", "offset", "timestamp", string_split(value, ' ') AS f
  FROM order_messages
),
order_amounts AS (
  SELECT *, regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS amount_text FROM order_fields
  WHERE len(f) >= 5
),
orders AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", f[1] AS "user", f[2] AS ip, f[3] AS category,
         f[4] AS product, TRY_CAST(amount_text AS DOUBLE) AS amount
  FROM order_amounts
  WHERE regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(amount_text AS DOUBLE))
)"""

LOCATED_ORDERS_CTE = VALID_RULES_CTE + r""",
order_points AS (
  SELECT o.*, string_split(ip, '.') AS p FROM orders o
),
order_numbers AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND TRY_CAST(p[1] AS BIGINT) <= 255 AND TRY_CAST(p[2] AS BIGINT) <= 255
          AND TRY_CAST(p[3] AS BIGINT) <= 255 AND TRY_CAST(p[4] AS BIGINT) <= 255
         THEN TRY_CAST(p[1] AS BIGINT) * 16777216 + TRY_CAST(p[2] AS BIGINT) * 65536
              + TRY_CAST(p[3] AS BIGINT) * 256 + TRY_CAST(p[4] AS BIGINT) END AS ip_num
  FROM order_points
),
located AS (
  SELECT o.*, coalesce(r.province, '未知') AS province
  FROM order_numbers o LEFT JOIN rules r ON o.ip_num BETWEEN r.start_num AND r.end_num
)"""

VALID_ORDERS_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT topic, "partition", "offset", "user", ip, category, product, amount FROM orders
"""

REVENUE_TOTAL_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT coalesce(sum(amount), 0.0) AS amount, count(*) AS orders FROM orders
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT category, sum(amount) AS amount, count(*) AS orders FROM orders GROUP BY category
"""

REVENUE_BY_PROVINCE_SQL = f"""
WITH {VALID_ORDERS_CTE}, {LOCATED_ORDERS_CTE}
SELECT province, sum(amount) AS amount, count(*) AS orders FROM located GROUP BY province
"""

REVENUE_BY_PROVINCE_AND_CATEGORY_SQL = f"""
WITH {VALID_ORDERS_CTE}, {LOCATED_ORDERS_CTE}
SELECT province, category, sum(amount) AS amount, count(*) AS orders
FROM located GROUP BY province, category
"""

GEOMETRIC_MEAN_BY_CATEGORY_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT category,
  CASE WHEN count(amount) = 0 THEN NULL
       WHEN count_if(amount = 0) > 0 THEN 0.0
       WHEN count(amount) = 1 THEN max(amount)
       WHEN count_if(amount < 0) % 2 = 1 THEN 'NaN'::DOUBLE
       ELSE exp(sum(CASE WHEN amount <> 0 THEN ln(abs(amount)) END) / count(amount)) END AS gm
FROM orders GROUP BY category
"""

CATEGORY_LEADERBOARD_SQL = f"""
WITH {VALID_ORDERS_CTE},
scores AS (SELECT category, "user", sum(amount) AS score FROM orders GROUP BY category, "user")
SELECT category, "user", score,
  CAST(row_number() OVER (PARTITION BY category ORDER BY score, "user") - 1 AS INTEGER) AS rank_asc,
  CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, "user" DESC) - 1 AS INTEGER) AS rank_desc
FROM scores
"""

LEADERBOARD_TOP_TEN_SQL = f"""
WITH {VALID_ORDERS_CTE},
scores AS (SELECT category, "user", sum(amount) AS score FROM orders GROUP BY category, "user"),
ranked AS (
  SELECT category, "user", score,
    CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, "user" DESC) - 1 AS INTEGER) AS rank_desc
  FROM scores)
SELECT * FROM ranked WHERE rank_desc BETWEEN 0 AND 9
"""

PHONE_OR_COMPUTER_BUYERS_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT DISTINCT "user" FROM orders WHERE category IN ('手机', '电脑')
"""

PHONE_CLOTHING_FOOD_BUYERS_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT "user" FROM orders WHERE category = '手机'
INTERSECT SELECT "user" FROM orders WHERE category = '服装'
INTERSECT SELECT "user" FROM orders WHERE category = '食品'
"""

PHONE_ONLY_BUYERS_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT "user" FROM orders WHERE category = '手机'
EXCEPT SELECT "user" FROM orders WHERE category IN ('电脑', '家电')
"""

PHONE_BUYERS_IN_COMPUTER_SET_SQL = f"""
WITH {VALID_ORDERS_CTE},
phones AS (SELECT DISTINCT "user" FROM orders WHERE category = '手机'),
computers AS (SELECT DISTINCT "user" FROM orders WHERE category = '电脑')
SELECT p."user", c."user" IS NOT NULL AS in_set FROM phones p LEFT JOIN computers c ON p."user" = c."user"
"""

BUYERS_PER_CATEGORY_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT category, count(DISTINCT "user") AS members FROM orders GROUP BY category
"""

LATE_ORDERS_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM order_messages),
scanned AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM msgs)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(m) - epoch_us("timestamp")) / 1000000.0 AS lag_seconds
FROM scanned WHERE (epoch_us(m) - epoch_us("timestamp")) > 60000000
"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT ("timestamp", "key", value)) = 1 AS same_payload
FROM order_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

BUYERS_IN_SCORE_BAND_SQL = f"""
WITH {VALID_ORDERS_CTE},
scores AS (SELECT category, "user", round(sum(amount), 2) AS score FROM orders GROUP BY category, "user")
SELECT category, "user", score,
  CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, "user" DESC) AS INTEGER) AS position,
  count(*) OVER (PARTITION BY category) AS in_band
FROM scores WHERE score BETWEEN 1000 AND 5000
"""

BUYER_PROFILES_SQL = f"""
WITH {VALID_ORDERS_CTE}, {LOCATED_ORDERS_CTE},
categories AS (SELECT "user", category, row_number() OVER (PARTITION BY "user" ORDER BY count(*) DESC, category) AS place
               FROM located GROUP BY "user", category),
provinces AS (SELECT "user", province, row_number() OVER (PARTITION BY "user" ORDER BY count(*) DESC, province) AS place
              FROM located GROUP BY "user", province)
SELECT l."user", count(*) AS orders, sum(amount) AS amount, min("timestamp") AS first_order_at, max("timestamp") AS last_order_at,
       any_value(c.category) AS top_category, any_value(p.province) AS top_province
FROM located l JOIN categories c ON c."user" = l."user" AND c.place = 1 JOIN provinces p ON p."user" = l."user" AND p.place = 1
GROUP BY l."user"
"""
