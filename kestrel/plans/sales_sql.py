"""Reference SQL (DuckDB dialect) for the store-sales jobs, used by tests."""

SALES_CTE = r"""
header_fields AS (SELECT string_split(line, ',') AS f FROM stock_headers),
headers AS (SELECT f[1] AS ordernumber, f[2] AS locationid, f[3] AS dateid
            FROM header_fields WHERE len(f) = 3),
detail_fields AS (SELECT string_split(line, ',') AS f FROM stock_details),
detail_trim AS (SELECT f, trim(f[2]) AS r, trim(f[4]) AS n, trim(f[5]) AS p, trim(f[6]) AS a
                FROM detail_fields WHERE len(f) = 6),
valid_details AS (
  SELECT f, f[1] AS ordernumber, TRY_CAST(r AS INTEGER) AS rownum, f[3] AS itemid,
         TRY_CAST(n AS INTEGER) AS number, TRY_CAST(p AS DOUBLE) AS price, TRY_CAST(a AS DOUBLE) AS amount
  FROM detail_trim
  WHERE regexp_full_match(r, '[+-]?[0-9]+') AND TRY_CAST(r AS INTEGER) IS NOT NULL
    AND regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS INTEGER) IS NOT NULL
    AND regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(p AS DOUBLE))
    AND regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(a AS DOUBLE))
),
details AS (SELECT * EXCLUDE (f) FROM valid_details),
cal_fields AS (SELECT string_split(line, ',') AS f FROM calendar_days),
cal_trim AS (SELECT f[1] AS dateid, list_transform(f[2:10], lambda x: trim(x)) AS t FROM cal_fields WHERE len(f) = 10),
calendar AS (
  SELECT dateid, CAST(t[1] AS INTEGER) AS years, CAST(t[2] AS INTEGER) AS theyear,
         CAST(t[3] AS INTEGER) AS month, CAST(t[4] AS INTEGER) AS day, CAST(t[5] AS INTEGER) AS weekday,
         CAST(t[6] AS INTEGER) AS week, CAST(t[7] AS INTEGER) AS quarter, CAST(t[8] AS INTEGER) AS period,
         CAST(t[9] AS INTEGER) AS halfmonth
  FROM cal_trim
  WHERE list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))
),
joined AS (
  SELECT h.ordernumber, h.locationid, h.dateid, c.theyear, c.month, c.quarter, c.weekday,
         d.rownum, d.itemid, d.number, d.price, d.amount
  FROM details d JOIN headers h ON d.ordernumber = h.ordernumber JOIN calendar c ON h.dateid = c.dateid
)"""

TYPED_DETAILS_SQL = f"WITH {SALES_CTE} SELECT * FROM details"

SALES_LINES_SQL = f"WITH {SALES_CTE} SELECT * FROM joined"

YEARLY_SALES_SQL = f"""WITH {SALES_CTE}
SELECT theyear, count(DISTINCT ordernumber) AS orders, sum(amount) AS revenue FROM joined GROUP BY theyear"""

YEARLY_MAX_ORDER_SQL = f"""WITH {SALES_CTE},
per_order AS (SELECT theyear, ordernumber, sum(amount) AS v FROM joined GROUP BY theyear, ordernumber)
SELECT theyear, max(v) AS max_amount FROM per_order GROUP BY theyear"""

MONTHLY_SALES_SQL = f"""WITH {SALES_CTE}
SELECT theyear, month, count(DISTINCT ordernumber) AS orders, sum(amount) AS revenue
FROM joined GROUP BY theyear, month"""

QUARTERLY_SALES_BY_LOCATION_SQL = f"""WITH {SALES_CTE}
SELECT locationid, theyear, quarter, count(DISTINCT ordernumber) AS orders, sum(amount) AS revenue
FROM joined GROUP BY locationid, theyear, quarter"""

YEARLY_SALES_BY_LOCATION_SQL = f"""WITH {SALES_CTE}
SELECT locationid, theyear, count(DISTINCT ordernumber) AS orders, sum(amount) AS revenue
FROM joined GROUP BY locationid, theyear"""

SALES_BY_WEEKDAY_SQL = f"""WITH {SALES_CTE}
SELECT weekday, count(DISTINCT ordernumber) AS orders, sum(amount) AS revenue FROM joined GROUP BY weekday"""

TOP_ITEMS_PER_YEAR_SQL = f"""WITH {SALES_CTE},
per_item AS (SELECT theyear, itemid, sum(amount) AS revenue FROM joined GROUP BY theyear, itemid),
ranked AS (SELECT theyear, CAST(row_number() OVER (PARTITION BY theyear ORDER BY revenue DESC, itemid) AS INTEGER) AS rank,
                  itemid, revenue FROM per_item)
SELECT * FROM ranked WHERE rank <= 5"""

LEFT_ENRICHED_HEADERS_SQL = f"""WITH {SALES_CTE}
SELECT h.ordernumber, h.locationid, h.dateid, c.theyear, c.quarter
FROM headers h LEFT JOIN calendar c ON h.dateid = c.dateid"""

INNER_ENRICHED_HEADERS_SQL = f"""WITH {SALES_CTE}
SELECT h.ordernumber, c.theyear FROM headers h JOIN calendar c ON h.dateid = c.dateid"""

GEOMEAN_CASE = """CASE WHEN count({x}) = 0 THEN NULL
       WHEN count_if({x} = 0) > 0 THEN 0.0
       WHEN count({x}) = 1 THEN max({x})
       WHEN count_if({x} < 0) % 2 = 1 THEN 'NaN'::DOUBLE
       ELSE exp(sum(CASE WHEN {x} <> 0 THEN ln(abs({x})) END) / count({x})) END"""

PRICE_GEOMETRIC_MEAN_SQL = f"WITH {SALES_CTE} SELECT {GEOMEAN_CASE.format(x='price')} AS gm FROM details"

YEARLY_AMOUNT_GEOMETRIC_MEAN_SQL = f"""WITH {SALES_CTE}
SELECT theyear, {GEOMEAN_CASE.format(x='amount')} AS gm_amount FROM joined GROUP BY theyear"""

VALIDATED_DETAIL_LINES_SQL = r"""
WITH d AS (SELECT line, string_split(line, ',') AS f FROM stock_details)
SELECT line,
  coalesce(len(f) = 6
   AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
   AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
   AND regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[5] AS DOUBLE))
   AND regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[6] AS DOUBLE)),
   false) AS valid
FROM d"""

SALES_RECONCILIATION_SQL = f"""
WITH {SALES_CTE},
per_order AS (SELECT ordernumber, sum(amount) AS amount FROM details GROUP BY ordernumber),
repeated_lines AS (SELECT ordernumber FROM valid_details GROUP BY ordernumber, f HAVING count(*) > 1),
dates AS (SELECT dateid, count(*) AS n FROM calendar GROUP BY dateid),
problems AS (
  SELECT ordernumber, 'no_details' AS problem FROM headers WHERE ordernumber NOT IN (SELECT ordernumber FROM details)
  UNION SELECT ordernumber, 'no_header' FROM details WHERE ordernumber NOT IN (SELECT ordernumber FROM headers)
  UNION SELECT ordernumber, 'no_date' FROM headers WHERE dateid NOT IN (SELECT dateid FROM dates)
  UNION SELECT ordernumber, 'repeated_date' FROM headers WHERE dateid IN (SELECT dateid FROM dates WHERE n > 1)
  UNION SELECT ordernumber, 'repeated_header' FROM headers GROUP BY ordernumber HAVING count(*) > 1
  UNION SELECT ordernumber, 'repeated_detail' FROM repeated_lines)
SELECT ordernumber, problem, coalesce(amount, 0.0) AS amount FROM problems LEFT JOIN per_order USING (ordernumber)
"""

BOUGHT_TOGETHER_SQL = f"""
WITH {SALES_CTE},
baskets AS (SELECT DISTINCT ordernumber, itemid FROM details),
sizes AS (SELECT itemid, count(*) AS orders FROM baskets GROUP BY itemid),
pairs AS (SELECT a.itemid, b.itemid AS companion, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.ordernumber = b.ordernumber AND a.itemid <> b.itemid GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY itemid ORDER BY orders_together DESC, companion) AS INTEGER) AS rank FROM pairs)
SELECT r.itemid, rank, companion, orders_together, orders_together / i.orders AS confidence,
       orders_together / i.orders / (c.orders / (SELECT count(DISTINCT ordernumber) FROM baskets)) AS lift
FROM ranked r JOIN sizes i ON r.itemid = i.itemid JOIN sizes c ON r.companion = c.itemid WHERE rank <= 5
"""

ITEM_REVENUE_CLASSES_SQL = f"""WITH {SALES_CTE},
items AS (SELECT itemid, CAST(round(sum(amount) * 100) AS BIGINT) AS cents FROM details GROUP BY 1),
placed AS (SELECT *, row_number() OVER w AS position, coalesce(sum(cents) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
                  sum(cents) OVER () AS total
           FROM items WINDOW w AS (ORDER BY cents DESC, itemid))
SELECT itemid, cents / 100 AS revenue, CAST(position AS INTEGER) AS position,
       CASE WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM placed"""
