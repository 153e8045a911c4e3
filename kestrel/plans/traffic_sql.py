"""Reference SQL (DuckDB dialect) for the traffic jobs, used by tests."""

from kestrel.plans.ip_location_sql import ACCESS_ADDRESSES_CTE, VALID_RULES_CTE
from kestrel.plans.orders_sql import LOCATED_ORDERS_CTE, VALID_ORDERS_CTE

HITS_BY_ISP_SQL = f"""
WITH {ACCESS_ADDRESSES_CTE}, {VALID_RULES_CTE},
providers AS (SELECT DISTINCT line, start_num, end_num, string_split(line, '|')[10] AS isp
              FROM rule_lines WHERE len(string_split(line, '|')) >= 10)
SELECT coalesce(r.isp, '未知') AS isp, count(*) AS counts
FROM access a LEFT JOIN providers r ON a.ip_num BETWEEN r.start_num AND r.end_num
GROUP BY 1
"""

EVENT_TIME = r"""
CASE WHEN regexp_full_match(f[1], '[0-9]{17}')
     THEN try_strptime(f[1][1:14] || '.' || f[1][15:17], '%Y%m%d%H%M%S.%g') END"""

STATUS_HISTOGRAM_SQL = f"""
WITH timed AS (SELECT f, {EVENT_TIME} AS t FROM (SELECT string_split(line, '|') AS f FROM access_lines))
SELECT date_trunc('hour', t) AS hour_start, f[7] AS status, count(*) AS counts
FROM timed WHERE len(f) >= 7 AND t IS NOT NULL GROUP BY ALL
"""

CLIENT_VIEWS_CTE = f"""
access_lines AS (SELECT line FROM main.access_lines UNION ALL SELECT line FROM client_lines),
{ACCESS_ADDRESSES_CTE},
views AS (SELECT f, ip_num, {EVENT_TIME} AS t FROM access WHERE ip_num IS NOT NULL)"""

SESSION_COUNTS_SQL = f"""
WITH {CLIENT_VIEWS_CTE},
marked AS (SELECT ip_num, t, coalesce(t - lag(t) OVER (PARTITION BY ip_num ORDER BY t) > INTERVAL 30 MINUTE, true) AS opens
           FROM views WHERE t IS NOT NULL),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY ip_num ORDER BY t, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT ip_num, min(t) AS session_start, max(t) AS session_end, count(*) AS visits FROM numbered GROUP BY ip_num, session
"""

PAGE_FLOW_SQL = f"""
WITH {CLIENT_VIEWS_CTE},
pages AS (SELECT DISTINCT ip_num, t, array_to_string(f, '|') AS line, f[3] || string_split(f[4], '?')[1] AS page
          FROM views WHERE t IS NOT NULL AND len(f) >= 4),
steps AS (SELECT page AS from_page, lead(page) OVER w AS to_page, lead(t) OVER w - t AS apart
          FROM pages WINDOW w AS (PARTITION BY ip_num ORDER BY t, line))
SELECT from_page, to_page, count(*) AS steps FROM steps WHERE apart <= INTERVAL 30 MINUTE GROUP BY ALL
"""

DAILY_TRAFFIC_AND_SALES_SQL = f"""
WITH {VALID_ORDERS_CTE}, {LOCATED_ORDERS_CTE}, {ACCESS_ADDRESSES_CTE},
hits AS (SELECT CAST({EVENT_TIME} AS DATE) AS day, ip_num FROM access),
both_sides AS (
  SELECT day, coalesce(r.province, '未知') AS province, 1 AS hits, 0 AS orders, 0.0 AS amount
  FROM hits LEFT JOIN rules r ON ip_num BETWEEN r.start_num AND r.end_num WHERE day IS NOT NULL
  UNION ALL SELECT CAST("timestamp" AS DATE), province, 0, 1, amount FROM located)
SELECT day, province, CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(amount) AS DOUBLE) AS amount
FROM both_sides GROUP BY ALL
"""
