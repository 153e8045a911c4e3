"""Reference SQL (DuckDB dialect) for the jobs on client sessions, used by tests."""

from kestrel.plans.traffic_sql import CLIENT_VIEWS_CTE, EVENT_TIME

_VIEWS = f"""{CLIENT_VIEWS_CTE},
timed AS (SELECT ip_num, t, string_split(f[4], '?')[1] AS page FROM views WHERE t IS NOT NULL)"""

_SESSIONS = f"""{_VIEWS},
marked AS (SELECT DISTINCT ip_num, t FROM timed),
opened AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY ip_num ORDER BY t) > INTERVAL 30 MINUTE, true) AS opens FROM marked),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY ip_num ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM opened),
sessions AS (SELECT ip_num, session, min(t) AS s, max(t) AS e FROM numbered GROUP BY ALL)"""

ORDER_ATTRIBUTION_SQL = f"""
WITH {_VIEWS},
touches AS (SELECT ip_num, t, min(page) AS page FROM timed WHERE page IN ('/search', '/promo/spring', '/专题/春季') GROUP BY ALL),
orders AS (SELECT DISTINCT ip_num, t FROM timed WHERE page = '/order/submit')
SELECT o.ip_num, o.t AS ordered_at, max(x.t) AS touched_at, arg_max(x.page, x.t) AS touch_page
FROM orders o LEFT JOIN touches x ON x.ip_num = o.ip_num AND x.t < o.t GROUP BY ALL
"""

PEAK_SESSIONS_SQL = f"""
WITH {_SESSIONS},
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS h FROM sessions),
moments AS (SELECT h, h AS moment FROM hours UNION SELECT date_trunc('hour', s), s FROM sessions),
counted AS (SELECT h, moment, count(*) AS n FROM moments JOIN sessions ON moment BETWEEN s AND e GROUP BY ALL)
SELECT h AS hour_start, max(n) AS peak, min(moment) FILTER (n = top) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY h) AS top FROM counted) GROUP BY h
"""

OUTAGE_IMPACT_SQL = f"""
WITH {_SESSIONS},
statuses AS (SELECT {EVENT_TIME} AS t, f[7] AS status FROM (SELECT string_split(line, '|') AS f FROM access_lines) WHERE len(f) >= 7),
minutes AS (SELECT date_trunc('minute', t) AS m, count_if(regexp_full_match(status, '5[0-9][0-9]')) AS errors
            FROM statuses WHERE t IS NOT NULL GROUP BY 1 HAVING 5 * errors >= count(*)),
runs AS (SELECT *, m - INTERVAL 1 MINUTE * row_number() OVER (ORDER BY m) AS run FROM minutes),
outages AS (SELECT min(m) AS a, max(m) + INTERVAL 1 MINUTE AS b, CAST(sum(errors) AS BIGINT) AS errors FROM runs GROUP BY run)
SELECT a AS outage_start, b AS outage_end, errors, count(s) AS sessions, count_if(coalesce(e >= a AND e < b, false)) AS ended
FROM outages LEFT JOIN sessions ON s < b AND e >= a GROUP BY ALL
"""

PURCHASE_FUNNEL_SQL = f"""
WITH {_SESSIONS},
steps AS (SELECT n.ip_num, n.session, x.t, x.page FROM (SELECT DISTINCT ip_num, t, page FROM timed) x JOIN numbered n ON n.ip_num = x.ip_num AND n.t = x.t),
listed AS (SELECT ip_num, session, min(t) AS t FROM steps WHERE page = '/item/list' GROUP BY ALL),
viewed AS (SELECT ip_num, session, min(x.t) AS t FROM steps x JOIN listed l USING (ip_num, session) WHERE page = '/item/detail' AND x.t >= l.t GROUP BY ALL),
carted AS (SELECT ip_num, session, min(x.t) AS t FROM steps x JOIN viewed l USING (ip_num, session) WHERE page = '/cart/add' AND x.t >= l.t GROUP BY ALL),
ordered AS (SELECT ip_num, session, min(x.t) AS t FROM steps x JOIN carted l USING (ip_num, session) WHERE page = '/order/submit' AND x.t >= l.t GROUP BY ALL)
SELECT CAST(s AS DATE) AS day, count(*) AS sessions, count(l.t) AS listed, count(v.t) AS viewed, count(c.t) AS carted, count(o.t) AS ordered
FROM sessions LEFT JOIN listed l USING (ip_num, session) LEFT JOIN viewed v USING (ip_num, session)
     LEFT JOIN carted c USING (ip_num, session) LEFT JOIN ordered o USING (ip_num, session) GROUP BY 1
"""

CART_OUTCOMES_SQL = f"""
WITH {_VIEWS},
added AS (SELECT DISTINCT ip_num, t FROM timed WHERE page = '/cart/add'),
ordered AS (SELECT DISTINCT ip_num, t FROM timed WHERE page = '/order/submit')
SELECT a.ip_num, a.t AS added_at, min(o.t) AS ordered_at
FROM added a LEFT JOIN ordered o ON o.ip_num = a.ip_num AND o.t BETWEEN a.t AND a.t + INTERVAL 30 MINUTE GROUP BY ALL
"""
