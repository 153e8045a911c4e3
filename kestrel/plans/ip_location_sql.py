"""Reference SQL (DuckDB dialect) for the address-location jobs, used by tests.

Lists are 1-based in DuckDB, so ``f[3]`` is zero-based field 2.
"""

VALID_RULES_CTE = r"""
rule_fields AS (SELECT line, string_split(line, '|') AS f FROM ip_rules),
rule_lines AS (
  SELECT TRY_CAST(f[3] AS HUGEINT) AS start_num, TRY_CAST(f[4] AS HUGEINT) AS end_num,
         f[7] AS province, line
  FROM rule_fields
  WHERE len(f) >= 7 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[3] AS HUGEINT) <= TRY_CAST(f[4] AS HUGEINT)
),
rules AS (SELECT start_num, end_num, province
          FROM (SELECT DISTINCT line, start_num, end_num, province FROM rule_lines))"""

ACCESS_ADDRESSES_CTE = r"""
access_fields AS (SELECT string_split(line, '|') AS f FROM access_lines),
access_parts AS (
  SELECT f, f[2] AS ip, string_split(f[2], '.') AS p FROM access_fields WHERE len(f) >= 2
),
access AS (
  SELECT f, ip,
    CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND TRY_CAST(p[1] AS BIGINT) <= 255 AND TRY_CAST(p[2] AS BIGINT) <= 255
          AND TRY_CAST(p[3] AS BIGINT) <= 255 AND TRY_CAST(p[4] AS BIGINT) <= 255
         THEN TRY_CAST(p[1] AS BIGINT) * 16777216 + TRY_CAST(p[2] AS BIGINT) * 65536
              + TRY_CAST(p[3] AS BIGINT) * 256 + TRY_CAST(p[4] AS BIGINT) END AS ip_num
  FROM access_parts
)"""

PARSED_IP_RULES_SQL = f"""
WITH {VALID_RULES_CTE}
SELECT CAST(start_num AS BIGINT) AS start_num, CAST(end_num AS BIGINT) AS end_num, province
FROM rule_lines WHERE end_num < 4294967296
"""

RULE_OVERLAP_PAIRS_SQL = f"""
WITH {VALID_RULES_CTE},
numbered AS (SELECT row_number() OVER () AS rid, start_num, end_num
             FROM (SELECT DISTINCT line, start_num, end_num FROM rule_lines))
SELECT CAST(a.start_num AS BIGINT) AS a_start, CAST(a.end_num AS BIGINT) AS a_end,
       CAST(b.start_num AS BIGINT) AS b_start, CAST(b.end_num AS BIGINT) AS b_end
FROM numbered a JOIN numbered b
  ON a.start_num <= b.end_num AND b.start_num <= a.end_num
 AND (a.start_num < b.start_num OR (a.start_num = b.start_num AND
      (a.end_num < b.end_num OR (a.end_num = b.end_num AND a.rid < b.rid))))
"""

ACCESS_ADDRESS_NUMBERS_SQL = r"""
WITH access_fields AS (SELECT string_split(line, '|') AS f FROM access_lines),
parts AS (SELECT CASE WHEN len(f) >= 2 THEN f[2] END AS ip FROM access_fields),
split AS (SELECT ip, string_split(ip, '.') AS p FROM parts)
SELECT ip,
  CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
        AND TRY_CAST(p[1] AS BIGINT) <= 255 AND TRY_CAST(p[2] AS BIGINT) <= 255
        AND TRY_CAST(p[3] AS BIGINT) <= 255 AND TRY_CAST(p[4] AS BIGINT) <= 255
       THEN TRY_CAST(p[1] AS BIGINT) * 16777216 + TRY_CAST(p[2] AS BIGINT) * 65536
            + TRY_CAST(p[3] AS BIGINT) * 256 + TRY_CAST(p[4] AS BIGINT) END AS ip_num
FROM split
"""

LOCATED_ACCESS_SQL = f"""
WITH {VALID_RULES_CTE}, {ACCESS_ADDRESSES_CTE}
SELECT a.ip, a.ip_num, coalesce(r.province, '未知') AS province
FROM access a LEFT JOIN rules r ON a.ip_num BETWEEN r.start_num AND r.end_num
"""

HITS_BY_PROVINCE_SQL = f"""
WITH {VALID_RULES_CTE}, {ACCESS_ADDRESSES_CTE}
SELECT coalesce(r.province, '未知') AS province, count(*) AS counts
FROM access a LEFT JOIN rules r ON a.ip_num BETWEEN r.start_num AND r.end_num
GROUP BY 1
"""

HITS_BY_PROVINCE_JOIN_SQL = f"""
WITH {VALID_RULES_CTE}, {ACCESS_ADDRESSES_CTE}
SELECT r.province, count(*) AS counts
FROM access a JOIN rules r ON a.ip_num BETWEEN r.start_num AND r.end_num
GROUP BY 1
"""

DISTINCT_ADDRESS_PROVINCES_SQL = f"""
WITH {VALID_RULES_CTE}, {ACCESS_ADDRESSES_CTE},
ips AS (SELECT DISTINCT ip_num FROM access WHERE ip_num IS NOT NULL)
SELECT i.ip_num, coalesce(r.province, '未知') AS province
FROM ips i LEFT JOIN rules r ON i.ip_num BETWEEN r.start_num AND r.end_num
"""

HOURLY_HITS_BY_PROVINCE_SQL = f"""
WITH {VALID_RULES_CTE}, {ACCESS_ADDRESSES_CTE},
timed AS (
  SELECT ip_num, date_trunc('hour', TRY_STRPTIME(f[1], '%Y%m%d%H%M%S%g')) AS hour_start
  FROM access WHERE regexp_full_match(f[1], '[0-9]{{17}}')
)
SELECT CAST(t.hour_start AS TIMESTAMP) AS hour_start, coalesce(r.province, '未知') AS province,
       count(*) AS counts
FROM timed t LEFT JOIN rules r ON t.ip_num BETWEEN r.start_num AND r.end_num
WHERE t.hour_start IS NOT NULL
GROUP BY 1, 2
"""

PROVINCE_HITS_INT_SQL = f"""
WITH {VALID_RULES_CTE}, {ACCESS_ADDRESSES_CTE}
SELECT coalesce(r.province, '未知') AS province, CAST(count(*) AS INTEGER) AS counts
FROM access a LEFT JOIN rules r ON a.ip_num BETWEEN r.start_num AND r.end_num
GROUP BY 1
"""

UNLOCATED_RANGES_SQL = f"""
WITH {VALID_RULES_CTE}, {ACCESS_ADDRESSES_CTE},
edges AS (SELECT CAST(start_num AS BIGINT) AS s, CAST(end_num AS BIGINT) AS e FROM rule_lines WHERE end_num < 4294967296
          UNION ALL SELECT 4294967296, 4294967296),
seen AS (SELECT s, coalesce(max(e) OVER (ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS covered FROM edges),
gaps AS (SELECT covered + 1 AS a, s - 1 AS b FROM seen WHERE s > covered + 1)
SELECT a AS range_start, b AS range_end, count(ip_num) AS hits, count(DISTINCT ip_num) AS clients
FROM gaps LEFT JOIN access ON ip_num BETWEEN a AND b GROUP BY ALL
"""
