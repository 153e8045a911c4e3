"""Reference SQL (DuckDB dialect) for the visit-popularity jobs, used by tests."""

VISITS_CTE = """
trimmed AS (SELECT trim(line) AS t FROM visit_urls),
visits AS (
  SELECT split_part(split_part(split_part(substr(t, strpos(t, '://') + 3), '/', 1), ':', 1), '.', 1) AS subject,
         string_split(t, '/')[-1] AS teacher
  FROM trimmed WHERE t <> '' AND strpos(t, '://') > 0
),
pairs AS (SELECT subject, teacher, count(*) AS counts FROM visits GROUP BY subject, teacher)"""

VISITS_SQL = f"WITH {VISITS_CTE} SELECT subject, teacher FROM visits"

PAIR_COUNTS_SQL = f"WITH {VISITS_CTE} SELECT * FROM pairs"

TEACHER_POPULARITY_SQL = f"""WITH {VISITS_CTE},
t AS (SELECT teacher, count(*) AS counts FROM visits GROUP BY teacher)
SELECT teacher, counts, CAST(row_number() OVER (ORDER BY counts DESC, teacher) AS INTEGER) AS position FROM t"""

TOP_TWO_PER_SUBJECT_SQL = f"""WITH {VISITS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS sub_rk FROM pairs),
kept AS (SELECT * FROM r WHERE sub_rk <= 2)
SELECT subject, teacher, counts, CAST(sub_rk AS INTEGER) AS sub_rk,
       CAST(row_number() OVER (ORDER BY counts DESC, subject, teacher) AS INTEGER) AS g_rk FROM kept"""

TOP_TWO_WITH_GLOBAL_RANK_SQL = f"""WITH {VISITS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS sub_rk,
               rank() OVER (ORDER BY counts DESC) AS g_rk FROM pairs)
SELECT subject, teacher, counts, CAST(sub_rk AS INTEGER) AS sub_rk, CAST(g_rk AS INTEGER) AS g_rk
FROM r WHERE sub_rk <= 2"""

TOP_TEACHER_LISTS_SQL = f"""WITH {VISITS_CTE},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS INTEGER) AS sub_rk
      FROM pairs)
SELECT subject, list({{'sub_rk': sub_rk, 'teacher': teacher, 'counts': counts}} ORDER BY sub_rk) AS top
FROM r WHERE sub_rk <= 3 GROUP BY subject"""

TOP_TWO_FOR_LISTED_SUBJECTS_SQL = f"""WITH {VISITS_CTE},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS INTEGER) AS rank
      FROM pairs WHERE subject IN ('bigdata', 'javaee', 'php'))
SELECT subject, teacher, counts, rank FROM r WHERE rank <= 2"""

DISTINCT_SUBJECTS_SQL = f"WITH {VISITS_CTE} SELECT DISTINCT subject FROM visits"
