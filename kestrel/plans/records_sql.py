"""Reference SQL (DuckDB dialect) for the profile, store-order and rider jobs."""

PROFILES_BY_SCORE_DESC_SQL = """
SELECT profile_id, name, age, fv,
       row_number() OVER (ORDER BY fv DESC NULLS LAST, age ASC NULLS LAST, profile_id) AS position
FROM profiles"""

PROFILES_BY_TUPLE_SQL = """
SELECT profile_id, name, age, fv,
       row_number() OVER (ORDER BY fv ASC NULLS LAST, age ASC NULLS LAST, profile_id) AS position
FROM profiles"""

NORMALIZED_NAMES_SQL = """
SELECT profile_id, CASE WHEN name IN ('', 'null', 'NULL', '[]', '<null>', '<NULL>') THEN NULL ELSE name END AS name
FROM profiles"""

SMALL_ORDERS_SQL = """
SELECT CAST("count" * 3 AS INTEGER) AS count1, status FROM store_orders WHERE "count" <= 3"""

ADULT_RIDERS_SQL = """
WITH d AS (SELECT doc, json_type(doc, '$.age') AS t FROM rider_docs),
a AS (
  SELECT json_extract_string(doc, '$._id."$oid"') AS id, json_extract_string(doc, '$.name') AS name,
    CASE WHEN t IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER') THEN CAST(json_extract(doc, '$.age') AS DOUBLE)
         WHEN t = 'OBJECT' AND regexp_full_match(json_extract_string(doc, '$.age."$numberInt"'), '-?[0-9]+')
           THEN CAST(json_extract_string(doc, '$.age."$numberInt"') AS DOUBLE) END AS age
  FROM d)
SELECT id, name, age FROM a WHERE age >= 31"""
