"""Reference SQL (DuckDB dialect) for the word-count jobs, used by tests."""

TOKENS_CTE = """
token_lists AS (
  SELECT arrived_at,
    CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
),
tokens AS (SELECT arrived_at, unnest(toks) AS word FROM token_lists)"""

RANKED_WORD_COUNTS_SQL = f"""WITH {TOKENS_CTE},
counts AS (SELECT word, count(*) AS counts FROM tokens GROUP BY word)
SELECT word, counts, CAST(row_number() OVER (ORDER BY counts DESC, word) AS INTEGER) AS position
FROM counts"""

VOCABULARY_SIZE_SQL = f"WITH {TOKENS_CTE} SELECT count(DISTINCT word) AS n FROM tokens"

TOP_WORDS_PER_HOUR_SQL = f"""WITH {TOKENS_CTE},
counts AS (SELECT CAST(date_trunc('hour', arrived_at) AS TIMESTAMP) AS hour_start, word, count(*) AS counts
           FROM tokens GROUP BY 1, 2),
ranked AS (SELECT hour_start,
             CAST(row_number() OVER (PARTITION BY hour_start ORDER BY counts DESC, word) AS INTEGER) AS rank,
             word, counts FROM counts)
SELECT * FROM ranked WHERE rank <= 10"""

CLEANED_LINES_SQL = r"""
SELECT line_id,
  CASE WHEN line IS NULL OR line IN ('', 'null', 'NULL', '[]', '<null>', '<NULL>') THEN ''
       ELSE regexp_replace(line, '[^A-Za-z0-9一-龥.，,。？“”]', '', 'g') END AS cleaned
FROM text_lines"""
