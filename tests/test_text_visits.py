import os

import pytest
from pyspark.sql import functions as F

from kestrel.functions.text import space_tokens
from kestrel.functions.urls import parse_visit
from kestrel.plans import text as tx
from kestrel.plans import text_sql
from kestrel.plans import visits as vs
from kestrel.plans import visits_sql
from tests.oracle import assert_matches_sql, duck


def test_java_split_rules(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("x\ty　z",)], "line string")
    got = [r[0] for r in df.select(space_tokens(F.col("line"))).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x\ty　z"]]


def test_visit_parsing_edge_cases(spark):
    df = spark.createDataFrame([("http://a_b.example.com/x",), ("http://host/x",), ("http://a.example.com/x/",),
                                ("  HTTPS://Big.example.com:8080/p/q?x=1#f  ",), ("",), ("not a url",)], "line string")
    kept, subject, teacher = parse_visit(F.col("line"))
    got = [tuple(r) for r in df.select(kept, subject, teacher).collect()]
    assert got[:4] == [(True, "a_b", "x"), (True, "host", "x"), (True, "a", ""), (True, "Big", "q?x=1#f")]
    assert [g[0] for g in got[4:]] == [False, False]


@pytest.mark.parametrize("run,query", [
    (tx.run_word_count_files, text_sql.RANKED_WORD_COUNTS_SQL),
    (tx.run_vocabulary_size, text_sql.VOCABULARY_SIZE_SQL),
    (tx.run_top_words_per_window, text_sql.TOP_WORDS_PER_HOUR_SQL),
    (tx.run_clean_text, text_sql.CLEANED_LINES_SQL),
    (vs.run_parse_visits, visits_sql.VISITS_SQL),
    (vs.run_subject_teacher_counts, visits_sql.PAIR_COUNTS_SQL),
    (vs.run_teacher_popularity, visits_sql.TEACHER_POPULARITY_SQL),
    (vs.run_top_teachers_per_subject, visits_sql.TOP_TWO_PER_SUBJECT_SQL),
    (vs.run_top_teachers_global_rank, visits_sql.TOP_TWO_WITH_GLOBAL_RANK_SQL),
    (vs.run_top_teacher_lists, visits_sql.TOP_TEACHER_LISTS_SQL),
    (vs.run_top_k_for_subjects, visits_sql.TOP_TWO_FOR_LISTED_SUBJECTS_SQL),
    (vs.run_subject_clustered_visits, visits_sql.PAIR_COUNTS_SQL),
    (vs.run_distinct_subjects, visits_sql.DISTINCT_SUBJECTS_SQL),
])
def test_matches_reference_sql(spark, mid_dir, run, query):
    assert_matches_sql(run(spark, mid_dir), query, mid_dir)


def test_word_count_text_output_in_order(spark, small_dir):
    ranked = tx.run_word_count_files(spark, small_dir)
    n_tokens = tx.tokens(spark.read.parquet(f"{small_dir}/text_lines.parquet")).count()
    assert ranked.agg(F.sum("counts")).first()[0] == n_tokens
    positions = [r.position for r in ranked.orderBy("position").collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_words_of_text_files_are_written_most_frequent_first(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, text in (("a.txt", "b a b\n\n c\n"), ("b.txt", "a b é")):
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    tx.count_words_in_files(spark, f"{scratch}/in", f"{scratch}/out")
    parts = sorted(f for f in os.listdir(f"{scratch}/out") if f.startswith("part-"))
    lines = "".join(open(f"{scratch}/out/{f}", encoding="utf-8").read() for f in parts).splitlines()
    assert lines == ["(b,3)", "(,2)", "(a,2)", "(c,1)", "(é,1)"]


def test_approx_vocabulary_within_five_percent(spark, mid_dir):
    est = tx.run_approx_vocabulary_size(spark, mid_dir).first()[0]
    exact = duck(mid_dir).execute(text_sql.VOCABULARY_SIZE_SQL).fetchall()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_guarantees(spark, mid_dir):
    got = {r.teacher: r.est_counts for r in vs.run_approx_top_teachers(spark, mid_dir).collect()}
    con = duck(mid_dir)
    exact = dict(con.execute(f"WITH {visits_sql.VISITS_CTE} SELECT teacher, count(*) FROM visits GROUP BY 1").fetchall())
    total = sum(exact.values())
    for t, c in exact.items():
        if c >= 0.01 * total:
            assert t in got
        if c < 0.005 * total:
            assert t not in got
    for t, c in got.items():
        assert abs(c - exact[t]) <= 0.001 * total


def test_clustered_folders_hold_one_subject_each(spark, small_dir):
    from kestrel.plans.visits import pair_counts, write_clustered_by_subject
    import tempfile
    out = tempfile.mkdtemp(prefix="clustered-") + "/o"
    counts = pair_counts(spark.read.parquet(f"{small_dir}/visit_urls.parquet"))
    write_clustered_by_subject(counts, out)
    folders = [d for d in os.listdir(out) if d.startswith("subject=")]
    assert len(folders) == counts.select("subject").distinct().count()
    one = sorted(folders)[0]
    rows = spark.read.parquet(os.path.join(out, one)).collect()
    keys = [(-r.counts, r.teacher) for r in rows]
    assert keys == sorted(keys)
