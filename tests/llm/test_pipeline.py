"""Every stage of the corpus pipeline on odd rows and on empty tables, all made up for the tests."""

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
#: Made-up words: those of the first list stand for abuse.
RUDE, PLAIN = "zorg blat frunk", "river stone lamp"
KEY = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"  # made up for the test


def _rows():
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [f"{PLAIN} number{i} leaf{i % 7}" for i in range(120)] + [f"{RUDE} number{i} leaf{i % 7}" for i in range(40)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    odd = [(900, None, None, None, None), (901, "", "en", "a", 0), (902, " \n", "en", None, 2), (None, PLAIN, "en", "a", 16), (None, None, None, None, None),
           (903, prose, "en", "a", 1), (904, prose, "en", "a", 1), (904, prose, "en", "a", 1), (905, prose + " more", "en", "a", 1),
           (906, f'token = "{KEY}"', "en", "a", 1), (907, "long " * 100_000, "en", "a", 1)]
    return rows + odd


@pytest.fixture()
def base_dir(spark, scratch):
    """Tables of documents and labels, with labels that are null, repeated or of no document."""
    labels = [(i, 1, int(i >= 120)) for i in range(160)] + [(3, 1, 0), (None, 1, 1), (5, None, None), (7777, 0, 1)]
    spark.createDataFrame(_rows(), COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_take_effect_on_odd_rows(spark, base_dir):
    docs, left = spark.createDataFrame(_rows(), COLUMNS), {}
    for name, stage in STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, base_dir).collect(), COLUMNS)
        left[name] = [(r.doc_id, r.text) for r in docs.collect()]
    ids = {name: [i for i, _ in rows] for name, rows in left.items()}
    assert not set(range(120, 160)) & set(ids["toxicity"])
    assert len(left["toxicity"]) == len(_rows()) - 40
    texts = [t for _, t in left["exact dedup"]]
    assert len(texts) == len(set(texts)) and {900, 903} <= set(ids["exact dedup"]) and not {901, 904} & set(ids["exact dedup"])
    assert set(ids["exact dedup"]) - set(ids["near dedup"]) == {905}
    assert len(left["secret scan"]) == len(left["near dedup"]) and dict(left["secret scan"])[906] == 'token = "<SECRET>"'


def test_whole_pipeline_places_every_word_once(spark, base_dir):
    packed = corpus_pipeline.run(spark, base_dir)
    long_text = packed.where("doc_id = 907").agg({"n_tokens": "sum"}).first()[0]
    assert long_text == 100_000 and packed.where("doc_id BETWEEN 120 AND 159").count() == 0


@pytest.mark.parametrize("name,stage", STAGES)
def test_stages_on_empty_tables_and_extra_columns(spark, base_dir, name, stage):
    clashing = f"{COLUMNS}, kept string, score string, component_id string, value string"
    empty = spark.createDataFrame([], clashing)
    result = stage(spark, empty, base_dir)
    assert result.count() == 0
    one = spark.createDataFrame([(1, PLAIN, "en", "a", 16, "k", "s", "c", "v")], clashing)
    result = stage(spark, one, base_dir)
    assert result.count() == 1 and (name == "packing" or (result.columns, tuple(result.first())) == (one.columns, tuple(one.first())))
