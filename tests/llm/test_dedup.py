"""Deduplication against brute force, on rows made up for the tests."""

import hashlib
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm.embedding_dedup import near_duplicate_vectors
from kestrel.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from kestrel.llm.ngram_join import WANTED_BITS, _sets, drop_near_duplicates, near_duplicate_classes

SCHEMA = "doc_id long, text string, kept string, component_id string"  # two extra columns with clashing names


def _documents():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \t\n", "one", "One", "a b c", "a b c d e", "A b\tc d  e", "Ärger über ß"]
    for length in (6, 9, 14, 17, 60, 400):
        base = [word() for _ in range(length)]
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + length // 25 + 1)):
                copy[rng.randrange(length)] = word()
            texts.append(" ".join(copy + [word()] * rng.randrange(2)))
    texts += texts[:20]
    texts.append(" ".join(word() for _ in range(30_000)))
    return [(i * 7, t, "x", "y") for i, t in enumerate(texts)]


def _components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicate_classes_match_all_pairs(spark):
    rows = _documents()
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = _components(sets, linked)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(label.values())


@pytest.mark.parametrize("keep,choose", [("smallest", min), ("largest", max)])
def test_exact_duplicates_match_grouping_by_text(spark, keep, choose):
    rows = _documents()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicates(docs, keep=keep).collect()}
    assert got == {i: (choose(g), len(g), i == choose(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    left = drop_exact_duplicates(docs, keep)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(map(choose, groups.values()))


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(30, 16))
    vectors = np.concatenate([rng.normal(size=(700, 16)), np.repeat(centre, 20, axis=0) + 0.15 * rng.normal(size=(600, 16)), np.repeat(centre[:1], 9, axis=0)])
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(5000 + i, v, None) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept int")).collect()}
    assert len(got) == len(rows)
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.98 * (near.sum() - len(near)) <= found <= near.sum() - len(near)
    label = _components(range(len(near)), np.argwhere(near).tolist())
    assert np.mean([got[i].component_id == label[i] for i in label]) >= 0.98
    assert all((got[5000 + i].n_links, got[5000 + i].component_id, got[5000 + i].kept) == (0, 5000 + i, True) for i in range(len(odd)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == near_duplicate_classes(docs).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_sets_of_wanted_texts_need_little_memory():
    ids = [-5, 0, 63, 64, (64 << WANTED_BITS) - 1]
    wanted = np.zeros(1 << WANTED_BITS, dtype=np.int64)
    for i in (0, 63, (64 << WANTED_BITS) - 5):  # the last is the cell of id -5
        wanted[i >> 6] |= np.int64(-1 << 63 if i & 63 == 63 else 1 << (i & 63))
    texts = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(["one two"] * len(ids))], names=["doc_id", "text"])
    tracemalloc.start()
    found = [i for batch in _sets(wanted)(iter([texts])) for i in batch.column(0).to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [-5, 0, 63] and peak < 8 << 20


def test_sets_come_in_slices_that_hold_few_texts():
    texts = pa.RecordBatch.from_arrays([pa.array(range(5000)), pa.array([f"text {i}" for i in range(5000)])], names=["doc_id", "text"])
    batches = list(_sets(np.full(1 << WANTED_BITS, -1))(iter([texts])))
    assert [i for b in batches for i in b.column(0).to_pylist()] == list(range(5000)) and max(map(len, batches)) <= 1024
