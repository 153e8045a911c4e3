"""Language-model scores, token alignment and whitening, held against brute force on small tables made up for the tests."""

import hashlib
import math
import os
import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kestrel.llm.bpe import byte_symbols
from kestrel.llm.language_model import LogBilinear, held_out, score_texts
from kestrel.llm.token_alignment import BYTE_FILE, PIECE_FILE, align_tokens, link_digests
from kestrel.llm.whitening import eigenvectors, fit_whitening, usable_vectors, whiten, whitened_grid_vectors
from kestrel.sources.files import read_table

ODD_TEXTS = [None, "", " ", "  two  spaces ", "line\n break\r\nand\ttab", "a ▁ piece", "漢字かな 交じり文", "😀 smile", "<|endoftext|> <s> x", "don't",
             "  no-break 　 wide", "nul\x00byte", "same text again", "same text again", "word " * 3000, "x1y2z3" * 400, "The END. the end"]


# ---------------------------------------------------------------- token alignment

def _groups_by_hand(text):
    """A text's groups as (ids, ids), from the two libraries and the byte offsets where both sides end a token."""
    if not text:
        return []
    folder = os.environ["TOKENIZER_DIR"]
    whole, pieces = Tokenizer.from_file(os.path.join(folder, BYTE_FILE)), sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    whole.encode_special_tokens = True
    value = {c: i for i, c in enumerate(byte_symbols())}
    a = [(i, bytes(value[c] for c in whole.id_to_token(i))) for i in whole.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    if any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
        return []
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for k, side in enumerate((a, b)):
        for (i, _), end in zip(side, ends[k], strict=True):
            groups[bisect_left(cuts, end)][k].append(i)
    return groups


@pytest.mark.parametrize("table_keys", [1_000_000, 20])
def test_alignment_matches_byte_offsets(spark, table_keys):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_links string")
    groups = [_groups_by_hand(t) for t in ODD_TEXTS]
    aligned = align_tokens(docs, os.environ["TOKENIZER_DIR"]).orderBy("doc_id").collect()
    assert [[(g.a, g.b) for g in r.groups] for r in aligned] == groups

    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    documents = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    expected = []
    for i, (g, found) in enumerate(zip(groups, links, strict=True)):
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        expected.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total(),
                         sum(n for p, n in found.items() if documents[p] == highest[p[0]]), sum(n * documents[p] for p, n in found.items()),
                         hashlib.sha256(spelled.encode()).hexdigest() if g else ""))
    assert [tuple(r) for r in link_digests(docs, os.environ["TOKENIZER_DIR"], table_keys).orderBy("doc_id").collect()] == expected


def test_alignment_of_an_empty_table(spark):
    assert link_digests(spark.createDataFrame([], "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).count() == 0


# ---------------------------------------------------------------- language model

@pytest.mark.parametrize("table_keys", [1_000_000, 5])
def test_counts_behind_the_scores_are_exact(spark, table_keys):
    rows = [*enumerate(ODD_TEXTS), (None, "a row without an id"), (3, "a repeated id"), (3, "a repeated id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    split = {r.doc_id: r.held for r in docs.select("doc_id", held_out(docs.doc_id).alias("held")).collect()}
    lower = {c: c + 32 for c in range(65, 91)}
    words = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None]) for i, t in rows]
    counts = Counter(w for i, ws in words if not split[i] for w in ws)
    chance = lambda w: math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1))
    expected = [(i, split[i], len(ws), sum(counts[w] > 0 for w in ws), counts.total(), round(sum(map(chance, ws)), 6)) for i, ws in words]
    got = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in score_texts(docs, table_keys=table_keys).collect()]
    key = lambda row: str(row)
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert any(split.values()) and not all(split.values())


def test_probabilities_add_up_to_one():
    random = np.random.default_rng(1)
    model = LogBilinear(random.standard_normal((3, 40, 7)))
    normalisers, ids = model.log_normalisers(), np.arange(40)
    for a, b in ((0, 0), (3, 39), (17, 5)):
        chances = np.exp(model.log_probabilities(ids, np.full(40, a), np.full(40, b), normalisers))
        assert abs(chances.sum() - 1) < 1e-5


def test_the_model_knows_held_out_texts_better_than_counts(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")
    scores = score_texts(docs).where("held_out").selectExpr("sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)").first()
    assert scores[0] > scores[1] + 0.1


def test_the_model_learns_what_follows(spark):
    docs = spark.createDataFrame([(i, "to be or not to be " * 40) for i in range(200)] + [(1000, "to be or not to be"), (1001, "be to not or be to")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(docs).where("doc_id >= 1000").collect()}
    assert scores[1000] > scores[1001] + 1
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# ---------------------------------------------------------------- whitening

@pytest.mark.parametrize("values", [[3.0], [5, 4, 3, 2, 1], [2, 2, 2, 1, 1], [1, 1, 1], [4, 0, 0, 0], [1, 1e-6, 1e-12], list(range(1, 61))])
@pytest.mark.parametrize("turned", [False, True])
def test_eigenvectors(values, turned):
    n = len(values)
    axes = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))[0] if turned else np.eye(n)
    matrix = (axes * np.array(values, dtype=float)) @ axes.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * max(values) * n
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-13 * n and np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * max(values) * n


def test_whitened_vectors_match_a_plain_decomposition(spark):
    random = np.random.default_rng(3)
    sound = (random.standard_normal((300, 6)) @ random.standard_normal((6, 6))).astype(np.float32)
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1), (904, [], 1), (905, [1.0, 2.0], 1)]
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(sound)] + odd, "vec_id long, embedding array<float>, n int")
    rows = whitened_grid_vectors(vectors, components=4).toPandas()
    grid = np.floor(64 * sound.astype(float)).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    expected = (grid - grid.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = rows.pivot(index="vec_id", columns="component", values="whitened")
    assert found.index.tolist() == list(range(300)) and found.columns.tolist() == [1, 2, 3, 4]
    assert np.abs(np.abs(found.to_numpy()) - np.abs(expected)).max() < 1e-8
    first = rows[rows["component"] == 1].sort_values("vec_id")
    assert first["deviation"].tolist() == ((300 * grid - grid.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert abs(first["explained"].iloc[0] - values[-1] / values.sum()) < 1e-9 and rows["identity_error"].max() < 1e-9 and set(rows["n"]) == {300}


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whitened_grid_vectors(same).count() == 0
    assert whitened_grid_vectors(same.limit(0)).columns[:2] == ["vec_id", "component"] and whitened_grid_vectors(same.limit(0)).count() == 0
    line = usable_vectors(spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<double>"))
    assert [len(r.whitened) for r in whiten(line, fit_whitening(line)).collect()] == [1] * 5
