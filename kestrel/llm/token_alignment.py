"""Alignment of the tokens that two tokenizers make of one text.

Tokens are laid out by their byte ranges.  A merge "as of" each token's start
finds the token of the other side that covers it; both directions together give
every overlap.  Where overlapping tokens end together, a group ends: groups are
the smallest stretches of text that both sides cut out alike.

Both tokenizers cut a text before each space that follows another character.  So
the distinct parts between these cuts are tokenized and aligned once, each as a
small document of its own, for all texts of a batch.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.bpe import byte_symbols
from kestrel.llm.corpus_counts import TABLE_KEYS, add_rest, split_by_frequency
from kestrel.operators.stored import stored
from kestrel.sources.files import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of text aligned together; a longer text is aligned alone.
CHUNK_CHARS = 1 << 22
#: Ids of the second tokenizer are below this and those of both below its double power, so a bigint holds a pair.
PAIR_BASE = 1 << 20
#: White space as the byte-level tokenizer's pattern knows it.
_SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_AFTER_SPACE = re.compile(f"[{_SPACES}] ")
_PART = re.compile(f" *[^ ]+(?:(?<=[{_SPACES}]) +[^ ]+)*(?:(?<=[{_SPACES}]) +)?| +")
#: Which characters beyond these are letters differs between Unicode versions; the tokenizer's own library keeps to its own.
_UNUSUAL = re.compile("[^\u0000-\u024F\u2010-\u2027]")
#: How the byte-level tokenizer splits a text before it merges.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# ---------------------------------------------------------------- the two tokenizers

class ByteTokens:
    """The byte-level tokenizer; strings of special tokens are plain text."""

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        value = {c: i for i, c in enumerate(byte_symbols())}
        ranks = {bytes(value[c] for c in token): i for token, i in vocab.items()}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.fast = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, parts: list[str]) -> np.ndarray:
        """The ids of all parts in a row, each after a space; either all or none of them have unusual characters.

        Every byte has a token, so the tokens spell any text.
        """
        text = f" {' '.join(parts)}"
        ids = self.library.encode(text, add_special_tokens=False).ids if _UNUSUAL.search(parts[0]) else self.fast.encode_ordinary(text)
        return np.array(ids, dtype=np.int64)


class PieceTokens:
    """The piece tokenizer, which puts a space of its own in front of a text."""

    def __init__(self, path: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode("utf-8") for i, p in enumerate(pieces)]

    def encode(self, parts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """(ids in a row, the parts they are of), leaving out parts that the tokens don't spell."""
        # Short runs are encoded fastest.  A letter goes first, because a lone space would be lost at the start.
        runs = [f"a {' '.join(parts[i:i + 128])}" for i in range(0, len(parts), 128)]
        found = self.library.encode(runs, num_threads=1)
        ids, spelled = [], []
        for i, (run, tokens) in enumerate(zip(runs, found, strict=True)):
            part = parts[i * 128:(i + 1) * 128]
            if b"".join(map(self.bytes.__getitem__, tokens)) == f" {run}".encode("utf-8"):
                ids.append(np.array(tokens[1:], dtype=np.int64))
                spelled += part
            elif len(part) > 1:
                for half in (part[:len(part) // 2], part[len(part) // 2:]):
                    more, those = self.encode(half)
                    ids += more
                    spelled += those
        return ids, spelled


def split_parts(text: str) -> list[str]:
    """A text cut at each space that begins it or follows a character other than white space."""
    if text[0] == " " or _SPACE_AFTER_SPACE.search(text):
        return [part[1:] for part in _PART.findall(f" {text}")]
    return text.split(" ")


# ---------------------------------------------------------------- alignment of a batch

def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all pairs of overlapping tokens, from frames (document, start) of adjoining tokens in order of their start."""
    at_a, at_b = np.arange(len(a)), np.arange(len(b))
    forth = pd.merge_asof(a, b.assign(b=at_b), on="start", by="document")["b"].to_numpy()
    back = pd.merge_asof(b, a.assign(a=at_a), on="start", by="document")["a"].to_numpy()
    later = a["start"].to_numpy()[back] != b["start"].to_numpy()  # equal starts are found both ways
    return np.concatenate([at_a, back[later]]), np.concatenate([forth, at_b[later]])


@dataclass
class Alignment:
    """Tokens and groups of a batch's distinct parts, and the parts of each text.

    Text i has the parts ``parts[bounds[i]:bounds[i + 1]]``; one without tokens has none.
    Ids lie in part order, ``a_groups`` and ``b_groups`` number each group's tokens.
    """

    parts: np.ndarray
    bounds: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    part_groups: np.ndarray

    def per_text(self, of_part: np.ndarray) -> np.ndarray:
        """Sums over each text's parts."""
        return np.diff(_offsets(of_part[self.parts])[self.bounds])

    def per_part(self, of_group: np.ndarray) -> np.ndarray:
        """Sums over each part's groups."""
        return np.diff(_offsets(of_group)[_offsets(self.part_groups)])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(pairs, times, links per part): the id pairs linked in each group, in part order."""
        (ag, a, na), (bg, b, nb) = (self._distinct(*side) for side in ((self.a_groups, self.a_ids), (self.b_groups, self.b_ids)))
        groups = len(self.a_groups)
        sizes = np.bincount(bg, minlength=groups)
        mine = sizes[ag]
        others = _runs(_offsets(sizes)[ag], mine)
        return np.repeat(a, mine) * PAIR_BASE + b[others], np.repeat(na, mine) * nb[others], self.per_part(np.bincount(ag, mine, groups).astype(np.int64))

    @staticmethod
    def _distinct(sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(group, id, how often) for every id of every group."""
        keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * PAIR_BASE + ids, return_counts=True)
        return keys // PAIR_BASE, keys % PAIR_BASE, times


class Aligner:
    """Aligns texts with the two tokenizer files of a folder."""

    def __init__(self, folder: str) -> None:
        self.a, self.b = ByteTokens(os.path.join(folder, BYTE_FILE)), PieceTokens(os.path.join(folder, PIECE_FILE))
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side.bytes]) for side in (self.a, self.b))

    def align(self, texts: list[str | None]) -> Alignment:
        """Null and empty texts, and those that the tokens of the second side don't spell, have no tokens."""
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        coded = [list(map(numbers.__getitem__, split_parts(t))) if t else [] for t in texts]
        parts, usual, unusual, last = list(numbers), [], [], []
        for part in parts:
            if not part or part[-1] in _SPACES:
                last.append([part])  # ends its text; the space before another part would join it
            elif "▁" not in part:  # which the piece tokenizer takes for a space
                (unusual if _UNUSUAL.search(part) else usual).append(part)
        a_ids, b_ids, sound = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)], []
        for run in (usual, unusual, *last):
            ids, spelled = self.b.encode(run)
            if spelled:
                a_ids.append(self.a.encode(spelled))
                b_ids += ids
                sound += spelled

        place = np.full(len(parts) + 1, -1)
        place[[numbers[part] for part in sound]] = np.arange(len(sound))
        sizes = np.array([len(c) for c in coded], dtype=np.int64)
        flat = place[np.fromiter(chain.from_iterable(coded), dtype=np.int64)]
        text = np.repeat(np.arange(len(texts)), sizes)
        spelled = np.bincount(text[flat < 0], minlength=len(texts)) == 0
        return self._group(flat[spelled[text]], _offsets(sizes * spelled), np.concatenate(a_ids), np.concatenate(b_ids),
                           np.array([len(part.encode("utf-8")) + 1 for part in sound], dtype=np.int64))

    def _group(self, parts: np.ndarray, bounds: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, part_sizes: np.ndarray) -> Alignment:
        part_ends, sides, ends = np.cumsum(part_sizes), [], []
        for ids, sizes in ((a_ids, self.a_sizes), (b_ids, self.b_sizes)):
            ends.append(np.cumsum(sizes[ids]))
            starts = ends[-1] - sizes[ids]
            begun = np.searchsorted(starts, part_ends - part_sizes)  # a part's first token begins with it
            document = np.repeat(np.arange(len(part_ends)), np.diff(np.append(begun, len(ids))))
            sides.append(pd.DataFrame({"document": document, "start": starts}))
        a, b = overlaps(*sides)
        together = ends[0][a] == ends[1][b]
        last_a, last_b = np.sort(a[together]), np.sort(b[together])  # the tokens that end a group
        group_ends = ends[0][last_a]
        return Alignment(parts, bounds, a_ids, b_ids, np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1),
                         np.diff(np.searchsorted(group_ends, part_ends, "right"), prepend=0))


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """(first row, texts) of runs of about `CHUNK_CHARS` characters."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS or i + 1 == len(texts):
            yield at, texts[at:i + 1]
            at, size = i + 1, 0


def align_tokens(docs: DataFrame, tokenizer_folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, groups) for every row: its groups in text order, each with the ids of both sides.

    The byte-level tokenizer (a) gets a space before the text, as the piece
    tokenizer (b) puts one there itself.  Null and empty texts have no groups,
    and neither have those whose tokens don't spell them, such as texts with the
    character U+2581.  Repeated rows and rows without an id are aligned like any
    other.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_folder)
        for batch in batches:
            for at, texts in _blocks(batch.column(1).to_pylist()):
                x = aligner.align(texts)
                groups = _runs(_offsets(x.part_groups)[x.parts], x.part_groups[x.parts])
                sides = []
                for ids, sizes in ((x.a_ids, x.a_groups), (x.b_ids, x.b_groups)):
                    flat = ids[_runs(_offsets(sizes)[groups], sizes[groups])]
                    sides.append(pa.ListArray.from_arrays(pa.array(_offsets(sizes[groups]), pa.int32()), pa.array(flat, pa.int32())))
                ends = pa.array(_offsets(x.per_text(x.part_groups)), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, names=["a", "b"]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), lists], names=["doc_id", "groups"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, groups array<struct<a: array<int>, b: array<int>>>")


# ---------------------------------------------------------------- links across the corpus

def count_links(docs: DataFrame, tokenizer_folder: str) -> DataFrame:
    """(key, n, best): in how many documents each id pair is linked, and whether no pair of the same first id is in more.

    ``key`` is the first id times `PAIR_BASE` plus the second.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_folder)
        for batch in batches:
            for _, texts in _blocks(batch.column(0).to_pylist()):
                x = aligner.align(texts)
                pairs, _, sizes = x.links()
                text = np.repeat(np.arange(len(texts)), np.diff(x.bounds))
                text, part = np.divmod(np.unique(text * len(sizes) + x.parts), max(1, len(sizes)))  # each part once a text
                distinct, number = np.unique(pairs, return_inverse=True)
                rows = np.repeat(text, sizes[part]) * len(distinct) + number[_runs(_offsets(sizes)[part], sizes[part])]
                once = np.unique(rows)
                counts = np.bincount(once % max(1, len(distinct)), minlength=len(distinct))
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(counts)], names=["key", "n"])

    counts = docs.select("text").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    counts = stored(counts.where("n > 0"), "token-links")
    first = F.floor(F.col("key") / PAIR_BASE)
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("highest"))  # one row per id of the vocabulary
    ranked = counts.withColumn("first", first).join(F.broadcast(highest), "first")
    return stored(ranked.select("key", "n", (F.col("n") == F.col("highest")).cast("int").alias("best")), "ranked-token-links")


class _Shown:
    """Ids as text, with the mark that follows each of them."""

    def __init__(self, aligner: Aligner) -> None:
        size = max(len(aligner.a.bytes), len(aligner.b.bytes))
        self.marked = np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(size)], dtype=object)

    def parts(self, x: Alignment) -> list[str]:
        """Each part's groups, as in ``a1,a2|b1;a3|b2,b3;``."""
        ids, marks, places = [], [], []
        starts = _offsets(x.a_groups + x.b_groups)
        for side, (side_ids, sizes) in enumerate(((x.a_ids, x.a_groups), (x.b_ids, x.b_groups))):
            last = np.zeros(len(side_ids), dtype=np.int64)
            last[np.cumsum(sizes) - 1] = side + 1
            ids.append(side_ids)
            marks.append(last)
            places.append(_runs(starts[:-1] + side * x.a_groups, sizes))
        shown = np.empty(starts[-1], dtype=object)
        shown[np.concatenate(places)] = self.marked[np.concatenate(ids), np.concatenate(marks)]
        shown, ends = shown.tolist(), starts[_offsets(x.part_groups)].tolist()
        return ["".join(shown[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]


def link_digests(docs: DataFrame, tokenizer_folder: str, table_keys: int = TABLE_KEYS) -> DataFrame:
    """How each text's tokens align, and how common its links are in all of ``docs``; one row per row.

    Every token of a group is linked with every token of the other side in it; a
    pair of ids counts in as many documents as hold it linked.  Columns: doc_id,
    n_a, n_b, n_groups, n_links; n_best, the links whose pair is the commonest of
    its first id, ties included; count_sum, the counts of all links added up; and
    groups_sha256, a digest of the groups in order.  Texts without groups, see
    `align_tokens`, have zeros and an empty digest.  The ``table_keys`` commonest
    pairs are looked up where the text is read, all others by a join.
    """
    frequent, rest = split_by_frequency(count_links(docs, tokenizer_folder), table_keys)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    fields = [("key", pa.int64()), ("times", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_folder)
        shown = _Shown(aligner)
        for batch in batches:
            for at, texts in _blocks(batch.column(1).to_pylist()):
                x = aligner.align(texts)
                pairs, times, sizes = x.links()
                place, known = frequent.find(pairs)
                found = times * known
                n, best = (frequent.values[c][place] if len(frequent.keys) else place for c in ("n", "best"))
                per_link = lambda values, ends=_offsets(sizes): x.per_text(np.diff(_offsets(values)[ends]))
                counts = [x.per_text(x.per_part(x.a_groups)), x.per_text(x.per_part(x.b_groups)), x.per_text(x.part_groups),
                          per_link(times), per_link(found * best), per_link(found * n)]
                strings = shown.parts(x)
                spelled = ["".join(map(strings.__getitem__, x.parts[i:j].tolist()))[:-1] for i, j in zip(x.bounds[:-1], x.bounds[1:], strict=True)]
                digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in spelled]
                other, others = np.flatnonzero(~known), np.diff(_offsets(~known)[_offsets(sizes)])
                rows = other[_runs(_offsets(others)[x.parts], others[x.parts])]
                left = pa.ListArray.from_arrays(pa.array(_offsets(x.per_text(others)), pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(pairs[rows], pa.int64()), pa.array(times[rows], pa.int64())], fields=[pa.field(*f) for f in fields]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests), left],
                                                 names=["doc_id", *numbers, "groups_sha256", "rest_keys"])

    schema = f"doc_id bigint, {', '.join(f'{c} bigint' for c in numbers)}, groups_sha256 string, rest_keys array<struct<key: bigint, times: bigint>>"
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
    rows = stored(rows.withColumn("row_id", F.monotonically_increasing_id()), "aligned-texts")
    return add_rest(rows, rest, {"n_best": F.col("times") * F.col("best"), "count_sum": F.col("times") * F.col("n")})


def run_link_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alignment of every document, with the tokenizer files in $TOKENIZER_DIR."""
    return link_digests(read_table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"])
