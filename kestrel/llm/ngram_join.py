"""Near-duplicate texts by a size-aware heavy-light join on their word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches the
threshold.  Small ("light") sets find partners by enumerating their subsets of
the size that two similar sets must share; large ("heavy") sets scan the
inverted lists of their rarest shingles, enough of them that no partner is
missed.  Which sets are small is decided by what either way costs.

Candidates are not paired with each other: the members of a list are first
compared with the list's smallest id, and only members that this leaves in
different classes are compared further, unless the triangle inequality of the
Jaccard distance rules the pair out.  So a large group of near copies costs in
proportion to its size, and no link between classes is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.shingles import WordHasher, mix, shingle_sets
from kestrel.operators.stored import stored
from kestrel.sources.files import read_table

#: Shingles are counted in this many cells (a power of two), whatever the size of the corpus.
COUNT_BITS = 18
#: Documents whose sets are wanted are marked in 64 << WANTED_BITS cells: 2 MB for a corpus of any size.
WANTED_BITS = 18
#: Texts of one hub that are compared with each other in one task at a time.
BLOCK_ROWS = 1024
#: Texts whose shingles a task holds at a time.
SLICE_ROWS = 512
#: A candidate found through an inverted list costs as much as this many shuffled keys:
#: both sets must be fetched and intersected.
CANDIDATE_COST = 100


def overlap_needed(a: int, b: int, percent: int) -> int:
    """Fewest shared elements with which sets of sizes a and b reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(n: int, percent: int) -> list[int]:
    """Overlaps that a set of n elements may need with any partner."""
    partners = range(-(-percent * n // 100), 100 * n // percent + 1)
    return sorted({k for b in partners if (k := overlap_needed(n, b, percent)) <= min(n, b)})


def prefix_length(n: int, percent: int) -> int:
    """So many of a set's shingles, taken in one global order, that similar sets share one."""
    return n + 1 + (-percent * n // 100)


def light_limit(percent: int) -> int:
    """The smallest set size for which enumerating subsets costs more than scanning lists."""
    n = 1
    while sum(comb(n, k) for k in subset_sizes(n, percent)) <= prefix_length(n, percent) + CANDIDATE_COST:
        n += 1
    return n


@cache
def _choices(n: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(n), k)))


def _ids_and_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Iterator[np.ndarray]]]:
    hasher = WordHasher()
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            yield part.column(0), shingle_sets(part.column(1), hasher)


def _bins(s: np.ndarray) -> bytes:
    """How many of a set's shingles fall into each of about n / 3 equal ranges of hashes."""
    width = max(1, len(s).bit_length() - 2)
    counts = np.bincount((s >> np.uint64(64 - width)).astype(np.int64), minlength=1 << width)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _most_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An upper bound of two sets' overlap: the sum over ranges of the smaller count."""
    for batch in batches:
        most = []
        for one, two in zip(batch.column("bins_a"), batch.column("bins_b"), strict=True):
            x, y = sorted((np.frombuffer(v.as_py(), np.uint8).astype(np.int64) for v in (one, two)), key=len)
            full = max(x.max(), y.max()) == 255  # a full counter says nothing
            most.append(1 << 40 if full else int(np.minimum(x, y.reshape(len(x), -1).sum(axis=1)).sum()))
        ids_and_sizes = [batch.column(c) for c in ("a", "b", "n_a", "n_b")]
        yield pa.RecordBatch.from_arrays([*ids_and_sizes, pa.array(most, pa.int64())], names=["a", "b", "n_a", "n_b", "most"])


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text (id, set size, 128-bit set key) and, at the end, the task's cell counts."""
    names = ["doc_id", "n", "key_a", "key_b", "cell", "seen", "bins"]
    cells = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    for ids, sets in _ids_and_texts(batches):
        rows, bins = np.zeros((3, len(ids)), dtype=np.int64), []
        for i, s in enumerate(sets):
            rows[:, i] = (len(s), np.add.reduce(mix(s + np.uint64(1))).astype(np.int64),
                          np.bitwise_xor.reduce(mix(s ^ np.uint64(0x5DEECE66D))).astype(np.int64))
            np.add.at(cells, s >> np.uint64(64 - COUNT_BITS), 1)
            bins.append(_bins(s))
        none = pa.nulls(len(ids), pa.int64())
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, rows), none, none, pa.array(bins, pa.binary())], names=names)
    used = np.flatnonzero(cells)
    none = pa.nulls(len(used), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(used), pa.array(cells[used]),
                                      pa.nulls(len(used), pa.binary())], names=names)


def _keys(levels: np.ndarray, percent: int):
    """Maps texts to (doc_id, n, keys): prefix shingles, and subset hashes of light sets."""
    limit = light_limit(percent)

    def keys_of(s: np.ndarray) -> np.ndarray:
        n, parts = len(s), []
        if n < limit:
            mixed = mix(s)
            parts += [mix(mixed[_choices(n, k)].sum(axis=1, dtype=np.uint64) + np.uint64(k)) for k in subset_sizes(n, percent)]
        if n * 100 >= limit * percent:
            rare_first = np.argsort(levels[s >> np.uint64(64 - COUNT_BITS)], kind="stable")
            parts.append(s[rare_first[:prefix_length(n, percent)]])
        return np.concatenate(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _ids_and_texts(batches):
            sizes, keys = [], []
            for s in sets:
                sizes.append(len(s))
                keys.append(keys_of(s).view(np.int64) if len(s) else np.empty(0, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), _lists(keys)], names=["doc_id", "n", "keys"])

    return run


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *rows])))


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, doc_id, n) in order: every member of a list but its first, with that first one as hub."""
    names = ["key", "doc_id", "n", "hub", "hub_n"]
    last = np.empty((3, 0), dtype=np.int64)  # the current list's key, hub and hub size
    for batch in batches:
        rows = np.concatenate([last, np.array([batch.column(c).to_numpy() for c in names[:3]])], axis=1)
        first = np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])
        start = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        found = np.concatenate([rows, rows[1:, start]])[:, ~first]
        last = rows[:, start[-1:]]
        if len(batch):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=names)


def _sets(wanted: np.ndarray):
    """The shingle sets of texts whose id's cell is marked in ``wanted``."""
    def marked(ids: np.ndarray) -> np.ndarray:
        cells = ids % (64 * len(wanted))
        return (wanted[cells >> 6] >> (cells & 63) & 1).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (b.filter(pa.array(marked(b.column(0).to_numpy()))) for b in batches)
        for ids, sets in _ids_and_texts(chosen):
            yield pa.RecordBatch.from_arrays([ids, _lists([s.view(np.int64) for s in sets])], names=["doc_id", "shingles"])

    return run


def _similar_size(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _bounded(pairs: DataFrame, bins: DataFrame) -> DataFrame:
    """(a, b, n_a, n_b, most): each pair with its set sizes and the most shingles that it can share."""
    for end in ("a", "b"):
        pairs = pairs.join(bins.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("bins").alias(f"bins_{end}")), end)
    return pairs.mapInArrow(_most_shared, "a long, b long, n_a long, n_b long, most long")


def _reaches(shared: str, united: str, percent: int) -> Column:
    return F.expr(f"100 * ({shared}) >= {percent} * ({united})")


def _compare(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a, b, shared, united): the exact sizes of each pair's intersection and union.

    Only texts named in a pair are turned into sets: a bitmap of fixed size tells
    nearly all others apart before anything is shuffled, and the join drops the rest.
    """
    ends = stored(pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id")), "pair-ends")
    cell = F.pmod("doc_id", F.lit(64 << WANTED_BITS))
    words = (ends.groupBy(F.shiftrightunsigned(cell, 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(doc_id, 64) as int))")).alias("bits"))
             .toPandas())  # at most 2 ** WANTED_BITS rows
    wanted = np.zeros(1 << WANTED_BITS, dtype=np.int64)
    wanted[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    sets = texts.where("doc_id IS NOT NULL").mapInArrow(_sets(wanted), "doc_id long, shingles array<long>")
    of = lambda end: F.first(F.when(F.col("doc_id") == F.col(end), F.col("shingles")), ignorenulls=True)
    both = ends.join(sets, "doc_id").groupBy("a", "b").agg(of("a").alias("sa"), of("b").alias("sb"))
    both = both.select("a", "b", F.size(F.array_intersect("sa", "sb")).alias("shared"), (F.size("sa") + F.size("sb")).alias("total"))
    return both.select("a", "b", "shared", (F.col("total") - F.col("shared")).alias("united"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           percent: int = 80) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id.

    Texts link when 100 * shared shingles >= ``percent`` * united shingles;
    component_id is the smallest id reachable by links, itself included.  A null
    text or one without words has no shingles and links with nothing.  A row
    without an id has no component and links with nothing.  Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profile = stored(texts.mapInArrow(_profile, "doc_id long, n long, key_a long, key_b long, cell long, seen long, bins binary"),
                     "shingle-profile")
    counts = (profile.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("seen").alias("seen"))
              .toPandas())  # at most 2 ** COUNT_BITS rows
    levels = np.zeros(1 << COUNT_BITS, dtype=np.uint8)
    levels[counts["cell"].to_numpy(np.int64)] = 4 * np.log2(np.maximum(counts["seen"].to_numpy(np.float64), 1))
    bins = profile.where("doc_id IS NOT NULL").select("doc_id", "n", "bins")
    profile = profile.where("cell IS NULL").drop("cell", "seen", "bins")

    # Texts with one and the same set are represented by their smallest id.
    same = ["key_a", "key_b", "n"]
    repeated = stored(profile.where("n > 0 AND doc_id IS NOT NULL").groupBy(*same)
                      .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                      .where("copies > 1").drop("copies"), "equal-sets")
    copies = stored(profile.join(repeated, same).where("doc_id > first_id").select("doc_id"), "set-copies")

    postings = (texts.where("doc_id IS NOT NULL")
                .mapInArrow(_keys(levels, percent), "doc_id long, n long, keys array<long>")
                .join(copies, "doc_id", "left_anti")
                .select(F.explode("keys").alias("key"), "doc_id", "n"))
    members = stored(postings.repartition("key").sortWithinPartitions("key", "doc_id")
                     .mapInArrow(_list_members, "key long, doc_id long, n long, hub long, hub_n long"), "list-members")

    pairs = members.where(_similar_size(F.col("n"), F.col("hub_n"), percent)) \
        .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    bounds = stored(_bounded(pairs, bins), "hub-pair-bounds")
    possible = _reaches("most", "n_a + n_b - most", percent)
    linked = _reaches("shared", "united", percent)
    compared = stored(_compare(texts, bounds.where(possible)), "hub-pairs")
    links = compared.where(linked).select("a", "b")
    classes = connected_components(links, "a", "b")

    # First the likeliest pair of any two classes, which joins most of them; then every pair still between classes.
    rest = stored(_unsettled_pairs(members, bounds, compared, classes, bins, percent), "unsettled-pairs")
    likeliest = (_between_classes(rest, classes).groupBy("class_a", "class_b")
                 .agg(F.max_by(F.struct("a", "b"), "most").alias("pair")).select("pair.a", "pair.b"))
    links = links.union(stored(_compare(texts, likeliest).where(linked).select("a", "b"), "likeliest-links"))
    last = _between_classes(rest, connected_components(links, "a", "b"))
    links = links.union(stored(_compare(texts, last).where(linked).select("a", "b"), "last-links"))
    classes = connected_components(links, "a", "b")

    rooted = profile.join(repeated, same, "left").withColumn("id", F.coalesce("first_id", "doc_id"))
    return (rooted.join(classes, "id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def _between_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose texts are in different classes, with the smaller class as class_a."""
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("id").alias(end), F.col("component_id").alias(f"c_{end}")), end, "left")
    c_a, c_b = F.coalesce("c_a", "a"), F.coalesce("c_b", "b")
    return pairs.where(c_a != c_b).select("a", "b", "most", F.least(c_a, c_b).alias("class_a"), F.greatest(c_a, c_b).alias("class_b"))


def _possible_pairs(percent: int):
    """For two blocks of one hub's texts: (a, b, most) of each pair that may be similar but is not in one class yet."""
    far = 1 - percent / 100 + 1e-9

    def run(asking: pa.Table, members: pa.Table) -> pa.Table:
        pairs = [np.empty((3, 0), dtype=np.int64)]
        if len(asking) and len(members):
            ids, n, classes, low, high = (members.column(c).to_numpy() for c in ("doc_id", "n", "class", "low", "high"))
            bins = [np.frombuffer(x, np.uint8) for x in members.column("bins").to_pylist()]
            widths = np.array([len(x) for x in bins])
            stacks = {w: np.stack([x for x in bins if len(x) == w]).astype(np.int64) for w in set(widths.tolist())}
            place = np.zeros(len(ids), dtype=np.int64)
            for w in stacks:
                place[widths == w] = np.arange((widths == w).sum())
            for row in asking.to_pylist():
                fits = ((classes != row["class"]) & (np.minimum(n, row["n"]) * 100 >= np.maximum(n, row["n"]) * percent)
                        & ((low <= far) | (ids > row["doc_id"])) & (row["low"] - high <= far) & (low - row["high"] <= far))
                own = np.frombuffer(row["bins"], np.uint8).astype(np.int64)
                for w, stack in stacks.items():
                    if len(chosen := np.flatnonzero(fits & (widths == w))):
                        width = min(w, len(own))
                        theirs, mine = stack[place[chosen]], own.reshape(width, -1)
                        full = (theirs.max(axis=1) == 255) | (own.max() == 255)  # a full counter says nothing
                        most = np.minimum(theirs.reshape(len(chosen), width, -1).sum(axis=2), mine.sum(axis=1)).sum(axis=1)
                        may = full | (most * 100 >= (n[chosen] + row["n"] - most) * percent)
                        pairs.append(np.stack([np.full(may.sum(), row["doc_id"]), ids[chosen[may]], most[may]]))
        return pa.table(dict(zip(("a", "b", "most"), np.concatenate(pairs, axis=1), strict=True)))

    return run


def _unsettled_pairs(members: DataFrame, bounds: DataFrame, compared: DataFrame, classes: DataFrame, bins: DataFrame,
                     percent: int) -> DataFrame:
    """Pairs (a, b, most) of texts with a common hub, still in different classes, that may yet be similar.

    Each text's distance from the hub is known exactly (low = high) or has a
    lower bound (high = 1).  The Jaccard distance obeys the triangle inequality:
    texts whose distances from the hub differ by more than the largest linking
    distance can't link.  Only texts that didn't link with the hub ask for
    partners.  A hub's texts are compared in blocks, so no task holds all of a
    large group, and only pairs that pass all bounds become rows.
    """
    measured = (bounds.join(compared, ["a", "b"], "left")
                .select(F.col("a").alias("doc_id"), F.col("b").alias("hub"), (1 - F.col("shared") / F.col("united")).alias("exact"),
                        (1 - F.col("most") / (F.col("n_a") + F.col("n_b") - F.col("most"))).alias("bound")))
    by_size = 1 - F.least("n", "hub_n") / F.greatest("n", "hub_n")
    placed = (members.select("hub", "hub_n", "doc_id", "n").distinct().join(measured, ["doc_id", "hub"], "left")
              .join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("hub", "doc_id", "n", F.coalesce("component_id", "doc_id").alias("class"),
                      F.coalesce("exact", "bound", by_size).alias("low"), F.coalesce("exact", F.lit(1.0)).alias("high")))
    placed = stored(placed, "placed-members")
    outside = F.col("low") > 1 - percent / 100
    blocks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    hubs = (placed.groupBy("hub").agg(F.count(F.lit(1)).alias("texts"), F.count_if(outside).alias("askers"),
                                      F.min("class").alias("c1"), F.max("class").alias("c2"))
            .where("askers > 0 AND c1 != c2").select("hub", blocks(F.col("askers")).alias("ask_blocks"), blocks(F.col("texts")).alias("blocks")))
    grouped = stored(placed.join(stored(hubs, "open-hubs"), "hub").join(bins.select("doc_id", "bins"), "doc_id"), "open-members")
    block = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = grouped.where(outside).withColumn("x", block("ask_blocks")).withColumn("y", every("blocks"))
    answering = grouped.withColumn("y", block("blocks")).withColumn("x", every("ask_blocks"))
    return (asking.groupBy("hub", "x", "y").cogroup(answering.groupBy("hub", "x", "y"))
            .applyInArrow(_possible_pairs(percent), "a long, b long, most long").distinct())


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; all columns stay."""
    gone = (near_duplicate_classes(docs, percent=percent)
            .where("doc_id > component_id").select("doc_id"))
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def run_near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents table: five-word shingles, similarity 0.8 or more."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"))
