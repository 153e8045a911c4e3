"""Near-duplicate embeddings: small-world graphs per shard, searched by every vector.

Vectors are dealt into parts.  Each part gets a graph of its own, and each pair
of parts is one task, in which the vectors of one search the graph of the other.
Searches widen until an audit against an exact scan passes, every link found is
verified by its cosine in double precision, and the links are united into
components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.hnsw import BATCH, NEIGHBOURS, Hnsw
from kestrel.operators.stored import stored
from kestrel.sources.files import read_table

#: Least number of parts to deal vectors into, and the most components that a part's vectors
#: should hold together: 512 MB in double precision, whatever the length of a vector.
PARTS, PART_COMPONENTS = 8, 1 << 26
FIRST_BEAM = 32
#: Vectors that each step of a walk looks at.
LINKS = 2 * NEIGHBOURS
AUDIT_QUERIES, AUDIT_RECALL = 64, 0.99


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(part: pa.Table) -> pa.Table:
    """A part's vectors in the order of its graph, each with its links."""
    graph = Hnsw(_matrix(part.column("embedding")))
    links = pa.array([graph.links_of(i) for i in range(len(part))], pa.list_(pa.int32()))
    return (part.take(pa.array(graph.order)).append_column("at", pa.array(np.arange(len(part)), pa.int64()))
            .append_column("links", links).select(["part", "dims", "at", "vec_id", "copies", "embedding", "links"]))


class _Shard:
    """One part's graph with its exact vectors."""

    def __init__(self, rows: pa.Table, threshold: float) -> None:
        self.vectors, self.threshold = _matrix(rows.column("embedding")), threshold
        self.graph = Hnsw.restore(self.vectors, [x.values.to_numpy() for x in rows.column("links")])

    def scan(self, queries: np.ndarray) -> np.ndarray:
        return queries @ self.vectors.T >= self.threshold

    def walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(links as a mask, which queries' beams held nothing but links and so may have missed some)."""
        found = self.graph.search(queries, beam)
        near = (np.einsum("bmd,bd->bm", self.vectors[found], queries) >= self.threshold) & (found >= 0)
        mask = np.zeros((len(queries), len(self.vectors)), dtype=bool)
        row, slot = np.nonzero(near)
        mask[row, found[row, slot]] = True
        return mask, near.all(axis=1)

    def links(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """All links of the queries; a beam that fills up is widened, at last to the whole shard."""
        if beam * LINKS >= len(self.vectors):  # such a walk looks at as many vectors as a scan
            return self.scan(queries)
        mask, full = self.walk(queries, beam)
        if full.any():
            mask[full] = self.links(queries[full], beam * 4)
        return mask

    def audited_beam(self, queries: np.ndarray) -> int:
        """The first beam with which a spread of queries and of the shard's own vectors finds its links."""
        spread = lambda v: v[::max(1, len(v) // AUDIT_QUERIES)][:AUDIT_QUERIES]
        sample = np.concatenate([spread(queries), spread(self.vectors)])
        true, beam = self.scan(sample), FIRST_BEAM
        while beam * LINKS < len(self.vectors) and (self.links(sample, beam) & true).sum() < AUDIT_RECALL * true.sum():
            beam *= 2
        return beam


def _search(threshold: float):
    """For a part's vectors and a shard: (vec_id, near_id, n), links counted and joined into as few rows as connect them."""
    def run(queries: pa.Table, shard_rows: pa.Table) -> pa.Table:
        out = {"vec_id": [], "near_id": [], "n": []}
        if len(queries) and len(shard_rows):
            shard_rows = shard_rows.sort_by("at")
            shard, ids = _Shard(shard_rows, threshold), shard_rows.column("vec_id").to_numpy()
            copies, own = shard_rows.column("copies").to_numpy(), queries.column("vec_id").to_numpy()
            vectors, root = _matrix(queries.column("embedding")), np.arange(len(ids))
            beam = shard.audited_beam(vectors)
            linked = []
            for at in range(0, len(own), BATCH):
                mask = shard.links(vectors[at:at + BATCH], beam) & (ids[None, :] != own[at:at + BATCH, None])
                for row in np.flatnonzero(mask.any(axis=1)):
                    hits = np.flatnonzero(mask[row])
                    roots = np.unique(root[hits])
                    if len(roots) > 1:
                        root[np.isin(root, roots)] = roots[0]
                    linked.append((at + row, hits[0], copies[hits].sum()))
            joined = np.flatnonzero(root != np.arange(len(ids)))
            if linked:
                row, hit, n = np.array(linked).T
                out = {"vec_id": np.concatenate([own[row], ids[joined]]), "near_id": np.concatenate([ids[root[hit]], ids[root[joined]]]),
                       "n": np.concatenate([n, np.zeros(len(joined), dtype=np.int64)])}
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    return run


def _comparable(vector: Column) -> Column:
    """True for vectors with a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per input row: vec_id, n_links, component_id, kept.

    Vectors link when their cosine reaches ``threshold``; n_links counts the
    other vectors linked directly, component_id is the smallest id reachable by
    links, itself included, and only that vector is kept.  Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing,
    and neither do vectors of different lengths.  Rows without an id have no
    component and are kept.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = F.col("vec_id").isNotNull() & _comparable(F.col("embedding"))
    # Equal vectors are searched once, with their number.
    distinct = stored(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
                      "distinct-vectors")
    components = distinct.agg(F.sum(F.size("embedding"))).first()[0] or 0
    parts = max(PARTS, -(-components // PART_COMPONENTS))
    dealt = distinct.select(F.pmod(F.xxhash64("first_id"), F.lit(parts)).cast("int").alias("part"), F.size("embedding").alias("dims"),
                            F.col("first_id").alias("vec_id"), "copies", "embedding")
    element = distinct.schema["embedding"].dataType.simpleString()
    shards = stored(dealt.groupBy("dims", "part").applyInArrow(
        _build, f"part int, dims int, at long, vec_id long, copies long, embedding {element}, links array<int>"), "vector-graphs")

    others = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asking = dealt.withColumn("shard", others).groupBy("dims", "part", "shard")
    answering = shards.withColumnRenamed("part", "shard").withColumn("part", others).groupBy("dims", "part", "shard")
    found = stored(asking.cogroup(answering).applyInArrow(_search(threshold), "vec_id long, near_id long, n long"), "vector-links")

    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n")).withColumnRenamed("vec_id", "first_id")
    classes = connected_components(found.where("vec_id != near_id").select("vec_id", "near_id"), "vec_id", "near_id")
    known = stored(distinct.join(counts, "first_id", "left").join(classes.withColumnRenamed("id", "first_id"), "first_id", "left")
                   .select("embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                           F.coalesce("component_id", "first_id").alias("component_id")), "vector-classes")
    placed = rows.where(usable).join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return placed.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of the embeddings table: cosine 0.9 or more, whatever the labels."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
