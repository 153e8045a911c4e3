"""Point-in-range joins without a nested loop.

Spark plans ``point BETWEEN start AND end`` as a nested-loop join.  Here each
range is expanded into the fixed-width buckets it touches and every point gets
its single bucket, so the join becomes an equi-join on the bucket with the
``BETWEEN`` kept as a residual condition.  A point has exactly one bucket, so no
match is produced twice; the expansion adds at most one row per bucket of the
key space for disjoint ranges (65,536 rows for IPv4 with the default 16-bit
bucket), which bounds the size of the range side independently of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.operators.sizing import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from kestrel.operators.stored import stored

BUCKET_BITS = 16


def bucket_of(value: Column, bits: int = BUCKET_BITS) -> Column:
    return F.shiftright(value, bits)


def expand_ranges(ranges: DataFrame, start: str, end: str, bits: int = BUCKET_BITS,
                  max_value: int | None = None) -> DataFrame:
    """One row per (range, bucket touched), in a ``_bucket`` column.

    ``max_value`` clamps the upper bound so that ranges reaching past the key
    space do not expand into buckets no point can occupy.
    """
    hi = F.col(end) if max_value is None else F.least(F.col(end), F.lit(max_value))
    return ranges.withColumn(
        "_bucket", F.explode(F.sequence(bucket_of(F.col(start), bits), bucket_of(hi, bits))))


def range_join(points: DataFrame, point: str, ranges: DataFrame, start: str, end: str,
               how: str = "inner", bits: int = BUCKET_BITS, max_value: int | None = None,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join each point to every range with ``start <= point <= end``.

    ``how`` is ``inner`` (points without a range drop out) or ``left`` (they are
    kept once, with null range columns).  With overlapping ranges a point joins
    each range containing it.  The range side is broadcast when its expansion is
    proven small; otherwise both sides shuffle on the bucket and adaptive
    execution splits a skewed bucket.
    """
    expanded = expand_ranges(ranges, start, end, bits, max_value)
    expanded = bounded_broadcast(expanded, broadcast_rows)
    keyed = points.withColumn("_pbucket", bucket_of(F.col(point), bits))
    cond = ((keyed["_pbucket"] == expanded["_bucket"])
            & (keyed[point] >= expanded[start]) & (keyed[point] <= expanded[end]))
    return keyed.join(expanded, cond, how).drop("_pbucket", "_bucket")


def range_lookup(points: DataFrame, point: str, ranges: DataFrame, start: str, end: str,
                 label: str, default: str, bits: int = BUCKET_BITS,
                 max_value: int | None = None,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Give every point exactly one ``label``: that of its range, else ``default``.

    The ranges must not overlap (check with :func:`find_overlaps`); then each
    point matches at most one range and the row count is preserved.
    """
    labels = ranges.select(F.col(start).alias("_lo"), F.col(end).alias("_hi"),
                           F.col(label).alias("_label"))
    joined = range_join(points, point, labels, "_lo", "_hi", "left", bits, max_value,
                        broadcast_rows)
    out_cols = [c for c in points.columns if c != label]
    return joined.select(*[joined[c] for c in out_cols],
                         F.coalesce(F.col("_label"), F.lit(default)).alias(label))


def overlap_join(left: DataFrame, left_range: tuple[str, str], right: DataFrame, right_range: tuple[str, str], width: int) -> DataFrame:
    """Inner join of every two rows whose closed ranges share a value.

    Both sides are expanded into the buckets of ``width`` values that they touch
    and meet there.  A pair counts only in the bucket where the later of its two
    ranges begins, so it appears once however far both reach.  Column names must differ.
    """
    begins = [F.floor(F.col(start) / width) for start, _ in (left_range, right_range)]
    sides = [df.withColumn(name, F.explode(F.sequence(begin, F.floor(F.col(end) / width))))
             for df, name, begin, (_, end) in ((left, "_lb", begins[0], left_range), (right, "_rb", begins[1], right_range))]
    meet = ((F.col("_lb") == F.col("_rb")) & (F.col("_lb") == F.greatest(*begins))
            & (F.col(left_range[0]) <= F.col(right_range[1])) & (F.col(right_range[0]) <= F.col(left_range[1])))
    return sides[0].join(sides[1], meet).drop("_lb", "_rb")


def _numbered(ranges: DataFrame, start: str, end: str) -> DataFrame:
    return (ranges.select(F.col(start).alias("s"), F.col(end).alias("e"))
            .withColumn("rid", F.monotonically_increasing_id()))


def _overlap_suspects(numbered: DataFrame, bkt):
    touched = numbered.withColumn("_bucket", F.explode(F.sequence(bkt(F.col("s")), bkt(F.col("e")))))
    before = (Window.partitionBy("_bucket").orderBy("s", "e", "rid")
              .rowsBetween(Window.unboundedPreceding, -1))
    suspects = (touched.withColumn("_prev_max", F.max("e").over(before))
                .where((F.col("_bucket") == bkt(F.col("s"))) & (F.col("s") <= F.col("_prev_max")))
                .select(F.col("rid").alias("b_rid"), F.col("s").alias("b_start"),
                        F.col("e").alias("b_end"), F.col("_bucket").alias("b_bucket")))
    return touched, suspects


def _bucketer(bits: int, max_value: int | None):
    def bkt(c: Column) -> Column:
        b = bucket_of(c, bits)
        return b if max_value is None else F.least(b, F.lit((max_value >> bits) + 1))
    return bkt


def find_overlaps(ranges: DataFrame, start: str = "start_num", end: str = "end_num",
                  bits: int = BUCKET_BITS, max_value: int | None = None) -> DataFrame:
    """Every unordered pair of ranges that share at least one value.

    Returns ``a_start, a_end, b_start, b_end`` with ``a`` the range with the
    smaller start (then the smaller end).  If ``a`` and ``b`` overlap with
    ``a`` ordered first, ``b.start`` lies inside ``a``, so ``a`` touches the
    bucket of ``b.start``.  Step one marks, inside each bucket, the ranges
    starting there whose start is not above the running maximum end of the
    ranges ordered before them; only those suspects are joined back to the
    ranges of their bucket.  Nothing is compared across buckets and only true
    overlaps are emitted.  Values above ``max_value`` share one final bucket, so
    unbounded ranges do not expand without limit.
    """
    bkt = _bucketer(bits, max_value)
    # Stored once, because numbers given after a shuffle may differ each time they are computed.
    touched, suspects = _overlap_suspects(stored(_numbered(ranges, start, end), "numbered-ranges"), bkt)
    a = touched.select(F.col("rid").alias("a_rid"), F.col("s").alias("a_start"),
                       F.col("e").alias("a_end"), F.col("_bucket").alias("a_bucket"))
    pairs = suspects.join(
        a, (a["a_bucket"] == suspects["b_bucket"]) & (a["a_rid"] != suspects["b_rid"])
        & (a["a_start"] <= suspects["b_start"]) & (a["a_end"] >= suspects["b_start"]))
    # Ranges with equal starts are found from both sides; keep the ordered one.
    keep = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (
            (F.col("a_end") < F.col("b_end"))
            | ((F.col("a_end") == F.col("b_end")) & (F.col("a_rid") < F.col("b_rid")))))
    return pairs.where(keep).select("a_start", "a_end", "b_start", "b_end")


def assert_no_overlaps(ranges: DataFrame, start: str = "start_num", end: str = "end_num",
                       max_value: int | None = None) -> None:
    """Stop a lookup job when two ranges overlap (a point would get two labels).

    Only the per-bucket scan runs; the pairs are listed when a suspect exists.
    """
    _, suspects = _overlap_suspects(_numbered(ranges, start, end), _bucketer(BUCKET_BITS, max_value))
    if suspects.isEmpty():
        return
    sample = find_overlaps(ranges, start, end, max_value=max_value).limit(5).collect()
    if sample:
        shown = ", ".join(f"[{r.a_start},{r.a_end}]~[{r.b_start},{r.b_end}]" for r in sample)
        raise ValueError(f"overlapping ranges, lookup refused: {shown}")
