"""Near-duplicate vectors by a neighbour graph refined with NN-descent.

Equal vectors form one class. Each class starts with a few neighbours that lie
beside it when vectors are sorted by random hyperplane signatures. In every
round the neighbours of a vector are compared with one another. Every edge of
at least the threshold is kept and links vectors into components; of the
others each vector keeps its best ones. A fixed sample of vectors is compared
with all rows, and rounds go on, each with new signatures and longer lists,
until the components hold ``RECALL`` of those links. As the reach along the
signatures doubles, it covers all pairs in the end.

Where a neighbour list is saturated (all of it over the threshold), it is
enlarged to the vector's whole component. Members within half the threshold
angle of the component's first vector are all linked with one another by the
triangle inequality and need no comparison; the others are compared with the
whole component, in blocks. No group, however large, meets in one task.

Vectors that are NULL, zero, or hold NULL or non-finite components are linked
with nothing. Every row is a vector of its own, also a repeated one. Only
vectors of equal length are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.llm import storage
from barkit.llm.components import components
from barkit.llm.vectors import all_finite

THRESHOLD = 0.95
NEIGHBOURS = 6
TABLES = 12
BITS = 62
RUN_ROWS = 1024
FIRST_REACH = 2
AUDITED = 1024
RECALL = 0.97
ROUNDING = 1e-9
BLOCK = 256


def unit_rows(lists: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_length(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose lists have equal length."""
    sizes = batch.column(column).value_lengths().to_numpy()
    for size in np.unique(sizes):
        yield batch.filter(pa.array(sizes == size))


def usable(v: Column) -> Column:
    """Whether a vector can be linked: all numbers, not all of them 0."""
    return all_finite(v) & F.exists(v, lambda x: x != 0)


def classes_of(vectors: DataFrame) -> DataFrame:
    """(node, vec_id, n_rows, v): one row per distinct usable vector."""
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", v.alias("v")).where(usable(v))
    return rows.groupBy(F.xxhash64("v").alias("node")).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n_rows"), F.first("v").alias("v"))


def signature_order(nodes: DataFrame, number: int) -> DataFrame:
    """(node, place): the vectors sorted by each of ``TABLES`` random
    signatures, one order after the other. Only equal signatures are in random
    order. Every ``number`` has signatures of its own."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_length(whole, "v"):
                rows = unit_rows(batch.column("v"))
                planes = np.random.default_rng((rows.shape[1], number)).normal(size=(TABLES, rows.shape[1], BITS))
                for table in range(TABLES):
                    codes = (rows @ planes[table] > 0) @ (1 << np.arange(BITS, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("node"), pa.array(np.full(len(rows), number * TABLES + table, np.int32)), pa.array(codes)], ["node", "number", "code"]
                    )

    signed = storage.stored(nodes.select("node", "v").mapInArrow(sign, "node long, number int, code long"), "signatures")
    ordered = signed.orderBy("number", "code", F.xxhash64("node", "number"))
    # the id holds the sorted partition in its upper bits and the row's place there in the lower 33
    ordered = storage.stored(ordered.select("node", F.monotonically_increasing_id().alias("id")), "signature-order")
    part, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("part", before.alias("before")))
    return ordered.withColumn("part", part).join(starts, "part").select("node", (F.col("before") + place).alias("place"))


def first_neighbours(nodes: DataFrame, number: int, reach: int) -> DataFrame:
    """Pairs (a, b) that lie at most ``reach`` places apart under a random
    signature. The order is cut into runs of equal length, however the vectors
    are spread; each run also sees the first ``reach`` rows of the next."""
    length = max(RUN_ROWS, reach)
    run = F.floor(F.col("place") / length)
    runs = F.when(F.col("place") % length < reach, F.array(run, run - 1)).otherwise(F.array(run))
    seen = signature_order(nodes, number).select("node", "place", run.alias("own"), F.explode(runs).alias("run"))
    w = Window.partitionBy("run").orderBy("place").rowsBetween(1, reach)
    beside = seen.withColumn("beside", F.collect_list("node").over(w)).where("run = own").select("node", F.explode("beside").alias("b"))
    return beside.where("node <> b").select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()


def compared(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The cosine of each pair."""

    def cosine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_length(whole, "v"):
                near = (unit_rows(batch.column("v")) * unit_rows(batch.column("w"))).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(near)], ["a", "b", "near"])

    left, right = nodes.select(F.col("node").alias("a"), "v"), nodes.select(F.col("node").alias("b"), F.col("v").alias("w"))
    both = pairs.join(left, "a").join(right, "b").where("size(v) = size(w)").select("a", "b", "v", "w")
    return both.mapInArrow(cosine, "a long, b long, near double")


def best(edges: DataFrame, threshold: float, length: int) -> DataFrame:
    """All links, and of the other edges those among the best of either end."""
    links, others = edges.where(F.col("near") >= threshold), edges.where(F.col("near") < threshold)
    ends = others.select("a", "b", "near", F.explode(F.array("a", "b")).alias("owner"))
    rank = F.row_number().over(Window.partitionBy("owner").orderBy(F.desc("near"), "a", "b"))
    return links.unionByName(ends.withColumn("rank", rank).where(F.col("rank") <= length).select("a", "b", "near").distinct())


def refined(edges: DataFrame, nodes: DataFrame, threshold: float, length: int) -> DataFrame:
    """One round: compare each vector's neighbours with one another. A vector
    brings its ``length`` best links and as many other neighbours, so that a crowd of
    links does not keep it from meeting vectors of other groups."""

    def among(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ids, lists in zip(batch.column("ids"), batch.column("vs")):
                ids = ids.values.to_numpy()
                rows = unit_rows(lists.values)
                i, j = np.triu_indices(len(ids), 1)
                found.append((ids[i], ids[j], (rows @ rows.T)[i, j]))
            a, b, near = (np.concatenate([f[k] for f in found]) for k in range(3)) if found else (np.zeros(0, np.int64),) * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(near.astype(np.float64))], ["a", "b", "near"]
            )

    ends = edges.select(F.explode(F.array(F.struct("a", "b", "near"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "near"))).alias("e")).select("e.*")
    rank = F.row_number().over(Window.partitionBy("a", F.col("near") >= threshold).orderBy(F.desc("near"), "b"))
    # only these lists are bounded: links they leave out stay edges and join components
    lists = ends.withColumn("rank", rank).where(F.col("rank") <= length)
    held = lists.join(nodes.select(F.col("node").alias("b"), "v"), "b").groupBy("a", F.size("v")).agg(F.collect_list("b").alias("ids"), F.collect_list("v").alias("vs"))
    pairs = held.select("ids", "vs").mapInArrow(among, "a long, b long, near double")
    return best(storage.stored(edges.unionByName(pairs).groupBy("a", "b").agg(F.max("near").alias("near")), "compared-pairs"), threshold, length)


def true_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """All links of a bounded sample of vectors, by comparison with every row."""
    sample = nodes.orderBy(F.xxhash64("node")).limit(AUDITED).select("node", "v").toArrow().combine_chunks()
    groups = {}
    for batch in sample.to_batches():
        for part in by_length(batch, "v"):
            rows = unit_rows(part.column("v"))
            groups[rows.shape[1]] = part.column("node").to_numpy(), rows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_length(whole, "v"):
                rows = unit_rows(batch.column("v"))
                ids, queries = groups.get(rows.shape[1], (np.zeros(0, np.int64), np.zeros((0, rows.shape[1]))))
                i, j = np.nonzero(rows @ queries.T >= threshold + ROUNDING)
                a, b = batch.column("node").to_numpy()[i], ids[j]
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return nodes.select("node", "v").mapInArrow(search, "a long, b long")


def audited_recall(truth: DataFrame, groups: DataFrame) -> float | None:
    """The share of true links that lie inside components, as the mean over
    sampled vectors or over their groups, whichever is lower: neither a large
    group nor many small ones can hide what the others miss. None without links."""
    a, b = (groups.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")) for side in "ab")
    together = (F.coalesce("of_a", "a") == F.coalesce("of_b", "b")).cast("int")
    each = truth.join(a, "a", "left").join(b, "b", "left").groupBy("b").agg(F.avg(together).alias("found"), (1 / (F.count("*") + 1)).alias("share"))
    return each.agg(F.least(F.avg("found"), F.sum(F.col("found") * F.col("share")) / F.sum("share"))).first()[0]


def component_links(members: DataFrame, threshold: float) -> DataFrame:
    """(node, n_others): rows of other classes linked with each member.
    ``members`` has component, node, n_rows and v."""
    first = members.groupBy("component").agg(F.min(F.struct("node", "v"))["v"].alias("w"), F.sum("n_rows").alias("total"), F.count("*").alias("n"))
    product = F.aggregate(F.zip_with("v", "w", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = lambda c: F.sqrt(F.aggregate(c, F.lit(0.0), lambda s, x: s + x * x))
    half_angle = float(np.sqrt((1 + threshold) / 2)) + 1e-9
    placed = members.join(first, "component").withColumn("core", product / (length("v") * length("w")) >= half_angle)
    placed = storage.stored(placed.drop("w"), "component-members")
    core = placed.where("core").groupBy("component").agg(F.sum("n_rows").alias("in_core"))
    certain = placed.where("core").join(core, "component").select("node", (F.col("in_core") - F.col("n_rows")).alias("n_others"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = [], []
            for node, n, v, others in zip(*(batch.column(c) for c in ("node", "n_rows", "v", "others"))):
                rows = unit_rows(others.values.field("v"))
                near = rows @ unit_rows(pa.array([v.as_py()]))[0] >= threshold
                other, weight, core = (others.values.field(c).to_numpy(zero_copy_only=False) for c in ("node", "n_rows", "core"))
                near &= other != node.as_py()
                ids += [[node.as_py()], other[near & core]]
                counts += [[int(weight[near].sum())], np.full(int((near & core).sum()), n.as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids).astype(np.int64)), pa.array(np.concatenate(counts).astype(np.int64))], ["node", "n_others"]
            )

    rest = placed.where("NOT core").select("component", "node", "n_rows", "v")
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK))
    blocks = placed.join(rest.select("component").distinct(), "component", "left_semi").groupBy("component", block.alias("block"))
    blocks = blocks.agg(F.collect_list(F.struct("node", "n_rows", "core", "v")).alias("others"))
    met = rest.join(blocks, "component").select("node", "n_rows", "v", "others").mapInArrow(count, "node long, n_others long")
    return certain.unionByName(met).groupBy("node").agg(F.sum("n_others").alias("n_others"))


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``."""
    nodes = storage.stored(classes_of(vectors), "vector-classes")
    truth = storage.stored(true_links(nodes, threshold), "audited-links")
    edges = None
    for number in itertools.count():
        fresh = compared(first_neighbours(nodes, number, FIRST_REACH << number), nodes)
        known = fresh if edges is None else edges.unionByName(fresh)
        edges = storage.stored(known.groupBy("a", "b").agg(F.max("near").alias("near")), "neighbours")
        edges = storage.stored(refined(edges, nodes, threshold, NEIGHBOURS * (number + 1)), "neighbours")
        groups = storage.stored(components(edges.where(F.col("near") >= threshold)), "vector-components")
        recall = audited_recall(truth, groups)
        if recall is None or recall >= RECALL:
            break
    members = groups.join(nodes, "node")
    counts = component_links(members.select("component", "node", "n_rows", "v"), threshold)
    smallest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = groups.join(smallest, "component").join(counts, "node", "left").select("node", "component_id", "n_others")
    known = nodes.select("node", "n_rows", F.col("vec_id").alias("first_id")).join(linked, "node", "left")
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", F.when(usable(v), F.xxhash64(v)).alias("node")).join(known, "node", "left")
    component = F.coalesce("component_id", "first_id", "vec_id")
    n_links = F.coalesce(F.col("n_rows") - 1, F.lit(0)) + F.coalesce("n_others", F.lit(0))
    return rows.select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
