"""Near-copies by Jaccard similarity of word shingles, found by an exact join
of parity sketches.

A document's set holds the hashes of its distinct runs of ``width`` words
(fewer words: the whole sequence). Each shingle flips one bit of a long bit
sketch. The sketch is cut into blocks, and a block is kept as the XOR of the
64-bit codes of its set bits. Two sketches differ in at most as many bits as
the sets differ in shingles, and a pair over the threshold can differ in at
most d shingles, d depending on the sets' sizes. So of k > d blocks at least
k - d agree, and joining documents on (size band, block, code) misses no pair.
A document need not offer all blocks: the k - d - 1 with the fewest shingles
(the least selective) are left out on both sides alike, and one common block
still remains. Candidates are then verified on the shingles themselves.

Documents with equal sets form a class and are compared once. Within a group
that shares a block, not all pairs are formed: members are first compared
with central ones, and linked ones need no further comparison. Pairs that still
lie in different components are then compared one by one: in small blocks those
that agree in enough blocks, in large ones those that differ from one central
set in the same rare shingles, as two similar sets must. So no link between
components is lost.

NULL or empty texts have an empty set and are linked with nothing. Repeated
rows are equal sets. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.llm import storage, words
from barkit.llm.components import components

BAND_RATIO = 1.5
SLACK = 1.25
SLOTS = 1024  # of the table that tells how rare a shingle is among a hub's sets
SMALL_BLOCK = 16  # sets; larger blocks are joined on differences, not pair by pair
SETS = "doc_id long, text_id long, n_shingles long, set_id long, set_check long"


def band_tops(threshold: int) -> np.ndarray:
    """Largest set size of each band; a set and any partner at least
    ``threshold`` percent similar lie in the same band or in adjacent ones."""
    ratio = max(BAND_RATIO, 100 / threshold + 0.01)
    tops = [4]
    while tops[-1] < 1 << 40:
        tops.append(int(tops[-1] * ratio) + 1)
    return np.array(tops)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, bounds): the sorted distinct shingle hashes of each text."""
    n = len(offsets) - 1
    low = words.LOWER[raw]
    starts, ends = words.runs(~words.BLANK[raw], offsets)
    per_text = words.counts_per_text(starts, offsets)
    owner = np.repeat(np.arange(n), per_text)
    hashes = words.span_hashes(low, starts, ends)
    windows = words.window_hashes(hashes, width)
    inside = np.flatnonzero(owner[: len(windows)] == owner[width - 1 :]) if len(windows) else np.zeros(0, np.int64)
    shingles, owners = [windows[inside]], [owner[inside]]
    first = np.cumsum(per_text) - per_text
    for length in range(1, width):  # short texts: all their words as one shingle
        short = np.flatnonzero(per_text == length)
        total = np.zeros(len(short), np.uint64)
        for i in range(length):
            total = words.mixed(total + hashes[first[short] + i])
        shingles.append(total)
        owners.append(short)
    flat, owner = np.concatenate(shingles), np.concatenate(owners)
    order = np.lexsort((flat, owner))
    flat, owner = flat[order], owner[order]
    new = np.ones(len(flat), bool)
    new[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    flat, owner = flat[new], owner[new]
    return flat, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])


def long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def sketch_blocks(shingles: np.ndarray, bounds: np.ndarray, threshold: int, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, bounds): the block codes that each set offers in its own band
    and, where a larger partner may lie in the next band, in that one."""
    size = np.diff(bounds)
    own = np.searchsorted(tops, size)
    codes, owners = [], []
    for step in (0, 1):
        band = np.searchsorted(tops, size * 100 // threshold) if step else own
        sets = np.flatnonzero((size > 0) & ((band > own) if step else True))
        # a pair in the band has at most this many different shingles
        most = 2 * tops[band] * (100 - threshold) // (100 + threshold)
        sets = sets[most[sets] > 0]
        n_blocks = np.ceil((most + 1) * SLACK).astype(np.int64)
        place = np.repeat(np.arange(len(sets)), size[sets])
        at = np.arange(len(place)) + np.repeat(bounds[sets] - (np.cumsum(size[sets]) - size[sets]), size[sets])
        shingle = shingles[at]
        firsts = np.cumsum(n_blocks[sets]) - n_blocks[sets]
        total = int(n_blocks[sets].sum())
        slot = firsts[place] + ((shingle >> np.uint64(32)) % n_blocks[sets][place].astype(np.uint64)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        held = np.bincount(slot, minlength=total)
        sums = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(words.mixed(shingle[order]))]) if len(slot) else np.zeros(1, np.uint64)
        stop = np.cumsum(held)
        code = sums[stop] ^ sums[stop - held]
        owner = np.repeat(np.arange(len(sets)), n_blocks[sets])
        number = np.arange(total) - firsts[owner]
        # leave out the blocks with the fewest shingles; equal ones by code
        ranked = np.lexsort((number, code, held, owner))
        kept = ranked[np.arange(total) - firsts[owner] >= (n_blocks - most - 1)[sets][owner]]
        salt = words.mixed((band[sets][owner[kept]] * (1 << 34) + number[kept] + 1).astype(np.uint64))
        codes.append(words.mixed(code[kept] ^ salt))
        owners.append(sets[owner[kept]])
    flat, owner = np.concatenate(codes), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return flat[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(size)))])


def set_ids(shingles: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Two hashes of each set, equal for equal sets."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(code, dtype=np.uint64)]) for code in (shingles, words.mixed(shingles))]
    return [pa.array(words.mixed(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]


def identified(docs: DataFrame, width: int) -> DataFrame:
    """Size and identity of each document's set."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in words.text_slices(batch):
                shingles, bounds = shingle_sets(raw, offsets, width)
                columns = [rows.column("doc_id").cast(pa.int64()), rows.column("text_id"), pa.array(np.diff(bounds)), *set_ids(shingles, bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_id", "n_shingles", "set_id", "set_check"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")).mapInArrow(identify, SETS)


def offered_blocks(docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """(set_id, block): the block codes that each document's set offers."""
    tops = band_tops(threshold)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in words.text_slices(batch):
                shingles, bounds = shingle_sets(raw, offsets, width)
                blocks = long_lists(*sketch_blocks(shingles, bounds, threshold, tops))
                yield pa.RecordBatch.from_arrays([set_ids(shingles, bounds)[0], blocks], ["set_id", "blocks"])

    made = docs.select("text").mapInArrow(sketch, "set_id long, blocks array<long>")
    return made.select("set_id", F.explode("blocks").alias("block"))


def sets_of(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles) of the given documents."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in words.text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("set_id"), long_lists(*shingle_sets(raw, offsets, width))], ["set_id", "shingles"]
                )

    return docs.select("set_id", "text").mapInArrow(hashes, "set_id long, shingles array<long>")


def halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lower 32 bits of each set's shingles."""
    for batch in batches:
        lists = batch.column("shingles")
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int32)
        halves = lists.flatten().to_numpy().astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.ListArray.from_arrays(pa.array(bounds), pa.array(halves))], ["set_id", "shingles"])


def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles the two sets of each row share."""
    for whole in batches:
        for at in range(0, len(whole), 500):
            batch = whole.slice(at, 500)
            sides = []
            for column in ("left_set", "right_set"):
                lists = batch.column(column)
                row = np.repeat(np.arange(1, len(batch) + 1, dtype=np.uint64), lists.value_lengths().to_numpy())
                shingle = lists.flatten().to_numpy()
                if shingle.dtype == np.int32:
                    sides.append(shingle.view(np.uint32) | row << np.uint64(32))
                else:
                    sides.append(shingle.view(np.uint64) ^ words.mixed(row))
            both = np.sort(np.concatenate(sides))
            twice = both[1:][both[1:] == both[:-1]]
            row = np.repeat(np.arange(len(batch)), batch.column("left_set").value_lengths().to_numpy())
            shared = np.bincount(row[np.isin(sides[0], twice)], minlength=len(batch))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "n_a", "n_b")), pa.array(shared)], ["a", "b", "n_a", "n_b", "n_common"])


def band_top(size: Column, threshold: int) -> Column:
    """Largest set size of the band that ``size`` lies in."""
    return F.element_at(F.filter(F.array(*(F.lit(int(top)) for top in band_tops(threshold))), lambda top: top >= size), 1)


def fewest_common(n_a: Column, n_b: Column, threshold: int) -> Column:
    """Blocks that two similar sets of sizes n_a and n_b both offer, at least:
    of the blocks that either offers, no more can differ than shingles do."""
    most = F.floor(2 * band_top(F.greatest(n_a, n_b), threshold) * (100 - threshold) / (100 + threshold))
    return most + 1 - F.floor((n_a + n_b) * (100 - threshold) / (100 + threshold))


def fewest_open(n: Column, threshold: int) -> Column:
    """Blocks that a set of size n shares with any similar set, at least. They
    are fewest for the largest partner of its own band or of the next."""
    largest = F.floor(n * 100 / threshold)
    return F.least(*(fewest_common(n, other, threshold) for other in (largest, F.least(largest, band_top(n, threshold)))))


def alike(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose sets share enough shingles, with their number."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right_set"))
    met = pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "left_set", "right_set")
    counted = met.mapInArrow(common, "a long, b long, n_a long, n_b long, n_common long")
    return counted.where(100 * F.col("n_common") >= threshold * (F.col("n_a") + F.col("n_b") - F.col("n_common")))


def only_sets(sets: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """The sets whose ids stand in ``columns`` of the rows, stored: joins then
    move these alone."""
    needed = rows.select(F.explode(F.array(*columns)).alias("set_id")).distinct()
    return storage.stored(sets.join(needed, "set_id", "left_semi"), "needed-sets")


def similar(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough.

    Half of each hash is compared first, as whole sets make up most of what is
    moved. Equal halves of different shingles can only add to what two sets
    share, and by few: only pairs near the threshold are compared in full."""
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    halves = sets.mapInArrow(halved, "set_id long, shingles array<int>")
    rough = storage.stored(alike(pairs.where(100 * small >= threshold * large), halves, threshold), "rough-links")
    added = 8 + 4 * F.col("n_a") * F.col("n_b") / 2.0**32
    near = F.col("n_common") - added < threshold * (F.col("n_a") + F.col("n_b")) / (100 + threshold)
    again = rough.where(near).select("a", "b", "n_a", "n_b")
    whole = only_sets(sets, again, "a", "b")
    return rough.where(~near).select("a", "b").unionByName(alike(again, whole, threshold).select("a", "b"))


def in_order(met: DataFrame, other: str, n_other: str) -> DataFrame:
    """The pairs of ``set_id`` and ``other`` as (a, b, n_a, n_b), a < b."""
    first = F.col("set_id") < F.col(other)
    return met.select(
        F.least("set_id", other).alias("a"), F.greatest("set_id", other).alias("b"),
        F.when(first, F.col("n")).otherwise(F.col(n_other)).alias("n_a"),
        F.when(first, F.col(n_other)).otherwise(F.col("n")).alias("n_b"),
    )


def unlinked(placed: DataFrame, threshold: int) -> DataFrame:
    """The members of blocks that lie in different components, with ``large``
    for blocks of many sets. A set that has fewer such blocks than it would
    share with a similar set has no link left to find."""

    def spread(placed: DataFrame) -> DataFrame:
        blocks = placed.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n_sets"))
        return placed.join(blocks.where("low <> high").select("block", (F.col("n_sets") > SMALL_BLOCK).alias("large")), "block")

    still = storage.stored(spread(placed).drop("large"), "open-members")
    enough = still.groupBy("set_id").agg(F.count("*").alias("n_open"), F.first("n").alias("n"))
    enough = enough.where(F.col("n_open") >= fewest_open(F.col("n"), threshold)).select("set_id")
    return spread(still.join(enough, "set_id"))


def pairs_in_small_blocks(placed: DataFrame, threshold: int) -> DataFrame:
    """Pairs of different components that share a small block and may agree in
    as many blocks as similar sets do, each large block of both counted in."""
    n_large = placed.groupBy("set_id").agg(F.count_if("large").alias("n_large"))
    small = placed.where("NOT large").join(n_large, "set_id").select("block", "set_id", "n", "component", "n_large")
    other = small.select("block", *(F.col(c).alias(f"{c}_other") for c in ("set_id", "n", "component", "n_large")))
    met = small.join(other, "block").where("set_id < set_id_other AND component <> component_other")
    agreeing = met.groupBy("set_id", "set_id_other", "n", "n_other").agg(
        (F.count("*") + F.first(F.least("n_large", "n_large_other"))).alias("most_agree")
    )
    pairs = agreeing.select(F.col("set_id").alias("a"), F.col("set_id_other").alias("b"), F.col("n").alias("n_a"), F.col("n_other").alias("n_b"), "most_agree")
    return pairs.where(F.col("most_agree") >= fewest_common(F.col("n_a"), F.col("n_b"), threshold)).drop("most_agree")


def first_differences(threshold: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The differences of each set that a partner can meet first, with their
    places in the order that all sets of a hub follow: by how often the slot of a
    shingle occurs, then by shingle."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                slots, apart = batch.column("slots"), batch.column("apart")
                often = np.zeros((len(batch), SLOTS), np.int64)
                entries = slots.flatten()
                often[np.repeat(np.arange(len(batch)), slots.value_lengths()), entries.field("slot")] = entries.field("n_with")
                shingle, n_apart = apart.flatten().to_numpy(), apart.value_lengths().to_numpy()
                row = np.repeat(np.arange(len(batch)), n_apart)
                order = np.lexsort((shingle, often[row, shingle % SLOTS], row))
                place = np.arange(len(order)) - np.repeat(np.cumsum(n_apart) - n_apart, n_apart)
                n = batch.column("n").to_numpy()
                # no partner is larger, and none differs in more shingles
                most = (n + n * 100 // threshold) * (100 - threshold) // (100 + threshold)
                kept = np.flatnonzero(place <= most[row])
                rows = batch.select(["set_id", "hub", "n", "component"]).take(pa.array(row[kept]))
                more = [pa.array(x) for x in (n_apart[row[kept]].astype(np.int64), shingle[order[kept]], place[kept])]
                yield pa.RecordBatch.from_arrays([*rows.columns, *more], [*rows.schema.names, "n_apart", "shingle", "place"])

    return first


def pairs_by_difference(placed: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs of different components that share a large block, found by what
    sets them apart from the block's hub.

    Sets a and b that differ from the hub in r_a and r_b shingles differ from each
    other in r_a + r_b - 2 * o, where o is the number of differences that they
    share. Similar sets differ in at most d shingles, so o >= (r_a + r_b - d) / 2;
    this is over 0, as two sets linked with the hub are in one component. With each
    set's differences in one order, the first shared one then stands among the first
    r - o + 1 of both. The order puts rare differences first, where few sets meet;
    how rare they are is counted by hashed slots, a bounded table for each hub."""
    spokes = placed.where("set_id <> hub").groupBy("set_id", "hub").agg(F.first("n").alias("n"), F.first("component").alias("component"))
    sets = only_sets(sets, spokes, "set_id", "hub")
    middle = sets.select(F.col("set_id").alias("hub"), F.col("shingles").alias("central"))
    apart = F.concat(F.array_except("shingles", "central"), F.array_except("central", "shingles"))
    apart = spokes.join(sets, "set_id").join(middle, "hub").select("set_id", "hub", "n", "component", apart.alias("apart"))
    apart = storage.stored(apart, "differences")
    slot = F.pmod("shingle", F.lit(SLOTS)).cast("int").alias("slot")
    counts = apart.select("hub", F.explode("apart").alias("shingle")).groupBy("hub", slot).agg(F.count("*").alias("n_with"))
    counts = counts.groupBy("hub").agg(F.collect_list(F.struct("slot", "n_with")).alias("slots"))
    ranked = apart.join(counts, "hub").mapInArrow(
        first_differences(threshold), "set_id long, hub long, n long, component long, n_apart long, shingle long, place long"
    )
    ranked = storage.stored(ranked, "rare-differences")
    other = ranked.select("hub", "shingle", *(F.col(c).alias(f"{c}_other") for c in ("set_id", "n", "component", "n_apart", "place")))
    most = F.floor((F.col("n") + F.col("n_other")) * (100 - threshold) / (100 + threshold))
    lead = F.col("n_apart") - F.col("n_apart_other")
    met = ranked.join(other, ["hub", "shingle"]).where(
        (F.col("set_id") < F.col("set_id_other")) & (F.col("component") != F.col("component_other"))
        & (2 * F.col("place") <= most + lead) & (2 * F.col("place_other") <= most - lead)
    )
    return in_order(met, "set_id_other", "n_other").distinct()


def with_components(central: DataFrame, links: DataFrame) -> DataFrame:
    """(set_id, component) of all sets; one without links is its own."""
    joined = components(links).withColumnRenamed("node", "set_id")
    node = central.select("set_id").join(joined, "set_id", "left")
    return storage.stored(node.withColumn("component", F.coalesce("component", "set_id")), "components")


def near_copies(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``: documents
    whose sets are at least ``threshold`` percent similar are linked, and the
    component is the smallest ``doc_id`` that links reach."""
    made = storage.stored(identified(docs, width), "sets")
    classes = storage.stored(
        made.where("n_shingles > 0").groupBy("set_id", "set_check").agg(
            F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n"), F.min(F.struct("text_id", "doc_id")).alias("sample")
        ),
        "set-classes",
    )

    # Rows are dealt by block once, to find the shared ones and keep their sets.
    # A document offers many blocks, so even a large group's are a small part.
    of_block = Window.partitionBy("block")
    offered = offered_blocks(docs, width, threshold).withColumns({"low": F.min("set_id").over(of_block), "high": F.max("set_id").over(of_block)})
    sizes = classes.groupBy("set_id").agg(F.first("n").alias("n"), F.min("sample").alias("sample"))
    members = offered.where("low <> high").select("block", "set_id").distinct().join(sizes.select("set_id", "n"), "set_id")
    members = storage.stored(members, "block-members")

    # the text of one document of each class that has candidates
    involved = members.select("set_id").distinct().join(sizes, "set_id").select("set_id", "sample.*")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    same = (keyed.text_id == involved.text_id) & keyed.doc_id.eqNullSafe(involved.doc_id)
    texts = keyed.join(involved, same).select("set_id", "text").dropDuplicates(["set_id"])
    sets = storage.stored(sets_of(texts, width), "shingle-sets")

    # how many blocks a set shares tells how central it is among its copies
    central = members.groupBy("set_id").agg(F.count("*").alias("n_shared"))
    placed = members.join(central, "set_id")
    centres = placed.groupBy("block").agg(F.min(F.struct(-F.col("n_shared"), "set_id", "n")).alias("centre"))
    centres = storage.stored(centres, "centres")
    # the most central set that a block's central one meets in any of its own
    # blocks: blocks of one group of copies then have the same hub
    hubs = members.join(centres, "block").groupBy("set_id").agg(F.min("centre").alias("hub"))
    centres = centres.join(hubs.select(F.col("set_id").alias("of"), "hub"), F.col("centre.set_id") == F.col("of"))
    centres = storage.stored(
        centres.select("block", *(F.col(f"{c}.set_id").alias(c) for c in ("centre", "hub")), *(F.col(f"{c}.n").alias(f"n_{c}") for c in ("centre", "hub"))),
        "hubs",
    )

    # every set against the central one and the hub of each of its blocks
    spokes = members.join(centres, "block")
    pairs = in_order(spokes.where("set_id <> centre"), "centre", "n_centre").unionByName(in_order(spokes.where("set_id <> hub"), "hub", "n_hub"))
    pairs = storage.stored(pairs.distinct(), "candidate-pairs")
    links = storage.stored(similar(pairs, sets, threshold), "links")
    node = with_components(central, links)

    placed = storage.stored(unlinked(members.join(node, "set_id"), threshold), "unlinked-members")
    rest = pairs_in_small_blocks(placed, threshold).unionByName(
        pairs_by_difference(placed.where("large").join(centres, "block"), sets, threshold)
    )
    rest = storage.stored(rest.distinct().join(pairs.select("a", "b"), ["a", "b"], "left_anti"), "candidate-pairs")
    node = with_components(central, links.unionByName(storage.stored(similar(rest, sets, threshold), "links")))

    group = classes.join(node, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = group.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    owner = group.join(smallest, "component").select("set_id", "set_check", "component_id")
    return made.join(owner, ["set_id", "set_check"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The first document, by id, of each group of near copies, and every
    document without words or id. Rows with equal ids stay or go together."""
    groups = near_copies(docs.select("doc_id", "text"))
    copies = groups.where("n_shingles > 0 AND doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their 4-word shingles."""
    return near_copies(storage.documents(spark, tables_dir), width=4, threshold=85)
