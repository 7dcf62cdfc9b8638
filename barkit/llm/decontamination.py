"""Benchmark decontamination: which words of a document repeat a passage of a
benchmark item.

A passage is a window of ``WIDTH`` consecutive words of an item; an item of
fewer words is one window as a whole. A document holds a window where all its
words follow one another. Any document that holds a window also holds each of
its shingles of ``SHINGLE`` words, so one of them is enough to look for it: the
one that is rarest in all documents. Frequent phrases thus find hardly any
candidates, and windows with a shingle that no document has are done. Where a
shingle is found, its place in the window tells where the window would begin;
it must fit into the document there, and all its words are compared.

Words are runs of letters, digits and all characters beyond ASCII; A-Z count as
a-z. Everything is DataFrame expressions. Documents are read in one pass for
each table of at most ``BROADCAST_BYTES`` of windows, never shuffled by word.

A NULL text has no words, and an item without words no windows. Items are told
apart by ``item_id``; a repeated one counts once, one without an id marks words
but isn't listed. Repeated documents are treated alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.llm import storage

WIDTH = 10
SHINGLE = 4
BROADCAST_BYTES = 64 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.length(text)
    return split_words(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def with_shingles(df: DataFrame, size: int) -> DataFrame:
    """Add a row for each run of ``size`` of the row's ``words``: its hash and
    how many words stand before it (``at``)."""
    placed = df.select("*", F.posexplode("words").alias("at", "word")).where(F.col("at") + size <= F.size("words"))
    return placed.withColumn("shingle", F.xxhash64("word", *(F.get("words", F.col("at") + i) for i in range(1, size)))).drop("word")


def windows_of(items: DataFrame, width: int) -> DataFrame:
    """(item_id, window): the words of each window, with spaces between."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    placed = words.select("item_id", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))).alias("at"))
    return placed.select("item_id", F.concat_ws(" ", F.slice("words", F.col("at"), F.lit(width))).alias("window")).distinct()


def shingles_of(windows: DataFrame, shingle: int) -> DataFrame:
    """(window, length, size, shift, shingle): every shingle of each distinct
    window and how many words stand before it. A window shorter than a
    shingle is one itself."""
    words = windows.select("window").distinct().select("window", F.split("window", " ").alias("words"))
    parts = []
    for size in range(1, shingle + 1):
        fitting = words.where(F.size("words") == size if size < shingle else F.size("words") >= size)
        parts.append(with_shingles(fitting, size).select("window", F.size("words").alias("length"), F.lit(size).alias("size"), F.col("at").alias("shift"), "shingle"))
    return reduce(DataFrame.unionByName, parts)


def in_blocks(table: DataFrame, weight: Column, limit: int = BROADCAST_BYTES) -> list[DataFrame]:
    """The table cut by ``shingle`` into parts small enough to be broadcast."""
    n = 1 + int(table.agg(F.sum(weight + 64)).first()[0] or 0) // limit
    return [F.broadcast(table.where(F.pmod("shingle", F.lit(n)) == i)) for i in range(n)]


def found_in(documents: DataFrame, table: DataFrame, weight: Column) -> DataFrame:
    """The documents' words and each place ``at`` where a shingle of the table
    stands, with the columns of the table."""
    parts = []
    for size in sorted(r["size"] for r in table.select("size").distinct().collect()):
        parts += [with_shingles(documents, size).join(block, "shingle") for block in in_blocks(table.where(F.col("size") == size).drop("size"), weight)]
    return reduce(DataFrame.unionByName, parts)


def occurrences(docs: DataFrame, windows: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_id, start, stop, window): where documents hold windows."""
    shingles = storage.stored(shingles_of(windows, shingle), "window-shingles")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), words_of(F.col("text")).alias("words"))
    if shingles.isEmpty():
        return texts.select("doc_id", "text_id", F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit("").alias("window")).where("false")
    distinct = shingles.select("size", "shingle").distinct()
    counts = found_in(texts.select("words"), distinct, F.lit(0)).groupBy("shingle").count()
    rarest = F.min(F.struct("count", "shingle", "shift", "length", "size")).alias("key")
    # a window with a shingle that no document has is in none
    complete = F.count("count") == F.count("*")
    keys = shingles.join(counts, "shingle", "left").groupBy("window").agg(rarest, complete.alias("complete")).where("complete")
    keys = storage.stored(keys.select("window", "key.shingle", "key.shift", "key.length", "key.size"), "window-keys")
    if keys.isEmpty():
        return occurrences(docs, windows.where("false"))
    start = F.col("at") - F.col("shift")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    same = F.concat_ws(" ", F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length"))) == F.col("window")
    held = found_in(texts, keys, F.octet_length("window")).where(fits & same)
    return held.select("doc_id", "text_id", start.alias("start"), (start + F.col("length")).alias("stop"), "window").distinct()


def contamination(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_words, n_hit, items): for every document, how many of its
    words stand in windows of items, and the sorted ids of these items."""
    windows = storage.stored(windows_of(items, width), "windows")
    held = storage.stored(occurrences(docs, windows), "occurrences")
    before = Window.partitionBy("doc_id", "text_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0)))
    hits = held.withColumn("new", F.greatest(new, F.lit(0))).groupBy("doc_id", "text_id").agg(F.sum("new").alias("n_hit"))
    named = held.select("doc_id", "text_id", "window").distinct().join(windows, "window").select("doc_id", "text_id", F.col("item_id").cast("string").alias("item")).distinct()
    listed = named.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.size(split_words(F.col("text"))).cast("long").alias("n_words"))
    both = hits.join(listed, same_document(hits, listed)).select(hits["*"], "items")
    return sized.join(both, same_document(sized, both), "left").select(
        sized.doc_id, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def same_document(a: DataFrame, b: DataFrame) -> Column:
    return a.doc_id.eqNullSafe(b.doc_id) & (a.text_id == b.text_id)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words and items found in the benchmark."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = contamination(storage.documents(spark, tables_dir), items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
