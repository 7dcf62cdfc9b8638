"""Personal data: direct identifiers by pattern, and the terms that give them
away by corpus co-occurrence.

Everything here is DataFrame expressions. Patterns find e-mail addresses, IP
addresses, payment cards and phone numbers. Each is a protected entity; all
words of the documents that name it are candidate terms. Over the whole
corpus, a term t discloses an entity e to the degree

    PMI(e; t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e),

which is 1 when t is seen with e only and 0 when they are independent. Terms
over ``DISCLOSURE`` that share at least ``SUPPORT`` different texts with the
entity (copies of a text count once) are marked in every document that holds
them, also where the entity itself is not named. Sanitised text has the kind
of each span in its place, and disclosing terms generalised to ``<term>``.

Positions count code points, ends exclusive. A NULL text is empty and has no
spans. Repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm import storage

DISCLOSURE = 0.8
SUPPORT = 3

LOCAL = "A-Za-z0-9._%+-"
# A match begins where its run of characters begins or the last match ended,
# and runs never give characters back: one pass, however long a run is.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# texts that cannot hold a match are not searched
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
KINDS = tuple(PATTERNS)
SPAN = "struct<kind:string,start:int,stop:int>"


def passes_luhn(digits: Column) -> Column:
    """The check sum of payment cards: every second digit from the right doubled."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return match.isNotNull()
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(match, r"\."), lambda p: F.when(F.length(part(p)) <= 3, part(p).cast("int") <= 255).otherwise(False))
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)


def matches(text: Column, kind: str, pattern: str, valid) -> Column:
    """Spans of a pattern: the text between matches tells where each lies."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(between.alias("gap"), found.alias("match"))

    def step(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + F.length(x["gap"])
        stop = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"))
        spans = F.when(x["match"].isNotNull() & valid(x["match"]), F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(steps, empty, step, lambda end: end["spans"])


def direct_spans(text: Column) -> Column:
    """All spans of the patterns by kind, then position."""
    none = F.array().cast(f"array<{SPAN}>")
    return F.concat(
        *(F.when(text.rlike(NEEDED[k]), matches(text, k, p, lambda m, k=k: is_valid(k, m))).otherwise(none) for k, p in PATTERNS.items())
    )


def disclosing_terms(words: DataFrame, mentions: DataFrame, n_docs: int) -> DataFrame:
    """(entity, term) pairs over the disclosure threshold. ``words`` has one
    row per document and distinct term, ``mentions`` one per document and
    distinct entity."""
    texts = mentions.groupBy("entity", "text_id").count()
    entities = texts.groupBy("entity").agg(F.count("*").alias("n_texts"), F.sum("count").alias("n_entity"))
    entities = storage.stored(entities.where((F.col("n_texts") >= SUPPORT) & (F.col("n_entity") < n_docs)).drop("n_texts"), "entities")
    # No term shares more documents with an entity than name it, so a term in
    # more than this many documents stays below the threshold.
    most = lambda n_entity: n_docs * F.pow(n_entity / n_docs, F.lit(DISCLOSURE)) * (1 + 1e-9)
    widest = entities.agg(F.max("n_entity")).first()[0] or 0
    terms = words.groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term").between(SUPPORT, most(F.lit(widest)) if widest else F.lit(0)))
    named = storage.stored(mentions.join(entities, "entity"), "named-entities")
    near = words.join(named.select("row").distinct(), "row", "left_semi").join(terms, "term").join(named, "row").where(F.col("n_term") <= most(F.col("n_entity")))
    shared = near.groupBy("entity", "term", "text_id", "n_entity", "n_term").count().groupBy("entity", "term", "n_entity", "n_term")
    counted = shared.agg(F.count("*").alias("n_texts"), F.sum("count").alias("n_both")).where(F.col("n_texts") >= SUPPORT)
    information = F.log(F.lit(float(n_docs)) / F.col("n_entity"))
    together = F.log(F.col("n_both") * float(n_docs) / (F.col("n_entity") * F.col("n_term")))
    return counted.where(together >= DISCLOSURE * information).select("entity", "term")


def term_spans(text: Column, terms: Column) -> Column:
    """Where a text holds any of the terms as a whole word."""
    return matches(text, "term", r"(?:\G|(?<!\p{L}))\p{L}++", lambda m: F.array_contains(terms, F.lower(m)))


def without_direct(text: Column, direct: Column) -> Column:
    """The text with spaces in place of its direct spans; positions stay."""

    def step(so_far: Column, s: Column) -> Column:
        start, stop = F.greatest(so_far["at"], s["start"]), F.greatest(so_far["at"], s["stop"])
        out = F.concat(so_far["out"], F.substring(text, so_far["at"] + 1, start - so_far["at"]), F.repeat(F.lit(" "), stop - start))
        return F.struct(stop.alias("at"), out.alias("out"))

    ordered = F.array_sort(F.transform(direct, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))))
    blank = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda end: F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text)))
    )
    return F.when(F.size(direct) > 0, blank).otherwise(text)


def terms_of(text: Column) -> Column:
    """The distinct words of at least three letters, in lower case."""
    return F.array_distinct(F.transform(F.filter(F.split(text, r"[^\p{L}]+"), lambda w: F.length(w) >= 3), F.lower))


def marked(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, direct, indirect) for every row: the pattern spans
    and the spans of disclosing terms."""
    text = F.coalesce("text", F.lit(""))
    searched = docs.select("doc_id", text.alias("text")).withColumn("direct", direct_spans(F.col("text")))
    found = storage.stored(
        searched.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_id"), "direct", "text"), "personal-data"
    )
    named = F.transform("direct", lambda s: F.lower(F.substring(F.col("text"), s["start"] + 1, s["stop"] - s["start"])))
    mentions = storage.stored(found.where("size(direct) > 0").select("row", "text_id", F.explode(F.array_distinct(named)).alias("entity")), "mentions")
    rest = without_direct(F.col("text"), F.col("direct"))
    words = found.select("row", F.explode(terms_of(rest)).alias("term"))
    terms = storage.stored(disclosing_terms(words, mentions, found.count()), "disclosing-terms")
    held = words.join(terms.select("term").distinct(), "term").groupBy("row").agg(F.collect_list("term").alias("terms"))
    given_away = found.join(held, "row").select("row", term_spans(rest, F.col("terms")).alias("indirect"))
    none = F.array().cast(f"array<{SPAN}>")
    both = found.drop("text").join(given_away, "row", "left")
    return both.select("doc_id", "text_id", "direct", F.coalesce("indirect", none).alias("indirect"))


def listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind; of overlapping spans the
    first stands for all."""

    def step(so_far: Column, s: Column) -> Column:
        new = F.concat(so_far["out"], F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(
            F.greatest(so_far["at"], s["stop"]).alias("at"), F.when(s["start"] >= so_far["at"], new).otherwise(so_far["out"]).alias("out")
        )

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, step, lambda end: F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text))))


def sanitised(docs: DataFrame) -> DataFrame:
    """The documents with personal data and disclosing terms masked in ``text``."""
    spans = marked(docs).where("size(direct) + size(indirect) > 0").select(
        F.col("doc_id").alias("_of_doc"), F.col("text_id").alias("_of_text"), F.concat("direct", "indirect").alias("_spans")
    ).distinct()
    same = [docs.doc_id.eqNullSafe(F.col("_of_doc")), F.xxhash64(docs.text) == F.col("_of_text")]
    text = F.when(F.col("_spans").isNotNull(), masked(docs.text, F.col("_spans"))).otherwise(docs.text)
    return docs.join(spans, same, "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def personal_data_report(spans: DataFrame) -> DataFrame:
    """Counts by kind and the position of every span."""
    kinds = F.transform("direct", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in KINDS]
    return spans.select(
        "doc_id", *counts, F.sha2(listed(F.col("direct")), 256).alias("base_sha256"), listed(F.concat("direct", "indirect")).alias("spans")
    )


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_report(marked(storage.documents(spark, tables_dir)))
