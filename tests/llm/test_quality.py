import random
import re
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from barkit.llm import languages, quality_model, quality_rules
from tests.llm import texts


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements_equal_a_plain_count(spark):
    data = texts.rows() + texts.documents([texts.prose(5, 40) * 2 + " # | <b>", "x y\n" * 9])
    ledger = quality_rules.rule_ledger(texts.table(spark, data))
    found = [tuple(r) for r in ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()]
    assert sorted(found, key=str) == sorted(((row[0], *measured(row[1])) for row in data), key=str)
    assert quality_rules.rule_ledger(texts.table(spark, [])).count() == 0


def test_policies_and_ablations_follow_the_bits(spark):
    ledger = quality_rules.rule_ledger(texts.table(spark)).cache()
    rows = ledger.collect()
    bit = {rule: 1 << i for i, rule in enumerate(quality_rules.RULES)}
    costs = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_rules.ablations(ledger, "v1").collect()}
    for rule, b in bit.items():
        assert costs[rule] == (sum(bool(r.failed_rules & b) for r in rows), sum(r.failed_rules == b for r in rows))
    kept = quality_rules.kept_documents(texts.table(spark), "v1")
    assert kept.columns == texts.table(spark).columns
    assert kept.count() == sum(r.failed_rules == 0 for r in rows)


def test_languages_of_held_out_documents(spark):
    data = [(i, texts.prose(i, 40, lang), lang, "s", 1, None, None, None) for i in range(120) for lang in (("en", "fr")[i % 2],)]
    docs = texts.table(spark, data)
    names, table = languages.learn(docs.where(~languages.held_out()))
    found = {r.doc_id: r for r in languages.predict(docs, names, table).collect()}
    assert all(found[row[0]].lang_pred == row[2] and 0.9 < found[row[0]].score <= 1 for row in data)
    mixed = texts.prose(900, 200, "en") + "\n" + texts.prose(901, 80, "fr")
    odd = texts.table(spark, texts.documents([mixed, None, "12 !", ""]))
    both, *rest = languages.predict(odd, names, table).orderBy("doc_id").collect()
    assert both.languages == ["en", "fr"] and both.lang_pred == "en" and both.score < 0.9
    assert [(r.lang_pred, r.score) for r in rest] == [("und", 0.0)] * 3
    names, table = languages.learn(docs.where("false"))
    assert languages.predict(docs, names, table).where("lang_pred <> 'und'").count() == 0


def junk(seed):
    """Made-up junk: shouted words with signs."""
    return re.sub(r"\b(\w+)\b", lambda m: m[1].upper() + random.Random(seed).choice(["!!", "$$$", "%%"]), texts.prose(seed, 50))


def test_co_training_separates_unlabelled_junk(spark):
    data = texts.documents([junk(i) if i % 3 == 0 else texts.prose(i, 50) for i in range(300)])
    docs = texts.table(spark, data + texts.rows()[:1])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(1, None), (None, 0), (2, 1)], "doc_id long, quality int")
    model = quality_model.fit(docs, labels)
    scored = quality_model.score(docs, model).where("doc_id >= 150").collect()
    assert all((r.quality_score >= quality_model.KEEP) == (r.doc_id % 3 > 0) for r in scored) and len(scored) == 150
    good = quality_model.good_documents(docs, model)
    assert good.columns == docs.columns and good.where("doc_id % 3 = 0 AND text IS NOT NULL").count() == 0
    assert quality_model.fit(docs, labels.where("quality = 1")) is None
    assert quality_model.score(docs, None).where(F.col("quality_score") < 1).count() == 0


def test_unlabelled_documents_teach_the_view_that_cannot_tell(spark):
    """The labelled rows all have one source, so only the exchange shows the
    metadata view what the other sources are worth."""
    data = [
        (i, junk(i) if i % 2 else texts.prose(i, 50), "en", "s" if i < 60 else ("good", "bad")[i % 2], 300, None, None, None) for i in range(400)
    ]
    docs = texts.table(spark, data)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    model = quality_model.fit(docs, labels)
    rest = docs.where("doc_id >= 60")
    measures = quality_model.metadata_view(rest.toArrow().combine_chunks().to_batches()[0])
    chance = dict(zip([r.doc_id for r in rest.select("doc_id").collect()], model.models[1].chance(measures)))
    assert len(chance) == 340 and all((c > 0.5) == (i % 2 == 0) for i, c in chance.items())
    found = quality_model.score(rest, model).collect()
    assert all((r.quality_score >= quality_model.KEEP) == (r.doc_id % 2 == 0) for r in found)


def test_few_labels_are_enough_to_learn(spark):
    docs = texts.table(spark, texts.documents([junk(i) if i % 2 else texts.prose(i, 50) for i in range(60)]))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(8)], "doc_id long, quality int")
    found = quality_model.score(docs, quality_model.fit(docs, labels)).collect()
    assert all((r.quality_score >= quality_model.KEEP) == (r.doc_id % 2 == 0) for r in found)


def test_measures_take_little_memory_whatever_the_batch():
    text = texts.prose(7, 2000)  # made up for the test
    rows = 8_000_000 // len(text)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(rows), "text": [text] * rows, "source": ["a"] * rows, "lang": ["en"] * rows, "n_chars": [len(text)] * rows})
    list(quality_model.views([batch.slice(0, 1)]))  # the tables that are made once
    tracemalloc.start()
    found = sum(len(part) for part in quality_model.views([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == rows and peak < 80_000_000
