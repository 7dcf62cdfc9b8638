import re
import sys

import pytest
from pyspark.sql import functions as F

from barkit.llm import decontamination
from tests.llm import texts


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_contamination(text, items, width):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        passage = plain_words(passage)
        n = min(width, len(passage))
        windows = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} if n else set()
        for at in range(len(words) - n + 1):
            if tuple(words[at : at + n]) in windows:
                hit |= set(range(at, at + n))
                found.add(item)
    return len(words), len(hit), sorted(i for i in found if i is not None)


def benchmark():
    base = [texts.prose(70 + i, n) for i, n in enumerate([40, 10, 9, 3, 1, 25])]
    frequent = "the of and the of and the of and the of and house"
    return [(f"i{i}", t) for i, t in enumerate(base)] + [
        ("null", None), ("none", " .,\n"), ("b10", frequent), ("b9", f"{frequent} river"), ("i0", base[0]), (None, base[5]), ("École", "L'ÉCOLE: où, 2 fois l'hiver"),
    ]


def documents_with_passages(items):
    whole = [t for _, t in items if t]
    base = texts.prose(71, 10)
    made = [f"{texts.prose(i, 20)}\n{t.upper() if i % 2 else t}! {texts.prose(i + 30, 15)}" for i, t in enumerate(whole)]
    cut = [" ".join(whole[0].split()[5:17]), " ".join(whole[0].split()[5:14]), f"{whole[0]} {whole[0]}", " ".join(whole), base.rsplit(" ", 1)[0]]
    return made + cut + ["the of and " * 400, "l'école: où, 2 fois l'hiver"]


@pytest.mark.parametrize("width", [10, 3])
def test_equals_plain_search(spark, width):
    items = benchmark()
    rows = texts.rows() + [(1000 + i, t, *(None,) * 6) for i, t in enumerate(documents_with_passages(items))]
    found = decontamination.contamination(texts.table(spark, rows), spark.createDataFrame(items, "item_id string, text string"), width).collect()
    wanted = [(r[0], *plain_contamination(r[1], items, width)) for r in rows]
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(map(repr, wanted))
    assert sum(r.n_hit > 0 for r in found) > 12


def test_windows_in_several_broadcasts_find_the_same(spark, monkeypatch):
    items = benchmark()
    docs = texts.table(spark, texts.documents(documents_with_passages(items)))
    table = spark.createDataFrame(items, "item_id string, text string")
    whole = sorted(map(repr, decontamination.contamination(docs, table).collect()))
    monkeypatch.setattr(decontamination.in_blocks, "__defaults__", (4000,))
    assert sorted(map(repr, decontamination.contamination(docs, table).collect())) == whole


@pytest.mark.parametrize("items", [[], [("a", None), ("b", "...")], [("a", "words that no document has")]])
def test_nothing_to_find(spark, items):
    found = decontamination.contamination(texts.table(spark), spark.createDataFrame(items, "item_id string, text string"))
    assert found.count() == len(texts.rows()) and found.where("n_hit > 0 or size(items) > 0").isEmpty()


def test_no_documents(spark):
    items = spark.createDataFrame(benchmark(), "item_id string, text string")
    assert decontamination.contamination(texts.table(spark, []), items).isEmpty()


def test_only_ascii_letters_change_case(spark):
    every = "".join(chr(c) for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    found = spark.createDataFrame([(every,)], "text string").select(decontamination.words_of(F.col("text")).alias("w"), F.size(decontamination.split_words(F.col("text"))).alias("n"))
    assert found.first().w == plain_words(every) and found.first().n == len(plain_words(every))
