"""Small documents made up for the tests, with the odd rows every text job
must stand: NULLs, empty and long texts, repeats, and columns whose names
clash with the jobs' own."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, part string, failed_rules string"
VOCABULARY = {
    "en": "the of and house river stone walking under bright morning letter people window garden".split(),
    "fr": "le la où garçon été fenêtre rivière maison être près français château voilà pierre".split(),
}


def prose(seed, n_words, lang="en"):
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY[lang]) + str(draw.randrange(40)) * (draw.random() < 0.2) + draw.choice(["", "", "", ",", "."]) for _ in range(n_words))


def rows():
    texts = [
        None, "", " ", "\n\n", "word", "Two words", "three little words", "<|endoftext|> inside, twice <|endoftext|>.",
        "don't we'll 's 'S x's  double  blank\t tab\r\n", "é́ ÉCOLE 中文，字。 \U0001F600 \x00\x1c\x85", "▁sign ▁ ▁x", "a" * 5000, "1 " * 3000,
        prose(1, 30), prose(1, 30), prose(1, 30).upper(), prose(2, 9000), prose(3, 60, "fr"), "same line here\nsame line here\nother\nsame line here",
        "<|ENDOFTEXT|> In Capitals, <|EndOfText|>x<|endoftext|>Y a<B",
    ]
    return [(i, t, "fr" if i == 17 else "en", f"s{i % 3}", len(t or ""), 7, "x", "y") for i, t in enumerate(texts)] + [
        (13, prose(1, 30), None, None, None, None, None, None), (None, "no id at all", None, None, None, None, None, None),
    ]


def table(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)


def documents(texts):
    return [(i, t, "en", "s", 1, None, None, None) for i, t in enumerate(texts)]
