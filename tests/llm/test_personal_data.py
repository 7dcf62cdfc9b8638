import hashlib
import re

from barkit.llm import personal_data
from tests.llm import texts


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}

# Addresses, cards and numbers made up for the tests.
ODD = [
    "a@b.c_d@e.f x@y x@.y a@b..c a.b@c-d.e.f.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3", "4587121519400672, 4587-1215 1940 0672 1",
    "+1 (255) 555-8013 +1234567 ++12345678901 +12 345 678 9()", "é\U0001F600 a@b.co +4912345678901", "5" * 3000, "a" * 3000 + "@b.c", "+5" + " " * 3000 + "4",
]


def test_spans_equal_plain_patterns(spark):
    data = texts.rows() + texts.documents(ODD)
    report = personal_data.personal_data_report(personal_data.marked(texts.table(spark, data)))
    found = sorted((str(r.doc_id), r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in report.collect())
    wanted = []
    for row in data:
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, row[1] or "") if ok(m.group())] for k, (p, ok) in PLAIN.items()}
        text = ",".join(s for k in spans for s in spans[k])
        wanted.append((str(row[0]), *map(len, spans.values()), hashlib.sha256(text.encode()).hexdigest()))
    assert found == sorted(wanted)


def test_terms_seen_only_with_an_entity_are_masked(spark):
    near = [f"{texts.prose(i, 9)} the letter by Quillfeather q@post.example {texts.prose(i + 50, 9)}" for i in range(4)]
    plain = [texts.prose(i + 100, 60) for i in range(60)]
    docs = texts.table(spark, texts.documents([*near, *plain]))
    clean = {r.doc_id: r.text for r in personal_data.sanitised(docs).collect()}
    for i, text in enumerate(near):
        assert "quillfeather" not in clean[i].lower() and "q@post" not in clean[i] and "<email>" in clean[i] and "the letter" in clean[i]
    assert [clean[i + 4] for i in range(60)] == plain
    assert personal_data.sanitised(docs).columns == docs.columns


def test_disclosing_terms_are_masked_where_the_entity_is_not_named(spark):
    # names and addresses made up for the test
    near = [f"{texts.prose(i, 9)} the letter by Quillfeather q@post.example {texts.prose(i + 50, 9)}" for i in range(4)]
    alone = f"{texts.prose(90, 9)} Quillfeather, {texts.prose(91, 9)}"
    plain = [texts.prose(i + 100, 60) for i in range(60)]
    clean = {r.doc_id: r.text for r in personal_data.sanitised(texts.table(spark, texts.documents([alone, *near, *plain]))).collect()}
    assert clean[0] == alone.replace("Quillfeather", "<term>")


def test_terms_away_from_the_entity_and_in_a_fixed_signature_are_masked(spark):
    # names and addresses made up for the test
    far = [f"Quillfeather {texts.prose(i, 30)} q@post.example {texts.prose(i + 50, 9)}" for i in range(4)]
    signed = [f"{texts.prose(i + 200, 20)} written by Jane Merriweather jane@post.example for the people" for i in range(5)]
    plain = [f"{texts.prose(i + 100, 60)} written by hand for the people" for i in range(60)]
    clean = {r.doc_id: r.text for r in personal_data.sanitised(texts.table(spark, texts.documents([*far, *signed, *plain]))).collect()}
    assert all(clean[i].startswith("<term> ") for i in range(4))
    assert all("<term> <term> <email> for the people" in clean[i + 4] for i in range(5))
    assert [clean[i + 9] for i in range(60)] == plain
