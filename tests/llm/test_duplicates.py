import random
import re

import numpy as np
import pytest

from barkit.llm import jaccard, near_vectors
from barkit.llm.components import components
from tests.llm import texts


def smallest_linked(links, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {n: top(n) for n in nodes}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(12)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == smallest_linked(links, nodes)


def changed(text, places):
    words = text.split()
    for p in places:
        words[p % len(words)] = f"new{p}"
    return " ".join(words)


def assert_equals_all_pairs(spark, made, width, threshold):
    found = jaccard.near_copies(texts.table(spark, texts.documents(made)), width, threshold).collect()
    sets = []
    for text in made:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    alike = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= threshold * len(a | b)]
    wanted = smallest_linked(alike, range(len(made)))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), wanted[i]) for i, s in enumerate(sets)}
    return len(set(wanted.values()))


@pytest.mark.parametrize("width, threshold", [(4, 85), (5, 80)])
def test_near_copies_equal_all_pairs(spark, width, threshold):
    base = [texts.prose(50 + i, 8 + 30 * i) for i in range(7)]
    made = base + [changed(t, range(k, k + 1 + k // 2)) for t in base for k in range(8)] + [base[3]] * 4 + [None, "", "a b", "A  b", "a b c"]
    assert_equals_all_pairs(spark, made, width, threshold)


def test_large_group_of_copies_mostly_under_the_threshold(spark):
    draw = random.Random(5)
    original = texts.prose(90, 80)
    made = []
    for i in range(300):  # some differ in the same words, most in others
        text = changed(original, draw.sample(range(80), draw.choice([2, 3, 3, 4])))
        made += [text, changed(text, [draw.randrange(80)])] if i % 10 == 0 else [text]
    assert 20 < assert_equals_all_pairs(spark, made, 4, 85) < len(made)


def test_links_hold_under_repeated_and_missing_ids(spark):
    one, other, third = (texts.prose(i, 100) for i in (95, 96, 97))
    rows = [(5, one), (5, other), (7, changed(other, [50])), (8, changed(one, [50])), (None, third), (9, changed(third, [50]))]
    docs = texts.table(spark, [(i, t, *(None,) * 6) for i, t in rows])
    found = {(r.doc_id, r.component_id) for r in jaccard.near_copies(docs).collect()}
    assert found == {(5, 5), (7, 5), (8, 5), (None, 9), (9, 9)}


def test_one_document_of_each_group_stays(spark):
    docs = texts.table(spark)
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {13, 0, 1} <= ids and not ids & {14, 15}  # a copy, and one in upper case


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(400, 16))
    rows[50:90] = rows[50] + draw.normal(size=(40, 16)) * 0.05
    rows[100:130] = rows[100] + draw.normal(size=(30, 16)) * 0.28
    rows[200:203] = rows[200]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = [(i, j) for i, j in np.argwhere(unit @ unit.T >= 0.95).tolist() if i != j]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] * 16, [1.0, 2.0], [1.0, None, 2.0], [None, 1.0, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    wanted = smallest_linked(links, range(len(rows) + len(odd)))
    n_links = np.bincount([i for i, _ in links], minlength=len(found))
    right = sum((r.n_links, r.component_id, r.kept) == (n_links[i], wanted[i], wanted[i] == i) for i, r in found.items())
    assert right >= 0.97 * len(found) == 0.97 * (len(rows) + len(odd))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(found)))


def cone(draw, centre, size, spread):
    rows = centre + draw.normal(size=(size, len(centre))) * spread / np.sqrt(len(centre))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def assert_vectors_equal_all_pairs(spark, rows, threshold=0.95):
    near = rows @ rows.T >= threshold
    np.fill_diagonal(near, False)
    wanted = smallest_linked(np.argwhere(near).tolist(), range(len(rows)))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(table).collect()}
    assert found == {i: (near[i].sum(), wanted[i]) for i in range(len(rows))}


def test_tight_groups_with_links_between_them_are_one_component(spark):
    draw = np.random.default_rng(5)
    groups = []
    for _ in range(12):
        one, other = np.linalg.qr(draw.normal(size=(32, 2)))[0].T
        groups += [cone(draw, one, 30, 0.03), cone(draw, 0.965 * one + np.sqrt(1 - 0.965**2) * other, 30, 0.03)]
    assert_vectors_equal_all_pairs(spark, np.concatenate(groups))


def test_a_large_group_does_not_hide_missed_small_ones(spark):
    large = [(a, b) for a in range(60) for b in range(60) if a != b]
    pairs = [(100 + i, 100 + (i ^ 1)) for i in range(12)]
    truth = spark.createDataFrame(large + pairs, "a long, b long")
    groups = spark.createDataFrame([(n, 0) for n in range(60)] + [(n, 100) for n in (100, 101)], "node long, component long")
    assert near_vectors.audited_recall(truth, groups) < 0.5
    assert near_vectors.audited_recall(truth.where("a < 102"), groups) == 1


def test_search_goes_on_until_the_audit_is_met(spark, monkeypatch):
    draw, search, calls = np.random.default_rng(6), near_vectors.first_neighbours, []

    def nothing_at_first(*args):
        calls.append(args)
        return search(*args).where(f"{len(calls)} > 1")

    monkeypatch.setattr(near_vectors, "first_neighbours", nothing_at_first)
    centres = np.linalg.qr(draw.normal(size=(32, 32)))[0]
    assert_vectors_equal_all_pairs(spark, np.concatenate([cone(draw, c, 5, 0.05) for c in centres]))


def test_near_pairs_in_a_crowded_cone_start_side_by_side(spark):
    draw = np.random.default_rng(7)
    crowd = cone(draw, np.eye(32)[0], 3000, 0.5)
    rows = np.concatenate([crowd, *(cone(draw, v, 1, 0.1) for v in crowd[:300])])
    nodes = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "node long, v array<double>")
    found = {(r.a, r.b) for r in near_vectors.first_neighbours(nodes, 0, 2).collect()}
    assert sum((i, 3000 + i) in found for i in range(300)) >= 0.97 * 300
