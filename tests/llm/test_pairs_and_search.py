"""Near duplicates, components, benchmark leaks and exact search, against brute force on small made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from ledgerflow.llm import decontamination, graph, simhash, topk

DOCS = "doc_id long, text string, lang string"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(3, 8))) for _ in range(n))


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_every_pair_within_the_radius():
    masks, r = simhash.covering_masks(3, seed=1), random.Random(0)
    assert len(masks) == 15
    for _ in range(3000):
        difference = sum(1 << b for b in r.sample(range(64), r.randint(0, 3)))
        assert any(difference & m == 0 for m in masks)


@pytest.mark.parametrize("bucket_limit", [16_384, 2])
def test_groups_match_brute_force(spark, bucket_limit):
    base = words(1, 400)
    rows = [(i, base + " " + words(i, i % 3), "en") for i in range(2, 25)]
    rows += [(30, None, None), (31, "", "en"), (32, " \n", "de"), (40, base, None), (41, base.upper(), "en"), (50, words(9, 5000), "fr"), (51, "one two", "en"), (51, "one two", "en")]
    got = sorted(map(tuple, simhash.near_duplicate_groups(spark, spark.createDataFrame(rows, DOCS), bucket_limit=bucket_limit).collect()))
    marks = {i: plain_fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
    assert got == sorted((i, f"{marks[i]:016x}", group[i]) for i, _, _ in rows)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", "en"), (3, "a b c d", "de"), (9, words(3, 50), "en"), (9, words(3, 50), "en"), (None, words(4, 50), "en")]
    kept = simhash.keep_one_per_group(spark, spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 3, 9]
    assert simhash.keep_one_per_group(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_every_group_keeps_a_text_when_ids_repeat(spark):
    x, y = words(1, 80), words(2, 80)
    kept = simhash.keep_one_per_group(spark, spark.createDataFrame([(5, x, ""), (7, x, ""), (3, y, ""), (5, y, "")], DOCS))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, y), (5, x)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(map(tuple, graph.connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 140)}


def test_benchmark_items_are_found_with_exchanged_values(spark):
    item = "a train with 120 seats leaves Paris at noon and meets a bus from Lyon after 35 km while 120 people wait in Paris for it"
    changed = item.replace("120", "80").replace("Paris", "Berlin").replace("Lyon", "Bonn").replace("35 km", "50 miles")
    docs = [(1, f"{words(1, 30)} {item} {words(2, 30)}", None), (2, f"{words(3, 2000)}, {changed}. {words(4, 9)}", "en"), (3, words(5, 500), "en"),
            (4, None, None), (5, "", "en"), (6, " ".join(item.split()[:12]), "en"), (None, item, "en"), (1, f"{words(1, 30)} {item} {words(2, 30)}", None)]
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (7, item)], "item_id long, text string")
    table = spark.createDataFrame(docs, DOCS)
    leaks = decontamination.benchmark_leaks(spark, table, benchmark)
    assert sorted(((r.doc_id or -1), r.item_id, r.kind) for r in leaks.collect()) == [(-1, 7, "verbatim"), (1, 7, "verbatim"), (2, 7, "reparameterised")]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(table, leaks).collect()) == [3, 4, 5, 6]
    swapped = spark.createDataFrame([(1, item.replace("120", "80", 1).replace("leaves Paris", "leaves Rome").replace("Lyon", "Rome").replace("35", "80"), "")], DOCS)
    assert decontamination.benchmark_leaks(spark, swapped, benchmark).count() == 0


def test_exchanged_values_are_compared_within_a_passage(spark):
    item = "Anna buys 3 apples for 5 dollars at the old market and later Anna buys 4 apples for 6 dollars at the old harbour"
    item += " while a band of young players sings about rain and sun until every lamp along the quay goes out"
    changed = item
    for old, new in (("3", "13"), ("5", "15"), ("4", "14"), ("6", "16")):
        changed = changed.replace(f" {old} ", f" {new} ")
    far = f"who buys 77 apples for 88 dollars at the old market {words(1, 40)} {changed}"
    divided = changed.replace("and later", "and much later")
    docs = spark.createDataFrame([(1, changed, ""), (2, far, ""), (3, divided, ""), (4, changed.replace("14", "13"), "")], DOCS)
    leaks = decontamination.benchmark_leaks(spark, docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.kind) for r in leaks.collect()) == [(i, "reparameterised") for i in (1, 2, 3)]


def test_copies_in_one_case_are_verbatim(spark):
    item = "der Hund lief durch die Straße zum Haus und seine Katze sah den Vogel auf dem Baum am Fluss bei der Brücke"
    docs = spark.createDataFrame([(1, item.lower(), "de"), (2, item.replace("ß", "ss").upper(), "de"), (3, item, "de")], DOCS)
    leaks = decontamination.benchmark_leaks(spark, docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.kind) for r in leaks.collect()) == [(i, "verbatim") for i in (1, 2, 3)]


def test_copies_with_just_the_least_share_are_found(spark):
    items = [(i, words(100 + i, 9)) for i in range(30)]  # five windows each, of which a copy without the last word has four
    docs = spark.createDataFrame([(i, " ".join(text.split()[:-1]), "") for i, text in items], DOCS)
    leaks = decontamination.benchmark_leaks(spark, docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(i, i) for i in range(30)]


def test_top_k_is_exact(spark):
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(r.integers(-2, 3, (150, 6)) / 4)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")]), (204, []), (205, [1.0]), (None, [1.0]), (3, rows[3][1])]
    vectors = topk.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).cache()
    found = topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5, candidates_at_once=40, queries_at_once=2)
    scaled = {i: np.array([int(np.floor(1024 * x)) for x in v] + [0] * (6 - len(v))) for i, v in rows + [(204, []), (205, [1.0])]}
    want = []
    for q in (0, 50, 100):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
