"""Files read back, personal data, mixing and the trained models, on small made-up rows."""

import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import class_model, hosts, mixing, personal_data, tokens, toxicity, warc

DOCS = "doc_id long, text string, source string"


def test_archives_round_trip_with_revisits(spark, tmp_path):
    long = "x€" * 600
    rows = [(1, "http://a.b/c d", long), (2, "http://a.b/", long), (3, None, None), (4, "u", "WARC/1.1\r\n\r\n"), (5, "u", "short"), (6, "u", "short")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    read = warc.read_archives(spark, f"{tmp_path}/w")
    want = [(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i == 1 else "response", 2 if i == 1 else None) for i, _, h in rows]
    assert sorted(map(tuple, warc.page_records(read).collect())) == want
    assert warc.gaps(read).count() == 0


def test_salvage_goes_on_after_damage():
    def plain(n, body):
        return f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {n}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()

    members = [gzip.compress(plain(n, "text" * n)) for n in range(1, 6)]
    broken = bytearray(members[2])
    broken[len(broken) // 2] ^= 255  # made-up damage in the middle of the third record
    data = b"".join([members[0], members[1], bytes(broken), members[3], plain(7, "abc"), b"noise", plain(8, "d"), members[4][:-9]])
    found = list(warc.salvage(data))
    assert [h["warc-record-id"] for *_, h, _ in found if h] == ["1", "2", "4", "7", "8"]
    gaps = [(offset, length) for offset, length, problem, *_ in found if problem]
    assert gaps == [(len(members[0] + members[1]), len(broken)), (data.index(b"noise"), 5), (len(data) - len(members[4]) + 9, len(members[4]) - 9)]
    assert sum(length for _, length, *_ in found) == len(data)
    assert list(warc.salvage(b"")) == []


def test_one_bad_record_does_not_cost_the_others_of_its_member():
    def plain(n, length=None):
        body = random.Random(n).randbytes(3000)
        digest = hashlib.sha1(body).hexdigest()
        return f"WARC/1.1\r\nWARC-Record-ID: {n}\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: {length or len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"

    def read(data):
        found = list(warc.salvage(data))
        return [h["warc-record-id"] for *_, h, _ in found if h], sum(p is not None for _, _, p, *_ in found)
    assert read(gzip.compress(plain(1) + plain(2, length=7) + plain(3))) == (["1", "3"], 1)  # made-up wrong length
    whole, after = gzip.compress(b"".join(map(plain, range(1, 6)))), gzip.compress(plain(9))
    assert read(whole[:len(whole) // 2]) == (["1", "2"], 1)
    broken = bytearray(whole)
    broken[-8] ^= 255  # made-up wrong checksum
    assert read(bytes(broken) + after) == (["1", "2", "3", "4", "5", "9"], 1)
    assert read(whole[:len(whole) // 2] + after)[0] == ["1", "2", "9"]


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(3, "Hello, world's\tbest\n\nÉté <|endoftext|> é", "a"), (1, None, None), (2, "", "b"), (9, "word " * 3000, "b"), (3, "again", "a")]
    tokens.write_tokens(spark, spark.createDataFrame(rows, DOCS), f"{tmp_path}/t", path, end_id=2)
    got = sorted(map(tuple, tokens.token_index(spark, f"{tmp_path}/t").collect()), key=lambda r: r[1])
    tokenizer, want, start = Tokenizer.from_file(path), [], 0
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    assert tokens.read_tokens(spark, f"{tmp_path}/t", first_id=9).count() == 1


def test_a_word_is_encoded_once_whatever_signs_follow(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, settings, seen = Tokenizer.from_file(path), open(path, encoding="utf-8").read(), []
    encoder, ids = tokens.encoder(settings, 2), tokens.Encoder.ids
    assert tokens.encoder(settings, 2) is encoder
    monkeypatch.setattr(tokens.Encoder, "ids", lambda self, pieces: seen.extend(pieces) or ids(self, pieces))
    for text in ["zorbling zorbling, zorbling.&&& it's.", "Zorbling... 100 a0b 0, don't' été.\x0b<|endoftext|>! x|> é\u0301.", "(zorbling)", ""]:  # made-up words
        assert encoder.encode(text.encode()) == np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
    assert seen.count(b"zorbling") == 1 and b"zorbling," not in seen


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (2 if i % 2 else 1), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(v):
        return re.sub("[^0-9]", "", v)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, check) in kinds.items() for m in re.finditer(p, text or "") if check(m[0]))


def test_fixed_personal_data_matches_plain_patterns(spark):
    r = random.Random(3)
    pieces = ["a@b.c", "x.y%z@d-e.fr", "@", ".", " ", "+", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-2000", "12", "😀", "é", "-", "%", "007.1.2.3.4"]
    texts = ["".join(r.choices(pieces, k=r.randint(1, 40))) for _ in range(200)] + [None, "", "1 " * 30_000, "a" * 50_000 + "@", "me@x.org " * 3000]  # made-up data
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = dict(map(tuple, found.select("doc_id", personal_data.listed(list(personal_data.PATTERNS))).collect()))
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_agreeing_labelers_find_local_phone_numbers(spark):
    texts = [f"please call 555 {i:03d} 4567 today" for i in range(40)] + [f"see page 2019-01-{i:02d} there" for i in range(10, 30)]  # made-up numbers
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: len(r.other) for r in found.collect()} == {i: int(i < 40) for i in range(60)}


def test_mixing_meets_weights_and_repeats_itself(spark):
    rows = [(i, f"t{i}", None if i % 10 == 0 else "abc"[i % 3]) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, {"a": 3, "b": 1, None: 1}, total=10_000)
    share = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(share) == {"a", "b", None}
    assert abs(share["a"] - 6000) < 350 and abs(share["b"] - 2000) < 200 and abs(share[None] - 2000) < 200
    assert mixed.exceptAll(mixing.mix_sources(docs, {"a": 3, "b": 1, None: 1}, total=10_000)).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    cdf = spark.range(1).select(mixing.poisson_cdf(F.lit(900.0)).alias("c")).first().c
    assert abs(cdf[900] - 0.5089) < 0.001 and abs(cdf[-1] - 1) < 1e-9


def test_url_rules_and_reputation(spark):
    rules = [hosts.Rule("block", "net", "/"), hosts.Rule("allow", "example.net", "/en/")]
    urls = ["http://WWW.Example.net/en/x?q#f", "http://example.net/de", "x", None, "https://net", "http://badnet/", "http://a.co.uk:80/p"]
    pages = [(i, u, None) for i, u in enumerate(urls)] + [(100 + i, f"http://spam.farm.org/{i}", 1) for i in range(60)] + [(200 + i, f"http://ok{i % 9}.org/", 0) for i in range(90)]
    got = {r.page_id: r for r in hosts.judge_urls(spark.createDataFrame(pages, "page_id long, url string, bad int"), rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(7)] == [
        ("www.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("net", "", None, "allow"), ("badnet", "/", None, "allow"), ("a.co.uk:80", "/p", None, "allow")]
    assert {got[100 + i].verdict for i in range(60)} == {"block"} and {got[200 + i].verdict for i in range(90)} == {"allow"}


def test_classes_predict_held_out_text_better_than_counts(spark):
    r = random.Random(5)
    groups = [[f"{i}{g}{g}" for i in range(30)] for g in "abc"]  # words of a group end alike
    rows = [(i, " ".join(r.choice(groups[k % 3]) for k in range(60)), "") for i in range(300)] + [(900, None, None), (901, "new words", None), (901, "new words", None)]
    docs = spark.createDataFrame(rows, DOCS)
    scores = class_model.language_scores(spark, docs, F.expr("doc_id < 250"), classes=5, clustered_words=60, head_words=70).collect()
    assert len(scores) == len(rows)
    held_out = [s for s in scores if 250 <= s.doc_id < 300]
    assert sum(s.score for s in held_out) > sum(s.base_score for s in held_out) + 50 * 60 * 0.3
    total = 250 * 61
    assert {s.train_tokens for s in scores} == {total}
    known = len({w for _, t, _ in rows[:250] for w in t.split()}) + 1
    new = next(s for s in scores if s.doc_id == 901)
    assert (new.n_tokens, new.n_known) == (3, 1)
    assert new.base_score == pytest.approx(sum(np.log10((c + 0.1) / (total + 0.1 * (known + 1))) for c in (0, 0, 250)))


def test_classes_of_rare_words_come_from_their_neighbours(spark):
    r = random.Random(8)
    names = ["".join(r.choices("abcdefgh", k=7)) for _ in range(600)]  # their spelling says nothing about their group
    groups = [names[k::3] for k in range(3)]
    docs = spark.createDataFrame([(i, " ".join(r.choice(groups[k % 3]) for k in range(60)), "") for i in range(400)], DOCS)
    scores = class_model.language_scores(spark, docs, F.expr("doc_id < 350"), classes=5, clustered_words=60, head_words=70)
    held_out = scores.where("doc_id >= 350").agg(F.sum("score") - F.sum("base_score")).first()[0]
    assert held_out > 50 * 60 * 0.3


def test_language_scores_without_texts_to_learn_from(spark):
    """Also an empty table, and one unbroken text that is too long to be sent to all tasks."""
    docs = spark.createDataFrame([(1, "a b", None), (1, "a b", None), (None, None, None), (2, "x" * 5000 + " a", None)], DOCS)
    assert class_model.language_scores(spark, docs.limit(0), F.lit(True)).count() == 0
    none = class_model.language_scores(spark, docs, F.lit(None).cast("boolean"), classes=3).collect()
    assert sorted((s.n_tokens, s.n_known, s.train_tokens) for s in none) == [(1, 0, 0), (3, 0, 0), (3, 0, 0), (3, 0, 0)]
    own = class_model.language_scores(spark, docs, F.lit(True), classes=3).collect()
    assert sorted((s.n_tokens, s.n_known, s.train_tokens) for s in own) == [(1, 1, 10), (3, 3, 10), (3, 3, 10), (3, 3, 10)]


def test_language_scores_are_probabilities(spark):
    """The scores of all texts of one word, and of no word, sum to at most one: each is the chance of just that text."""
    words = ["a", "b", "c", "d", "e"]
    docs = spark.createDataFrame([(i, " ".join(words[(i * j) % 5] for j in range(6)), None) for i in range(40)] + [(100 + i, w, None) for i, w in enumerate([*words, "new", ""])], DOCS)
    scores = class_model.language_scores(spark, docs, F.expr("doc_id < 100"), classes=3, clustered_words=4, head_words=4)
    chances = [10 ** s.score for s in scores.where("doc_id >= 100").collect()]
    assert len(chances) == 7 and 0 < sum(chances) <= 1


def test_best_class_is_that_of_the_highest_likelihood():
    r = np.random.default_rng(2)
    ids, member = r.integers(0, 12, 400) ** 2 // 12, r.integers(0, 4, 12)

    def between(classes):
        pairs = np.zeros((4, 4))
        np.add.at(pairs, (classes[ids[:-1]], classes[ids[1:]]), 1)
        return pairs
    counts = np.zeros((12, 9), np.int64)
    np.add.at(counts, (ids[:-1], member[ids[1:]]), 1)
    np.add.at(counts, (ids[1:], 4 + member[ids[:-1]]), 1)
    np.add.at(counts, (ids[1:], 8), ids[1:] == ids[:-1])
    best = class_model.best_classes(counts, member, between(member))
    for w in set(ids.tolist()):
        moved = [class_model.likelihood(between(np.where(np.arange(12) == w, c, member))) for c in range(4)]
        assert moved[best[w]] == pytest.approx(max(moved))


def test_toxicity_on_held_out_documents(spark):
    r = random.Random(6)
    common = [f"w{i}" for i in range(200)]

    def text(i):
        body = r.choices(common, k=r.randint(5, 300))
        return " ".join(body + ([f"vile{r.choice('xyz')}{r.choice('uvw')}"] if i % 3 == 0 else []))  # a made-up insult with changing endings
    rows = [(i, text(i), "s") for i in range(600)] + [(700, None, None), (701, "", None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {s.doc_id: s.score for s in toxicity.toxicity_scores(spark, docs, toxicity.train(docs, labels)).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600))
    assert right >= 190 and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.train(docs, labels.where("toxic = 0")) is None


def test_identifiers_with_letters_are_judged(spark):
    # Made-up texts; the IBANs are the published examples of their countries, the last one with a wrong digit.
    personal = ["Please pay to IBAN DE89 3704 0044 0532 0130 00 today", "my account GB82WEST12345698765432 is open", "her passport: C01X00T47 was lost"]
    harmless = ["see part AB1234567 in the list", "model X9000000 and serial KX12345678 are sold out", "the file DE88 3704 0044 0532 0130 00 has no owner", "", None]
    texts = personal * 40 + harmless * 40 + ["call 555-123-4567", "in the year 2019-10-12"] * 40
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id < 3 or doc_id between 120 and 124")
    got = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["other"]] for r in found.collect()}
    assert got == {0: ["DE89 3704 0044 0532 0130 00"], 1: ["GB82WEST12345698765432"], 2: ["C01X00T47"]} | {n: [] for n in range(120, 125)}
