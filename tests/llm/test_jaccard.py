"""Similar documents against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from ledgerflow.llm import jaccard


def plain_groups(rows):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)), key=str)


def made_up(seed):
    """Texts in families with ever more words changed, and a passage that many texts share."""
    r, rows = random.Random(seed), []

    def words(n):
        return ["".join(r.choices("abcdefghij", k=5)) for _ in range(n)]
    passage = words(60)
    for size in (3, 6, 9, 14, 30, 70, 150, 400):
        for _ in range(4):
            base = words(size)
            for changes in range(9):
                text = list(base)
                for _ in range(r.randint(0, changes) * size // 100 + changes % 3):
                    at = r.randrange(len(text))
                    text[at:at + 1] = words(r.randint(0, 2))
                rows.append(" ".join(text))
    rows += [" ".join(passage + words(r.randint(3, 25))) for _ in range(60)]
    r.shuffle(rows)
    return list(enumerate(rows, 10))


@pytest.mark.parametrize("block_sets", [256, 3])
def test_groups_match_all_pairs(spark, block_sets):
    rows = made_up(block_sets)
    rows += [(1, None), (2, ""), (3, " \n\t"), (None, "no id here at all"), (None, rows[0][1]), rows[1], rows[1], (5, rows[2][1].upper()), (6, "word " * 30_000), (7, "word " * 9)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = sorted(map(tuple, jaccard.similar_groups(spark, table, block_sets=block_sets).collect()), key=str)
    assert got == plain_groups(rows)


def test_empty_table(spark):
    assert jaccard.similar_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_of_similar_sets_agree_on_enough_words():
    r = np.random.default_rng(3)
    for size in (1, 3, 4, 5, 8, 31, 100, 700):
        for _ in range(30):
            a = np.unique(r.integers(0, 2**64, size, np.uint64))
            drop = r.integers(0, size // 5 + 1)
            b = a[drop:]
            best = max(len(np.intersect1d(x, y)) - len(x) for x in jaccard.sketches(a) for y in jaccard.sketches(b) if len(x) == len(y))
            assert -best <= drop
