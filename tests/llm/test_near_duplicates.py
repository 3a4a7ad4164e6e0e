"""The similarity join against all pairs, with a group of near copies that fills several cells."""

import random
from collections import defaultdict

from inkwell.llm import near_duplicates
from inkwell.llm.near_duplicates import fewest_matches, join_similar


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 32)
    rng = random.Random(9)
    make = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]

    def changed(words, n):
        words = list(words)
        for _ in range(n):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
        return " ".join(words)

    base, texts = make(150), [None, "", " \n", "one", "one", "two words", "a b c d e", "a b c d e f", "long " * 60_000]
    texts += [changed(base, rng.randint(0, 5)) for _ in range(120)]
    for _ in range(40):
        words = make(rng.randint(20, 200))
        texts += [changed(words, k) for k in range(rng.randint(1, 5))]
    texts += texts[20:30] + [texts[9]] * 5
    sets = [shingles(text) for text in texts]
    links, root = defaultdict(set), list(range(len(texts)))
    for a, mine in enumerate(sets):
        for b in range(a):
            if mine and len(mine & sets[b]) >= 0.8 * len(mine | sets[b]):
                links[a].add(b), links[b].add(a)
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if k == old else k for k in root]
    rows = [(n, text, "clash") for n, text in enumerate(texts)] + [(None, texts[9], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    got = {row.doc_id: tuple(row[1:]) for row in join_similar(docs).collect()}
    assert got.pop(None) == (None, 0, 0)
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        assert got[n] == (root[n], len(links[n]), len({texts[k] for k in links[n]} - {text})), text
    assert join_similar(docs.limit(0)).count() == 0


def test_pruning_keeps_likely_pairs():
    assert [fewest_matches(16), fewest_matches(96)] == sorted([fewest_matches(16), fewest_matches(96)])
    assert fewest_matches(96) < 0.7 * 96
