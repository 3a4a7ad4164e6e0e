"""Mixes against their targets, on small tables with empty texts, null sources and repeated rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from inkwell.llm.mixing import draw_shards, mix_documents, mix_sizes, permute, weighted_targets


def test_targets_share_what_small_sources_cant_take():
    assert weighted_targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert weighted_targets([1, 0, 299], [1, 2, 3]) == pytest.approx([3, 0, 297])


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation(size):
    assert sorted(permute(np.arange(size), size, 5).tolist()) == list(range(size))


def test_shards_use_every_slot_once():
    slots, seen = [0, 5, 1000, 300], defaultdict(list)
    for _, source, first, n in draw_shards(slots, 64, 1):
        seen[source] += range(first, first + n)
    assert all(sorted(seen[k]) == list(range(n)) for k, n in enumerate(slots))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, " ".join(f"w{n}.{k}" for k in range(n * 37 % 400)), ("a", "b", "c", "ß", None)[n % 5], 1)
            for n in range(400)]
    rows += [(500, None, "a", None), (501, " \n", None, 2), (None, "no id", "b", 3), (502, "y " * 9000, "tiny", 3)]
    rows += [(503, "repeated row " * 20, "b", 4)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3)


def test_sizes(docs):
    rows = mix_sizes(docs).collect()
    source = {row.doc_id: row.source for row in docs.collect()}
    taken, target, size = Counter(), {}, Counter()
    for row in rows:
        taken[source[row.doc_id]] += row.taken
        size[source[row.doc_id]] += row.size
        target[source[row.doc_id]] = row.target
        assert row.taken <= 3 * row.size
    assert len(rows) == docs.count()
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[name] - target[name]) < 64 for name in target)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sizes(docs.repartition(2)).collect()))
    assert mix_sizes(docs.limit(0)).count() == 0


def test_documents_hold_the_words_taken(docs):
    expected, got = Counter(), Counter()
    for row in mix_sizes(docs).collect():
        expected[row.doc_id] += row.taken
    words = {row.doc_id: set((row.text or "").split()) for row in docs.collect()}
    mixed = mix_documents(docs)
    assert mixed.schema.names == docs.schema.names
    for row in mixed.collect():
        got[row.doc_id] += len(row.text.split())
        assert set(row.text.split()) <= words[row.doc_id]
    assert got == +expected
