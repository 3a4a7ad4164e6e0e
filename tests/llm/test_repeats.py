"""Repeated passages against a dictionary of all windows, and word hashes against equality."""

import hashlib
import random

from hypothesis import given, settings, strategies as st

from inkwell.llm import words
from inkwell.llm.repeats import remove_repeats


@settings(max_examples=200, deadline=None)
@given(st.text("ab é\n\t\x0b\xa0", max_size=80))
def test_equal_words_have_equal_hashes(text):
    data = text.encode()
    seen = dict(zip(data.split(), words.word_hashes(data), strict=True))
    assert words.word_hashes(data).tolist() == [seen[word] for word in data.split()]
    assert len(set(seen.values())) == len(seen)


def test_long_texts_have_the_same_hashes():
    data = b"one " * 200_000 + b"x" * 900_000 + b" two"
    assert len(set(words.word_hashes(data).tolist())) == 3


def expected(texts):
    seen, out = set(), {}
    for key in sorted(texts):
        found = (texts[key] or "").encode().split()
        gone = set()
        for at in range(len(found) - 19):
            window = tuple(found[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = b" ".join(word for k, word in enumerate(found) if k not in gone)
        out[key] = (len(found), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_against_all_windows(spark):
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choices(["a", "b", "ç", "dd", "e,"] + [f"w{k}" for k in range(40)], k=n))
    shared = [make(n) for n in (19, 20, 21, 60)]
    texts = {key: "  ".join([make(rng.randint(0, 50)), rng.choice(shared), make(rng.randint(0, 50))]) for key in range(80)}
    texts |= {100: None, 101: "", 102: "same " * 5_000, 103: "x y z " * 30, 104: texts[3], 105: texts[3], 106: make(9_000)}
    rows = [(key, text, "clash") for key, text in texts.items()] + [(None, texts[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchor string").repartition(6)
    got = {row.doc_id: tuple(row[1:4]) for row in remove_repeats(docs).collect()}
    assert got.pop(None)[1] == 0
    assert got == expected(texts)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_windows_that_differ_in_one_word_are_different(spark):
    # Made-up boilerplate: only one number differs.
    numbers = [89234, 190118, *range(200_000, 260_000)]
    words_ = [f"w{k}" for k in range(19)]
    rows = [(number, " ".join(words_[:7] + [str(number)] + words_[7:])) for number in numbers]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert remove_repeats(docs).where("n_removed > 0").count() == 0
