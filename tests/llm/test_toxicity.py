"""Held-out accuracy and located sentences on a made-up corpus, where 'grumbol' words are the insults."""

import random
import zlib

from inkwell.llm.toxicity import score_with_labels


def test_learns_and_locates(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "ba lo mi ru te".split() for b in "dan fel gos pir".split()]
    insults = ["grumbolt", "grumbola", "grumboli", "grumbolus"]
    texts, labels = {}, {}
    for key in range(1200):
        sentences = [" ".join(rng.choices(words, k=8)) + "." for _ in range(rng.randint(1, 12))]
        labels[key] = int(rng.random() < 0.2)
        if labels[key]:
            at = rng.randrange(len(sentences))
            sentences[at] = sentences[at].replace(" ", f" {rng.choice(insults)} ", 1)
        texts[key] = " ".join(sentences)
    rows = [(key, text, "x") for key, text in texts.items()]
    rows += [(2000, None, "x"), (2001, "", None), (None, "no id.", None), (2002, "badan " * 60_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels.items(), (None, 1), (3000, None)], "doc_id long, toxic int")
    found = score_with_labels(docs, marks).collect()
    got = {row.doc_id: row for row in found}
    assert len(found) == len(rows)
    assert all(got[key].held_out == (zlib.crc32(str(key).encode()) % 4 == 2) for key in texts)
    unseen = [key for key in texts if got[key].held_out]
    assert sum(got[key].predicted == labels[key] for key in unseen) >= 0.97 * len(unseen)
    for key in unseen:
        for start, end in (map(int, span.split(":")) for span in got[key].sentences.split(",") if span):
            assert "grumbol" in texts[key][start:end]
    assert got[2000].score == got[2001].score == 0 and got[2002].predicted == 0
    assert score_with_labels(docs.limit(0), marks).count() == 0
    assert {row.predicted for row in score_with_labels(docs, marks.limit(0)).collect()} == {0}
