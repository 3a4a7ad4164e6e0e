"""Leaks of made-up questions: verbatim, with new parameters, and with ones that don't fit."""

from inkwell.llm.templates import mark_leaks

ITEM = ("If Anna buys 12 apples for 3 euros each and sells 12 pears to her neighbour Boris "
        "how much money does Anna have left after paying Boris")
OTHER = "Which of the following rivers crosses the old town of the northern province"
FILL = "the quiet harbour was full of small wooden boats waiting for the morning wind "


def test_leaks(spark):
    swapped = ITEM.replace("Anna", "Zoe").replace("12", "40").replace("Boris", "Liam").replace("3 ", "7 ")
    # Two values don't fit, but 14 words between them are verbatim.
    broken = ITEM.replace("12 pears", "15 pears").replace("after paying Boris", "after paying Carla")
    texts = [FILL + ITEM + ". " + FILL, FILL + "Today: " + swapped, broken, FILL * 3_000, None, "",
             FILL + OTHER + " " + ITEM, " ".join(ITEM.split()[:9]) + " " + FILL]
    rows = [(n, text, "x") for n, text in enumerate(texts)] + [(0, texts[0], "x"), (None, ITEM, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string").repartition(3)
    items = spark.createDataFrame([(7, ITEM), (8, OTHER), (9, None), (None, ITEM), (10, "too short")],
                                  "item_id long, text string")
    found = mark_leaks(docs, items).collect()
    assert len(found) == len(rows)
    got = {row.doc_id: row["items"] for row in found}
    assert got == {0: [7], 1: [7], 2: [7], 3: [], 4: [], 5: [], 6: [7, 8], 7: [], None: []}
    assert all(row.leaked == bool(row["items"]) for row in found)
    assert mark_leaks(docs.limit(0), items).count() == 0
    assert not any(row.leaked for row in mark_leaks(docs, items.limit(0)).collect())


def leaks_of(spark, item, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = mark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    return [row.leaked for row in sorted(found)]


def test_values_fit_along_a_match(spark):
    item = ("so Anna hides 12 coins while Anna counts 12 more and Anna finds 12 buttons "
            "then Anna sells 12 shells before Anna drops 12 stones")
    names = iter(["Zoe", "Liam", "Carla", "Max", "Ida"])
    mixed = " ".join(next(names) if word == "Anna" else word for word in item.split())
    edited = ITEM.replace("buys 12", "buys 15")
    assert leaks_of(spark, item, [item.replace("Anna", "Zoe"), mixed]) == [True, False]
    assert leaks_of(spark, ITEM, [edited]) == [True]


def test_names_of_other_lengths(spark):
    item = ("when the train to Paris leaves the station at noon a friend of Anna walks slowly "
            "along the river with Boris until the evening bell")
    longer = item.replace("Paris", "New York").replace("Anna", "Mary Ann Lee").replace("Boris", "Jo Max")
    assert leaks_of(spark, item, [longer]) == leaks_of(spark, longer, [item]) == [True]
    assert leaks_of(spark, "who was it that Anna Maria met in New York", ["who was it that Jo met in Rome today"]) == [True]


def test_copies_without_a_template(spark):
    items = ["What is 12 * 35 + 7 - 4 * 9 + 18 / 3 ?", "Anna, Boris, Carla, Dana, Emil, Fritz, Greta, Hanna, Ida",
             "The Old Man Who Sold His Boat And Never Went To Sea Again", "What is the capital of France?",
             "WHICH RIVER CROSSES THE OLD TOWN OF THE NORTHERN PROVINCE"]
    for item in items:
        other = item.replace("- 4", "+ 4").replace("Emil", "Otto").replace("Boat", "Cow").replace("France", "Spain")
        texts = [FILL + item + " " + FILL, FILL + item.lower() + " " + FILL, FILL + other.replace("TOWN", "MILL")]
        assert leaks_of(spark, item, texts) == [True, True, False], item


def test_very_short_items_need_a_sentence_of_their_own(spark):
    texts = ["She said yes to all of it.", "Is it true?\nYes\nNo", "Really? Yes. That is all.", "yes", "Yes, of course.", ""]
    assert leaks_of(spark, "Yes", texts) == [False, True, True, True, False, False]
    assert leaks_of(spark, "Who wrote it?", ["I know who wrote it then", "Guess: who wrote it?"]) == [False, True]
