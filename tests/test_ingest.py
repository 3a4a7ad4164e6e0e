import datetime as dt

import pytest

from inkwell.plans import sql_text
from inkwell.sources.csv import load_seed_csv, write_seed_csv
from inkwell.sources import RAW_SCHEMAS


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Made-up headlines for the test: padding, quotes, commas, accents and emoji.
    rows = [(1, '  padded  ', 'News', None, None, 'search', 0, True),
            (2, 'say "hi", then — leave', None, 'Zoë', None, None, None, None),
            (3, 'emoji 📰 and line\nbreak', 'Culture', '', None, 'social', 5, False)]
    schema = RAW_SCHEMAS["raw_articles"]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "articles.csv")
    write_seed_csv(df, path)
    back = {r["article_id"]: r for r in load_seed_csv(spark, path, schema).collect()}
    assert back[1]["headline"] == '  padded  '
    assert back[2]["headline"] == 'say "hi", then — leave'
    assert back[2]["author"] == 'Zoë'
    assert back[3]["headline"] == 'emoji 📰 and line\nbreak'
    assert back[3]["author"] is None
    assert back[2]["section"] is None


def test_csv_load_fails_on_malformed_row(spark, tmp_path):
    # A made-up seed file whose second row has text where an id belongs.
    path = tmp_path / "bad.csv"
    path.write_text("article_id,headline,section,author,published_at,primary_channel,word_count,is_premium\n"
                    "1,ok,News,,2025-01-01 00:00:00,search,5,true\n"
                    "two,bad,News,,2025-01-01 00:00:00,search,5,true\n", encoding="utf-8")
    with pytest.raises(Exception):
        load_seed_csv(spark, str(path), RAW_SCHEMAS["raw_articles"]).collect()
