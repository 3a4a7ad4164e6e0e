"""A small hand-made publisher data set whose report values are worked out by hand.

All rows are made up for the tests.  Dates are in 2024.
"""

from __future__ import annotations

import datetime as dt

from inkwell.sources import RAW_SCHEMAS, RawTables


def d(month, day):
    return dt.date(2024, month, day)


def ts(month, day, h, m=0, s=0):
    return dt.datetime(2024, month, day, h, m, s)


def hand_tables(spark) -> RawTables:
    articles = [
        (1, "Headline one", "News", "A. Writer", ts(3, 1, 8), "search", 500, False),
        (2, "Headline two", "Business", "B. Writer", ts(3, 20, 8), "social", 700, True),
        (3, "Headline three", "News", None, ts(3, 13, 8), "search", 300, False),
    ]
    readers = [
        (10, "example.test", d(2, 1), "search", "UK", "25-34", True),
        (11, "example.test", d(2, 1), "search", "UK", "25-34", False),
        (12, "example.test", d(2, 1), "search", "UK", "25-34", None),
    ]
    pageviews = [
        (100, 1, 10, ts(3, 20, 9), "s1", "mobile", "search", 30, 2),
        (101, 1, 10, ts(3, 21, 23, 59, 59), "s2", "mobile", "search", 50, 4),
        (102, 3, 10, ts(3, 20, 9, 5), "s1", "mobile", "search", 10, 0),
        (103, 1, 11, ts(3, 22, 0), "s3", "desktop", "social", 40, 6),
    ]
    campaigns = [
        (200, 1, "Spring", "Retail", d(3, 20), d(3, 21), 10000, 1000),
        (201, 1, "Launch", "Tech", d(3, 21), d(3, 22), 5000, 0),
        (202, 2, "Brand", "Finance", d(3, 20), d(3, 25), 20000, 4000),
    ]
    subscriptions = [
        (300, 10, d(3, 1), None, "Digital", "monthly", 899, "active"),
        (301, 10, d(3, 1), d(3, 5), "Digital", "monthly", 899, "cancelled"),
        (302, 11, d(3, 3), None, "Digital Plus", "monthly", 1299, "trial"),
    ]
    sends = [
        (400, 1, 10, ts(3, 19, 6), "Morning", "sent", ts(3, 20, 7), None),
        (401, 1, 11, ts(3, 19, 6), "Morning", "bounced", None, None),
    ]
    paywall = [
        (500, 2, 10, ts(3, 20, 10), "meter_limit", "Spring offer", "converted", 899),
        (501, 2, 11, ts(3, 20, 11), "paywall_view", "Spring offer", "trial_started", 0),
    ]

    def df(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return RawTables(articles=df("raw_articles", articles), readers=df("raw_readers", readers),
                     pageviews=df("raw_pageviews", pageviews),
                     subscriptions=df("raw_subscriptions", subscriptions),
                     campaigns=df("raw_ad_campaigns", campaigns),
                     sends=df("raw_newsletter_sends", sends),
                     paywall=df("raw_paywall_events", paywall))
