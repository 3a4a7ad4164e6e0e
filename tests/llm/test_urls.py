"""URL parts and rules by hand, segmentation, and verdicts on made-up pages."""

import time

from inkwell.llm.urls import WordModel, judge_urls, longest_rule, page_words, RULES, split_url

RULE = dict(RULES)


def test_parts():
    assert split_url("HTTP://WWW.ÉX.Com/A/b?c#d") == ("www.Éx.com", "/A/b")
    assert split_url("http://a.net?x/y") == ("a.net", "")
    assert split_url("a.net/b") == split_url(None) == ("", "")


def test_longest_rule_wins():
    for url, rule in {"http://a.example.net/en/1": "example.net/en/", "http://example.net/en": "net/",
                      "http://badexample.com/de/": None, "http://x.example.com/de/": "example.com/de/",
                      "http://a.org/fr/x": "org/fr/", "http://a.org/frx": None, "http://a.net": None,
                      "http://net/": "net/", "http://a.network/": None}.items():
        assert longest_rule(*split_url(url), RULE) == rule, url


def test_splits_words():
    assert WordModel({"cheap": 5, "pills": 5, "che": 5, "ap": 1, "a": 9}).split("cheappills") == ("cheap", "pills")


def test_verdicts(spark):
    # Made-up pages: cheap and pills occur together, then cheap alone.
    pages = [(n, f"http://cheappills.example.org/en/{n}", "<p>cheap pills garden", "x") for n in range(40)]
    pages += [(n, f"http://garden{n % 7}.example.org/en/{n}", "<p>garden news", "x") for n in range(40, 160)]
    pages += [(160, "http://cheapcheap.example.org/en/1", None, None), (161, None, None, None),
              (None, "http://garden.net/", "", ""), (162, "http://" + "ab" * 20_000 + ".com", "", "")]
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string, host string")).collect()
    got = {row.page_id: row for row in rows}
    assert len(rows) == len(pages)
    assert {got[n].verdict for n in range(40)} == {"block"} and got[160].verdict == "block"
    assert {got[n].verdict for n in range(40, 160)} == {"allow"}
    assert got[161][1:5] == ("", "", None, "allow") and got[None][3:5] == ("net/", "block")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_rare_words_of_hosts_are_known(spark):
    # Made-up words: 60,000 occur twice, and the host's two only once.
    letters = "abcdefghijklmnopqrstuvwxyz"
    many = " ".join("q" + "".join(letters[n // 26 ** k % 26] for k in range(4)) for n in range(60_000))
    pages = spark.createDataFrame([("http://meadowlantern.com/", f"{many} {many} meadow lantern")], "url string, html string")
    assert page_words(pages) == ({"meadow": 1, "lantern": 1}, 120_000)


def test_long_runs_are_split_to_their_end():
    assert WordModel({"garden": 5}).words("garden" * 300 + ".com", "") == (["garden"] * 300, [])


def test_rare_hosts_are_not_blocked(spark):
    # Made-up pages: few unwanted ones, many others, and a host with a single page.
    urls = ["http://pills.com/shop"] * 5 + ["http://garden.com/news"] * 300 + ["http://meadow.com"]
    pages = spark.createDataFrame([(n, url, "pills garden meadow shop news") for n, url in enumerate(urls)],
                                  "page_id long, url string, html string")
    got = {row.page_id: row.verdict for row in judge_urls(pages, rules=()).collect()}
    assert (got[0], got[5], got[305]) == ("block", "allow", "allow")


def test_seeds_inside_ordinary_words(spark):
    # Made-up pages: heads, beads and broads hold a seed by chance, and freeads is one.
    hosts = ["heads", "beads", "freeads", "garden", "meadow"]
    pages = spark.createDataFrame([(n, f"http://{hosts[n % 5]}.com/{n}", "he be free the garden he be heads") for n in range(200)],
                                  "page_id long, url string, html string")
    got = {row.host: row.verdict for row in judge_urls(pages, rules=()).collect()}
    assert got == {"heads.com": "allow", "beads.com": "allow", "freeads.com": "block", "garden.com": "allow",
                   "meadow.com": "allow"}


def test_long_paths_take_little_time():
    start = time.monotonic()
    assert longest_rule("a." * 50_000 + "org", "/fr/" + "x/" * 500_000, RULE) == "org/fr/"
    assert time.monotonic() - start < 1


def test_labelled_urls_teach_words_without_a_seed(spark):
    # Made-up labels: no host has a seed word.
    labels = [(f"http://luckyspins{n}.com/play", True) for n in range(30)]
    labels += [(f"http://gardennews{n}.com/read", False) for n in range(60)] + [("http://lucky.com", None)]
    pages = spark.createDataFrame([(1, "http://spinslucky.com/play", "lucky spins garden news"),
                                   (2, "http://newsgarden.com/read", "")], "page_id long, url string, html string")
    found = judge_urls(pages, rules=(), seeds=(), labelled=spark.createDataFrame(labels, "url string, unwanted boolean"))
    assert {row.page_id: row.verdict for row in found.collect()} == {1: "block", 2: "allow"}


def test_a_left_out_seed_is_found_by_its_neighbours(spark):
    # Made-up pages: cheap mostly stands beside pills, and now and then beside the left-out casino.
    hosts = ["cheappills"] * 24 + ["cheapcasino"] + ["garden", "meadow"] * 18
    pages = spark.createDataFrame([(n, f"http://{hosts[n % len(hosts)]}.com/{n}", "cheap pills casino garden meadow")
                                   for n in range(305)], "page_id long, url string, html string")
    got = {row.host: row.verdict for row in judge_urls(pages, rules=(), seeds=("pills",)).collect()}
    assert (got["cheapcasino.com"], got["garden.com"]) == ("block", "allow")


def test_repeated_rows_each_get_a_verdict(spark):
    pages = [(1, "http://a.org/fr/", "garden")] * 3 + [(1, "http://a.org/en/", "garden")] + [(None, None, None)] * 2
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    assert sorted((row.page_id or 0, row.path, row.rule or "") for row in got) == [
        (0, "", "")] * 2 + [(1, "/en/", "")] + [(1, "/fr/", "org/fr/")] * 3
