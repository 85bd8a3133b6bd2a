"""Address rules and words, on addresses made up for the test."""

from silverline.llm.url_filter import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("b.org", "/", "block"), ("org", "/b/", "allow")]


def test_rules_and_words(spark):
    cases = {
        "http://WWW.Example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://m.example.com/casino": ("m.example.com", "/casino", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?porn": ("example.com", "", None, "block"),
        "http://a.net/es/x#://b.com/": ("a.net", "/es/x", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.b.org/b/1": ("a.b.org", "/b/1", "b.org/", "block"),
        "http://essex.gov/free-sexton": ("essex.gov", "/free-sexton", None, "allow"),
        "http://free.gov/free/FREE": ("free.gov", "/free/FREE", None, "allow"),
        "http://free-bets.gov/": ("free-bets.gov", "/", None, "block"),
        "http://x.gov/a_XXX": ("x.gov", "/a_XXX", None, "block"),
        "http://": ("", "", None, "allow"), "x.com/sex": ("", "", None, "block"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "a." * 50_000 + "com/": ("a." * 50_000 + "com", "/", "com/", "allow"),
    }
    rows = [(i, url, "clash") for i, url in enumerate(cases)] + [(0, list(cases)[0], "again"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = [(r.id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()]
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(((i, *cases[url]) for i, url, _ in rows), key=key)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_words_alone(spark):
    pages = spark.createDataFrame([(1, "http://win.example/bonus?win"), (2, "http://news.example/")], "page_id long, url string")
    assert {r.id: (r.verdict, r.words) for r in judge_urls(pages).collect()} == {1: ("block", ["bonus", "win"]), 2: ("allow", [])}
