import re

import pytest

from fxledger.llm import urls

SITES = [
    urls.site_rule("allow", "org"),
    urls.site_rule("block", "example.org", "/es/"),
    urls.site_rule("block", "example.org", "/en/1"),
    urls.site_rule("allow", "com", "/fr/"),
]

URLS = [
    ("http://example.org/es/1", "example.org", "/es/1", "example.org/es/", "block"),
    ("http://WWW.Example.ORG/en/17?q=/es/", "www.example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org", "example.org", "", None, None),
    ("https://a.com/fr/x#y", "a.com", "/fr/x", "com/fr/", "allow"),
    ("https://a.com/x/fr/", "a.com", "/x/fr/", None, None),
    ("https://xcom/fr/", "xcom", "/fr/", None, None),
    ("https://casino.example.net/", "casino.example.net", "/", "casino", "block"),
    ("https://my-free-bets.net?x", "my-free-bets.net", "", "bets", "block"),
    ("https://free.bets.net/", "free.bets.net", "/", "bets", "block"),
    ("https://occasino.net/casino/", "occasino.net", "/casino/", None, None),
    ("https://casino.org/", "casino.org", "/", "org/", "allow"),
    ("https://a.com#b://c/d", "a.com", "", None, None),
    ("a/b?u=http://c.org/d", "c.org", "/d", "org/", "allow"),
    ("no address", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    ("://", "", "", None, None),
    ("http://x.org/a\nb", "x.org", "/a\nb", "org/", "allow"),
    ("http://x.net/" + "a/" * 50_000, "x.net", "/" + "a/" * 50_000, None, None),
]


def test_rules_decide_by_host_and_path(spark):
    rows = [(i, u[0]) for i, u in enumerate(URLS)] + [(0, URLS[0][0]), (None, URLS[1][0])]
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), SITES + urls.SPAM_HOSTS)
    got = [tuple(r) for r in judged.select("row.page_id", "row.url", "host", "path", "rule", "verdict").collect()]
    want = [(i, *URLS[i]) for i in range(len(URLS))] + [(0, *URLS[0]), (None, *URLS[1])]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_spam_is_known_by_general_words(spark):
    spam = [
        "http://cheap-meds.net/", "http://best-pills.com/a", "http://sports-bets.net", "http://www.quick-loans.net/", "http://adult.example.net/",
        "http://a.net/Buy-Pills/1", "http://a.net/x/poker_online?y", "http://a.net/Casino/", "http://a.net/b/free-sports-bets.html",
    ]
    fine = [
        "http://alphabets.net/", "http://a.net/loans/", "http://a.net/health/pills-and-sleep", "http://a.net/adult-education/", "http://a.net/wiki/Casino_Royale",
        "http://a.net/online/loans", "http://spamalot.net/free/", "http://a.net/?q=buy-pills",
    ]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(spam + fine)], "page_id long, url string")
    judged = urls.judge_urls(pages, urls.SPAM_HOSTS + urls.SPAM_PATHS)
    assert sorted(r.url for r in judged.where("verdict = 'block'").select("row.url").collect()) == sorted(spam)


def test_rules_are_filed_under_their_rarest_word(spark):
    words = spark.createDataFrame([("example",)] * 5 + [("org",)] * 9 + [("es",)] * 2, "word string")
    filed = {r.rule: r.word for r in urls._indexed(SITES, words).collect()}
    assert filed == {"org/": "org", "example.org/es/": "es", "example.org/en/1": "en", "com/fr/": "com"}


@pytest.mark.parametrize("rule", SITES + urls.SPAM_HOSTS + urls.SPAM_PATHS)
def test_a_rule_names_only_words_that_every_fit_has(rule):
    for url, host, path, *_ in URLS:
        if re.search(rule.pattern, host + path):
            assert set(rule.words) <= set(re.findall(urls.WORD, host + path))


def test_no_pages_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "http://x.org/", "h", "r")], "page_id long, url string, host string, address string")
    assert urls.judge_urls(pages, SITES).first().row.host == "h"
    assert urls.judge_urls(pages.limit(0), SITES).count() == 0
