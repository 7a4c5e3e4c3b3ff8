"""Verdicts for pages against plain rule matching and a plain search for connected addresses. All urls are made up for the tests."""

import random

from furrow.llm.url_rules import judge_pages, page_links

RULES = [("com", "/", "allow"), ("bad.org", "/", "block"), ("www.bad.org", "/en/", "allow"), ("net", "/es/", "block")]
PAGES = "page_id long, url string, verdict string, Path int"


def plain_rule(url: str) -> tuple[str, str, str | None, str | None]:
    """Host, path, rule and decision."""
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0] if "://" in url else ""
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    fits = [(len(h + p), a == "allow", h + p, a) for h, p, a in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, None))


def test_verdicts_equal_plain_search(spark):
    rng = random.Random(2)
    hosts = ["a.com", "bad.org", "www.bad.org", "sub.www.bad.org", "notbad.org", "x.net", "y.io", "Z.io", "q.org"]
    urls = list(dict.fromkeys(f"http://{rng.choice(hosts).lower()}/{rng.choice(['en', 'es'])}/{rng.randint(0, 9)}" for _ in range(140)))
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(60)]
    group = {u: {u} for u in urls}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for u in group[b]:
                group[u] = group[a]
    expected = {}
    for u in urls:
        host, path, rule, own = plain_rule(u)
        others = {plain_rule(v)[3] for v in group[u]}
        expected[u] = (host, path, rule, own or ("block" if "block" in others and "allow" not in others else "allow"))
    assert any(e[2] is None and e[3] == "block" for e in expected.values())
    pages = spark.createDataFrame([(i, u, "mine", 1) for i, u in enumerate(urls)], PAGES)
    judged = judge_pages(pages, spark.createDataFrame([*links, (None, urls[0])], "source string, target string"), spark.createDataFrame(RULES, "host string, path string, action string"))
    assert judged.columns == ["page_id", "url", "verdict", "Path", "host", "path_", "rule", "verdict_"]
    assert {r.url: tuple(r)[4:] for r in judged.collect()} == expected


def test_odd_urls(spark):
    urls = [None, "", "no scheme.com/x", "http://", "HTTP://A.COM", "http://a.com/?q=/es/", "http://x.net/es", "http://x.net/es/#top", "http://x.net/es/#top", "http://i.io/" + "long/" * 100_000]
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    pages = spark.createDataFrame([(i, u, "", 0) for i, u in enumerate(urls)], PAGES)
    links = page_links(pages.selectExpr("url", "cast(null as string) html"))
    got = [tuple(r)[4:] for r in judge_pages(pages, links, rules).orderBy("page_id").collect()]
    assert got[:9] == [  # x.net/es has no rule of its own, but x.net/es/ redirects to it
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.com", "", None, "allow"),
        ("a.com", "/", "com/", "allow"), ("x.net", "/es", None, "block"), ("x.net", "/es/", "net/es/", "block"), ("x.net", "/es/", "net/es/", "block"),
    ]
    assert got[9][::3] == ("i.io", "allow") and len(got) == 10
    assert judge_pages(pages.limit(0), links.limit(0), rules).collect() == []


def test_links_named_in_the_markup(spark):
    markup = {
        "http://a.io/x/1": "<LINK href='/y?a=1&amp;b=2' rel=\"canonical\">",
        "http://a.io/x/2": "<!-- <link rel=canonical href=http://no.io/> --><link rel=canonical href=//B.io/z>",
        "http://a.io/x/3#top": "<meta http-equiv=\"refresh\" content=\"0; URL='next'\">",
        "http://a.io/x/4": "<script>'<link rel=canonical href=http://no.io/>'</script><link rel=stylesheet href=s.css>",
        "http://m.a.io/x/?utm_source=f&p=2": "",
    }
    found = page_links(spark.createDataFrame(list(markup.items()), "url string, html string")).collect()
    named = {tuple(r) for r in found} - {(f"http://a.io/x/{i}", f"https://a.io/x/{i}") for i in range(5)}
    assert named == {
        ("http://a.io/x/1", "http://a.io/y?a=1&b=2"), ("http://a.io/x/2", "http://b.io/z"), ("http://a.io/x/3", "http://a.io/x/next"),
        ("http://m.a.io/x/?utm_source=f&p=2", "https://a.io/x?p=2"),
    }


def test_block_reaches_a_page_through_its_canonical_address(spark):
    pages = spark.createDataFrame([(1, "http://copy.io/1", "<link rel=canonical href=http://bad.org/1>"), (2, "http://clean.io/1", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    judged = judge_pages(pages.drop("html"), page_links(pages), rules)
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow"}
