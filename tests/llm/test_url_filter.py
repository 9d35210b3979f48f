import random

from adrecon.llm import url_filter

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
]


def plain(url, rules):
    _, found, rest = (url or "").partition("://")
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host = rest[:cut].lower() if found else ""
    path = rest[cut:].split("?")[0].split("#")[0] if found else ""
    fits = [
        (len(h + p), h + p, verdict)
        for h, p, verdict in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, 7) for i, u in enumerate(urls)], "page_id long, url string, verdict int")
    listed = spark.createDataFrame(rules, "rule_host string, rule_path string, verdict string")
    rows = url_filter.judge_urls(pages, listed).collect()
    return {row["page_id"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows}


def test_longest_fitting_rule_decides(spark):
    urls = [
        None,
        "",
        "no scheme.com/",
        "http://a.example.com/en/1?x=/es/",
        "https://WWW.Example.COM/en/",
        "https://badexample.com/en/",
        "http://x.net/es/1#top",
        "http://x.net/es",
        "http://com",
        "http://com/",
        "http://a.com?u=http://x.net/es/",
        "http://x.org/" + "long/" * 20000,
        "http://x.net/es/1#top",
    ]
    assert judged(spark, urls, RULES) == {i: plain(u, RULES) for i, u in enumerate(urls)}


def test_long_list_has_no_false_positives(spark):
    rng = random.Random(3)

    def name():
        return "".join(rng.choices("abcd", k=4))

    rules = sorted({(name() + ".org", "/" + name()[:2]) for _ in range(300)})
    rules = [(h, p, "block") for h, p in rules]
    urls = ["http://{0}.{1}.org/{2}".format(name(), name(), name()) for _ in range(3000)]
    urls += ["http://x.{0}{1}/y".format(h, p) for h, p, _ in rules]
    assert judged(spark, urls, rules) == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_no_rules_and_no_pages(spark):
    listed = spark.createDataFrame([], "rule_host string, rule_path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    assert url_filter.judge_urls(pages, listed).first()["verdict"] == "allow"
    full = spark.createDataFrame(RULES, listed.schema)
    assert url_filter.judge_urls(pages.where("false"), full).count() == 0
