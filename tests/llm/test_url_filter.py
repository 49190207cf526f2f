from feedfold.llm import url_filter

URLS = [None, "", "no scheme", "http://a.Example.NET/en/5?x=1", "https://example.net/fr/", "http://net", "http://net/",
        "http://subnet/", "x://example.com/de/1#a", "http://example.com/de", "http://b.org/fr/x", "http://b.org/en/x?y://z/",
        "http://u@h.net:80/", "HTTP://WWW.EXAMPLE.ORG/FR/", "http://a.net/\nb", "http://a.net/en/", "http://a.net/en/"]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:]
    path = path[:min([path.index(c) for c in "?#" if c in path], default=len(path))]
    fit = [r for r, _ in url_filter.RULES
           if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fit, key=len, default=None)


def check(rows, urls):
    assert len(rows) == len(urls)
    verdicts = dict(url_filter.RULES)
    for r in rows:
        assert (r.host, r.path, r.rule) == expected(urls[r.page_id])
        assert r.verdict in ("allow", "block") and 0 <= r.blocked_share <= 1
        assert r.rule is None or r.verdict == verdicts[r.rule]


def test_hosts_paths_and_rules(spark, sf0001):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    check(url_filter.judge_urls(pages).collect(), URLS)
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    check(url_filter.url_verdicts(spark, sf0001).collect(), urls)
    assert url_filter.judge_urls(pages.limit(0)).collect() == []


def test_templates_learn_from_ruled_pages(spark):
    rows = [f"http://h{h}.net/shop/item/{i}" for h in range(3) for i in range(20)]
    rows += [f"http://h{h}.example.net/en/news/{i}" for h in range(3) for i in range(20)]
    asked = ["http://new.io/shop/item/7", "http://new.io/en/news/7"] * 6
    pages = spark.createDataFrame(list(enumerate(rows + asked)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [found[len(rows)].template, found[len(rows)].verdict] == ["/shop/item/*", "block"]
    assert [found[len(rows) + 1].template, found[len(rows) + 1].verdict] == ["/en/news/*", "allow"]


def test_a_blocked_section_leaves_the_others_alone(spark):
    sections = ["de", *(f"{a}{b}" for a in "klmnop" for b in "abcdefghij")]
    urls = [f"http://example.com/{s}/{i}" for s in sections for i in range(10)]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r.path.split("/")[1] for r in found if r.verdict == "block"} == {"de"}


def test_a_small_branch_merges_only_with_its_like(spark):
    urls = [f"http://a.net/{c}{d}/x" for c in "abcdefgh" for d in "klmnop"] + ["http://a.net/ok/x"] * 3
    rules = (("net/", "block"), ("a.net/ok/", "allow"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.path: r.template for r in url_filter.judge_urls(pages, rules).collect()}
    assert found["/ak/x"] == "/*/*" and found["/ok/x"].startswith("/ok/")


def test_large_branches_merge_only_with_their_like(spark):
    # Made-up site: 40 titles with many pages each, and one of them blocked.
    titles = [f"{a}{b}-title" for a in "abcde" for b in "klmnopqr"]
    urls = [f"http://blog.io/{t}/{page}" for t in titles for page in ("text", "notes", "print") for _ in range(10)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.path: r for r in url_filter.judge_urls(pages, [("blog.io/ak-title/", "block")]).collect()}
    assert {r.template for p, r in found.items() if "ak-title" not in p} == {"/*/text", "/*/notes", "/*/print"}
    assert found["/ak-title/text"].template == "/ak-title/text"
    assert {p.split("/")[1] for p, r in found.items() if r.verdict == "block"} == {"ak-title"}


def test_a_path_with_very_many_segments(spark):
    urls = ["http://a.io/" + "x/" * 3000, "http://a.io/x"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert sorted(len(r.path) for r in found) == [2, 6001]
