import numpy as np

from lapforge.llm.extraction import extract_articles, fit_article_model, labelled_pages
from lapforge.llm.fixity import audit_copies, warc_records
from lapforge.llm.nearest import exact_nearest
from lapforge.llm.url_rules import judge_urls


def test_articles(spark):
    # pages made up for the test
    pages = [
        "<body><nav><a href=/>Home</a></nav><article><h1>A  title</h1><p>One &amp; two<p>Three<br>four.</article><footer>&copy; x</footer>",
        '<body><div class="menu"><a href=/>Home</a></div><div id="content"><h1>News</h1><p>It rained all day in the hills.</p></div><div class="comments"><p>I liked it, thanks a lot for this.</p></div>',
        None, "", "<script>var a = '<p>no</p>'</script>", "<p>" * 3000 + "Deep text stays here.",
    ]
    rows = spark.createDataFrame([(i, None, h, "clash") for i, h in enumerate(pages)], "page_id bigint, url string, html string, text string")
    found = {r["page_id"]: r for r in extract_articles(rows, fit_article_model(labelled_pages(spark))).collect()}
    assert found[0]["text"] == "A title\nOne & two\nThree four."
    assert found[1]["text"] == "News\nIt rained all day in the hills."
    assert [found[i]["text"] for i in (2, 3, 4)] == ["", "", ""] and all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_articles_keep_lists_of_links_and_formulas_but_no_forms(spark):
    # pages made up for the test; the parts between bars are the article
    rain = "The rain fell on the hills all day long."
    links = "<ul><li><a href=1>Rain and hills</a></li><li><a href=2>The wet year</a></li><li><a href=3>Clouds</a></li></ul>"
    pages = {
        f"<html><head><title>T</title><meta charset=utf-8><article><h1>Rain</h1><p>{rain}</p></article>": f"Rain\n{rain}",
        f"<title>T</title><h1>Rain</h1><p>{rain}</p>": f"Rain\n{rain}",
        f"<body><article><h1>Rain</h1><p>{rain}</p><form><p>Write your name here, please, and send it.</p><label>Name</label></form><p>It stopped at night.</p></article>": f"Rain\n{rain}\nIt stopped at night.",
        f"<body><form><div class=menu><a href=1>Home</a></div><div class=content><h1>Rain</h1><p>{rain}</p></div></form>": f"Rain\n{rain}",
        f"<body><nav>{links}</nav><article><h1>Rain</h1><p>{rain}</p>{links}</article><footer><a href=9>Imprint</a></footer>": f"Rain\n{rain}\nRain and hills\nThe wet year\nClouds",
        f"<body><article><h1>Rain</h1><p>{rain}</p><p>So <math><mi>a</mi><mo>+</mo><mi>b</mi><annotation>a+b</annotation></math> is c.</p></article>": f"Rain\n{rain}\nSo a+b is c.",
    }
    model = fit_article_model(labelled_pages(spark))
    rows = spark.createDataFrame([(i // 2, None, html) for i, html in enumerate(h for h in pages for _ in range(2))], "page_id bigint, url string, html string")
    found = extract_articles(rows, model).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [(i, text) for i, text in enumerate(pages.values()) for _ in range(2)]
    assert extract_articles(rows.where("false"), model).count() == 0


def test_url_rules(spark):
    urls = {
        "http://A.Example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "x://example.com/de/a#b": ("example.com", "/de/a", "example.com/de/", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"), "http://net": ("net", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    found = {r["page_id"]: r for r in judge_urls(rows).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert tuple(found[i])[1:4] == (host, path, rule)
        assert found[i]["verdict"] in ((verdict,) if verdict else ("allow", "block"))
    assert {r["verdict"] for r in judge_urls(rows.where("url is null")).collect()} == {"allow"}


def test_mined_rules_judge_other_urls(spark):
    rows = [(i, f"http://casino{i % 9}.example.{'net' if i % 2 else 'org'}/{'win' if i % 4 < 2 else 'fr'}/{i}") for i in range(200)]
    found = judge_urls(spark.createDataFrame(rows, "page_id bigint, url string")).where("rule is null and path like '/win/%'")
    assert {r["verdict"] for r in found.collect()} == {"block"}


def test_audit_finds_each_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "x" * (i % 97) if i % 5 else None) for i in range(300)], "page_id bigint, url string, html string")
    good = warc_records(pages, pages_per_archive=100)
    places = {r["record_id"]: (r["archive"], r["offset"]) for r in good.collect()}
    bad = good.where("record_id != 120").selectExpr("archive", "offset", "if(record_id = 7, concat(record, '#'), record) record")
    bad = bad.union(spark.createDataFrame([(2, 10**9, "more")], "archive bigint, offset bigint, record string"))
    found = {(r["archive"], r["offset"], r["state"]) for r in audit_copies(good, bad, range_bytes=1000, fanout=4).collect()}
    assert found == {(*places[7], "changed"), (*places[120], "missing"), (2, 10**9, "added")}
    assert audit_copies(good, good).count() == 0 and audit_copies(good.where("false"), good.where("false")).count() == 0


def test_nearest_against_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 8).astype(float).tolist()) for i in range(300)]
    odd = [(900, None), (920, [1.0, None]), (940, [float("nan")] * 8), (960, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").repartition(3)
    found = {}
    for r in exact_nearest(table, table.where("vec_id % 20 = 0"), k=7, block=64).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.array([v for _, v in rows]).astype(int) * 64
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        assert found.pop(q) == [(i, scores[i]) for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
    assert not found
