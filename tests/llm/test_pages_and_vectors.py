"""URL filter, page text and vector search on small tables made up for the tests."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from sirenflow.llm import neighbours, page_text, queries, url_filter


def test_a_cascade_answers_exactly_for_every_key(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where("hash(key) % 5 = 0")
    cascade = url_filter.BloomCascade(listed.union(listed), keys)
    assert len(cascade.levels) > 1
    assert {r.key for r in keys.where(cascade.contains(F.col("key"))).collect()} == {r.key for r in listed.collect()}
    nothing = url_filter.BloomCascade(listed.limit(0), keys)
    assert keys.where(nothing.contains(F.col("key"))).count() == 0


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rows = [(1, "http://A.Example.NET/en/x?q=/y", "z"), (2, "https://a.example.net/de", "z"), (3, None, "z"),
            (4, "no url", "z"), (5, "x://bad.com#/de/", "z"), (6, "x://www.bad.com/a", "z"), (7, "x://notbad.com/a", "z"),
            (8, "x://b.org/fr/", "z"), (9, "x://b.org/fr", "z"), (9, "x://b.org/fr", "z"), (10, "x://net", "z")]
    got = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rules, ["bad.com"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "a.example.net", "/de", "net/", "block"),
        (3, "", "", None, "allow"), (4, "", "", None, "allow"), (5, "bad.com", "", None, "block"),
        (6, "www.bad.com", "/a", None, "block"), (7, "notbad.com", "/a", None, "allow"),
        (8, "b.org", "/fr/", "org/fr/", "allow"), (9, "b.org", "/fr", None, "allow"), (9, "b.org", "/fr", None, "allow"),
        (10, "net", "", None, "allow")], key=str)


def test_domains_with_telling_names_are_found_in_all_pages(spark, tmp_path):
    hosts = ["www.free-bets.example.com", "m.Casino-Win.example.com", "ads.example.com", "xxx1.example.com:80",
             "specialist.example.com", "alphabet.example.com", "www.essex-news.example.com", "example.com"]
    hosts += [f"pills{k}.example.com" for k in range(300)] + [f"tea{k}.example.com" for k in range(300)]
    rows = [(k, f"http://{h}/a") for k, h in enumerate(hosts)] + [(-1, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    keys = {r.key for r in url_filter.telling_domains(pages).collect()}
    assert keys == {"free-bets.example.com", "casino-win.example.com", "ads.example.com", "xxx1.example.com:80",
                    *(f"pills{k}.example.com" for k in range(300))}
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id for r in queries.url_verdicts(spark, str(tmp_path)).where("verdict = 'block'").collect()}
    assert got == {0, 1, 2, 3, *range(8, 308)}


def test_site_templates_go_and_articles_stay(spark):
    bare = "<body><div><p>Our site</p><p>Menu</p></div><div><p>Story {0} a &amp;  b</p></div><div>Call us</div></body>"
    marked = "<nav>Menu<article><h1>T</h1><p>Same<br>text<p>in all<div class='comments'>Hi</div></article><footer>F"
    rows = [(k, "http://plain.example/" + str(k), bare.format(k)) for k in range(30)]
    rows += [(100 + k, "http://marked.example/", marked) for k in range(30)]
    rows += [(200, None, None), (201, "http://plain.example/", ""), (202, "x", "<script>var a='<p>no</p>'</script>yes")]
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k][0] == f"Story {k} a & b" for k in range(30))
    assert all(got[100 + k][0] == "T\nSame text\nin all" for k in range(30))
    assert (got[200], got[201], got[202]) == (("", 0), ("", 0), ("yes", 3))


def test_recurring_notices_in_articles_go_and_text_beside_articles_stays(spark):
    notice = "<div class='zz'><p>We moved house</p></div>"
    new = "<header><h1>Head {0}</h1>Site</header><article><p>Long story number {0}</p>" + notice + "<p>By us</p></article>"
    beside = "<div class='body'><h1>Title {0}</h1><p>Whole text {0}</p></div><article class='t'>Read more</article>"
    copied = "<article><p class='a'>A story that is told again</p><p class='a'>Its end</p><i>{0}</i></article>"
    rows = [(100 * n + k, "http://made-up.example/", page.format(k))
            for n, page in enumerate((new, beside, copied)) for k in range(30)]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(30):
        assert got[k] == f"Head {k}\nLong story number {k}\nBy us"
        assert got[100 + k] == f"Title {k}\nWhole text {k}"
        assert got[200 + k] == f"A story that is told again\nIts end\n{k}"


def test_comments_of_readers_go_with_the_articles_in_them():
    page = ("<article><h1>T</h1><p>a</p><div class='comments'><article><p>reader says</p></article></div><p>b</p></article>"
            "<aside><article>teaser</article></aside><form><article>c</article></form>")
    assert page_text.main_text(page, set()) == "T\na\nb\nc"


def test_broken_pages_take_no_longer_than_others():
    start = time.monotonic()
    for made_up in ("<b " * 330_000, "<a '" * 250_000, "<div class=a>x" * 70_000, "<li><b>x" * 100_000,
                    "<td><b>" * 50_000 + "<h1>x</h1>" * 60_000, "<i>" * 100_000 + "</b>x" * 100_000):
        page_text.main_text(made_up, {1})
        page_text.element_hashes(made_up)
    assert time.monotonic() - start < 100


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0])]
    df = spark.createDataFrame(random.Random(1).sample(rows + odd, 3005), "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=10).toPandas()
    assert len(got) == 600 and got["vec_id"].max() < 3000
    hits = 0
    for q, own in got.sort_values("rank").groupby("query_id"):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(own["vec_id"]) & set(np.argsort(-score)[:10]))
        assert np.allclose(own["score"], score[own["vec_id"]]) and (np.diff(own["score"]) <= 0).all()
    assert hits >= 0.9 * 600
    assert neighbours.nearest(df.limit(0), df.limit(0)).collect() == []
