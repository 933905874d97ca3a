import pytest
from pyspark.sql import functions as F

from clickwise.llm import queries, urls


@pytest.fixture(scope="module")
def model(spark):
    return urls.train_url_model(urls.labelled_urls(spark))


def test_rules_and_url_parts(spark, model):
    rows = [
        ("http://WWW.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://blog.example.com/en/", "blog.example.com", "/en/", "example.com/en/", "block"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://a.net/es/#b", "a.net", "/es/", "net/es/", "block"),
        ("https://example.com", "example.com", "", None, None),
        ("no url", "", "", None, None),
        (None, "", "", None, None),
        ("a://b://c/d", "b:", "//c/d", None, None),
        ("", "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "page_id long, url string").withColumn("features", F.lit(1))
    out = urls.judge_urls(pages, "page_id", queries.URL_RULES, model).orderBy("page_id").collect()
    for row, got in zip(rows, out, strict=True):
        assert (got.host, got.path, got.rule) == row[1:4]
        assert got.verdict == row[4] if row[4] else got.verdict in ("allow", "block")


def test_model_is_right_on_urls_it_has_not_seen(spark, model):
    # Made-up hosts in the manner of the training table.
    unseen = [
        ("https://www.cheap-pills.example.org/en/1", "block"), ("https://spam-farm.example.org/en/728", "block"),
        ("http://mega-casino-bonus.example/slots", "block"), ("http://fast-payday-loans.example/", "block"),
        ("https://www.evening-news.example/world/7", "allow"), ("https://blog.mountain.example/en/12", "allow"),
        ("https://library.college.example/papers", "allow"), ("http://thther.example.org/fr/414", "allow"),
    ]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(unseen)], "page_id long, url string")
    got = urls.judge_urls(pages, "page_id", [], model).orderBy("page_id").collect()
    assert sum(r.verdict == v for r, (_, v) in zip(got, unseen, strict=True)) >= 7


def test_model_is_right_on_held_out_hosts(spark):
    rows = urls.labelled_urls(spark, 2400).withColumn("host", urls.host_of(F.col("url")))
    held = F.pmod(F.xxhash64("host"), F.lit(4)) == 0
    fitted = urls.train_url_model(rows.where(~held))
    judged = urls.judge_urls(rows.where(held), "label", [], fitted).toPandas()
    assert len(judged) > 400
    assert ((judged.verdict == "block") == judged.label).mean() >= 0.95


def test_language_and_page_number_do_not_decide(spark, model):
    """One made-up host's pages get one verdict."""
    pages = [(h, f"https://{h}.example/{lang}/{n}") for h in ("thther", "evening-news", "mega-casino") for lang in ("en", "de", "fr", "es") for n in (3, 77, 666)]
    judged = urls.judge_urls(spark.createDataFrame(pages, "key string, url string"), "key", [], model)
    assert judged.select("host", "verdict").distinct().count() == 3


def test_empty_table(spark, model):
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), "page_id", queries.URL_RULES, model).count() == 0
