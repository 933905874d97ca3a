"""Scoring and ranking of test impressions.

Models are fit on the labelled log and applied to ``clicks_test``; rankings
order each display's distinct ads by score.  Model tables hold one row per
ad (or token); they are written before they are joined, so that adaptive
execution can broadcast a small one and split the join's hot keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.idlists import format_id_list, parse_id_list
from clickwise.models.bayes import CategoricalNaiveBayes, fit_token_nb, score_token_nb
from clickwise.models.ctr import SmoothedClickRate
from clickwise.models.random import random_scores
from clickwise.operators.ranking import rank_lists, rerank_id_text
from clickwise.session import fresh_dir, materialize, read_table
from clickwise.sources.exports import read_ranking_csv, write_ranking_csv

DEFAULT_REG = 10.0
SUBMISSION_REG = 5.0


def smoothed_ctr_scores(spark: SparkSession, root: str, reg: float = DEFAULT_REG) -> DataFrame:
    """Every test impression scored by its ad's smoothed click rate."""
    model = SmoothedClickRate(reg).fit(read_table(spark, root, "clicks_train"))
    return model.transform(read_table(spark, root, "clicks_test")).select("display_id", "ad_id", "prediction")


SMOOTHED_CTR_SCORES_SQL = """
WITH m AS (SELECT ad_id, CAST(COUNT(*) FILTER (WHERE clicked = 1) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) + 10.0) AS s
           FROM clicks_train GROUP BY ad_id)
SELECT t.display_id, t.ad_id, COALESCE(m.s, 0.0) AS prediction FROM clicks_test t LEFT JOIN m USING (ad_id)
"""


def categorical_nb_scores(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Every test impression's click probability under one-hot ad naive Bayes."""
    model = CategoricalNaiveBayes(alpha).fit(read_table(spark, root, "clicks_train"))
    return model.transform(read_table(spark, root, "clicks_test")).select("display_id", "ad_id", "prediction")


CATEGORICAL_NB_SCORES_SQL = """
WITH l AS (SELECT * FROM clicks_train WHERE clicked IN (0, 1)),
t AS (SELECT CAST(COUNT(*) AS DOUBLE) AS n, CAST(COUNT(*) FILTER (WHERE clicked = 0) AS DOUBLE) AS n0,
             CAST(COUNT(*) FILTER (WHERE clicked = 1) AS DOUBLE) AS n1, CAST(COUNT(DISTINCT ad_id) AS DOUBLE) AS v FROM l),
a AS (SELECT ad_id, COUNT(*) FILTER (WHERE clicked = 0) AS n0a, COUNT(*) FILTER (WHERE clicked = 1) AS n1a FROM l GROUP BY ad_id),
m AS (SELECT ad_id, (t.n1 / t.n) * (n1a + 1.0) / (t.n1 + t.v)
        / ((t.n0 / t.n) * (n0a + 1.0) / (t.n0 + t.v) + (t.n1 / t.n) * (n1a + 1.0) / (t.n1 + t.v)) AS p FROM a, t)
SELECT x.display_id, x.ad_id, COALESCE(m.p, (SELECT n1 / n FROM t)) AS prediction
FROM clicks_test x LEFT JOIN m USING (ad_id)
"""


def impression_tokens(impressions: DataFrame, displays: DataFrame, ads: DataFrame) -> DataFrame:
    """Impressions (inner-joined to displays, left-joined to ads) with a token bag.

    Tokens are ``ad:``, ``adv:``, ``plat:``, ``geo:`` and ``doc:`` (the page
    viewed) followed by the value; null values give no token.
    """
    joined = impressions.join(
        displays.select("display_id", "document_id", "platform", "geo_location"), "display_id"
    ).join(ads.select("ad_id", "advertiser_id"), "ad_id", "left")
    parts = [
        ("ad:", "ad_id"),
        ("adv:", "advertiser_id"),
        ("plat:", "platform"),
        ("geo:", "geo_location"),
        ("doc:", "document_id"),
    ]
    bag = F.array_compact(
        F.array(*[F.concat(F.lit(p), F.col(c).cast("string")) for p, c in parts])
    )
    return joined.withColumn("tokens", bag)


def token_bag_nb(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes over display and ad tokens, applied to test impressions."""
    displays = read_table(spark, root, "displays")
    ads = read_table(spark, root, "promoted_content")
    train = impression_tokens(read_table(spark, root, "clicks_train"), displays, ads)
    test = impression_tokens(read_table(spark, root, "clicks_test"), displays, ads)
    table, priors = fit_token_nb(train)
    table = materialize(table, fresh_dir(spark, "token-classes"))
    return score_token_nb(table, priors, test.select("display_id", "ad_id", "tokens")).select(
        "display_id", "ad_id", "prediction", "predicted"
    )


TOKEN_BAG_NB_SQL = """
WITH tr AS (
  SELECT c.clicked, ['ad:' || c.ad_id, 'adv:' || p.advertiser_id, 'plat:' || d.platform,
                     'geo:' || d.geo_location, 'doc:' || d.document_id] AS toks
  FROM clicks_train c JOIN displays d USING (display_id) LEFT JOIN promoted_content p USING (ad_id)
  WHERE c.clicked IN (0, 1)),
occ AS (SELECT clicked, unnest(toks) AS t FROM tr),
pt AS (SELECT t, COUNT(*) FILTER (WHERE clicked = 0) AS c0, COUNT(*) FILTER (WHERE clicked = 1) AS c1
       FROM occ WHERE t IS NOT NULL GROUP BY t),
tot AS (SELECT CAST(COUNT(*) AS DOUBLE) AS v, CAST(SUM(c0) AS DOUBLE) AS t0, CAST(SUM(c1) AS DOUBLE) AS t1 FROM pt),
cls AS (SELECT CAST(COUNT(*) FILTER (WHERE clicked = 0) AS DOUBLE) AS n0,
               CAST(COUNT(*) FILTER (WHERE clicked = 1) AS DOUBLE) AS n1 FROM tr),
ll AS (SELECT t, ln((c0 + 1.0) / (tot.t0 + tot.v)) AS l0, ln((c1 + 1.0) / (tot.t1 + tot.v)) AS l1 FROM pt, tot),
te AS (
  SELECT ROW_NUMBER() OVER () AS rid, c.display_id, c.ad_id,
         ['ad:' || c.ad_id, 'adv:' || p.advertiser_id, 'plat:' || d.platform,
          'geo:' || d.geo_location, 'doc:' || d.document_id] AS toks
  FROM clicks_test c JOIN displays d USING (display_id) LEFT JOIN promoted_content p USING (ad_id)),
s AS (
  SELECT x.rid, SUM(ll.l0) AS s0, SUM(ll.l1) AS s1
  FROM (SELECT rid, unnest(toks) AS t FROM te) x JOIN ll USING (t) GROUP BY x.rid),
sc AS (
  SELECT te.display_id, te.ad_id,
         1.0 / (1.0 + exp((ln(cls.n0 / (cls.n0 + cls.n1)) + COALESCE(s.s0, 0)) - (ln(cls.n1 / (cls.n0 + cls.n1)) + COALESCE(s.s1, 0)))) AS prediction
  FROM te LEFT JOIN s USING (rid), cls)
SELECT display_id, ad_id, prediction, CASE WHEN prediction > 0.5 THEN 1 ELSE 0 END AS predicted FROM sc
"""


def seeded_random_scores(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Every test impression with a repeatable uniform score in [0, 1)."""
    test = read_table(spark, root, "clicks_test")
    return random_scores(test, seed).select("display_id", "ad_id", "prediction")


RANDOM_SCORES_SQL = """
SELECT display_id, ad_id,
       CAST(('0x' || substr(md5('0:' || display_id || ':' || ad_id), 1, 15)) AS BIGINT) / POWER(2.0, 60) AS prediction
FROM clicks_test
"""


def rank_ads_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Each test display's distinct ads by smoothed click rate (reg 10), then ad id."""
    return rank_lists(smoothed_ctr_scores(spark, root, DEFAULT_REG))


RANK_ADS_BY_SCORE_SQL = (
    "WITH s AS (" + SMOOTHED_CTR_SCORES_SQL + """),
b AS (SELECT display_id, ad_id, MAX(prediction) AS p FROM s GROUP BY display_id, ad_id)
SELECT display_id, list(ad_id ORDER BY p DESC, ad_id) AS ad_ids FROM b GROUP BY display_id
"""
)


def rerank_submission_lists(spark: SparkSession, root: str) -> DataFrame:
    """Reorder each sample submission's ad list by smoothed click rate; ties keep list order."""
    model = SmoothedClickRate(DEFAULT_REG).fit(read_table(spark, root, "clicks_train"))
    lists = read_table(spark, root, "sample_submission")
    return rerank_id_text(lists, model.table.select("ad_id", "score"))


RERANK_SUBMISSION_LISTS_SQL = """
WITH m AS (SELECT ad_id, CAST(COUNT(*) FILTER (WHERE clicked = 1) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) + 10.0) AS s
           FROM clicks_train GROUP BY ad_id),
x AS (SELECT display_id, CAST(unnest(regexp_extract_all(ad_id, '\\S+')) AS BIGINT) AS ad,
             generate_subscripts(regexp_extract_all(ad_id, '\\S+'), 1) AS pos
      FROM sample_submission),
r AS (SELECT x.display_id, x.ad, x.pos, COALESCE(m.s, 0.0) AS s FROM x LEFT JOIN m ON x.ad = m.ad_id)
SELECT q.display_id, COALESCE(string_agg(CAST(r.ad AS VARCHAR), ' ' ORDER BY r.s DESC, r.pos), '') AS ad_id
FROM sample_submission q LEFT JOIN r USING (display_id) GROUP BY q.display_id
"""


def parse_id_lists(spark: SparkSession, root: str) -> DataFrame:
    """Sample submission id lists as integer arrays, their length and canonical text."""
    lists = read_table(spark, root, "sample_submission")
    ids = parse_id_list(F.col("ad_id"))
    return lists.select("display_id", ids.alias("ad_ids")).select(
        "display_id",
        "ad_ids",
        F.size("ad_ids").alias("n_ads"),
        format_id_list(F.col("ad_ids")).alias("ad_text"),
    )


PARSE_ID_LISTS_SQL = """
WITH p AS (SELECT display_id, CAST(regexp_extract_all(ad_id, '\\S+') AS BIGINT[]) AS ad_ids FROM sample_submission)
SELECT display_id, ad_ids, CAST(len(ad_ids) AS INTEGER) AS n_ads, array_to_string(ad_ids, ' ') AS ad_text FROM p
"""


def fit_and_rank(train: DataFrame, test: DataFrame, model) -> DataFrame:
    """Fit ``model`` on ``train`` and rank every test display's distinct ads by its predictions.

    ``model`` is any object whose ``fit(rows)`` returns an object whose
    ``transform(rows)`` adds a ``prediction`` column.  Returns ``display_id, ad_id``
    with the ranked ids as space-separated text.
    """
    ranked = rank_lists(model.fit(train).transform(test), out="__ids")
    return ranked.select("display_id", format_id_list(F.col("__ids")).alias("ad_id"))


def fit_and_rank_to(spark: SparkSession, root: str, out_path: str, model=SmoothedClickRate(SUBMISSION_REG)) -> DataFrame:
    """Rank all test displays, write the ranking CSV to ``out_path`` and read it back."""
    ranking = fit_and_rank(read_table(spark, root, "clicks_train"), read_table(spark, root, "clicks_test"), model)
    write_ranking_csv(ranking, out_path)
    return read_ranking_csv(spark, out_path)


def fit_and_rank_test(spark: SparkSession, root: str) -> DataFrame:
    """``fit_and_rank_to`` into a fresh folder under the checkpoint directory."""
    return fit_and_rank_to(spark, root, fresh_dir(spark, "submission"))


FIT_AND_RANK_TEST_SQL = """
WITH m AS (SELECT ad_id, CAST(COUNT(*) FILTER (WHERE clicked = 1) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) + 5.0) AS s
           FROM clicks_train GROUP BY ad_id),
b AS (SELECT DISTINCT t.display_id, t.ad_id, COALESCE(m.s, 0.0) AS s FROM clicks_test t LEFT JOIN m USING (ad_id))
SELECT display_id, string_agg(CAST(ad_id AS VARCHAR), ' ' ORDER BY s DESC, ad_id) AS ad_id FROM b GROUP BY display_id
"""
