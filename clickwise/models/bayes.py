"""Naive Bayes scorers.

``fit_categorical_nb`` treats the ad id as a single one-hot categorical
feature with additive smoothing of the per-class ad distribution and the
empirical class prior.  ``fit_token_nb`` is its general form: multinomial
naive Bayes over any bag of tokens.  Both are counting jobs: one grouped
aggregate per (class, token) and a handful of totals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.session import fresh_dir, materialize

#: Tokens scored by one task, about.
TOKENS_PER_TASK = 1 << 17


def _labelled(rows: DataFrame, label: str) -> DataFrame:
    return rows.where(F.col(label).isin(0, 1))


def fit_categorical_nb(
    train: DataFrame, alpha: float = 1.0, item: str = "ad_id", label: str = "clicked"
) -> tuple[DataFrame, dict]:
    """Per-item class scores ``s_0, s_1`` and the totals used for unseen items.

    With N rows, N_c of class c, n_ca of class c and item a and V distinct
    items: ``s_c = (N_c / N) * (n_ca + alpha) / (N_c + alpha * V)``.
    """
    rows = _labelled(train, label)
    totals = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("n1"),
        F.count_distinct(item).alias("v"),
    ).first()
    n, n1, v = int(totals["n"]), int(totals["n1"]), int(totals["v"])
    n0 = n - n1
    per_item = rows.groupBy(item).agg(
        F.count_if(F.col(label) == 0).alias("n0a"),
        F.count_if(F.col(label) == 1).alias("n1a"),
    )

    def class_score(count: Column, n_c: int) -> Column:
        if n == 0:
            return F.lit(None).cast("double")
        return F.lit(n_c / n) * (count + F.lit(alpha)) / F.lit(n_c + alpha * v)

    model = per_item.select(
        item,
        class_score(F.col("n0a"), n0).alias("s0"),
        class_score(F.col("n1a"), n1).alias("s1"),
    )
    return model, {"n": n, "n0": n0, "n1": n1, "v": v}


def score_categorical_nb(
    model: DataFrame, totals: dict, rows: DataFrame, item: str = "ad_id", out: str = "prediction"
) -> DataFrame:
    """``s_1 / (s_0 + s_1)`` per row; unseen items take the prior ``N_1 / N``."""
    prior = totals["n1"] / totals["n"] if totals["n"] else None
    probs = model.select(
        item, F.try_divide(F.col("s1"), F.col("s0") + F.col("s1")).alias("__p")
    )
    return (
        rows.join(probs, item, "left")
        .withColumn(out, F.coalesce(F.col("__p"), F.lit(prior).cast("double")))
        .drop("__p")
    )


def fit_token_nb(
    train: DataFrame,
    tokens: str = "tokens",
    label: str = "clicked",
    alpha: float = 1.0,
) -> tuple[DataFrame, dict]:
    """Multinomial naive Bayes over the ``tokens`` array of each row.

    Returns a token table ``token, ll0, ll1`` holding
    ``log((t_cw + alpha) / (T_c + alpha * V))`` for both classes, and the
    class log priors ``{0: log(N_0 / N), 1: log(N_1 / N)}``.
    """
    rows = _labelled(train, label).select(F.col(label).alias("c"), tokens)
    occurrences = rows.select("c", F.explode(tokens).alias("token"))
    per_token = (
        occurrences.groupBy("token").pivot("c", [0, 1]).agg(F.count(F.lit(1))).fillna(0)
    )
    totals = per_token.agg(
        F.count(F.lit(1)).alias("v"),
        F.sum("0").alias("t0"),
        F.sum("1").alias("t1"),
    ).first()
    class_rows = rows.agg(
        F.count_if(F.col("c") == 0).alias("n0"), F.count_if(F.col("c") == 1).alias("n1")
    ).first()
    v = int(totals["v"] or 0)
    t0, t1 = int(totals["t0"] or 0), int(totals["t1"] or 0)
    n0, n1 = int(class_rows["n0"]), int(class_rows["n1"])
    n = n0 + n1
    priors = {
        c: (math.log(n_c / n) if n_c > 0 else float("-inf")) for c, n_c in ((0, n0), (1, n1))
    }
    table = per_token.select(
        "token",
        F.log((F.col("0") + F.lit(alpha)) / F.lit(t0 + alpha * v)).alias("ll0"),
        F.log((F.col("1") + F.lit(alpha)) / F.lit(t1 + alpha * v)).alias("ll1"),
    )
    return table, priors


def score_token_nb(
    token_table: DataFrame,
    priors: dict,
    rows: DataFrame,
    tokens: str = "tokens",
    out: str = "prediction",
    predicted: str = "predicted",
) -> DataFrame:
    """``rows`` with the click probability and predicted class; unknown tokens
    are ignored.

    Rows are written with a number each, so that only this number, not the whole bag,
    goes along with every token (explode, join the token table, sum per row, normalise
    by log-sum-exp).  Every input row, repeats included, keeps its own output row.
    """
    rows = materialize(rows.withColumn("__row", F.monotonically_increasing_id()), fresh_dir(rows.sparkSession, "token-rows"))
    sums = (
        rows.select("__row", F.explode(tokens).alias("token"))
        .join(token_table, "token")
        .groupBy("__row")
        .agg(F.sum("ll0").alias("__s0"), F.sum("ll1").alias("__s1"))
    )
    l0 = F.lit(priors[0]) + F.coalesce(F.col("__s0"), F.lit(0.0))
    l1 = F.lit(priors[1]) + F.coalesce(F.col("__s1"), F.lit(0.0))
    top = F.greatest(l0, l1)
    prob = F.exp(l1 - top) / (F.exp(l0 - top) + F.exp(l1 - top))
    scored = rows.join(sums, "__row", "left").withColumn(out, prob)
    return scored.withColumn(predicted, F.when(prob > 0.5, F.lit(1)).otherwise(F.lit(0))).drop("__row", "__s0", "__s1")


@dataclass(frozen=True)
class AdClassModel:
    """Fitted class scores, one row per ad, and the totals that unseen ads use."""

    table: DataFrame
    totals: dict

    def transform(self, rows: DataFrame) -> DataFrame:
        return score_categorical_nb(self.table, self.totals, rows)


@dataclass(frozen=True)
class CategoricalNaiveBayes:
    """Naive Bayes on the ad alone; the fitted table is written so that joins with hot ads can be split."""

    alpha: float = 1.0

    def fit(self, train: DataFrame) -> AdClassModel:
        table, totals = fit_categorical_nb(train, self.alpha)
        return AdClassModel(materialize(table, fresh_dir(train.sparkSession, "ad-classes")), totals)


@dataclass(frozen=True)
class TokenClassModel:
    """Fitted counts of a naive Bayes model over any number of classes.

    ``tokens`` has, per known token, an array of ``label, gain``: the logarithm of the
    token's smoothed count in each class that holds it.  ``classes`` has one row per
    class: ``label``, its log ``prior`` and ``below``, the log of its smoothed total.
    """

    tokens: DataFrame
    classes: DataFrame
    key: str

    def transform(self, rows: DataFrame, tokens: DataFrame) -> DataFrame:
        """``rows`` (distinct ``key``) with the likeliest ``label`` and its ``probability``.

        Scores that are equal at nine decimals tie, and the smaller label wins.  Each
        row holds one array entry per class, and more tokens are dealt to more tasks, so a
        task's memory grows with the number of classes only.
        """
        tasks = 1 + tokens.count() // TOKENS_PER_TASK
        rows = rows.repartition(tasks, self.key)
        bags = tokens.join(rows, self.key, "left_semi").join(self.tokens, "token").select(self.key, "gains").repartition(tasks, self.key)
        gains = bags.select(self.key, F.explode("gains").alias("g")).groupBy(self.key, "g.label").agg(
            F.sum("g.gain").alias("gain")
        )
        gains = gains.groupBy(self.key).agg(F.map_from_entries(F.collect_list(F.struct("label", "gain"))).alias("__gains"))
        sizes = bags.groupBy(self.key).agg(F.count(F.lit(1)).alias("__size"))
        classes = self.classes.agg(F.collect_list(F.struct("label", "prior", "below")).alias("c")).scalar()
        scored = (
            rows.join(sizes, self.key, "left").join(gains, self.key, "left").withColumn("__classes", classes)
            .withColumn(
                "__scores",
                F.transform(
                    "__classes",
                    lambda c: F.struct(
                        (
                            c["prior"] - F.coalesce("__size", F.lit(0)) * c["below"]
                            + F.coalesce(F.element_at("__gains", c["label"]), F.lit(0.0))
                        ).alias("score"),
                        c["label"].alias("label"),
                    ),
                ),
            )
        )
        ranked = F.transform("__scores", lambda s: F.struct(-F.round(s["score"], 9), s["label"].alias("label"), s["score"].alias("score")))
        best = scored.withColumn("__best", F.array_min(ranked))
        weight = F.aggregate("__scores", F.lit(0.0), lambda total, s: total + F.exp(s["score"] - F.col("__best.score")))
        return best.select(*rows.columns, F.col("__best.label").alias("label"), (1 / weight).alias("probability"))


@dataclass(frozen=True)
class MultiClassTokenBayes:
    """Multinomial naive Bayes on distinct tokens for any number of classes."""

    alpha: float = 1.0

    def fit(self, labels: DataFrame, tokens: DataFrame, key: str) -> TokenClassModel:
        """Count ``tokens`` (distinct ``key, token``) per class of ``labels`` (``key, label``)."""
        spark = labels.sparkSession
        labels = materialize(labels, fresh_dir(spark, "class-labels"))
        counts = labels.join(tokens, key).groupBy("label", "token").agg(F.count(F.lit(1)).alias("n"))
        counts = materialize(counts, fresh_dir(spark, "class-tokens"))
        size = counts.agg(F.count_distinct("token")).first()[0]
        total = labels.count()
        smoothing = math.log(self.alpha)
        gains = F.collect_list(F.struct("label", (F.log(F.col("n") + self.alpha) - smoothing).alias("gain")))
        per_token = materialize(counts.groupBy("token").agg(gains.alias("gains")), fresh_dir(spark, "token-gains"))
        classes = labels.groupBy("label").agg(F.log(F.count(F.lit(1)) / F.lit(total)).alias("prior")).join(
            counts.groupBy("label").agg(F.sum("n").alias("held")), "label", "left"
        )
        below = F.log(F.coalesce("held", F.lit(0)) + F.lit(self.alpha * size)) - smoothing
        return TokenClassModel(per_token, classes.select("label", "prior", below.alias("below")), key)
