"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of two lexicons (a short list of insults, and word
beginnings that labelled texts show to be telling), insults near a second-person
word, and rates of capitals, punctuation and obfuscated words.  Part of the
labelled texts fits the trees, the rest calibrates their output by isotonic
regression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.text import count_of, let, spare_names, words
from clickwise.session import fresh_dir, materialize

#: Common insults.
INSULTS = (
    "idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown fool imbecile jerk creep filth "
    "garbage coward liar pig ugly vermin"
).split()
SECOND_PERSON = "you your yours yourself u ur du dich dein deine tu te ton toi vous votre usted tú".split()
OBFUSCATED = r"[A-Za-z][0-9@$!*]+[A-Za-z]"
FEATURES = ("insults", "learned", "near_you", "capitals", "punctuation", "obfuscated", "length")
PREFIX = 5
MAX_LEXICON = 400
MAX_LABELLED = 20_000


def _plain(word: Column) -> Column:
    return F.lower(F.regexp_replace(word, r"^[^\p{L}]+|[^\p{L}]+$", ""))


def _any_of(word: Column, values) -> Column:
    return word.isin(list(values)) if values else F.lit(False)


def text_features(text: Column, lexicon: tuple[str, ...]) -> Column:
    """A struct of ``FEATURES``; null and empty texts have zeros."""
    text = F.coalesce(text, F.lit(""))

    def measure(tokens: Column) -> Column:
        n = F.greatest(F.size(tokens), F.lit(1))

        def around(i: Column) -> Column:
            """Up to four words on either side of word ``i`` (from 0), and itself."""
            first = F.greatest(i - 3, F.lit(1))
            return F.slice(tokens, first, i + 6 - first)

        insult = F.filter(tokens, lambda w: _any_of(w, INSULTS))
        near = F.filter(
            tokens,
            lambda w, i: _any_of(w, INSULTS)
            & F.exists(around(i), lambda v: _any_of(v, SECOND_PERSON)),
        )
        learned = F.filter(tokens, lambda w: _any_of(F.substring(w, 1, PREFIX), lexicon))
        chars = F.greatest(F.length(text), F.lit(1))
        values = (
            F.size(insult) / n,
            F.size(learned) / n,
            F.size(near) / n,
            count_of(text, "A-Z") / chars,
            count_of(text, r"!?#*$%&|") / chars,
            F.regexp_count(text, F.lit(OBFUSCATED)) / n,
            F.log1p(F.size(tokens).cast("double")),
        )
        return F.struct(*[v.cast("double").alias(name) for v, name in zip(values, FEATURES, strict=True)])

    return let(F.transform(words(text), _plain), measure)


def learn_lexicon(labelled: DataFrame) -> tuple[str, ...]:
    """Word beginnings that toxic texts hold far more often than others, at most ``MAX_LEXICON``."""
    prefixes = F.array_distinct(F.transform(words(F.col("text")), lambda w: F.substring(_plain(w), 1, PREFIX)))
    rows = labelled.select(F.col("label"), F.explode(prefixes).alias("prefix")).where(F.length("prefix") == PREFIX)
    totals = labelled.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    toxic, clean = totals["toxic"] or 0, totals["clean"] or 0
    counted = rows.groupBy("prefix").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    ratio = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    found = (
        counted.where((F.col("t") >= 5) & (ratio > 1.5))
        .orderBy(F.desc(ratio * F.col("t")), "prefix")
        .limit(MAX_LEXICON)
        .collect()
    )
    return tuple(sorted(r["prefix"] for r in found))


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon, trees and calibration; the last two are missing where the labels hold one class only."""

    lexicon: tuple[str, ...]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
        """``docs`` with a score from 0 to 1, and the new column's name; one row for each row."""
        score, row, measured = spare_names(docs, "score", "row", "measured")
        if self.trees is None:
            return docs.withColumn(score, F.lit(self.base_rate)), score
        packed = docs.select(F.struct("*").alias(row), text_features(F.col(text), self.lexicon).alias(measured))
        rows = packed.select(row, f"{measured}.*")
        out = self.calibration.transform(_raw_scores(self.trees, rows, [row]))
        return out.select(f"{row}.*", F.col("calibrated").alias(score)), score


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    return trees.transform(_vectors(rows)).select(*keep, vector_to_array("probability")[1].alias("raw"))


def train_toxicity(labelled: DataFrame, fold: Column, max_rows: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on rows of ``text`` and ``label`` (1 toxic, 0 not; other rows are left out).

    ``fold`` is true for rows that calibrate and false for rows that fit the trees and
    lexicon.  The caller bounds the table to about ``max_rows`` rows.
    """
    rows = labelled.where("label in (0, 1)").select("text", F.col("label").cast("double"), fold.alias("calibrates"))
    rows = materialize(rows, fresh_dir(labelled.sparkSession, "labelled"))
    classes = {(r["calibrates"], r["label"]): r["count"] for r in rows.groupBy("calibrates", "label").count().collect()}
    total = sum(classes.values())
    rate = sum(n for (_, label), n in classes.items() if label) / total if total else 0.0
    if len(classes) < 4:
        return ToxicityModel((), None, None, rate)
    lexicon = learn_lexicon(rows.where("not calibrates"))
    measured = rows.select("label", "calibrates", text_features(F.col("text"), lexicon).alias("m"))
    measured = materialize(measured.select("label", "calibrates", "m.*"), fresh_dir(labelled.sparkSession, "features"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(
        _vectors(measured.where("not calibrates").coalesce(4))
    )
    held_back = _raw_scores(trees, measured.where("calibrates"), ["label"])
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(held_back)
    return ToxicityModel(lexicon, trees, calibration, rate)
