"""Quality filtering by weak supervision.

Rules on plain text measures vote for or against a document, or abstain.
Expectation-maximisation over all documents' votes estimates how far each
rule can be trusted, and the posterior probability of good quality decides,
in place of a filter that every rule must pass.  All work on rows is column
expressions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.text import SPACES, count_of, let, spare_names, words
from clickwise.llm.weak_labels import fit_votes, pattern_counts
from clickwise.session import fresh_dir, materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words found twice or more in the text."""

    def windows(tokens: Column) -> Column:
        # Hashes of 1, 2, 4 and then 8 words, each from two of the kind before.
        out = F.transform(tokens, lambda w: F.xxhash64(w))
        for width in (1, 2, 4):
            out = let(out, partial(_joined, width))
        return out

    def starts(placed: Column) -> Column:
        def same(x: Column, at: Column) -> Column:
            return F.coalesce(F.get(placed, at)["hash"] == x["hash"], F.lit(False))

        return F.transform(F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])

    def covered(starts: Column) -> Column:
        # Each window adds the words that the one before doesn't cover.
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
            lambda s: s["n"],
        )

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        found = covered(F.sort_array(let(placed, starts)))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(F.lit(0))

    return F.when(F.size(tokens) > WINDOW, let(windows(tokens), count)).otherwise(F.lit(0))


def _joined(width: int, hashes: Column) -> Column:
    """Hashes of twice as many words, from those ``width`` apart."""
    n = F.size(hashes) - width
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(width + 1), n), lambda a, b: F.xxhash64(a, b))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def text_measures(text: Column) -> Column:
    """A struct of the counts that the rules look at; null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            count_of(text, SYMBOLS).alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
            count_of(text, "A-Z").alias("n_capitals"),
        ),
    )


def base_failed(m: Column) -> Column:
    """Documents that no vote can save: too short, or mostly repeated."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def rule_votes(m: Column) -> Column:
    """One vote for each rule: 1 good, -1 bad, 0 where the rule has nothing to say."""
    n = F.greatest(m["n_words"], F.lit(1))

    def rule(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    mean = m["word_chars"] / n
    return F.array(
        rule(mean.between(3, 10), ~mean.between(2, 14)),
        rule(m["n_symbols"] < 0.05 * n, m["n_symbols"] > 0.15 * n),
        rule(m["n_symbols"] < 0.02 * m["word_chars"], m["n_symbols"] > 0.04 * m["word_chars"]),
        rule(m["n_dup_lines"] == 0, m["n_dup_lines"] > 3),
        rule(m["n_repeat_words"] < 0.1 * n, m["n_repeat_words"] > 0.25 * n),
        F.when(n < 50, 0).otherwise(rule(m["n_distinct"] > 0.2 * n, m["n_distinct"] < 0.1 * n)),
        rule(m["n_capitals"] < 0.2 * m["word_chars"], m["n_capitals"] > 0.4 * m["word_chars"]),
        rule(n >= 50, n < MIN_WORDS),
    )


N_RULES = 8


def judge(docs: DataFrame, text: str = "text", keep_text: bool = True, min_probability: float = 0.5) -> tuple[DataFrame, str, str, str]:
    """``docs`` with its measures, quality probability and verdict.

    Returns the DataFrame and the names of the three added columns, which
    avoid every name in ``docs``; ``keep_text=False`` leaves the text out.
    Null and empty texts have no words and are turned down; repeated rows are
    judged alike; an empty table gives an empty result.  The measured rows are
    written once under the checkpoint folder, because the votes of all rows
    are needed before the first verdict.
    """
    measures, votes, quality, kept = spare_names(docs, "measures", "votes", "quality_probability", "kept")
    measured = docs.withColumn(measures, text_measures(F.col(text))).withColumn(votes, rule_votes(F.col(measures)))
    measured = materialize(
        measured if keep_text else measured.drop(text), fresh_dir(docs.sparkSession, "quality")
    )
    undecided = measured.where(~base_failed(F.col(measures)))
    model = fit_votes(pattern_counts(undecided, votes), N_RULES)
    out = measured.withColumn(quality, model.probability(F.col(votes))).withColumn(
        kept, ~base_failed(F.col(measures)) & (F.col(quality) >= min_probability)
    )
    return out.drop(votes), measures, quality, kept


def keep_good(docs: DataFrame, text: str = "text", min_probability: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    judged, _, _, kept = judge(docs, text, min_probability=min_probability)
    return judged.where(F.col(kept)).select(*docs.columns)
