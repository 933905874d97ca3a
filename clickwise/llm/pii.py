"""Personal data by weak supervision over candidate spans.

Strict patterns find mail addresses, IP addresses, card and phone numbers;
these always count.  Looser candidates (number groups, and addresses with
"at" spelled out) are voted on by pattern, gazetteer and context labelers.
Strict mail addresses and phone numbers get the same votes and one more, for
being confirmed, so the labelers can be held against contacts that are certain.
Expectation-maximisation estimates the labelers' reliabilities from all
these spans, and its posteriors train a logistic span classifier that sees the
span's form but not whether it was confirmed.  All work on rows is column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.spans import find_spans, outside
from clickwise.llm.text import let
from clickwise.llm.weak_labels import fit_votes
from clickwise.session import fresh_dir, materialize

KINDS = ("email", "ip", "card", "phone", "contact")
# Each pattern starts at the beginning of a run or where the last match ended, and its
# repeated parts hold one character at a time, so long runs cost linear time and no stack.
EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
    r"(?:[A-Za-z0-9.-](?<!\.\.))*(?<!\.)"
)
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[0-9\x20-](?<![\x20-][\x20-]))*[0-9]"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE = (
    r"(?<![0-9A-Za-z+.,-])\(?[0-9][0-9\x20().-]{5,}[0-9](?![0-9A-Za-z])"
    r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?[\[(]dot[\])]\x20?|\.)[a-z]{2,}+"
)
CONTEXT = 32
CONTACT_WORDS = r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|whatsapp|contact|mail|e-mail|ssn|passport|téléphone|telefon|teléfono|anruf|llame)\b"
OTHER_WORDS = r"(?i)\b(?:isbn|issn|version|page|pages|order|item|invoice|year|total|figure|table|chapter)\b"
#: Calling prefixes and mail providers.
KNOWN_PARTS = r"(?i)^\(?(?:(?:00|\+)(?:1|33|34|39|44|49)|0[1-9])|\b(?:gmail|outlook|hotmail|yahoo|proton|gmx|icloud)\b"
DATE_OR_AMOUNT = r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}.*|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}|[0-9]{1,3}(?:[.\x20][0-9]{3})++|[0-9]+\.[0-9]+|[0-9]{4}\x20?-\x20?[0-9]{4})$"
N_LABELERS = 4
#: Strict kinds that are contacts, as the loose candidates may be.
CONFIRMED_KINDS = (KINDS.index("email"), KINDS.index("phone"))


def digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns; a failing match is dropped together with its text."""

    def small_parts(match: Column) -> Column:
        return F.forall(F.split(match, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3) & F.forall(
            F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(0)) <= 255
        )

    def card(match: Column) -> Column:
        number = F.regexp_replace(match, r"[\x20-]", "")
        return F.length(number).between(12, 19) & F.call_function("luhn_check", number)

    return F.concat(
        F.when(F.contains(text, F.lit("@")), find_spans(text, EMAIL, 0)).otherwise(F.array()),
        find_spans(text, IP, 1, small_parts),
        find_spans(text, CARD, 2, card),
        F.when(F.contains(text, F.lit("+")), find_spans(text, PHONE, 3, lambda m: digits(m).between(9, 15))).otherwise(
            F.array()
        ),
    )


def labeled(text: Column, spans: Column) -> Column:
    """``spans`` of ``text`` with the labelers' votes and their form."""

    def describe(span: Column) -> Column:
        match = span["match"]
        before = F.substring(text, F.greatest(F.lit(1), span["start"] - (CONTEXT - 1)), F.least(F.lit(CONTEXT), span["start"]))
        n = digits(match)
        spelled = match.rlike("(?i)[\\[(]at[\\])]|@")
        votes = F.array(
            F.when(spelled | n.between(9, 12), 1).when((n < 7) | (n > 15), -1).otherwise(0),
            F.when(match.rlike(KNOWN_PARTS), 1).otherwise(0),
            F.when(before.rlike(CONTACT_WORDS), 1).when(before.rlike(OTHER_WORDS), -1).otherwise(0),
            F.when(match.rlike(DATE_OR_AMOUNT), -1).otherwise(0),
        )
        form = F.array(
            F.least(n, F.lit(16)),
            F.least(F.length(F.regexp_replace(match, r"[^\x20().-]", "")), F.lit(4)),
            spelled.cast("int"),
        )
        return F.struct(
            span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"),
            match.alias("match"), votes.alias("votes"), form.alias("form"),
        )

    return F.transform(spans, describe)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over votes and form."""

    weights: tuple[float, ...]

    @staticmethod
    def features(votes, form) -> list[float]:
        n, separators, spelled = form
        return [1.0, *map(float, votes), float(abs(n - 10)) / 4, float(separators) / 2, float(spelled)]

    def accepts(self, span: Column) -> Column:
        votes = [F.get(span["votes"], F.lit(i)).cast("double") for i in range(N_LABELERS)]
        n, separators, spelled = (F.get(span["form"], F.lit(i)).cast("double") for i in range(3))
        terms = [F.lit(1.0), *votes, F.abs(n - 10) / 4, separators / 2, spelled]
        total = F.lit(0.0)
        for w, term in zip(self.weights, terms, strict=True):
            total = total + w * term
        return total > 0


def fit_span_classifier(spans: DataFrame, candidates: str, confirmed: str) -> SpanClassifier:
    """Learn labeler reliabilities, then the classifier, from all ``candidates`` and ``confirmed`` spans.

    Spark counts the distinct combinations of votes and form; their number is
    bounded by what those can hold, not by the data.
    """
    parts = [spans.select(F.explode(c).alias("s"), F.lit(vote).alias("sure")) for c, vote in ((candidates, 0), (confirmed, 1))]
    votes = F.array_append("s.votes", F.col("sure")).alias("votes")
    counted = parts[0].union(parts[1]).groupBy(votes, F.col("s.form").alias("form")).count().collect()
    rows = sorted((tuple(r["votes"]), tuple(r["form"]), r["count"]) for r in counted)
    patterns: dict[tuple[int, ...], int] = {}
    for votes, _, n in rows:
        patterns[votes] = patterns.get(votes, 0) + n
    model = fit_votes(sorted(patterns.items()), N_LABELERS + 1, prior_against=0.5)
    if not rows:
        return SpanClassifier((-1.0, *[1.0] * N_LABELERS, 0.0, 0.0, 0.0))
    x = np.array([SpanClassifier.features(v[:N_LABELERS], f) for v, f, _ in rows])
    target = np.array([1 / (1 + math.exp(-max(-30.0, min(30.0, model.log_odds(v))))) for v, _, _ in rows])
    mass = np.array([n for _, _, n in rows], float)
    mass /= mass.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(100):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (mass * (p - target)) + 1e-3 * weights
        bend = (x * (mass * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights = weights - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return SpanClassifier(tuple(map(float, weights)))


def find_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """For every row of ``docs``: ``key``, ``strict`` spans, and ``learned`` spans that the classifier adds.

    Null text counts as empty and has no spans; repeated rows stay, and an empty table
    gives one.  The spans, without the texts,
    are written once under the checkpoint folder, because the classifier learns
    from all of them before it judges any.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    strict = docs.select(F.col(key), whole.alias("whole")).withColumn("strict", strict_spans(F.col("whole")))
    loose = let(find_spans(F.col("whole"), LOOSE, KINDS.index("contact")), lambda s: outside(s, F.col("strict")))
    contacts = F.filter("strict", lambda s: s["kind"].isin(*CONFIRMED_KINDS))
    found = strict.select(
        key, "strict", labeled(F.col("whole"), loose).alias("candidates"), labeled(F.col("whole"), contacts).alias("confirmed")
    )
    found = materialize(found, fresh_dir(docs.sparkSession, "personal-data"))
    model = fit_span_classifier(found, "candidates", "confirmed")
    learned = F.transform(
        F.filter("candidates", model.accepts),
        lambda s: F.struct(*[s[c].alias(c) for c in ("start", "kind", "end", "match")]),
    )
    return found.select(key, "strict", learned.alias("learned"))
