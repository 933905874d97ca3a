"""Learn from rules that vote or abstain, without labels.

Each rule votes 1 (for), -1 (against) or 0 (abstains).  A two-class latent
model gives every rule its own chance of objecting in either class, and is
fitted by expectation-maximisation; abstaining says nothing about the class.  Rows with equal votes are alike to the
model, so Spark counts the distinct vote patterns first and the fit runs on
that table, whose size depends on the number of rules and not on the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOTES = (-1, 0, 1)
#: Rules are taken to be better than chance: no vote counts for the other side, and an
#: objection is worth at least this many nats, however seldom other rules share it.
LEAST_OBJECTION = 1.0
#: Belief about any rule before seeing votes, for the classes "for" and "against", and its
#: weight as a share of all rows.  It keeps the two classes apart where few rows are bad.
BELIEF = ({1: 0.995, -1: 0.005}, {1: 0.85, -1: 0.15})
BELIEF_SHARE = 0.02


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of the class "for": a constant plus one term for each rule's vote."""

    base: float
    weights: tuple[dict[int, float], ...]

    def log_odds(self, votes: Sequence[int]) -> float:
        return self.base + sum(w[v] for w, v in zip(self.weights, votes, strict=True))

    def probability(self, votes: Column) -> Column:
        """Posterior probability of "for", from an array column of votes."""
        total = F.lit(self.base)
        for i, w in enumerate(self.weights):
            vote = F.get(votes, F.lit(i))
            total = total + F.when(vote == 1, w[1]).when(vote == -1, w[-1]).otherwise(w[0])
        return 1 / (1 + F.exp(-total))


def pattern_counts(df: DataFrame, votes: str) -> list[tuple[tuple[int, ...], int]]:
    """How many rows hold each pattern of votes; at most 3 to the power of the number of rules."""
    found = df.groupBy(F.col(votes).alias("votes")).agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted((tuple(r["votes"]), r["n"]) for r in found)


def fit_votes(
    patterns: Sequence[tuple[tuple[int, ...], int]], n_rules: int, rounds: int = 50, prior_against: float = 0.05
) -> VoteModel:
    """Estimate the vote probabilities from counted patterns.

    The first guess takes a row as "against" when any of its rules objects,
    which settles which latent class is which.  With no rows the
    result is the model that answers ``1 - prior_against`` to everything.
    """
    against = [0.99 if -1 in votes else 0.01 for votes, _ in patterns]
    model = VoteModel(math.log((1 - prior_against) / prior_against), ({v: 0.0 for v in VOTES},) * n_rules)
    belief = BELIEF_SHARE * sum(n for _, n in patterns)
    for _ in range(rounds if patterns else 0):
        mass = [1.0, 1.0]
        seen = [[{v: 0.5 + belief * share for v, share in side.items()} for _ in range(n_rules)] for side in BELIEF]
        for (votes, n), q in zip(patterns, against, strict=True):
            for side, share in ((0, n * (1 - q)), (1, n * q)):
                mass[side] += share
                for i, v in enumerate(votes):
                    if v:
                        seen[side][i][v] += share

        def log_share(side: int, rule: int, vote: int, seen=seen) -> float:
            return math.log(seen[side][rule][vote] / sum(seen[side][rule].values()))

        weights = tuple(
            {
                0: 0.0,
                1: max(0.0, log_share(0, i, 1) - log_share(1, i, 1)),
                -1: min(-LEAST_OBJECTION, log_share(0, i, -1) - log_share(1, i, -1)),
            }
            for i in range(n_rules)
        )
        model = VoteModel(math.log(mass[0] / mass[1]), weights)
        against = [1 / (1 + math.exp(min(700.0, model.log_odds(votes)))) for votes, _ in patterns]
    return model
