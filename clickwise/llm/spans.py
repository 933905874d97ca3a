"""Pattern matches with their positions, as column expressions.

A span is a struct ``(start, kind, end, match)``: code-point offsets, the end
exclusive, and the kind's position in the caller's list of kinds, so that
sorting spans orders them by start and then kind.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,kind:int,end:int,match:string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def find_spans(
    text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None
) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, without those that ``keep`` turns down.

    A match that ``keep`` turns down still uses up its text.  The text between
    matches and the matches themselves alternate, so running lengths give the offsets.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("match")
        )
        wanted = pair["match"].isNotNull() if keep is None else pair["match"].isNotNull() & keep(pair["match"])
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(wanted, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
    found = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(no_spans())


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def outside(spans: Column, others: Column) -> Column:
    """The ``spans`` that share no character with any of ``others``."""
    return F.filter(
        spans,
        lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])),
    )


def span_list(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of every span by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(
        F.transform(
            F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
        ),
        ",",
    )


def blank_spans(text: Column, spans: Column) -> Column:
    """``text`` with spaces for every character in ``spans``, so that all others keep their places."""

    def step(state: Column, span: Column) -> Column:
        start = F.greatest(state["at"], span["start"])
        gap = F.substring(text, state["at"] + 1, start - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.concat(state["done"], gap, F.repeat(F.lit(" "), span["end"] - start)).alias("done"),
        )

    blanked = F.aggregate(
        F.sort_array(spans),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        step,
        lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, blanked).otherwise(text)


def mask_spans(text: Column, spans: Column, marker: str) -> Column:
    """``text`` with every run covered by ``spans`` replaced by one ``marker``."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(
                span["start"] >= state["at"], F.concat(state["parts"], F.array(gap, F.lit(marker)))
            ).otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        F.sort_array(spans),
        start,
        step,
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
