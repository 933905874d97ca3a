"""Secret scanning: known key formats, and strings that look random.

Known formats are patterns.  For everything else two character-level Markov
models, one of random strings and one of ordinary identifiers, are trained
from labelled samples; a token whose log-likelihood ratio favours the random
model is taken for a secret.  All work on rows is column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.spans import blank_spans, find_spans, mask_spans
from clickwise.llm.text import let, spare_names

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Tokens worth a look by the models: long, and holding both a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
#: Parts of a token that may be ordinary words: a name before an equals sign, or five characters and more.
WORD = r"[A-Za-z0-9+]++=(?=[A-Za-z0-9+/_-])|[A-Za-z0-9+]{5,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Common parts of ordinary identifiers, slugs and file names.
IDENTIFIER_PARTS = (
    "user name list item count index value data file path line text page view click rate model train test "
    "batch size order price table column field key map set get add remove update create delete read write "
    "open close start end first last next previous time date year month day hour total sum average report "
    "image video article news category topic source target group member account profile setting version "
    "release build config server client request response message error warning status result search filter "
    "usr lib share local include opt src bin doc python perl linux gnu debian dist packages locale messages "
    "cache module init main util common core base string object function class static import export async "
    "thread process memory kernel driver device network socket stream buffer queue graph node edge matrix "
    "vector parser syntax query schema backup archive gzip json yaml xml html script style window layout "
    "color font crypto freetype analysis native debug compress header changelog project"
).split()
#: Short parts with digits in them, as versions, formats and machines have.
NUMBERED_PARTS = "x86_64 utf8 sha256 python3 py313 v2 x509 iso_8859 i18n base64 mp4 h264 oauth2 gtk20 ipv6 w3c 3d s3".split()


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratios, random over ordinary, of each pair of neighbouring characters."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Mean log-likelihood ratio per character pair of ``token``; above zero looks random."""
        width = len(ALPHABET)
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")
        places = F.transform(
            F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1
        )

        def ratio(place: Column) -> Column:
            pairs = F.transform(
                F.slice(place, F.lit(2), F.size(place)), lambda b, i: F.get(table, F.get(place, i) * width + b)
            )
            total = F.aggregate(pairs, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
            return total / F.greatest(F.size(place) - 1, F.lit(1))

        return let(places, ratio)


def sample_tokens(spark: SparkSession, n: int = 16_000) -> DataFrame:
    """``n`` labelled training tokens (``token``, ``is_random``), the same on every call.

    Random ones are digests in base 64 or hexadecimal; ordinary ones are identifiers and
    paths put together from common words, short numbered parts, numbers and separators.
    """
    parts, numbered = (F.array(*map(F.lit, p)) for p in (IDENTIFIER_PARTS, NUMBERED_PARTS))
    digest = F.sha2(F.col("id").cast("string"), 256)

    def draw(i: int, n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(i)), F.lit(n)).cast("int")

    def part(i: int) -> Column:
        return F.get(parts, draw(i, len(IDENTIFIER_PARTS)))

    def extra(i: int) -> Column:
        """A numbered part, a number, or a word in another case."""
        choice = draw(i + 100, 5)
        return (
            F.when(choice == 0, F.get(numbered, draw(i + 200, len(NUMBERED_PARTS))))
            .when(choice == 1, draw(i + 300, 3000).cast("string"))
            .when(choice == 2, F.upper(part(i)))
            .when(choice == 3, F.concat(F.initcap(part(i)), F.initcap(part(i + 400))))
            .otherwise(F.concat(part(i), draw(i + 500, 20)))
        )

    shape = draw(0, 8)
    ordinary = (
        F.when(shape == 0, F.concat_ws("_", part(1), part(2), extra(3)))
        .when(shape == 1, F.concat_ws("-", part(1), part(2), extra(3)))
        .when(shape == 2, F.concat(part(1), F.initcap(part(2)), F.initcap(part(3)), draw(4, 100)))
        .when(shape == 3, F.concat_ws("/", F.lit(""), part(1), part(2), extra(3), F.concat_ws("_", part(4), part(5))))
        .when(shape == 4, F.concat_ws("/", F.lit(""), part(1), extra(2), F.concat_ws("-", part(3), extra(4)), F.lit("")))
        .when(shape == 5, F.concat(F.lit("/"), part(1), F.lit("/__"), part(2), F.lit("__/"), part(3), extra(4)))
        .when(shape == 6, F.concat_ws("=", F.concat_ws("_", part(1), part(2)), extra(3)))
        .otherwise(F.concat_ws("/", part(1), part(2), extra(3)))
    )
    random = F.when(draw(1, 4) < 3, F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9+/=]", "")).otherwise(digest)
    return spark.range(n).select(
        F.when(F.col("id") % 2 == 0, random).otherwise(ordinary).alias("token"),
        (F.col("id") % 2 == 0).alias("is_random"),
    )


def train_character_models(samples: DataFrame) -> CharacterModels:
    """Fit both models from rows of ``token`` and ``is_random``.

    Spark counts the character pairs, at most one row for each label and pair;
    every pair starts from a count of one half.  Null tokens and labels are left out.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("token") - 1))
    pairs = (
        samples.where((F.length("token") > 1) & F.col("is_random").isNotNull())
        .select("is_random", "token", at.alias("at"))
        .select("is_random", F.expr("substring(token, at, 2)").alias("pair"))
        .groupBy("is_random", "pair")
        .count()
        .collect()
    )
    seen = {(r["is_random"], r["pair"]): r["count"] for r in pairs}

    def log_share(label: bool, first: str) -> list[float]:
        counts = [0.5 + seen.get((label, first + second), 0) for second in ALPHABET]
        return [math.log(c / sum(counts)) for c in counts]

    return CharacterModels(
        tuple(r - o for a in ALPHABET for r, o in zip(log_share(True, a), log_share(False, a), strict=True))
    )


def format_spans(text: Column) -> Column:
    """Spans of the known formats: assignments to a secret's name, access keys, long hexadecimal strings."""
    value = F.lit(r"""^[^:=]*[:=]\x20*["']?""")
    return F.concat(
        find_spans(text, ASSIGN, 0, lambda m: F.length(F.regexp_replace(m, value, F.lit(""))) >= 6),
        find_spans(text, ACCESS, 1),
        find_spans(text, HEX, 2),
    )


def random_spans(text: Column, known: Column, models: CharacterModels, min_ratio: float = 0.5) -> Column:
    """Further tokens that the models take for random, outside the ``known`` spans.

    A key joined to a name or path scores low as a whole; there the ordinary words are
    cut out, and what is left is scored again.
    """

    def is_random(token: Column) -> Column:
        return models.score(token) > min_ratio

    def rest(token: Column) -> Column:
        words = find_spans(token["match"], WORD, 3, lambda m: models.score(m) <= 0)
        left = let(words, lambda w: blank_spans(token["match"], w))
        return F.transform(
            let(left, lambda t: find_spans(t, CANDIDATE, 3, is_random)),
            lambda s: F.struct(
                (token["start"] + s["start"]).alias("start"), s["kind"], (token["start"] + s["end"]).alias("end"), s["match"]
            ),
        )

    # Known spans are cut out first, so that the rest of a token around one is scored too.
    tokens = let(blank_spans(text, known), lambda t: find_spans(t, CANDIDATE, 3))
    return F.flatten(F.transform(tokens, lambda t: F.when(is_random(t["match"]), F.array(t)).otherwise(rest(t))))


def scan_secrets(
    docs: DataFrame, models: CharacterModels, text: str = "text"
) -> tuple[DataFrame, str, str]:
    """``docs`` with two arrays of spans: known formats, and random-looking tokens.

    Returns the DataFrame and the names of the added columns, which avoid every
    name in ``docs``.  Null text counts as empty and has no spans.
    """
    known, more = spare_names(docs, "known_secrets", "random_tokens")
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn(known, format_spans(whole))
    return found.withColumn(more, random_spans(whole, F.col(known), models)), known, more


def mask_secrets(docs: DataFrame, models: CharacterModels, text: str = "text", marker: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``marker``; null text stays null."""
    found, known, more = scan_secrets(docs, models, text)
    masked = mask_spans(F.col(text), F.concat(F.col(known), F.col(more)), marker)
    return found.withColumn(text, masked).select(*docs.columns)
