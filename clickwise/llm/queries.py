"""The operators applied to the corpus tables, each with a compact result per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import maxscore, mixing, pieces, pii, quality, repeats, secrets, simhash, toxicity, urls
from clickwise.llm.conversations import repair_conversations, repaired_digests
from clickwise.llm.spans import count_kind, span_list
from clickwise.llm.text import words
from clickwise.llm.token_files import read_token_files, write_token_files
from clickwise.llm.whitening import fit_whitening
from clickwise.session import fresh_dir, materialize, read_table

#: Hosts and paths that are settled before any learned verdict.
URL_RULES = (
    urls.UrlRule("allow", "com"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)


#: The SentencePiece model's name in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
#: The tokenizer of the token files in the same folder, and the id that ends each document there.
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2


def piece_vocabulary() -> pieces.Vocabulary:
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), "doc_id", shingle=3, max_bits=3)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    rows = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", maxscore.whole_numbers(F.col("embedding")).alias("vector")
    )
    found = maxscore.top_k(rows, "vec_id", "vector", F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats 50-byte strings of earlier documents, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, sf_dir, "documents"), "doc_id", length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    judged, measures, probability, kept = quality.judge(docs, keep_text=False)
    m = F.col(measures)
    return judged.select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality.base_failed(m).alias("base_failed"),
        F.col(kept).alias("kept"),
        F.col(probability).alias("quality_probability"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts by known format, and every span."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    models = secrets.train_character_models(secrets.sample_tokens(spark))
    found, known, more = secrets.scan_secrets(docs, models)
    return found.select(
        "doc_id",
        *[count_kind(F.col(known), i).alias(f"n_{k}") for i, k in enumerate(secrets.KINDS[:3])],
        _digest(span_list(F.col(known), secrets.KINDS)).alias("base_sha256"),
        span_list(F.concat(known, more), secrets.KINDS).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts by strict pattern, and every span."""
    found = pii.find_personal_data(read_table(spark, sf_dir, "documents"), "doc_id")
    return found.select(
        "doc_id",
        *[count_kind(F.col("strict"), i).alias(f"n_{k}") for i, k in enumerate(pii.KINDS[:4])],
        _digest(span_list(F.col("strict"), pii.KINDS)).alias("base_sha256"),
        span_list(F.concat("strict", "learned"), pii.KINDS).alias("spans"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to the same text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded, ids, equal = pieces.encode(docs, piece_vocabulary())
    return encoded.select("doc_id", F.size(ids).alias("n_pieces"), F.col(ids).alias("piece_ids"), F.col(equal).alias("decodes_back"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("n")
    )
    mixed, size, source_size, target, copies = mixing.mix_sources(docs, F.col("n"), ["doc_id"])
    return mixed.select(
        "doc_id",
        F.col(size).alias("size"),
        F.col(source_size).alias("source_size"),
        F.col(target).alias("target"),
        (F.col(copies) * F.col(size)).alias("taken"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, "page_id", URL_RULES, urls.train_url_model(urls.labelled_urls(spark)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where("label is not null")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    usable = labels.where(third != 1)
    # About MAX_LABELLED labels at most, so that they can be sent to where the texts are.
    step = usable.count() // toxicity.MAX_LABELLED + 1
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
    labelled = docs.join(F.broadcast(sample), "doc_id")
    scored, score = toxicity.train_toxicity(labelled, third == 2).score(docs)
    return scored.select(
        "doc_id",
        (third == 1).alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= 0.7).cast("int").alias("predicted"),
    )


def conversation_repairs(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation's ``rows``, the cheapest edits, and a digest of the result.

    ``conversations`` names those to report on (``conv_id``), also where no rows are left of them.
    """
    repaired = materialize(repair_conversations(rows), fresh_dir(rows.sparkSession, "repaired-conversations"))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    turns = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    # One row per conversation and finding, added up below.
    edits = repaired.select(F.col("conversation").alias("conv_id"), *counts, F.struct("part", "number", "audit").alias("edits"))
    digests = repaired_digests(repaired).select(F.col("conversation").alias("conv_id"), "sha256")
    findings = (
        edits.unionByName(turns, allowMissingColumns=True)
        .unionByName(digests, allowMissingColumns=True)
        .unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    )
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("gaps", *counts)}
    ordered = F.transform(F.array_sort(F.collect_list("edits")), lambda e: e["audit"])
    return findings.groupBy("conv_id").agg(
        *total.values(),
        F.array_join(ordered, "").alias("audit"),
        F.coalesce(F.max("sha256"), _digest(F.lit(""))).alias("repaired_sha256"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in the corpus written as token files, and a checksum of them."""
    folder = fresh_dir(spark, "token-files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        write_token_files(read_table(spark, sf_dir, "documents"), folder, file.read(), end_id=END_ID)
    return read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"),
        "start",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings' first 16 whitened components, one row each."""
    # Entries are counted in steps of 1/64 from a point far below them all.
    entries = F.transform(maxscore.whole_numbers(F.col("embedding")), lambda x: x + 1_000_000)
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", entries.alias("vector")).where("vector is not null")
    fitted = fit_whitening(rows, "vector", components=16)
    values = fitted.transform(rows, "vec_id", "vector")
    explained = F.array(*map(F.lit, fitted.explained.tolist())) if len(fitted.explained) else F.array().cast("array<double>")
    return values.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(fitted.identity_error).cast("double").alias("identity_error"),
    )
