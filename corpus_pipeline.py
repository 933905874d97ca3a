"""Prepare a text corpus for training a language model.

Each stage takes the documents that the one before kept, decides about all of
them, and hands on whole documents; the last one encodes them.  ``run`` writes
every stage's result under the session's checkpoint folder and reads it again,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import mixing, pieces, quality, secrets, simhash
from clickwise.llm.queries import piece_vocabulary
from clickwise.llm.text import words
from clickwise.session import fresh_dir, materialize, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules, weighed by their reliability, turn down."""
    return quality.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, keep the document with the smallest id."""
    return simhash.keep_first_of_each_group(docs, "doc_id", shingle=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a marker."""
    return secrets.mask_secrets(docs, secrets.train_character_models(secrets.sample_tokens(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their target shares of all words."""
    return mixing.take_mix(docs, F.size(words(F.col("text"))), ["doc_id"])


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids."""
    return pieces.encode(docs, piece_vocabulary())[0]


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), fresh_dir(spark, "corpus-stage"))
    return docs
