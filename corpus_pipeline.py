"""From raw documents to token ids for training a language model.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. It works on all that
the stage before kept. :func:`run` writes every stage's result to the shared folder and reads it
again for the next one, so a lost executor costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import languages, lines, mixing, overlap, texts, tokens
from orderlens.session import new_run_dir


def keep_readable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language; the others get the language found where they name none."""
    found = languages.identify_languages(docs, languages.sample_languages(docs)).where(F.col("lang_pred") != languages.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines found on many sites out of the texts."""
    return lines.remove_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its runs of five words."""
    return overlap.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = tokens.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/{tokens.RANKS}")
    done = tokens.encode_documents(docs.select("doc_id", "lang", "source", "text"), ranks)
    return done.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
                       (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"))


STAGES = [
    ("language", keep_readable),
    ("lines", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = new_run_dir(spark, "corpus")
    docs = texts.read_documents(spark, root)
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
