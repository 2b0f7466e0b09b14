"""Exact deduplication against grouping in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderlens.llm import copies
from orderlens.streaming.feeds import stream_table

SCHEMA = "doc_id long, text string, digest string, file string"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").translate(dict.fromkeys(map(ord, copies.SPACES))), []).append((-len(text or ""), doc_id))
    out = []
    for bare, members in groups.items():
        keep = min(members)[1]
        out += [(doc_id, keep, len(members), doc_id == keep, sha256(bare.encode()).hexdigest()) for _, doc_id in members]
    return sorted(out)


def marked(spark, folder, state, **options):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stream = stream_table(spark, str(folder), "documents", 1, docs.schema)
    return sorted(tuple(r) for r in copies.mark_copies(docs, stream, str(state), **options).collect())


def five_digests(text):
    """A digest that many different texts share."""
    return F.encode((F.crc32(text) % 5).cast("string"), "UTF-8")


@pytest.mark.parametrize("digest", [copies.sha256, five_digests])
def test_copies_over_several_runs(spark, tmp_path, digest):
    rng = random.Random(4)
    words = ["a", "b", " ", "\n", "é", " ", "\t"]
    rows = [(i, rng.choice([None, "", "hot copy", "hot  copy ", "".join(rng.choices(words, k=rng.randrange(5)))]), "x", "y") for i in range(400)]
    folder = tmp_path / "documents.parquet"
    for part in range(2):
        spark.createDataFrame(rows[part * 200:part * 200 + 200], SCHEMA).repartition(2).write.mode("append").parquet(str(folder))
        assert marked(spark, tmp_path, tmp_path / "state", digest=digest) == expected(rows[:part * 200 + 200])


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert marked(spark, tmp_path, tmp_path / "state") == []
