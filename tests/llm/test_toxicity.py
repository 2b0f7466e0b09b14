"""Toxicity scores against a plain noisy-or, and learning from long texts. The texts are made up for the test."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import toxicity
from orderlens.llm.texts import utf8


def test_scores_equal_a_plain_noisy_or(spark):
    rng = random.Random(2)
    known = {"zorg": 4.0, "blix": 1.5, "tree": -2.0}
    bias = -3.0
    weights = np.zeros(toxicity.BUCKETS + 1, np.float32)
    weights[-1] = bias
    for word, weight in known.items():
        weights[toxicity.sentences(*utf8(pa.array([word])))[3]] = weight
    words = [*known, "sun", "été", "a", "zorg,", "BLIX", "12"]
    texts = [None, "", "...", "zorg", "zorg zorg.zorg\n"]
    texts += ["".join(rng.choice(words) + rng.choice((" ", " ", ". ", "!\n", "? ")) for _ in range(rng.randrange(40))) for _ in range(60)]

    def expected(text):
        clean = 1.0
        for sentence in re.split(r"[.!?\n\r]", text or ""):
            found = known.keys() & set(re.findall(r"[A-Za-z\x80-\U0010ffff]+", sentence.lower()))
            if found:
                clean *= 1 - 1 / (1 + math.exp(-bias - sum(known[w] for w in found)))
        return 1 - clean

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, weights).collect()}
    assert got == {i: pytest.approx(expected(text), abs=1e-6) for i, text in enumerate(texts)}


def test_long_texts_are_learned_from(spark):
    """Every labelled text is longer than what training takes of one."""
    rows = [(i, ("the zorg sat down. " if i % 4 == 0 else "the bird sat down. ") * 4000, int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "A zorg."), (2, "the bird sat down.")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(new, weights).collect()}
    assert scores[2] == 0 < scores[1]
