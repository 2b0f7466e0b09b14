"""The source audit against plain Python over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        key = (lang or "", source or "")
        groups.add(key)
        counts[key].update(words)
        docs[key[0]].update(set(words))
    out = []
    for lang in {g[0] for g in groups}:
        kept = sorted((w for w, n in docs[lang].items() if n >= min_docs), key=str.encode)
        sources = [s for found, s in groups if found == lang]

        def shares(count):
            total = sum(count[w] for w in kept)
            return [1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept]

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            own = shares(counts[lang, s])
            pairs = [(-sum(abs(a - b) for a, b in zip(own, shares(counts[lang, o]))), o.encode(), o) for o in sources if o != s]
            terms = [(q - p, w.encode(), w) for p, q, w in zip(own, whole, kept) if counts[lang, s][w] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


def test_audit_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TILE", 3)
    monkeypatch.setattr(divergence, "BLOCK", 7)
    rng = random.Random(5)
    words = ["Été", "été", "ÉTÉ", "the", "The", "x1y", "日本", "don't", "😀", "_", "42"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "é", "Z", "f", "g", None]), "t", "c")
            for i in range(600)]
    rows += [(1, None, "en", "empty", "t", "c"), (1, None, "xx", "one", "t", "c"), (None, "", "xx", "two", "t", "c"), (2, "lone " * 50000, "yy", "only", "t", "c")]
    got = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=9, top_terms=4)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 9, 4)


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_huge_counts(spark):
    count, total, terms = 3 * 10**16, 7 * 10**17 + 1, 10**9
    row = spark.range(1).select(divergence.share(*[F.lit(n).cast("long") for n in (count, total, terms)]).alias("p")).first()
    assert row["p"] == 1 + 10**9 * (count + 5) // (total + 5 * terms)


def test_runs_give_the_same_distance_as_single_terms():
    rng = np.random.default_rng(6)
    for _ in range(200):
        a, b = rng.integers(0, 3, (2, rng.integers(1, 40)))
        assert divergence.distance(divergence.runs(a), divergence.runs(b)) == np.abs(a - b).sum()
