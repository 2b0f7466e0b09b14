"""Stages that return documents keep columns of any name, and every source keeps its place in the mix."""

import numpy as np
import pytest

from orderlens.llm import languages, lines, mixing, overlap

NAMES = ("_id", "readable", "_copy", "row", "id", "drop", "kept", "copies", "copy", "size", "leads", "taken", "first_doc", "line_hash")


def stages():
    yield lambda docs: lines.remove_boilerplate(docs).drop("lines_removed")
    yield mixing.mix_documents
    yield overlap.drop_near_copies
    yield lambda docs: languages.identify_languages(docs, languages.sample_languages(docs)).select(*docs.columns)


@pytest.mark.parametrize("stage", stages())
def test_columns_pass_through(spark, stage):
    rng = np.random.default_rng(9)
    rows = [(i, " ".join(map(str, rng.integers(0, 10**6, 30))) + " word", "en", f"s{i % 2}", *[f"{name}{i}" for name in NAMES]) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *NAMES])
    got = stage(docs)
    assert got.columns == docs.columns
    kept = {tuple(r) for r in got.collect()}
    assert kept and kept <= set(rows)


def test_a_source_of_one_long_document_stays_in_the_mix(spark):
    rows = [(1, "long " * 1000, "a")] + [(i, "word " * 10, "b") for i in range(2, 40)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["source"] for r in mixed.select("source").collect()} == {"a", "b"}


def test_a_shared_opening_does_not_stand_for_the_language(spark):
    """Invented words; every text opens with the same notice."""
    notice = "all rights reserved by the owner of this page " * 12
    words = {"xa": "kolu mira tesk", "xb": "brun vild hjar"}
    rows = [(i, notice + (words[lang] + " ") * 60, lang) for i, lang in enumerate(["xa", "xb"] * 40)]
    samples = dict(languages.sample_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert samples["xa"].count(b"mira") > 20 and samples["xb"].count(b"vild") > 20
