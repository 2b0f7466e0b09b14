"""Tokens, shards, lines, mixing, languages, toxicity, personal data and neighbours on small made-up rows."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import languages, lines, mixing, neighbours, private, shards, tokens, toxicity

DOCS = "doc_id long, text string, source string, lang string, score string"


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS), "rb") as file:
        return file.read()


def test_tree_encoding_equals_direct_encoding(ranks):
    rng = random.Random(1)
    codec = tokens.Codec(ranks, leaf=5, window=1)
    for _ in range(5000):
        letters = rng.choice(["ab 's re1!\n", "'lvmtd  x", "aé日本語　 1२", "ab", "=-' \t\n#", " \n\r a'"])
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(60)))
        ids = codec.encode(text)
        assert ids == codec.base.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_documents_survive_encoding(spark, ranks):
    docs = spark.createDataFrame([(1, "It's a test.\n" * 2000), (2, None), (3, ""), (3, "é日")], "doc_id long, text string")
    for row in tokens.encode_documents(docs, ranks).collect():
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    assert tokens.encode_documents(docs.limit(0), ranks).count() == 0


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(2000)) for i in range(3000)] + [(None, None), (7, "again"), (7, "again")]
    got = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for shard in range(16):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["place"] for r in own) == list(range(len(own)))
    loads = [sum(r["size"] for r in got if r["shard"] == shard) for shard in range(16)]
    assert max(loads) - min(loads) < 0.01 * sum(loads)


def test_rebalancing_leaves_even_slots_alone(spark):
    start = shards.first_map(spark, 64, 4)
    sizes = start.select("virtual_slot", F.lit(10).cast("long").alias("bytes"))
    assert shards.rebalance(start, sizes, 4).exceptAll(start).count() == 0


def test_boilerplate_goes_and_text_stays(spark):
    shared = "All rights reserved worldwide."
    rows = [(i, f"Own text number {i} with many words of its own.\n{shared}\nThe.", f"site{i % 6}", None, None) for i in range(12)]
    rows += [(100, f"Only one site says this here {'very ' * 9}often.", "site0", None, None)] * 9
    rows += [(200, None, "site1", None, None), (None, shared, None, None, None), (201, "", "site1", None, None)]
    rows += [(300, shared, "site2", None, None)]  # nothing else in it: a copy, left as it is
    got = lines.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    having = sorted(r["doc_id"] for r in got if r["doc_id"] is not None and shared in (r["text"] or ""))
    assert having == [0, 300]
    assert all(r["text"].endswith("The.") for r in got if r["doc_id"] in range(12))
    assert sum(r["text"].startswith("Only one site") for r in got if r["doc_id"] == 100) == 9


def test_a_long_notice_goes_from_short_texts(spark):
    notice = "\n".join(f"Section {i} of the notice that every site shows above its pages." for i in range(20))
    rows = [(i, f"{notice}\nShort text {i}.", f"site{i}", None, None) for i in range(8)] + [(8, notice, "site8", None, None)]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in lines.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: (rows[0][1], 0), 8: (notice, 0)} | {i: (f"Short text {i}.", 20) for i in range(1, 8)}


def test_site_threshold_is_exact(spark):
    rows = [(i, f"s{i % n}", n) for n in (4, 5, 6) for i in range(40)] + [(1, None, 4)]
    found = lines.boilerplate_lines(spark.createDataFrame(rows, "doc_id long, site string, line_hash long"), 5)
    assert sorted(r["line_hash"] for r in found.collect()) == [5, 6]


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(300), rng.choice(["a", "a", "a", "b", "c", None]), None, None) for i in range(600)]
    rows += [(900, None, "empty", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs, block_words=64).withColumn("taken", mixing.words_taken()).collect()
    total = sum(r["size"] for r in got)
    assert sum(r["taken"] for r in got) == pytest.approx(total, abs=5)
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    for source_size, target in {(r["source_size"], r["target"]) for r in got}:
        assert abs(sum(r["taken"] for r in got if r["source_size"] == source_size) - target) <= 1
    blocks = {}
    for r in got:
        for piece in r["pieces"]:
            blocks.setdefault((r["source_size"], piece["block"]), set()).add(piece["shard"])
    assert all(len(found) == 1 for found in blocks.values())  # a block is in one shard
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_written_mix_follows_the_shards(spark, monkeypatch):
    """Read in file order, the shards come one after another, and a document's copies lie apart."""
    docs = spark.createDataFrame([(i, "w " * 40, "a" if i % 9 else "b", None, None) for i in range(900)], DOCS)
    sources = mixing.mix_sources
    monkeypatch.setattr(mixing, "mix_sources", lambda docs: sources(docs, block_words=64))
    shards = {r["doc_id"]: {p["shard"] for p in r["pieces"]} for r in mixing.mix_sources(docs).collect()}
    got = [r["doc_id"] for r in mixing.mix_documents(docs).collect()]
    reached = 0
    for doc_id in got:
        reached = min(s for s in shards[doc_id] if s >= reached)  # fails where the order goes back to an earlier shard
    assert reached == mixing.SHARDS - 1 and len(set(got)) < len(got)
    assert sum(a == b for a, b in zip(got, got[1:])) < 0.1 * len(got)


def test_targets_stop_at_three_times_the_size():
    assert mixing.share_targets([100, 10, 10], [1, 2, 3]) == [60, 30, 30]
    assert mixing.share_targets([0, 10], [1, 1]) == [0, 10]


def test_quotas_are_exact():
    quotas = np.array([100, 7, 0, 13])
    parts = mixing.split_quotas(quotas, 16, np.random.default_rng(1))
    assert (parts.sum(0) == quotas).all() and np.ptp(parts.sum(1)) <= 2


def test_suffix_automaton_reads_exactly_the_substrings():
    rng = random.Random(4)
    for _ in range(50):
        text = bytes(rng.choice(b"abc") for _ in range(30))
        steps = languages.suffix_automaton(text)
        for _ in range(100):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randrange(6)))
            state = 0
            for symbol in word:
                state = steps[state].get(symbol, -1) if state >= 0 else -1
            assert (state >= 0) == (word in text)


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    samples = languages.sample_languages(docs.where(~languages.held_out(5, 0)))
    got = languages.identify_languages(docs.where(languages.held_out(5, 0)), samples).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.97
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "12 !?", None, None, None)], DOCS)
    assert {(r["lang_pred"], r["score"]) for r in languages.identify_languages(odd, samples).collect()} == {("und", 0.0)}


def test_toxic_sentences_are_found(spark):
    """Invented words; 'zorg' stands for an insult."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        parts = [" ".join(rng.choice(["blue", "tree", "walks", "home", "slowly"]) for _ in range(6)) for _ in range(8)]
        if i % 4 == 0:
            parts[rng.randrange(8)] += " zorg"
        rows.append((i, ". ".join(parts) + ".", int(i % 4 == 0)))
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.learn_toxicity(known.where("doc_id < 300").drop("toxic"), known.select("doc_id", "toxic"))
    got = toxicity.score_toxicity(known.where("doc_id >= 300"), weights).collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in got)
    assert all("zorg" in sentence for r in got for sentence in r["offending"])
    empty = toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), weights)
    assert [r["score"] for r in empty.collect()] == [0, 0]
    clean = "blue tree walks home slowly. " * 50000
    long = toxicity.score_toxicity(spark.createDataFrame([(1, clean), (2, clean + "tree zorg.")], "doc_id long, text string"), weights)
    assert [(r["score"] >= 0.7, r["offending"]) for r in long.orderBy("doc_id").collect()] == [(False, []), (True, ["tree zorg"])]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_base_spans_equal_plain_patterns():
    rng = random.Random(6)
    for _ in range(20000):
        letters = rng.choice(["ab@.- ", "0123456789. ", "4111 -", "+1 ()-.23", "a@b.c1+2 é"])
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(40)))
        want = []
        for kind, pattern in PATTERNS.items():
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in match[0].split("."))
                        or kind == "card" and 14 <= len(digits) <= 19 and private.luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                    want.append((match.start(), private.KINDS.index(kind), match.end()))
        assert [s for s in private.find_private(text) if s[1] < 4] == sorted(want), text


def test_cued_identifiers():
    """Made-up credentials and numbers."""
    text = 'IBAN: GB82 WEST 1234 5698 7654 32, account no. 12345678, token = "abcdef123456", ftp://joe:pw@host'
    found = {private.KINDS[kind]: text[start:end] for start, kind, end in private.find_private(text)}
    assert found == {"iban": "GB82 WEST 1234 5698 7654 32", "account": "12345678", "secret": "abcdef123456", "login": "joe:pw"}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((2000, 16))
    vectors[:300] = vectors[0]  # many equal vectors: ties go to the smaller id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [1.0, None] * 8), (3400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.search_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(got) == list(range(0, 2000, 100))
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(2000), distance)) if i != query][:10]
        hits += len({*order} & {*found})
        assert query >= 300 or found == order
    assert hits >= 0.9 * 10 * len(got)
    assert neighbours.search_neighbours(table.limit(0), table).count() == 0


def test_a_cell_answers_batches_of_queries_from_one_tree(monkeypatch):
    """Two parts whose vectors and queries are cut into batches anywhere, the second without queries of its own."""
    rng = np.random.default_rng(3)
    vectors, directions = rng.standard_normal((900, 6)), rng.standard_normal((6, neighbours.DIRECTIONS))
    rows = [(0, part, asks, i, vectors[i], np.inf) for part in (0, 1, 2) for asks in (False, True)
            for i in range(300 * part, 300 * part + 300) if not (asks and part == 1) and not (part == 2 and not asks)]
    columns = [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows]),
               pa.array([r[3] for r in rows]), pa.array([r[4].tolist() for r in rows]), pa.array([r[5] for r in rows])]
    table = pa.table(columns, names=["cell", "part", "asks", "vec_id", "vector", "limit"])
    built = []
    start = neighbours.Cell.__init__
    monkeypatch.setattr(neighbours.Cell, "__init__", lambda self, *args: built.append(len(args[0])) or start(self, *args))
    got = {}
    for batch in neighbours.search_cells(iter(table.to_batches(max_chunksize=70)), directions, 5):
        for row in batch.to_pylist():
            got.setdefault(row["query_id"], []).append(row["vec_id"])
    assert built == [300] and sorted(got) == list(range(300))  # part 2 has queries but no vectors
    exact = {q: [i for i in np.argsort(((vectors[:300] - vectors[q]) ** 2).sum(1), kind="stable") if i != q][:5] for q in got}
    assert sum(len({*exact[q]} & {*got[q]}) for q in got) >= 0.9 * 5 * 300
