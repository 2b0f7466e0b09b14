"""The similarity join against a brute-force version, and fingerprints against true similarity."""

import random
import re

import numpy as np
import pyarrow as pa

from orderlens.llm import overlap
from orderlens.llm.fingerprints import BINS, add_fingerprints, fingerprint, likeness
from orderlens.llm.overlap import CountTree, block_pairs, drop_near_copies, link_documents
from orderlens.llm.texts import utf8

SCHEMA = "doc_id long, text string, n long, id string"  # the last two clash with names used inside


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def brute_force(rows, width, percent):
    sets = {row[0]: shingle_set(row[1], width) for row in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i] | sets[j])):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_rows():
    """Chains of edited copies, exact copies, short, empty and null texts."""
    rng = random.Random(5)
    texts = ["", None, "one", "One", "one two", " \n", "x " * 3000]
    for _ in range(12):
        words = [str(rng.randrange(500)) for _ in range(rng.choice((20, 60, 200)))]
        for _ in range(10):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(500))
        texts.append(texts[-1])
    return [(i, text, 1, "a") for i, text in enumerate(texts)]


def test_join_equals_brute_force(spark):
    rows = made_up_rows()
    got = {r[0]: (r[1], r[2]) for r in link_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows, 4, 85)


def test_large_blocks_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(overlap, "PART", 3)
    test_join_equals_brute_force(spark)


def similar_templates(copies):
    """Edited copies of two made-up templates that are about 80 % alike."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    templates = [words + [f"{t}{i}" for i in range(36)] for t in "ab"]
    rows = []
    for i in range(2 * copies):
        text = list(templates[i % 2])
        text[rng.randrange(len(text))] = f"edit{i}"
        rows.append((i, " ".join(text), 1, "a"))
    return rows


def test_copies_of_similar_templates_give_few_candidates(spark, monkeypatch):
    """The pairs to verify grow with the number of copies, not with its square."""
    counts, search = [], overlap.candidate_pairs

    def counted(*args, **named):
        found = search(*args, **named)
        counts.append(found.count())
        return found

    monkeypatch.setattr(overlap, "candidate_pairs", counted)
    for copies in (100, 200):
        rows = similar_templates(copies)
        got = {r[0]: r[2] for r in link_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == {i: i % 2 for i in range(2 * copies)}
        assert sum(counts) < 8 * copies
        counts.clear()


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows()
    kept = drop_near_copies(spark.createDataFrame(rows, SCHEMA), 5, 80)
    assert kept.columns == ["doc_id", "text", "n", "id"]
    assert sorted(r[0] for r in kept.collect()) == sorted({c for _, c in brute_force(rows, 5, 80).values()})


def test_very_long_texts_link(spark):
    """More than 65,535 shingles in each coarse group."""
    docs = spark.range(1, 3).selectExpr("id as doc_id", "concat_ws(' ', cast(sequence(id, id + 2200000) as array<string>)) as text")
    assert sorted(r["component_id"] for r in link_documents(docs).collect()) == [1, 1]


def test_work_on_near_copies_grows_with_their_number(monkeypatch):
    """A block of two large groups of near copies and a few other documents."""
    rng = np.random.default_rng(7)
    base = rng.integers(0, 60, (2, 32))
    group = np.concatenate(([2, 3, 4], rng.integers(0, 2, 3000)))
    points = np.where(group[:, None] < 2, base[group % 2] + rng.integers(0, 2, (3003, 32)), rng.integers(0, 60, (3003, 32))).astype(np.int32)
    n, ids = points.sum(1).astype(np.int64), np.arange(3003)
    seen, partners = [], CountTree.partners

    def counted(tree, i, percent):
        found = partners(tree, i, percent)
        seen.append(len(found))
        return found

    monkeypatch.setattr(CountTree, "partners", counted)
    pairs = np.concatenate(list(block_pairs(ids, n, points, ids, 85, every=False)), axis=1)
    assert set(pairs.ravel()) == set(range(3, 3003)) and all(group[pairs[0]] == group[pairs[1]])
    assert not sum(x.shape[1] for x in block_pairs(ids, n, points, group, 85, every=True))
    assert sum(seen) < 3 * len(ids)


def test_block_pairs_equal_brute_force():
    rng = np.random.default_rng(8)
    points = (rng.integers(0, 9, (12, 32))[rng.integers(0, 12, 400)] + rng.integers(0, 3, (400, 32))).astype(np.int32)
    n, ids, labels = points.sum(1).astype(np.int64), np.arange(400) * 3, rng.choice([1, 1, 1, 2, 2, 3, *range(4, 20)], 400)
    shared = np.minimum(points[:, None], points).sum(2)
    near = (185 * shared >= 85 * (n[:, None] + n)) & ~np.eye(400, dtype=bool)
    found = np.concatenate(list(block_pairs(ids, n, points, labels, 85, every=True)), axis=1) // 3
    got = [tuple(sorted(x)) for x in found.T.tolist()]
    want = {(i, j) for i, j in np.argwhere(near & (labels[:, None] != labels)).tolist() if i < j}
    assert len(got) == len(set(got)) and set(got) == want and want
    first = np.concatenate(list(block_pairs(ids, n, points, ids, 85, every=False)), axis=1) // 3
    assert near[first[0], first[1]].all() and set(first.ravel()) == set(np.flatnonzero(near.any(1)))


def test_join_of_no_documents(spark):
    assert link_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(6)
    words = [str(rng.randrange(10 ** 6)) for _ in range(2000)]
    near = words[:1800] + [str(rng.randrange(10 ** 6)) for _ in range(200)]
    pairs = [(1, " ".join(words), " ".join(near)), (2, " ".join(words), " ".join(words)), (3, None, ""), (4, "a b", "c d")]
    prints = add_fingerprints(spark.createDataFrame(pairs, "doc_id long, x string, y string"), {"x": "fx", "y": "fy"})
    got = {r[0]: r[1] for r in prints.select("doc_id", likeness("fx", "fy")).collect()}
    a, b = shingle_set(pairs[0][1], 5), shingle_set(pairs[0][2], 5)
    assert abs(got[1] - len(a & b) / len(a | b)) < 0.12
    assert got[2] == got[3] == 1 and got[4] < 0.2


def test_fingerprint_does_not_depend_on_neighbours():
    together = fingerprint(*utf8(pa.array(["a b c d e f g", "h i j"])))
    alone = fingerprint(*utf8(pa.array(["h i j"])))
    assert together.shape == (2, BINS) and np.array_equal(together[1], alone[0])
