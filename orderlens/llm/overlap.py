"""Joining documents whose sets of word runs overlap by a given Jaccard similarity.

A document's shingles are hashed into a few groups; its counts per group are a point. Two
documents share at most the sum, over the groups, of the smaller count, so an R-tree over such
points rules out most partners without a look at the sets. Pairs that survive are verified on
the full sets.

One tree over everything would compare too much, so trees are built per block. A block holds
the documents that have one of their rarest shingles in common. Documents similar enough always
share one of those, so no link is lost. Within a block, a document first takes all its possible
partners along, and those search no more; links found that way join large groups of near copies.
A second pass, with finer groups of shingles, looks for links between documents that are still
apart. Its trees keep each large group in boxes of its own, which the group's members skip.

In a similar pair the smaller document has the rarest common shingle among its very first ones: it
leads there. Two templates that are a little less alike than asked have too many shingles of their own
for that, so their copies never meet, however many there are. Blocks of many documents are searched
in parts, by several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import chunks, read_documents, shingles, utf8
from orderlens.operators.components import connected_components
from orderlens.session import new_run_dir

COARSE_GROUPS = 32
TREE_GROUPS = 128
MEMBERS = 8  # of a fine group, on average
COARSE_COUNT = np.uint32
FINE_COUNT = np.uint16  # enough for any text: the longest that fit a row have 2**16 fine groups of some 16,000 members
MARKS = 1 << 20
COUNTERS = 1 << 16
PART = 1 << 15  # documents of a block in one part
LEAF = 32
FAN = 8


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes, ascending, and the offsets of the rows in them."""
    hashes, at = shingles(data, offsets, width)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(offsets)))


def texts_in(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        every, limits = utf8(batch["text"])
        for low, high in chunks(limits):
            yield batch.slice(low, high - low), *distinct_shingles(
                every[limits[low]:limits[high]], limits[low:high + 1] - limits[low], width)


def set_keys(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that together name a row's set."""
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64))) for x in (hashes, (hashes >> np.uint64(7)) * hashes)]
    return tuple((total[at[1:]] - total[at[:-1]]).view(np.int64) for total in sums)


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Documents per hashed shingle, counted over all texts in a fixed number of counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for _, hashes, _ in texts_in(batches, width):
            total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": used, "n": total[used]})

    out = np.zeros(COUNTERS, np.int64)
    for r in docs.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toLocalIterator():
        out[r["counter"]] = r["n"]
    return out


def profile(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n (distinct shingles), key_a and key_b (name of the set), counts per fine and coarse
    group, and the rarest shingles, of which similar documents share at least one."""
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, at in texts_in(batches, width):
            n = np.diff(at)
            row = np.repeat(np.arange(len(n)), n)
            place = (hashes >> np.uint64(48)).astype(np.int64)
            bits = np.clip(np.ceil(np.log2(np.maximum(n, 1) / MEMBERS)), np.log2(TREE_GROUPS), 16).astype(np.int64)
            starts = np.concatenate(([0], np.cumsum(1 << bits)))
            fine = np.bincount(starts[row] + (place >> (16 - bits[row])), minlength=starts[-1]).astype(FINE_COUNT)
            coarse = np.bincount(row * COARSE_GROUPS + place * COARSE_GROUPS // (1 << 16), minlength=len(n) * COARSE_GROUPS)
            order = np.lexsort((hashes, frequencies.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)], row))
            needed = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            rare = order[np.arange(len(order)) - np.repeat(at[:-1], n) < np.repeat(needed, n)]
            key_a, key_b = set_keys(hashes, at)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n": n.astype(np.int64), "key_a": key_a, "key_b": key_b,
                "fine": pa.array([fine[i:j].tobytes() for i, j in zip(starts, starts[1:])], pa.binary()),
                "coarse": pa.array([x.tobytes() for x in coarse.astype(COARSE_COUNT).reshape(-1, COARSE_GROUPS)], pa.binary()),
                "rare": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(needed))).astype(np.int32), hashes[rare].view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, key_a long, key_b long, fine binary, coarse binary, rare array<long>")


class CountTree:
    """An R-tree over points of counts: boxes of up to LEAF points, packed by size and largest spread.

    Points of a label that more than LEAF points have are packed apart from the others. The smaller of
    two partners must be one of the ``leads``.
    """

    def __init__(self, points: np.ndarray, n: np.ndarray, labels: np.ndarray, leads: np.ndarray | None = None):
        self.points, self.n, self.labels = points, n, labels
        self.leads = np.ones(len(n), bool) if leads is None else leads
        _, label, count = np.unique(labels, return_inverse=True, return_counts=True)
        group = np.where(count > LEAF, np.arange(len(count)), -1)[label]
        order = np.argsort(group, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
        self.leaves = [leaf for part in parts for leaf in self._pack(part)]
        self.levels = [tuple(np.array(x) for x in zip(*(
            (points[x].max(0), n[x].min(), labels[x].min(), labels[x].max(), self.leads[x].max()) for x in self.leaves)))]
        while len(self.levels[-1][1]) > FAN:
            cuts = np.arange(0, len(self.levels[-1][1]), FAN)
            kinds = (np.maximum, np.minimum, np.minimum, np.maximum, np.maximum)
            self.levels.append(tuple(kind.reduceat(x, cuts) for kind, x in zip(kinds, self.levels[-1])))

    def _pack(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        if len(rows) <= LEAF:
            yield rows
            return
        axis = np.ptp(self.points[rows], axis=0).argmax()
        rows = rows[np.argsort(self.points[rows, axis] + self.n[rows], kind="stable")]
        half = len(rows) // 2
        yield from self._pack(rows[:half])
        yield from self._pack(rows[half:])

    def partners(self, i: int, percent: int) -> np.ndarray:
        """Points of other labels that may share enough with point ``i``: the smaller counts add up to the need."""
        point, size, label = self.points[i], self.n[i], self.labels[i]
        nodes = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, least, low, high, led = self.levels[depth]
            nodes = nodes[((low[nodes] != label) | (high[nodes] != label)) & (led[nodes] | self.leads[i])]
            nodes = nodes[enough(np.minimum(top[nodes], point).sum(1), least[nodes] + size, percent)]
            if depth:
                nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][1])]
        if not len(nodes):
            return nodes
        rows = np.concatenate([self.leaves[x] for x in nodes])
        smaller = (self.n[rows] < size) | ((self.n[rows] == size) & (rows < i))
        rows = rows[(self.labels[rows] != label) & np.where(smaller, self.leads[rows], self.leads[i])]
        return rows[enough(np.minimum(self.points[rows], point).sum(1), self.n[rows] + size, percent)]


def fold(counts: bytes, groups: int, kind: type[np.unsignedinteger] = FINE_COUNT) -> np.ndarray:
    """Counts of a document in fewer, wider groups."""
    return np.frombuffer(counts, kind).reshape(groups, -1).sum(1, dtype=np.int64)


def enough(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with this many shared members and sizes (added up) are similar enough."""
    return (100 + percent) * shared >= percent * sizes


def block_pairs(ids: np.ndarray, n: np.ndarray, points: np.ndarray, labels: np.ndarray, percent: int, every: bool,
                leads: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Pairs of ids in one block that may be linked and have different labels.

    With ``every`` all of them. Else enough to give each document that has a partner one: a document
    takes all its partners along, and those that have been taken don't search. Labels must then differ.
    ``ids`` ascend.
    """
    tree = CountTree(points, n, labels, leads)
    if every:  # one side of each pair is outside the largest group
        _, label, count = np.unique(labels, return_inverse=True, return_counts=True)
        largest = label == count.argmax()
        for i in np.flatnonzero(~largest):
            found = tree.partners(i, percent)
            found = found[(found < i) | largest[found]]
            yield np.stack((np.repeat(ids[i], len(found)), ids[found]))
        return
    taken = np.zeros(len(ids), bool)
    for i in range(len(ids)):
        if not taken[i]:
            found = tree.partners(i, percent)
            if len(found):
                found = np.append(found[~taken[found]], found.min())
                taken[found] = True
                yield np.stack((np.repeat(ids[i], len(found)), ids[found]))


def candidate_pairs(members: DataFrame, percent: int, every: bool) -> DataFrame:
    """Distinct pairs (a > b) that may be linked, from all blocks.

    ``members``: block, id, n, counts, label, leads.
    """

    def pairs(table: pa.Table) -> np.ndarray:
        block, ids, n, labels, leads = (table[c].to_numpy() for c in ("block", "id", "n", "label", "leads"))
        groups, kind = (TREE_GROUPS, FINE_COUNT) if every else (COARSE_GROUPS, COARSE_COUNT)
        points = np.array([fold(x, groups, kind) for x in table["counts"].to_pylist()], np.int32).reshape(-1, groups)
        starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        ends = np.append(starts[1:], len(block))
        first = np.repeat(starts, ends - starts)
        out = []
        if every:
            open_ = np.minimum.reduceat(labels, starts) != np.maximum.reduceat(labels, starts)
        else:  # a partner that comes first in its block needs no search
            near = enough(np.minimum(points, points[first]).sum(1), n + n[first], percent)
            hit = np.flatnonzero(near & (ids != ids[first]))
            out.append(np.stack((ids[hit], ids[first[hit]])))
            open_ = ~np.logical_and.reduceat(near, starts)
        for low, high in zip(starts[open_], ends[open_]):
            at = slice(low, high)
            out += block_pairs(ids[at], n[at], points[at], labels[at], percent, every, leads[at])
        found = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
        return np.unique(np.sort(found, axis=0), axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            blocks = batch["block"].to_numpy()
            cut = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0  # the last block may go on
            if cut or held and held[-1]["block"][-1].as_py() != blocks[0]:
                table = pa.Table.from_batches([*held, batch.slice(0, cut)])
                b, a = pairs(table)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})
                held = []
            held.append(batch.slice(cut))
        if held:
            b, a = pairs(pa.Table.from_batches(held))
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    blocks = members.select("block", "id", "n", "counts", "label", "leads").repartition("block").sortWithinPartitions("block", "id")
    return blocks.mapInArrow(run, "a long, b long").distinct()


def parts_with_first(members: DataFrame, large: DataFrame) -> DataFrame:
    """Deal the members of ``large`` blocks (block, parts) to parts that are blocks of their own.

    The first document, after which a block is named, comes into every part.
    """
    rest = members.join(large, "block", "left").where("parts is null or id != block").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")))
    first = large.select("block", F.col("block").alias("id"), F.lit(True).alias("leads"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return rest.select("block", "id", "leads", "part").union(first).select(
        F.when(F.col("part").isNull(), F.col("block")).otherwise(F.xxhash64("block", "part")).alias("block"), "id", "leads")


def pairs_of_parts(mixed: DataFrame) -> DataFrame:
    """Deal the members of large blocks (``total`` documents) to parts, and make each pair of parts a block.

    Pairs of parts that only hold the block's largest label need no search and are left out.
    """
    labels = mixed.where(F.col("total") > PART).groupBy("block", "label").agg(F.count("*").alias("size"))
    large = labels.groupBy("block").agg(F.max_by("label", F.struct("size", "label")).alias("main"), F.max("size").alias("most"), F.sum("size").alias("all")).select(
        "block", "main", F.ceil(F.col("most") / PART).alias("a"), F.ceil((F.col("all") - F.col("most")) / PART).alias("b"))
    dealt = mixed.join(large, "block", "left").withColumn("in_main", F.col("label") == F.col("main")).withColumn(
        "part", F.when(F.col("in_main"), F.pmod(F.xxhash64("id"), F.col("a"))).otherwise(F.col("a") + F.pmod(F.xxhash64("id"), F.col("b"))))
    others = F.sequence(F.when(F.col("in_main"), F.col("a")).otherwise(F.lit(0)), F.col("a") + F.col("b") - 1)
    cells = F.transform(others, lambda other: F.xxhash64("block", F.least("part", other), F.greatest("part", other)))
    return dealt.withColumn("block", F.explode(F.when(F.col("main").isNull(), F.array("block")).otherwise(cells))).select(*mixed.columns)


def shared_at_most(x: bytes, y: bytes) -> tuple[int, int]:
    """A bound on the shared members of two sets from their fine counts, and their sizes added up."""
    groups = min(len(x), len(y)) // 2
    x, y = fold(x, groups), fold(y, groups)
    return int(np.minimum(x, y).sum()), int(x.sum() + y.sum())


def shared_members(x: bytes, y: bytes) -> tuple[int, int]:
    """The number of shared members of two sets of hashes, and their sizes added up."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    return np.count_nonzero(y[at] == x), len(x) + len(y)


def keep_similar(pairs: DataFrame, sides: DataFrame, shared: Callable[[bytes, bytes], tuple[int, int]], percent: int) -> DataFrame:
    """The pairs (a, b) that share enough by ``shared``. ``sides``: id and the bytes it compares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [bool(enough(*shared(x, y), percent)) for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = pairs.join(sides.toDF("a", "x"), "a").join(sides.toDF("b", "y"), "b")
    return full.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """id and hashes (ascending, as bytes) of the sets in ``wanted``: id, key_a, key_b.

    Most documents drop out before the join: hashes of the wanted ids, of which there is a fixed
    number at most, are broadcast as marks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found, at in texts_in(batches, width):
            key_a, key_b = set_keys(found, at)
            data = pa.array([found[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary())
            right = (key_a == batch["key_a"].to_numpy()) & (key_b == batch["key_b"].to_numpy())
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "hashes": data}).filter(pa.array(right))

    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS)).alias("mark")
    marked = docs.select(F.col("doc_id").alias("id"), "text").withColumn("mark", mark)
    near = marked.join(F.broadcast(wanted.select(mark).distinct()), "mark", "left_semi")
    return near.join(wanted, "id").select("id", "text", "key_a", "key_b").mapInArrow(run, "id long, hashes binary")


def link_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Two documents link when ``percent`` of the union of their distinct shingles (runs of ``width``
    words, A-Z as a-z; fewer words are one shingle) is in both. The component is the smallest
    doc_id that links lead to. Texts without words, null texts and rows without an id link with
    nothing. Of rows that share an id, but not a text, one stands for all.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "overlap")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    profiles = stored(profile(docs, width, percent), "profiles")
    # Documents with the same set are one: the smallest id stands for them.
    named = profiles.where("n > 0 and doc_id is not null").groupBy("doc_id").agg(F.min(F.struct("n", "key_a", "key_b")).alias("key"))
    first = named.groupBy("key").agg(F.min("doc_id").alias("id"))
    alike = stored(named.join(first, "key").select("doc_id", "id", F.col("key.key_a").alias("key_a"), F.col("key.key_b").alias("key_b")), "alike")
    chosen = alike.where("doc_id = id").select("id", "key_a", "key_b")
    points = profiles.withColumnRenamed("doc_id", "id").select("id", "n", "key_a", "key_b", "coarse", "fine").join(chosen, ["id", "key_a", "key_b"])
    rare = profiles.where("doc_id is not null").select(F.col("doc_id").alias("id"), "n", F.posexplode("rare").alias("place", "block"))
    # The rarest common shingle has fewer than this many before it in the smaller of two similar sets.
    rare = rare.select("block", "id", "n", (F.col("place") * (100 + percent) <= F.col("n") * (100 - percent)).alias("leads"))
    # Similar sets have similar sizes: a document without a partner of its size leaves the block.
    by_size = Window.partitionBy("block").orderBy("n", "id")
    larger = F.lead("n").over(by_size)
    smaller = F.max(F.when(F.col("leads"), F.col("n"))).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    shared = rare.withColumn("near", (100 * smaller >= percent * F.col("n")) | (F.col("leads") & (100 * F.col("n") >= percent * larger))).where("near")
    # Near copies have most of their rare shingles in common. Blocks that begin with the same document
    # become one, so a document comes once per such first partner, not once per shingle.
    block = Window.partitionBy("block")
    shared = shared.select(F.min("id").over(block).alias("block"), "id", "leads").groupBy("block", "id").agg(F.max("leads").alias("leads"))
    members = stored(shared, "members")
    large = stored(members.groupBy("block").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1"), "large")

    coarse = points.select("id", "n", F.col("coarse").alias("counts"), F.col("id").alias("label"))
    start = stored(candidate_pairs(parts_with_first(members, large).join(coarse, "id"), percent, every=False), "first_pairs")
    possible = start.select(F.col("a").alias("id")).union(start.select("b"))
    possible = possible.union(members.join(large, "block", "left_semi").select("id")).distinct()  # partners may be in other parts
    fine = stored(points.join(possible, "id").select("id", "n", "fine"), "possible")

    def links_among(pairs: DataFrame, name: str) -> DataFrame:
        likely = stored(keep_similar(pairs, fine.select("id", "fine"), shared_at_most, percent), f"{name}_likely")
        wanted = stored(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct().join(chosen, "id"), f"{name}_wanted")
        sets = stored(full_sets(docs, wanted, width), f"{name}_sets")
        return stored(keep_similar(likely, sets, shared_members, percent), name)

    links = links_among(start, "links")
    labels = connected_components(links)
    # But for large blocks, only documents that had a possible partner can have another one.
    apart = fine.join(labels.withColumnRenamed("node", "id"), "id", "left").select("id", F.coalesce("component", "id").alias("label"))
    mixed = members.join(apart, "id").withColumn("one", F.min("label").over(block) == F.max("label").over(block)).where("not one").drop("one")
    mixed = pairs_of_parts(mixed.withColumn("total", F.count("*").over(block)))
    mixed = mixed.join(fine.withColumnRenamed("fine", "counts"), "id")
    rest = candidate_pairs(mixed, percent, every=True).join(start, ["a", "b"], "left_anti")
    more = links_among(rest, "more_links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))
    joined = alike.join(labels, F.col("id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "id").alias("component_id"))
    return profiles.select("doc_id", F.col("n").alias("n_shingles")).join(joined, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Rows without an id stay."""
    copies = link_documents(docs, width, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return link_documents(read_documents(spark, root))
