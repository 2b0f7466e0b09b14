"""How far the sources of a language differ in their use of words.

Terms that at least 30 documents of a language hold are its vocabulary. A source's share of a term
is smoothed by 5 occurrences and counted in billionths, so all sums are exact.

The vocabulary is put in an order in which terms with equal counts stand together, small sources
first. Along it a source's shares are run-length coded; two sources are compared run by run: their
difference times the length of the common run. The work is split into blocks of the vocabulary and
tiles of sources, so neither long vocabularies nor many sources fill a task.

Null texts, languages and sources count as empty. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import CHUNK, byte_class, chunks, read_documents, spans, utf8
from orderlens.session import new_run_dir

MIN_DOCS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
BLOCK = 4096
TILE = 256

LETTERS = byte_class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)
COUNTS = "lang STRING, source STRING, term STRING, count LONG, docs LONG"


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The terms of many texts in lower case, and the text of each."""
    starts, ends = spans(LETTERS[data], offsets)
    if not len(starts):
        return pa.array([], pa.large_string()), starts
    bounds = np.column_stack((starts, ends)).ravel()
    pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(LOWER[data]))
    return pieces.take(pa.array(np.arange(0, len(pieces), 2))), np.searchsorted(offsets, starts, "right") - 1


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per group and term, summed over a chunk of text at a time."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"]).to_pylist()
        numbers = {key: n for n, key in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups))}
        names = list(numbers)
        group = np.array([numbers[g["lang"], g["source"]] for g in groups], np.int64)
        for low, high in chunks(offsets):
            terms, row = terms_of(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            coded = terms.dictionary_encode()
            size = len(coded.dictionary)
            if not size:
                continue
            seen, count = np.unique(row * size + coded.indices.to_numpy(), return_counts=True)  # once per document and term
            keys, at = np.unique(group[low + seen // size] * size + seen % size, return_inverse=True)
            owner = keys // size
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[g][0] for g in owner], pa.string()), pa.array([names[g][1] for g in owner], pa.string()),
                 coded.dictionary.take(pa.array(keys % size)).cast(pa.string()),
                 pa.array(np.bincount(at, count).astype(np.int64)), pa.array(np.bincount(at))],
                ["lang", "source", "term", "count", "docs"])


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 5) / (total + 5 * terms)), exact at any size."""
    wide = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return (F.call_function("div", wide, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1).cast("long")


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends and values of the runs of equal values."""
    ends = np.append(np.flatnonzero(values[1:] != values[:-1]) + 1, len(values))
    return ends, values[ends - 1]


def distance(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum of differences between two columns, over the runs they have in common."""
    ends = np.union1d(one[0], other[0])
    a, b = (column[1][np.searchsorted(column[0], ends)] for column in (one, other))
    return int((np.abs(a - b) * np.diff(ends, prepend=0)).sum())


def compare_block(key: tuple, table: pa.Table) -> pa.Table:
    """Distances between the sources of two tiles within one block of the vocabulary.

    A source's row without a place holds the share of terms it lacks and the size of the block.
    """
    source, place, value, size, tile = (table.column(name).combine_chunks() for name in ("source", "place", "share", "size", "tile"))
    coded = source.dictionary_encode()
    names, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    value, default = value.to_numpy(), np.asarray(place.is_null())
    place, order = place.fill_null(0).to_numpy(), np.argsort(code, kind="stable")
    columns, tiles = {}, {}
    for own in np.split(order, np.flatnonzero(np.diff(code[order])) + 1):
        empty = own[default[own]][0]
        values = np.full(size[empty].as_py(), value[empty], np.int64)
        held = own[~default[own]]
        values[place[held]] = value[held]
        columns[names[code[empty]]], tiles[names[code[empty]]] = runs(values), tile[empty].as_py()
    low, high = key[2].as_py(), key[3].as_py()
    pairs = [(a, b) for a in columns for b in columns if tiles[a] == low and tiles[b] == high and (low != high or a < b)]
    return pa.table({"lang": pa.array([key[0].as_py()] * len(pairs), pa.string()), "a": pa.array([a for a, _ in pairs], pa.string()),
                     "b": pa.array([b for _, b in pairs], pa.string()),
                     "value": pa.array([distance(columns[a], columns[b]) for a, b in pairs], pa.int64())})


def source_distances(groups: DataFrame, held: DataFrame, vocabulary: DataFrame, tiles: int) -> DataFrame:
    """lang, a, b and value of every pair of sources of a language, each once.

    ``groups``: lang, source, absent (share of a term it lacks); ``held``: lang, source, term,
    share; ``vocabulary``: lang, term, block, place.
    """
    tile = F.pmod(F.xxhash64("source"), F.lit(tiles)).alias("tile")
    blocks = vocabulary.groupBy("lang", "block").agg((F.max("place") + 1).alias("size"))
    defaults = groups.join(blocks, "lang").select("lang", "block", "source", F.lit(None).cast("long").alias("place"), F.col("absent").alias("share"), "size", tile)
    entries = held.join(vocabulary, ["lang", "term"]).select(
        "lang", "block", "source", "place", "share", F.lit(None).cast("long").alias("size"), tile).unionByName(defaults)
    met = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    sides = met.select("*", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    parts = sides.groupBy("lang", "block", "low", "high").applyInArrow(compare_block, "lang STRING, a STRING, b STRING, value LONG")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between sources, and the terms a source uses more than its language does.

    ``docs``: text, lang, source. Returns lang, source, part, item, value and rank: in part ``pair``
    the language's other sources by distance, in part ``term`` the ``top_terms`` terms with the
    largest excess. Equal values are ranked by name.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "divergence")
    texts = docs.select("text", *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")])
    counted = texts.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    counted.write.parquet(f"{run}/terms")
    terms = spark.read.parquet(f"{run}/terms")
    kept = terms.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count")).where(F.col("docs") >= min_docs)
    terms.join(kept.drop("docs"), ["lang", "term"]).write.parquet(f"{run}/kept")
    held = spark.read.parquet(f"{run}/kept")

    totals = held.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
     .fillna(0, ["total", "terms", "lang_total"]).write.parquet(f"{run}/groups"))
    groups = spark.read.parquet(f"{run}/groups")
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1))))
    groups = groups.withColumn("absent", absent)
    shares = held.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("total"), F.col("terms")))

    small_first = F.sort_array(F.collect_list(F.struct("total", "source", "count"))).alias("counts")
    order = shares.groupBy("lang", "term").agg(small_first).select("lang", "term", F.to_json("counts").alias("counts"))
    number = F.monotonically_increasing_id()
    (order.repartitionByRange("lang", F.substring("counts", 1, 64), "term").sortWithinPartitions("lang", "counts").select("lang", "term", number.alias("at"))
     .select("lang", "term", F.floor(F.col("at") / BLOCK).alias("block"), "at").write.parquet(f"{run}/order"))
    ordered = spark.read.parquet(f"{run}/order")
    first = ordered.groupBy("lang", "block").agg(F.min("at").alias("first"))
    vocabulary = ordered.join(first, ["lang", "block"]).select("lang", "term", "block", (F.col("at") - F.col("first")).alias("place"))

    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    pairs = source_distances(groups.where("terms > 0"), shares, vocabulary, -(-most // TILE))
    none = groups.where("terms = 0").select("lang", F.col("source").alias("a"))
    silent = none.join(none.withColumnRenamed("a", "b"), "lang").where("a < b").withColumn("value", F.lit(0).cast("long"))
    both = pairs.unionByName(silent).select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                                     F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("pair"), "value")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    excess = F.col("share") - share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    above = shares.select("lang", "source", F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    columns = ("lang", "source", "part", "item", "value", "rank")
    return both.select("lang", "pair.*", "value").select("*", F.lit("pair").alias("part"), F.row_number().over(best).alias("rank")).select(*columns).unionByName(
        above.select("*", F.lit("term").alias("part"), F.row_number().over(best).alias("rank")).where(F.col("rank") <= top_terms).select(*columns))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents of a folder."""
    return audit_sources(read_documents(spark, root))
