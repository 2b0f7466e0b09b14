"""Language identification by cross-parsing entropy.

A suffix automaton of sample text stands for each language. A document is parsed into phrases,
each the longest match that the automaton allows from where the last one ended. Text in the
language of the sample needs few, long phrases; the language with the fewest phrases, weighted
by the bits that name a place in its sample, wins.

Many texts are parsed side by side, one symbol of each at a time. Long texts are cut into
segments for this, which adds at most one phrase per segment to every language alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import read_documents, schema_with, utf8

SAMPLE_DOCS = 96
SAMPLE_CHARS = 400
SEGMENT = 1024
LANES = 1 << 13
ROWS = 1000
UNKNOWN = "und"


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes in lower case with every run of ASCII non-letters as one zero, and new row offsets."""
    folded = np.where((data >= 65) & (data <= 90), data + 32, data)
    folded[(folded < 97) | (folded > 122) & (folded < 128)] = 0
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    upper = accented[(data[accented] <= 0x9E) & (data[accented] != 0x97)]
    folded[upper] += 32
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != 0) | (folded[:-1] != 0)
    keep[offsets[:-1][offsets[:-1] < len(keep)]] = True
    return folded[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``."""
    step, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in step[state]:
            step[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = step[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and step[state].get(symbol) == target:
                    step[state][symbol] = copy
                    state = link[state]
                link[target] = target = copy
            link[new] = target
        last = new
    return step


class Parser:
    """Counts phrases of texts against one sample per language."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.languages = [language for language, _ in samples]
        self.bits = np.array([np.log2(len(text) + 1) for _, text in samples])
        seen = sorted(set().union(*(text for _, text in samples)))
        self.symbol = np.full(256, len(seen), np.int64)  # the last symbol: in no sample
        self.symbol[seen] = np.arange(len(seen))
        width, tables, self.roots = len(seen) + 1, [], []
        start = 0
        for _, text in samples:
            steps = suffix_automaton(text)
            # An entry holds the start of the next state's row, doubled, plus 1 if a new phrase begins.
            root = np.full(width, 2 * start * width + 1, np.int32)
            for symbol, to in steps[0].items():
                root[self.symbol[symbol]] = 2 * (start + to) * width + 1
            table = np.tile(root, (len(steps), 1))
            for state, row in enumerate(steps):
                for symbol, to in row.items():
                    table[state, self.symbol[symbol]] = 2 * (start + to) * width
            tables.append(table)
            self.roots.append(2 * start * width)
            start += len(steps)
        self.table = np.concatenate(tables).ravel()

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases of each row (first axis) for each language."""
        sizes = np.diff(offsets)
        parts = -(-sizes // SEGMENT)
        row = np.repeat(np.arange(len(sizes)), parts)
        part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin, length = offsets[row] + part * SEGMENT, np.minimum(SEGMENT, sizes[row] - part * SEGMENT)
        out = np.zeros((len(sizes), len(self.roots)))
        order = np.argsort(-length, kind="stable")
        for at in range(0, len(order), LANES):
            lanes = order[at:at + LANES]
            size, first = length[lanes], begin[lanes]
            active = np.searchsorted(-size, -np.arange(size[0]), "left")
            state = np.repeat(np.array(self.roots, np.int32)[:, None], len(lanes), 1)
            count = np.zeros(state.shape, np.int32)
            for k in range(size[0]):
                n = active[k]
                now = self.table[(state[:, :n] >> 1) + self.symbol[data[first[:n] + k]]]
                count[:, :n] += now & 1
                state[:, :n] = now
            for i in range(len(self.roots)):
                out[:, i] += np.bincount(row[lanes], count[i] + 1, len(sizes))
        return out


@lru_cache(maxsize=1)
def parser(samples: tuple[tuple[str, bytes], ...]) -> Parser:
    return Parser(samples)


def sample_languages(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> tuple[tuple[str, bytes], ...]:
    """Folded sample text of each language in ``lang``: an excerpt of ``chars`` characters from each of
    up to ``docs`` documents. A hash of the id chooses the documents and the place of the excerpt, so
    openings that texts share don't stand for their language. No more than that reaches the driver."""
    usable = labelled.where("lang is not null and length(trim(text)) > 0")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("lang", "doc_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs)
    spare = F.greatest(F.char_length("text") - chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit("place")), spare) + 1).cast("int")
    rows = usable.select("doc_id", F.substring("text", start, F.lit(chars)).alias("text")).join(
        F.broadcast(chosen.select("lang", "doc_id")), "doc_id").collect()
    texts: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["doc_id"])):
        texts.setdefault(r["lang"], []).append(r["text"])
    out = []
    for language, parts in texts.items():
        data, offsets = utf8(pa.array(["\n".join(parts)]))
        out.append((language, fold(data, offsets)[0].tobytes()))
    return tuple(out)


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, bytes], ...]) -> DataFrame:
    """Add lang_pred, score and symbols_per_phrase to the documents, in place of columns of these names.

    ``score`` sets the best language's phrases against the others'. Null texts and texts without
    letters, and all texts if there are no samples, get ``und`` and score 0. Columns of any other name
    pass through.
    """
    added = {"lang_pred": "string", "score": "double", "symbols_per_phrase": "double"}
    docs = docs.drop(*added)
    shared, schema = docs.sparkSession.sparkContext.broadcast(samples), schema_with(docs, **added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = parser(shared.value)
        names = np.array([*tool.languages, UNKNOWN], object)
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            data, offsets = fold(*utf8(batch["text"]))
            bits = tool.phrases(data, offsets) * tool.bits
            readable = batch[-1].to_numpy(zero_copy_only=False).astype(bool)
            best = bits.argmin(axis=1)
            least = bits[np.arange(len(best)), best]
            share = 1 / np.exp2((least[:, None] - bits) / 8).sum(axis=1)
            fit = np.diff(offsets) * tool.bits[best] / np.maximum(least, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[np.where(readable, best, -1)], pa.string()),
                 pa.array(np.where(readable, share, 0.0)), pa.array(np.where(readable, fit, 0.0))], schema.names)

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable " + max(docs.columns, key=len))  # no column has this name
    if not samples:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("symbols_per_phrase"))
    return docs.select("*", readable).mapInArrow(run, schema)


def held_out(parts: int, part: int) -> F.Column:
    """Whether a document is kept out of training: by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, root)
    found = identify_languages(docs.select("doc_id", "text"), sample_languages(docs.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "symbols_per_phrase")
