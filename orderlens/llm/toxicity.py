"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but one sentence can make a document toxic. Each sentence
gets a probability from the words in it; a noisy-or over the sentences is the document's
probability, and training fits the word weights to the documents' labels through it. The same
weights then point out the offending sentences. When scoring, a sentence without any word that
has a weight adds nothing, so a clean text's score does not rise with its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.languages import held_out
from orderlens.llm.texts import byte_class, chunks, read_documents, span_hashes, spans, utf8

TRAINING_DOCS = 6000
TRAINING_BYTES = 1 << 16
BUCKETS = 1 << 20
STEMS = (4, 6)
PIECE = 1000  # characters of a sentence that are chosen together
MIN_DOCS = 3
ROUNDS = 200
PENALTY = 1e-5
OFFENDING = 0.5

SENTENCE_ENDS = byte_class(b".!?\n\r")
LETTERS = byte_class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of sentences, the row of each, and the bucket and sentence of each feature.

    A word's features are the word and its first bytes, which inflected forms share.
    """
    begin, end = spans(~SENTENCE_ENDS[data], offsets)
    row = np.searchsorted(offsets, begin, "right") - 1
    first, last = spans(LETTERS[data], offsets)
    hashes = [span_hashes(data, first, last), *(span_hashes(data, first, np.minimum(last, first + n)) for n in STEMS)]
    words = (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)
    return begin, end, row, words, np.tile(np.searchsorted(begin, first, "right") - 1, len(hashes))


def train(texts: list[str], labels: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the word buckets, and last the bias of a sentence.

    Only words that toxic documents hold far more often than chance would have it get a weight;
    others could only learn single documents by heart. How far is far enough follows from the number
    of words: of so many, chance alone would take hardly any beyond it.
    """
    data, offsets = utf8(pa.array(texts, pa.string()))
    rows, pairs, found = [], [], 0
    for low, high in chunks(offsets):
        begin, _, row, words, sentence = sentences(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        pairs.append(np.unique((sentence + found) * BUCKETS + words))  # a word counts once in a sentence
        rows.append(row + low)
        found += len(begin)
    row = np.concatenate(rows)
    sentence, words = np.divmod(np.concatenate(pairs), BUCKETS)
    doc, word = np.divmod(np.unique(row[sentence] * BUCKETS + words), BUCKETS)
    toxic, every = np.bincount(word, labels[doc] == 1, BUCKETS), np.bincount(word, minlength=BUCKETS)
    share = np.mean(labels == 1)
    deviations = np.sqrt(2 * np.log(max(np.count_nonzero(every), 1)))
    telling = toxic - every * share > deviations * np.sqrt(every * share * (1 - share))
    kept = (telling & (every >= MIN_DOCS))[words]
    sentence, words = sentence[kept], words[kept]
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = -6.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        score = weights[-1] + np.bincount(sentence, weights[words], found)
        p = 1 / (1 + np.exp(-score))
        clean = np.exp(np.bincount(row, np.log1p(-np.minimum(p, 1 - 1e-9)), len(texts)))
        # Loss: -log(clean) for label 0, -log(1 - clean) for label 1; d log(clean) / d score = -p.
        slope = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0)[row] * p / len(texts)
        gradient = np.append(np.bincount(words, slope[sentence], BUCKETS), slope.sum())
        gradient[:-1] += PENALTY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights.astype(np.float32)


def learn_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> np.ndarray:
    """Train on up to ``limit`` labelled documents, chosen by a hash of their ids.

    Of a text over 64 KB, sentences from all over it that add up to about 64 KB are used.
    Without any labelled document every score comes out near 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    pieces = F.regexp_extract_all("text", F.lit(f"[^.!?\\n\\r]{{1,{PIECE}}}"), F.lit(0))
    size = F.greatest(F.octet_length("text"), F.lit(1))
    sample = F.filter(pieces, lambda piece, place: F.pmod(F.xxhash64(piece, place), size) < TRAINING_BYTES)
    rows = (docs.where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.concat_ws("\n", sample).alias("text"), "toxic").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    if not rows:
        return np.append(np.zeros(BUCKETS), -9.0).astype(np.float32)
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows]))


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, score and the offending sentences of each document. Empty and null texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            every, limits = utf8(batch["text"])
            for low, high in chunks(limits):
                data, offsets = every[limits[low]:limits[high]], limits[low:high + 1] - limits[low]
                begin, end, row, words, sentence = sentences(data, offsets)
                known = weights[words] != 0
                first = np.unique(sentence[known] * BUCKETS + words[known])
                telling = np.bincount(first // BUCKETS, minlength=len(begin)) > 0
                score = weights[-1] + np.bincount(first // BUCKETS, weights[first % BUCKETS], len(begin))
                p = np.where(telling, 1 / (1 + np.exp(-score)), 0)
                clean = np.bincount(row, np.log1p(-np.minimum(p, 1 - 1e-9)), high - low)
                worst: list[list[str]] = [[] for _ in range(high - low)]
                for i in np.flatnonzero(p >= OFFENDING):
                    worst[row[i]].append(data[begin[i]:end[i]].tobytes().decode().strip())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][low:high], "score": -np.expm1(clean), "offending": pa.array(worst, pa.list_(pa.string()))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, offending array<string>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(~held_out(3, 1))
    return score_toxicity(docs, learn_toxicity(docs, labels)).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending")
