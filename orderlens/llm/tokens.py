"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its pieces are short, each piece is encoded alone, and
neighbours are joined on the way up. A cut can fall inside a word, so a join
encodes a window around it again and widens the window until both its edges are
places where tokens outside can't change:

- The two characters at the edge are of kinds that no match of the split pattern
  holds side by side in that order, so every encoding of the text breaks there.
- Or the edge lies within one run of letters, digits or signs, and the two tokens
  that meet there stay as they are when encoded as one word. A list of tokens whose
  neighbours all stay apart is the encoding of its bytes.

Decoding turns short runs of ids into bytes and concatenates them up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.texts import read_documents, schema_with

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
LEAF = 8192
WINDOW = 64


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file's content. Only the program that starts the job has to see the file."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder for one rank file.

    ``leaf``: characters of a piece that is encoded whole.
    """

    def __init__(self, rank_file: bytes, leaf: int = LEAF, window: int = WINDOW):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.base = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.leaf, self.window = leaf, window

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.base.encode_ordinary(text)
        half = len(text) // 2
        return self._join(self.encode(text[:half]), self.encode(text[half:]))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.base.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        if not left or not right:
            return left or right
        width = self.window
        while True:
            low, high = max(0, len(left) - width), min(len(right), width)
            inner = b"".join(map(self.bytes_of.__getitem__, left[low:] + right[:high]))
            try:
                middle = self.base.encode_ordinary(inner.decode())
            except UnicodeDecodeError:  # an edge inside a character
                middle = None
            if middle and self._stable(left[:low][-8:], middle[:8]) and self._stable(middle[-8:], right[high:high + 8]):
                return left[:low] + middle + right[high:]
            width *= 2

    def _stable(self, before: list[int], after: list[int]) -> bool:
        """Whether an encoding of the whole text keeps these tokens apart as they are."""
        if not before or not after:
            return True
        start = b"".join(map(self.bytes_of.__getitem__, before)).decode(errors="replace")
        end = b"".join(map(self.bytes_of.__getitem__, after)).decode(errors="replace")
        a, b = _kind(start[-1]), _kind(end[0])
        if a != "space" and (b == "space" or a != b and a != "sign"):
            return True
        if a != b or a == "space" or "'" in start[-3:] + end[:3] or "�" in (start[-1], end[0]):
            return False
        met = self.bytes_of[before[-1]] + self.bytes_of[after[0]]
        return self.base._encode_single_piece(met) == [before[-1], after[0]]


def _kind(char: str) -> str:
    """The class of the split pattern that a character belongs to."""
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f":
        return "space"
    return "letter" if char.isalpha() else "digit" if char.isnumeric() else "sign"


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def encode_documents(docs: DataFrame, rank_file: bytes, digests: bool = False) -> DataFrame:
    """Encode each text (null: empty) and decode it again.

    Adds ``token_ids`` and ``decoded`` (bytes) to the other columns, replacing columns of
    these names; with ``digests`` only the documents' ids with the number of tokens and
    SHA-256 sums of both, which keeps long results out of the output.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    if digests:
        docs, schema = docs.select("doc_id", "text"), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    else:
        docs = docs.drop("token_ids", "decoded")
        schema = schema_with(docs, token_ids="array<int>", decoded="binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids = [tool.encode(text or "") for text in batch["text"].to_pylist()]
                plain = [tool.decode(x) for x in ids]
                if digests:
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch["doc_id"], "n_tokens": pa.array(map(len, ids), pa.int64()),
                        "ids_sha256": [hashlib.sha256(np.array(x, "<u4").tobytes()).hexdigest() for x in ids],
                        "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in plain]})
                else:
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(plain, pa.binary())],
                        [*batch.schema.names, "token_ids", "decoded"])

    return docs.mapInArrow(run, schema)


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document with checksums of ids and of the decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_documents(spark, root), read_ranks(spark, f"{folder}/{RANKS}"), digests=True)
