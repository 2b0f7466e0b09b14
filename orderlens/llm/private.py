"""Finding personal data by anchor expansion.

An Aho-Corasick automaton finds anchors in one pass over the text: at-signs, plus signs, digits,
URL schemes and words that announce an identifier. Around each anchor a small parser widens the
match to its full extent and checks it. No parser reads a stretch of text more than a fixed
number of times, so very long runs of digits or letters cost time in proportion to their length.

Kinds: ``email``, ``ip``, ``card`` (Luhn number of 14 to 19 digits), ``phone`` (international
form); found by scheme or cue word: ``login`` (user name in a URL), ``iban`` (with valid check
digits), ``account`` (an identifier after its name) and ``secret`` (a quoted key or password).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.texts import read_documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account", "secret")
ACCOUNT_CUES = ("account", "acct", "customer", "passport", "ssn", "konto", "compte", "cuenta")
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:?#]{1,64}(?::[^\s/@?#]{0,64})?(?=@)")
IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
ACCOUNT = re.compile(r"(?: (?:no|nr|id|number))?[.:# ]{1,3}([0-9][0-9-]{4,18}[0-9])(?![0-9])", re.I)
SECRET = re.compile(r"""["']?\s?[:=]\s?["']([^\s"']{8,200})["']""")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    found.add_word("://", ("scheme", 3))
    for kind, words in (("iban", ("iban",)), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def find_private(text: str) -> list[tuple[int, int, str]]:
    """(start, kind number, end) of every span, in order; offsets count code points."""
    found = []
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start

    def add(kind: str, start: int, end: int) -> None:
        found.append((start, KINDS.index(kind), end))
        free[kind] = end

    for last, (anchor, length) in anchors().iter(text):
        at, end = last - length + 1, last + 1
        if anchor == "digit":
            if at >= free["ip"]:
                if match := ADDRESS.match(text, at):
                    free["ip"] = match.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.groups()):
                        add("ip", at, match.end())
                else:
                    free["ip"] = DIGITS.match(text, at).end()
            if at >= free["card"]:
                if match := CARD.match(text, at):
                    free["card"] = match.end()
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        add("card", at, match.end())
        elif anchor == "at":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (match := DOMAIN.match(text, end)):
                add("email", start, match.end())
        elif anchor == "plus":
            if match := PHONE.match(text, at):
                if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                    add("phone", at, match.end())
        elif anchor == "scheme":
            if match := LOGIN.match(text, end):
                add("login", end, match.end())
        elif anchor == "iban":
            if (match := IBAN.match(text, end)) and valid_iban(match[1]):
                add("iban", *match.span(1))
        elif match := (ACCOUNT if anchor == "account" else SECRET).match(text, end):
            if match.start(1) >= free[anchor]:
                add(anchor, *match.span(1))
    return sorted(found)


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_private_data(docs: DataFrame) -> DataFrame:
    """For each document (null text: empty): doc_id, the number of spans of each base kind, a
    checksum of the base spans, and all spans as ``kind:start:end``, by start and then kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find_private(text.as_py() or "") for text in batch["text"]]
            base = [[span for span in row if span[1] < len(BASE_KINDS)] for row in rows]
            counts = {f"n_{kind}": pa.array([sum(span[1] == i for span in row) for row in base], pa.int64())
                      for i, kind in enumerate(BASE_KINDS)}
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], **counts,
                "base_sha256": pa.array([hashlib.sha256(_listed(row).encode()).hexdigest() for row in base], pa.string()),
                "spans": pa.array(map(_listed, rows), pa.string())})

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_private_data(read_documents(spark, root))
