"""Secrets in text: known shapes, and strings that a primed compressor finds novel."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "novel"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings that could be a credential, and words that make their surroundings sensitive.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LETTER = re.compile("[A-Za-z]")
SENSITIVE = re.compile(
    r"access|auth|bearer|cert|client|cookie|credential|key|login|passphrase|passw|private|pwd|secret|session|signature|token",
    re.A | re.I,
)
CONTEXT = 200
SENSITIVE_WITHIN = 60
#: Bytes that a candidate must add to its compressed surroundings, for each of its characters.
#: Random letters and digits add 0.7 (six bits) or more, names made of known words less.
LEAST_NOVELTY = 0.7
#: Identifiers and words that code around a credential tends to hold. The compressor knows them beforehand.
IDENTIFIERS = """
import export public private static const return function class string value name type config settings
environment localhost username password passwd secret token api_key apikey access_key_id client_id
client_secret authorization bearer session cookie signature certificate private_key public_key
application component controller service handler manager factory builder provider repository module package
interface implementation abstract instance object request response server connection retries timeout maximum
minimum default enabled disabled update create delete insert select where order count index number message error
warning exception result output input storage backend frontend database table column record document process
processing pipeline network security authentication permission account user profile view expiration refresh
reset middleware internal external international information location responsible ability ization
connection_string database_url https://www.example.com/index.html application/json content-type
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 11111111 12345678 xxxxxxxxxxxxxxxx
"""


class Span(NamedTuple):
    """A finding, by code points; the end is exclusive."""

    start: int
    kind: int
    end: int


def shaped_secrets(text: str) -> list[Span]:
    """Assignments to a credential's name, access key ids, and long hex strings."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


class Novelty:
    """Marginal compressed size, with a compressor primed by identifiers."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False).compress

    def __call__(self, around: str, candidate: str) -> float:
        """Bytes that ``candidate`` adds after its surroundings, for each of its characters."""
        if candidate.isupper():
            candidate = candidate.lower()  # constants are named with the same words
        known = around.encode()
        added = len(self.compress(known + candidate.encode())) - len(self.compress(known))
        return added / len(candidate)


def novel_secrets(text: str, shaped: list[Span], novelty: Novelty) -> list[Span]:
    """Incompressible strings in a sensitive context, outside the spans found by shape.

    A context is sensitive if it names something secret close before or after
    the string, or if the string follows one that was reported, as the lines
    of a private key and the entries of a list do.
    """
    found, last = [], -SENSITIVE_WITHIN - 1
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not (
            start - last <= SENSITIVE_WITHIN
            or SENSITIVE.search(text, max(0, start - SENSITIVE_WITHIN), start)
            or SENSITIVE.search(text, end, end + SENSITIVE_WITHIN)
        ):
            continue
        if not LETTER.search(m[0]) or any(s.start < end and start < s.end for s in shaped):
            continue
        around = text[max(0, start - CONTEXT) : start] + text[end : end + CONTEXT]
        if novelty(around, m[0]) >= LEAST_NOVELTY:
            found.append(Span(start, 3, end))
            last = end
    return found


def find_secrets(text: Column) -> Column:
    """Spans ``start, end, kind`` of each text, by start, then by kind; null has none."""

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        novelty = Novelty()
        for texts in batches:
            rows = []
            for text in texts:
                shaped = shaped_secrets(text)
                spans = sorted(shaped + novel_secrets(text, shaped, novelty))
                rows.append([{"start": s.start, "end": s.end, "kind": KINDS[s.kind]} for s in spans])
            yield pd.Series(rows)

    return found(F.coalesce(text.cast("string"), F.lit("")))


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, found`` for every row of ``docs``; see :func:`find_secrets`.

    Texts are scanned whole. Repeated rows are answered each; other columns
    are ignored. An empty table gives no rows.
    """
    return docs.select(F.col(id_col).alias("doc_id"), find_secrets(F.col(text_col)).alias("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest by shape, and all spans."""
    found = scan_documents(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    shaped = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", *counts[:3], F.sha2(listed(shaped), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), counts[3]
    )
