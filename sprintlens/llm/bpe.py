"""Byte-level BPE by prefix dynamic programming, over any published rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import free_name, text_or_empty
from sprintlens.sources.tables import read_table

#: Characters below this one are split by a pattern that spells out their kinds.
PLAIN_END = 0x250
#: Pieces whose ids a task remembers before it starts afresh.
REMEMBERED_PIECES = 120_000
#: Bytes up to which a piece's prefixes are remembered too.
SHORT_PIECE = 48


def split_pattern(letter: str, number: str, space: str) -> str:
    """How the rank files' vocabularies split a text, given three character sets."""
    return (
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _plain_pattern() -> str:
    """The split pattern for texts of characters below :data:`PLAIN_END`."""
    kinds = {code: unicodedata.category(chr(code))[0] for code in range(PLAIN_END)}
    sets = [[code for code, kind in kinds.items() if kind == wanted] for wanted in "LN"]
    sets.append([code for code in [*range(9, 14), 32, 0x85, 0xA0]])
    return split_pattern(*("".join(f"\\u{code:04x}" for code in codes) for codes in sets))


SPLIT_PLAIN = re.compile(_plain_pattern()).findall
SPLIT_ANY = regex.compile(split_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}")).findall
BEYOND_PLAIN = re.compile(rf"[^\u0000-\u{PLAIN_END - 1:04x}]").search


def split_text(text: str) -> list[str]:
    """The pieces that are encoded separately."""
    return (SPLIT_ANY if BEYOND_PLAIN(text) else SPLIT_PLAIN)(text)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file, each at the place of its rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks are not 0, 1, 2, ...")
    return [token for _, token in ranked]


class Vocabulary:
    """Tokens in merge order, and how each came to be from two earlier ones."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.longest = max(map(len, tokens))
        self.halves: list[tuple[int, int] | None] = [None] * len(tokens)
        self.merged: dict[tuple[int, int], int] = {}
        self.beside: dict[tuple[int, int], bool] = {}
        for i, token in enumerate(tokens):
            if len(token) > 1:
                parts = self._merge(token)
                if len(parts) != 2:
                    raise ValueError(f"token {i} is no merge of two earlier tokens")
                self.halves[i] = parts
                self.merged[parts] = i

    def _merge(self, token: bytes) -> tuple[int, ...]:
        """Apply the merges known so far to ``token``, lowest rank first."""
        parts = [self.ids[token[k : k + 1]] for k in range(len(token))]
        while True:
            ranks = [self.merged.get(pair, len(self.tokens)) for pair in zip(parts, parts[1:])]
            if not ranks or (best := min(ranks)) == len(self.tokens):
                return tuple(parts)
            k = ranks.index(best)
            parts[k : k + 2] = [best]

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens next to each other.

        Their merges are undone from the latest on. The parts that then touch
        must not be a pair that would have merged before the undone merge took
        one of them away; of equal merges, the one further left comes first.
        """
        until = len(self.tokens)
        while True:
            if self.merged.get((left, right), until) < until:
                return False
            split_left, split_right = self.halves[left], self.halves[right]
            if split_left and (not split_right or left > right):
                until, left = left, split_left[1]
            elif split_right:
                until, right = right + 1, split_right[0]
            else:
                return True


@dataclass
class PrefixTable:
    """For each prefix of a piece of text, the last token of its encoding.

    A prefix's encoding is its last token after the encoding of what stands
    before that token, so the table holds all of them, and bytes can be added
    or replaced without encoding the beginning anew.
    """

    vocabulary: Vocabulary
    piece: bytes = b""
    last: list[int] = field(default_factory=list)

    def append(self, more: bytes) -> PrefixTable:
        """Add bytes at the end."""
        self.piece += more
        for end in range(len(self.last) + 1, len(self.piece) + 1):
            self.last.append(self._last_token(end))
        return self

    def replace(self, start: int, end: int, new: bytes) -> PrefixTable:
        """Put ``new`` in place of ``piece[start:end]``.

        Entries before the edit stay. After it, once as many entries in a row
        as the longest token has bytes come out as before, all later ones do.
        """
        after, old = self.piece[end:], self.last[end:]
        self.piece, self.last = self.piece[:start], self.last[:start]
        self.append(new)
        begin, same = len(self.piece), 0
        self.piece += after
        for k, before in enumerate(old):
            if same >= self.vocabulary.longest:
                self.last.extend(old[k:])
                break
            token = self._last_token(begin + k + 1)
            same = same + 1 if token == before else 0
            self.last.append(token)
        return self

    def tokens(self) -> list[int]:
        """The encoding of the whole piece."""
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]

    def _last_token(self, end: int) -> int:
        vocabulary, piece, last = self.vocabulary, self.piece, self.last
        ids, beside = vocabulary.ids, vocabulary.beside
        for start in range(end - 1, max(0, end - vocabulary.longest) - 1, -1):
            token = ids.get(piece[start:end])
            if token is None:
                continue
            if not start:
                return token
            pair = last[start - 1], token
            fits = beside.get(pair)
            if fits is None:
                fits = beside[pair] = vocabulary.side_by_side(*pair)
            if fits:
                return token
        raise ValueError("the vocabulary lacks a byte")


class Pieces(dict):
    """Ids of pieces met before, as bytes; a new piece is encoded when first asked for.

    Words share beginnings, so the last token of each prefix is kept across
    pieces. Pieces over :data:`SHORT_PIECE` bytes get a table of their own.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.last: dict[bytes, int] = dict(vocabulary.ids)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self.vocabulary.ids:
            tokens = [self.vocabulary.ids[data]]
        elif len(data) > SHORT_PIECE:
            tokens = PrefixTable(self.vocabulary).append(data).tokens()
        else:
            rest, tokens = data, []
            while rest:
                tokens.append(self.last[rest] if rest in self.last else self.last_token(rest))
                rest = rest[: -len(self.vocabulary.tokens[tokens[-1]])]
            tokens.reverse()
        self[piece] = ids = struct.pack(f"<{len(tokens)}I", *tokens)
        return ids

    def last_token(self, prefix: bytes) -> int:
        """The last token of a prefix that is no token itself, longest candidates first."""
        last, ids, beside = self.last, self.vocabulary.ids, self.vocabulary.beside
        for start in range(1, len(prefix)):
            token = ids.get(prefix[start:])
            if token is None:
                continue
            before = prefix[:start]
            left = last.get(before)
            if left is None:
                left = self.last_token(before)
            fits = beside.get((left, token))
            if fits is None:
                fits = beside[left, token] = self.vocabulary.side_by_side(left, token)
            if fits:
                last[prefix] = token
                return token
        raise ValueError("the vocabulary lacks a byte")

    def clear(self) -> None:
        super().clear()
        self.last = dict(self.vocabulary.ids)
        self.vocabulary.beside.clear()


class Codec:
    """Encodes texts to little-endian 32-bit ids and decodes them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = Pieces(vocabulary)

    def __reduce__(self) -> tuple:
        key = hashlib.sha256(b"\n".join(self.vocabulary.tokens)).digest()
        return codec_of_process, (key, self.vocabulary)

    def encode(self, text: str) -> bytes:
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        return b"".join(map(self.pieces.__getitem__, split_text(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


CODECS: dict[bytes, Codec] = {}


def codec_of_process(key: bytes, vocabulary: Vocabulary) -> Codec:
    """The one codec that a Python worker keeps for a vocabulary, however often it is sent."""
    return CODECS.setdefault(key, Codec(vocabulary))


def broadcast_codec(spark: SparkSession, ranks_path: str) -> Broadcast:
    """Read a rank file on the driver and send the codec to every executor."""
    return spark.sparkContext.broadcast(Codec(Vocabulary(read_ranks(ranks_path))))


def encode(text: Column, codec: Broadcast) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers; null is empty."""

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(codec.value.encode)

    # Marked so that a plan using the ids twice still encodes once.
    return encoded.asNondeterministic()(F.coalesce(text.cast("string"), F.lit("")))


def round_trip(text: Column, codec: Broadcast) -> Column:
    """``token_ids`` of each text and the bytes ``decoded`` from them, by one Python worker."""

    @F.pandas_udf("token_ids binary, decoded binary")
    def passed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = texts.map(codec.value.encode)
            yield pd.DataFrame({"token_ids": ids, "decoded": ids.map(codec.value.decode)})

    return passed(F.coalesce(text.cast("string"), F.lit("")))


def tokenize_documents(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens``; columns of these names are replaced.

    Every row is encoded whole, and its ids are decoded again: the job stops
    if they do not give back the text. Null and empty texts have no tokens,
    and repeated rows are encoded each. An empty table gives no rows.
    """
    codec, passed = broadcast_codec(docs.sparkSession, ranks_path), free_name(docs)
    text = text_or_empty(text_col)
    out = docs.withColumn(passed, round_trip(text, codec))
    whole = F.col(passed)["decoded"] == text.cast("binary")
    ids = F.when(whole, F.col(passed)["token_ids"]).otherwise(F.raise_error(F.lit("token ids do not decode to their text")).cast("binary"))
    out = out.withColumn("token_ids", ids).drop(passed)
    return out.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    codec = broadcast_codec(spark, ranks_path or default_ranks())
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", round_trip(F.col("text"), codec).alias("found"))
    return found.select(
        "doc_id",
        (F.octet_length("found.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.token_ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
