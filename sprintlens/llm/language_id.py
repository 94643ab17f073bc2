"""Language identification by prediction by partial matching (PPM) over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.sources.tables import read_table

ORDER = 3
#: The model is fitted on about so many labelled rows; every row is predicted.
SAMPLE_ROWS = 20_000
#: A context gets a node of its own from so many occurrences in the sample.
NODE_COUNT = 30
UNDETERMINED = "und"
GAP = ord(" ")
#: A text is foreign if every language codes it in so many bits more than no model at all.
FOREIGN_BITS = 100
#: Bytes scored at once; bounds a task's memory for texts of any length.
BLOCK = 1 << 19


def _folding() -> np.ndarray:
    """Byte to byte: letters A to Z in lower case, other ASCII as a gap."""
    table = np.arange(256, dtype=np.uint8)
    for code in range(128):
        table[code] = ord(chr(code).lower()) if chr(code).isalpha() else GAP
    return table


FOLD = _folding()


def folded(text: str) -> np.ndarray:
    """A text's folded bytes after a context of gaps."""
    return FOLD[np.frombuffer(b" " * ORDER + text.encode(), np.uint8)]


@dataclass
class ContextTrees:
    """Frozen context trees of all languages, flattened to tables.

    ``symbol`` numbers the folded bytes, ``node`` gives the longest context in
    the trees for the last three symbols, and ``bits`` the code length of each
    next symbol there, for each language, with all escapes added up.
    """

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        symbols = self.symbol[folded(text)]
        size = self.bits.shape[1]
        total = np.zeros(len(self.languages))
        for start in range(ORDER, len(symbols), BLOCK):
            part = symbols[start - ORDER : start + BLOCK]
            context = (part[:-3] * size + part[1:-2]) * size + part[2:-1]
            rows = self.node[context] * size + part[3:]
            total += self.bits.reshape(-1, len(self.languages)).take(rows, axis=0).sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str | None, float]:
        """The language with the shortest code and its share of the likelihood.

        Null if no language was learned.
        """
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if not self.languages:
            return None, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


    def knows(self, text: str | None) -> bool:
        """Whether the text may be in a learned language.

        It must have a letter, and some language must code it about as shortly
        as symbols of equal length, which no model needs to know. A few odd
        words are no proof of a foreign language. Without languages, every
        text with a letter passes.
        """
        if not text or not any(map(str.isalpha, text)):
            return False
        if not self.languages:
            return True
        plain = (len(folded(text)) - ORDER) * np.log2(self.bits.shape[1])
        return bool(self.code_lengths(text).min() <= plain + FOREIGN_BITS)


def gram_counts(sample: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``lang, gram, n``: runs of four folded bytes, as numbers, counted for each language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data = np.concatenate([folded(text) for text in texts]).astype(np.uint32)
                grams, n = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    rows = sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = rows.mapInPandas(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(counts: pd.DataFrame) -> ContextTrees:
    """Context trees from gram counts, with escapes to the next shorter context.

    In a context seen n times with d different successors, a successor seen c
    times has probability c / (n + d), and the escape d / (n + d). Without
    counts there are no trees.
    """
    languages = sorted(counts["lang"].unique())
    if not languages:
        return ContextTrees([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 1, 0), np.float32))
    grams, lang = counts["gram"].to_numpy(), counts["lang"].map(languages.index).to_numpy()
    data = np.stack([grams >> shift & 255 for shift in (24, 16, 8, 0)])
    seen = np.union1d(np.unique(data), [GAP])
    symbol = np.full(256, len(seen), np.int64)
    symbol[seen] = np.arange(len(seen))
    size, n = len(seen) + 1, counts["n"].to_numpy()
    data = symbol[data]

    bits = np.full((1, size, len(languages)), np.log2(size))
    node = np.zeros(1, np.int64)
    for order in range(ORDER + 1):
        context = np.zeros_like(lang)
        for k in range(ORDER - order, ORDER):
            context = context * size + data[k]
        totals = np.bincount(context, n, size**order)
        chosen = np.flatnonzero(totals >= (NODE_COUNT if order else 0))
        own = np.full(size**order, -1)
        own[chosen] = np.arange(len(chosen))
        kept = own[context] >= 0
        table = np.zeros((len(chosen), size, len(languages)))
        np.add.at(table, (own[context[kept]], data[ORDER][kept], lang[kept]), n[kept])
        shorter = node[chosen % max(1, size ** (order - 1))] if order else np.zeros(1, np.int64)
        kinds, all_n = (table > 0).sum(axis=1, keepdims=True), table.sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(kinds > 0, -np.log2(kinds / (all_n + kinds)), 0)
            coded = np.where(table > 0, -np.log2(table / (all_n + kinds)), escape + bits[shorter])
        back = np.tile(node, size) if order else np.zeros(1, np.int64)
        bits = np.concatenate([bits, coded])
        node = np.where(own >= 0, own + len(bits) - len(chosen), back)
    return ContextTrees(languages, symbol, node.astype(np.int32), bits.astype(np.float32))


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> ContextTrees:
    """Fit context trees on a sample of the rows with a language and a text.

    The sample holds about :data:`SAMPLE_ROWS` rows, chosen by a hash of the
    text, so it does not depend on how the table is stored.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    share = min(1.0, SAMPLE_ROWS / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    return fit(gram_counts(sample, "lang", "text").toPandas())


def predict(text: Column, trees: Broadcast) -> Column:
    """``lang, score`` of each text; ``und`` and 0 for null or a text without a letter.

    With trees learned from no labelled text, any other text has a null language.
    """

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(map(trees.value.predict, texts), columns=["lang", "score"])

    return predicted(text)


def in_known_language(text: Column, trees: Broadcast) -> Column:
    """Whether each text may be in a learned language; see :meth:`ContextTrees.knows`."""

    @F.pandas_udf("boolean")
    def known(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([trees.value.knows(text) for text in texts], dtype=bool)

    return known(text)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Rows kept from training, by a checksum of their id."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    trees = spark.sparkContext.broadcast(train(docs.where(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), predict(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
