"""Toxic passages: maximum-scoring segments of token log-odds."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import text_or_empty
from sprintlens.session import stored
from sprintlens.sources.tables import read_table

WORDS = re.compile(r"[^\W\d_]+")
#: The lexicon is fitted on about so many labelled rows; every row is scored.
SAMPLE_ROWS = 40_000
#: Dirichlet prior of every word in either class, as texts that hold the word.
PRIOR_TEXTS = 1.0
#: A token has odds of its own if it is so many times likelier in toxic texts (as log-odds),
#: and if the toxic texts that hold it outnumber chance by so many standard deviations.
LEAST_ODDS, LEAST_Z = 3.0, 5.0
#: Word beginnings of so many letters are tokens too, so inflected and compound forms count.
STARTS = range(4, 13)
REMEMBERED_WORDS = 200_000
#: Expected chance segments per document up to which a passage is reported.
REPORTED_E = 0.05
#: Expected chance segments at which a document's score is one half.
EVEN_E = 0.2


def tokens(word: str) -> list[str]:
    """The word's beginnings, each marked by a star, and the word itself."""
    return [*[f"{word[:k]}*" for k in STARTS if k < len(word)], word]


@dataclass
class Lexicon:
    """Log-odds of toxic against other texts: of significant tokens, and of all other words as one."""

    odds: dict[str, float]
    rest: float
    #: Scores of words met so far; null for those without odds of their own.
    known: dict[str, float | None] = field(default_factory=dict, repr=False, compare=False)

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        """``(word number, score)`` of the words with odds of their own, or with a beginning that has."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        found = []
        for place, word in enumerate(words):
            if word not in self.known:
                token = next((t for t in reversed(tokens(word)) if t in self.odds), None)
                self.known[word] = self.odds.get(token)
            if self.known[word] is not None:
                found.append((place, self.known[word]))
        return found


@dataclass
class Segment:
    """Words ``first`` to ``last`` of a text, with their total score and the score before them."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def maximal_segments(hits: list[tuple[int, float]], rest: float) -> list[Segment]:
    """All maximal-scoring segments, given the words that score above zero.

    ``hits`` are ``(word number, score)`` in order; every other word scores
    ``rest``, below zero. One pass; each hit joins segments to its left as
    long as that raises the score of the whole.
    """
    found: list[Segment] = []
    total, seen = 0.0, 0
    for place, score in hits:
        before = total + rest * (place - seen)
        total, seen = before + score, place + 1
        new = Segment(place, place, before, total)
        kept = found
        while kept:
            k = len(kept) - 1
            while k >= 0 and kept[k].before >= new.before:
                k -= 1
            if k < 0 or kept[k].after >= new.after:
                break
            new = Segment(kept[k].first, new.last, kept[k].before, new.after)
            del kept[k:]
        found.append(new)
    return found


def chance_segments(score: float, n_words: int) -> float:
    """Segments of at least this score expected in a clean text of so many words.

    Scores are natural log-odds, so the tail of the maximum falls by ``e`` for
    each unit of score.
    """
    return n_words * math.exp(-min(score, 700.0))


def judge(text: str, lexicon: Lexicon) -> tuple[float, list[dict]]:
    """A text's score from 0 to 1, and its significant passages by character."""
    words = WORDS.findall(text.lower())
    hits = lexicon.hits(words)
    if not hits:
        return 0.0, []
    segments = maximal_segments(hits, lexicon.rest)
    expected = chance_segments(max(s.score for s in segments), len(words))
    passages = [s for s in segments if chance_segments(s.score, len(words)) <= REPORTED_E]
    spans = [m.span() for m in WORDS.finditer(text.lower())] if passages else []
    return EVEN_E / (EVEN_E + expected), [
        {"start": spans[s.first][0], "end": spans[s.last][1], "score": s.score} for s in passages
    ]


def word_counts(labelled: DataFrame) -> DataFrame:
    """``word, toxic, clean``: texts of each class that hold the token, from ``text, toxic`` rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else clean).update({t for w in set(WORDS.findall(text.lower())) for t in tokens(w)})
        words = list(toxic.keys() | clean.keys())
        if words:  # an empty frame has no column types
            yield pd.DataFrame({"word": words, "toxic": [toxic[w] for w in words], "clean": [clean[w] for w in words]})

    counts = labelled.select("text", "toxic").mapInPandas(count, "word string, toxic long, clean long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def rest_odds(labelled: DataFrame, odds: dict[str, float]) -> float:
    """Log-odds of a word without odds of its own, from ``text, toxic`` rows; always below zero."""
    lexicon = Lexicon(odds, 0.0)

    @F.pandas_udf("words long, hits long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        found = [WORDS.findall(text.lower()) for text in texts]
        return pd.DataFrame({"words": [len(w) for w in found], "hits": [len(lexicon.hits(w)) for w in found]}, dtype="int64")

    counts = labelled.select(F.col("toxic").cast("boolean").alias("toxic"), counted("text").alias("n"))
    share = 1 - F.sum("n.hits") / F.greatest(F.sum("n.words"), F.lit(1))
    shares = {r.toxic: r.share for r in counts.groupBy("toxic").agg(share.alias("share")).collect()}
    return min(-1e-3, math.log(max(shares[True], 1e-3) / max(shares[False], 1e-3)))


def train(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit the lexicon on ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, toxic``).

    About :data:`SAMPLE_ROWS` labels are used, chosen by a hash of the id.
    Equal texts count once. Each token's share in either class is smoothed by
    a Dirichlet prior, so tokens seen in few toxic texts weigh less. Tokens
    that are significant by the size of their log-odds and by a test of their
    counts stand for themselves; all other words are one class, whose odds
    come from the counts as well. Without labels of both kinds no text is toxic.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    share = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    single = rows.groupBy(F.md5("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    single = stored(single.select("text", "toxic"), "toxic-sample")
    sizes = {bool(r.toxic): r["count"] for r in single.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, -1e-3)

    in_toxic, in_clean = F.col("toxic") + PRIOR_TEXTS, F.col("clean") + PRIOR_TEXTS
    odds = F.log(in_toxic / n_toxic) - F.log(in_clean / n_clean)
    share = n_toxic / (n_toxic + n_clean)
    chance = (F.col("toxic") + F.col("clean")) * share
    surprise = (F.col("toxic") - chance) / F.sqrt(chance * (1 - share))
    scored = word_counts(single).select("word", odds.alias("odds"), surprise.alias("surprise"))
    rows = scored.where((F.col("odds") > LEAST_ODDS) & (F.col("surprise") > LEAST_Z)).collect()
    found = {r.word: r.odds for r in rows}
    return Lexicon(found, rest_odds(single, found))


def score_text(text: Column, lexicon: Broadcast) -> Column:
    """``score`` and ``passages`` of each text; null and empty texts score 0, equal texts alike."""

    @F.pandas_udf("score double, passages array<struct<start: int, end: int, score: double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(text, lexicon.value) for text in texts], columns=["score", "passages"])

    return scored(F.coalesce(text.cast("string"), F.lit("")))


def held_out(id_col: str = "doc_id") -> Column:
    """Rows kept from training, by a checksum of their id."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    lexicon = spark.sparkContext.broadcast(train(docs, labels.where(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), score_text(F.col("text"), lexicon).alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", "held_out", score.alias("score"), (score >= 0.7).cast("int").alias("predicted"), "found.passages")
