"""Nearest neighbours of stored vectors by cross-polytope hashing.

Each of several tables turns every vector by its own pseudo-random rotation
and files it under the signed axis it then lies nearest to. A query looks
under its own axis and the next nearest ones of each table, and is compared
exactly with all it finds there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.operators.ordered import top_k
from sprintlens.session import stored
from sprintlens.sources.tables import read_table

#: Chosen for vectors without clusters, where a tenth neighbour is hardly nearer than
#: chance: they find over 0.9 of them among 500 vectors, and more among more. Where
#: neighbours are close, far fewer probes are enough.
TABLES, PROBES = 6, 20
#: Vectors of either side that one task compares at once; larger axes are split.
BLOCK = 8192


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; a rotation, up to mirroring."""
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return rows / np.sqrt(size)


@dataclass(frozen=True)
class Rotations:
    """The pseudo-rotations of all tables: three rounds of random signs and a transform."""

    width: int
    tables: int = TABLES
    seed: int = 7

    @property
    def size(self) -> int:
        """Axes of a rotation: the width, rounded up to a power of two."""
        return 1 << max(0, self.width - 1).bit_length()

    def nearness(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """How near each vector's direction lies to each signed axis of ``table``."""
        signs = np.random.default_rng([self.seed, table]).choice([-1.0, 1.0], (3, self.size))
        turned = np.zeros((len(vectors), self.size))
        turned[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        for flips in signs:
            turned = hadamard(turned * flips)
        return np.hstack([turned, -turned])


def usable(rows: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``vec_id, vector`` of the rows that can be compared, and the width of the widest vector.

    Vectors are packed as the bytes of doubles. Null, empty and all-zero
    vectors, and those with a null or non-finite component, are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    fit = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(fit)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            wide = [np.pad(np.asarray(v, "<f8") + 0.0, (0, width - len(v))).tobytes() for v in batch["vector"]]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": wide})

    return rows.mapInPandas(pack, "vec_id long, vector binary"), width


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def filed(points: DataFrame, rotations: Rotations, probes: int) -> DataFrame:
    """``vid, vector`` under the ``probes`` nearest axes of every table, as ``tab, axis``."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            vectors = matrix(batch["vector"])
            for table in range(rotations.tables):
                near = rotations.nearness(vectors, table)
                axes = np.argpartition(-near, min(probes, near.shape[1]) - 1, axis=1)[:, :probes]
                rows = batch.loc[batch.index.repeat(axes.shape[1])]
                yield rows.assign(tab=table, axis=axes.ravel())

    return points.mapInPandas(file, "vid long, vector binary, tab int, axis int")


def compared(points: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``asked, vid, score``: of each axis, the ``k`` points nearest to each vector asked for there.

    An axis with more than :data:`BLOCK` vectors on either side is split into
    blocks, and each block of one side meets each of the other.
    """
    place = ["tab", "axis"]
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK)
    # One row for each axis of each table, whatever the number of vectors.
    counts = points.groupBy(*place).agg(blocks.alias("n_points")).join(asked.groupBy(*place).agg(blocks.alias("n_asked")), place)
    counts = F.broadcast(stored(counts, "axis-blocks"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        rows = rows.join(counts, place)
        return rows.select(*place, "vid", "vector", F.pmod(F.xxhash64("vid"), own).alias(f"{own}_block"), spread)

    def nearest(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        ids, parts = found["vid"].to_numpy("int64"), [(np.empty(0, "int64"),) * 2 + (np.empty(0),)]
        if len(ids) and len(wanted):
            vectors, last = matrix(found["vector"]), min(k, len(ids)) - 1
            for asked_id, vector in zip(wanted["vid"], matrix(wanted["vector"])):
                score = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
                near = np.flatnonzero(score <= np.partition(score, last)[last])
                near = near[np.lexsort((ids[near], score[near]))[:k]]
                parts.append((np.full(len(near), asked_id), ids[near], score[near]))
        return pd.DataFrame(dict(zip(("asked", "vid", "score"), map(np.concatenate, zip(*parts)))))

    keys = [*place, "n_points_block", "n_asked_block"]
    left = dealt(points, "n_points", "n_asked").groupBy(*keys)
    right = dealt(asked, "n_asked", "n_points").groupBy(*keys)
    return left.cogroup(right).applyInPandas(nearest, "asked long, vid long, score double")


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """The ``k`` nearest rows found for every row whose id is in ``queries``.

    Near means a small Euclidean distance, which is taken from the vectors as
    they are; only the search for candidates goes by direction. Equal vectors
    are searched once, for as many ids as can matter, so copies cost nothing.
    A vector for which fewer than ``k`` others are found is compared with
    all, under every axis of one table. Shorter vectors count as padded with
    zeros. Rows that cannot be compared (see :func:`usable`) take no part.

    Returns ``query_id, rank`` (from 1)``, vec_id, score`` with ties to the
    smaller id. A repeated id counts as one row for each of its vectors.
    Other columns are ignored. An empty table gives no rows.
    """
    packed, width = usable(rows, id_col, vector_col)
    packed = stored(packed.distinct().withColumn("mark", F.sha2("vector", 256)), "vectors")
    chosen = top_k(packed.select("mark", "vec_id"), "mark", [F.col("vec_id")], k + 1, "vec_id")
    copies = chosen.groupBy("mark").agg(F.min("vec_id").alias("vid"), F.collect_list("vec_id").alias("ids"))
    copies = stored(copies, "copies")
    first = packed.join(copies.select("mark", F.col("vid").alias("vec_id")), ["mark", "vec_id"])
    points = stored(first.select(F.col("vec_id").alias("vid"), "vector", "mark"), "points")

    wanted = packed.join(queries.select(F.col(id_col).cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    wanted = stored(wanted.select("vec_id", "mark").join(copies.select("mark", "vid"), "mark").drop("mark"), "wanted")
    asked = points.join(wanted.select("vid").distinct(), "vid", "left_semi")

    rotations = Rotations(width, tables)
    index = stored(filed(points.drop("mark"), rotations, 1), "index")
    answers = stored(compared(index, filed(asked.drop("mark"), rotations, probes), k + 1), "answers")
    ids = copies.select("vid", "ids")
    enough = answers.select("asked", "vid").join(copies.select("vid", F.size("ids").alias("n")), "vid")
    enough = enough.distinct().groupBy("asked").agg(F.sum("n").alias("n"))
    # An exact search for the rest: they look under every axis of the first table.
    short = asked.join(enough.where(F.col("n") > k).select(F.col("asked").alias("vid")), "vid", "left_anti").drop("mark")
    if not short.isEmpty():
        axes = F.explode(F.sequence(F.lit(0), F.lit(2 * rotations.size - 1))).alias("axis")
        everywhere = short.select("vid", "vector", F.lit(0).alias("tab"), axes)
        answers = answers.unionByName(compared(index.where("tab = 0"), everywhere, k + 1))

    answers = answers.groupBy("asked", "vid").agg(F.min("score").alias("score"))
    best = Window.partitionBy("asked").orderBy("score", "vid")
    answers = answers.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    near = answers.join(ids, "vid").select("asked", "score", F.explode("ids").alias("vec_id"))
    near = top_k(near, "asked", [F.col("score"), F.col("vec_id")], k + 1, "vec_id").drop("rank")
    pairs = wanted.select(F.col("vec_id").alias("query_id"), F.col("vid").alias("asked")).join(near, "asked")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    pairs = pairs.where("vec_id != query_id").withColumn("rank", F.row_number().over(ranked))
    return pairs.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def hundredth_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every row whose id 100 divides."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))
