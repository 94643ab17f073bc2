"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows become leaves, leaves of one source form a tree, and the trees' roots
form one more tree. Each run of :data:`RUN` neighbouring nodes becomes the
digest of their digests, so a record of a digest and its children is all that
is stored. A row's proof is found from the root down: the digits of its rank,
to the base :data:`RUN`, say which child to follow, and the others are kept.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.operators.ordered import with_row_number
from sprintlens.session import stored

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as ``bytes:value``, or ``-`` if null, in order."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """Add ``pos``, the rank from 0 in each ``part``; ``order`` starts with the part's own order.

    Rows are cut into ranges first, so no task holds a whole part. Nulls come first.
    """
    cut = stored(rows.repartitionByRange(*order).withColumn("cut", F.spark_partition_id()), "ranges")
    found = with_row_number(cut, [part], order, F.col("cut"), "pos")
    return found.withColumn("pos", F.col("pos") - 1).drop("cut")


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Trees over ``part, pos, digest`` leaves, one for each part.

    Returns the records of each level from the lowest up (``digest,
    children``, each once), and the trees' tops (``part, digest, height``).
    A part with one leaf has that leaf as its top, at height 0.
    """
    levels, tops = [], []
    while True:
        children = F.transform(F.array_sort(F.collect_list(F.struct("pos", "digest"))), lambda c: c["digest"])
        runs = nodes.groupBy("part", F.expr(f"pos div {RUN}").alias("pos")).agg(children.alias("children"))
        runs = runs.withColumn("lone", (F.col("pos") == 0) & (F.size("children") == 1))
        runs = stored(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "runs")
        top = runs.where("lone").select("part", F.col("children")[0].alias("digest"), F.lit(len(levels)).alias("height"))
        tops.append(top)
        nodes = runs.where("not lone")
        if nodes.isEmpty():
            return levels, reduce(DataFrame.unionByName, tops)
        levels.append(nodes.select("digest", "children").dropDuplicates(["digest"]))


def _siblings(children: Column, digit: Column) -> Column:
    """The digests left and right of a child, each side joined."""
    left = F.array_join(F.slice(children, F.lit(1), digit), "")
    right = F.array_join(F.slice(children, digit + 2, F.lit(RUN)), "")
    return F.array(F.struct(left.alias("left"), right.alias("right")))


def descend(levels: list[DataFrame], tops: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``top`` and ``path`` to ``part, pos`` requests: their tree's top and the siblings met below it.

    ``tops`` (``part, digest, height, path``) says where each tree starts and
    what was met above it. Requests that share their leading digits go down
    together, and part at the lowest record.
    """
    wanted = [requests.select("part", F.expr(f"pos div {RUN}").alias("pos")).distinct()]
    for _ in levels[1:]:
        wanted.append(wanted[-1].select("part", F.expr(f"pos div {RUN}").alias("pos")).distinct())
    tops = tops.join(requests.select("part").distinct(), "part", "left_semi")
    tops = tops.select("part", F.lit(0).cast("long").alias("pos"), "digest", F.col("digest").alias("top"), "path", "height")
    here = tops.where(F.col("height") == len(levels)).drop("height")
    for level in range(len(levels), 0, -1):
        opened = here.join(levels[level - 1], "digest").select("part", "pos", "children", "top", "path")
        if level == 1:
            break
        below = opened.select("*", F.posexplode("children").alias("digit", "digest"))
        path = F.concat("path", _siblings(F.col("children"), F.col("digit")))
        place = F.col("pos") * RUN + F.col("digit")
        below = below.select("part", place.alias("pos"), "digest", "top", path.alias("path"))
        below = below.join(wanted[level - 2], ["part", "pos"], "left_semi")
        here = below.unionByName(tops.where(F.col("height") == level - 1).drop("height"))
    alone = tops.where("height = 0").select("part", "pos", F.lit(None).cast("array<string>").alias("children"), "top", "path")
    lowest = (opened.unionByName(alone) if levels else alone).withColumnRenamed("pos", "run")
    joined = requests.withColumn("run", F.expr(f"pos div {RUN}")).join(lowest, ["part", "run"])
    last = _siblings(F.col("children"), F.pmod("pos", F.lit(RUN)).cast("int"))
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", last))
    return joined.select(*requests.columns, "top", path.alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings, given from the leaf up."""
    return F.aggregate(path, leaf, lambda below, at: F.sha2(F.concat(at["left"], below, at["right"]), 256))


def audit(
    docs: DataFrame,
    fields: tuple[str, ...] = FIELDS,
    source: str = "source",
    id_col: str = "doc_id",
    now: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the manifest of ``docs``, then check every row against it by its own proof.

    Leaves are ordered by id in their source, and sources by name, null first.
    ``now`` names, for fields whose values may have changed since the manifest
    was made, the columns that hold the present values. A changed row fails
    its check; no other row does.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified, path``: the row's digest, its source's and the dataset's root,
    the digest of all siblings in ``path`` (from the leaf up), and the root
    that follows from the present values. Repeated rows are leaves of their
    own, ordered by digest where ids are equal. Other columns are ignored. An
    empty table gives no rows.
    """
    present = [F.col((now or {}).get(name, name)) for name in fields]
    leaves = docs.select(
        F.struct(F.col(source).alias("source")).alias("part"),
        F.col(id_col).alias("doc_id"),
        row_digest([F.col(name) for name in fields]).alias("digest"),
        row_digest(present).alias("found"),
    )
    leaves = stored(ranked(leaves, "part", ["part", "doc_id", "digest"]), "leaves")
    levels, subroots = grow(leaves.select("part", "pos", "digest"))

    sources = subroots.select(F.lit(0).alias("part"), F.col("part").alias("inner"), "digest", "height")
    sources = stored(ranked(sources, "part", ["part", "inner"]), "sources")
    upper, root = grow(sources.select("part", "pos", "digest"))
    above = descend(upper, root.withColumn("path", F.array().cast(PATH)), sources)
    above = stored(above.select(F.col("inner").alias("part"), "digest", "height", "path"), "subroots")
    top = root.first()

    path = F.reverse("path")
    siblings = F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), "")
    proved = descend(levels, above, leaves).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(top and top.digest).cast("string").alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("found"), path).alias("folded_root"),
        path.alias("path"),
    )
    return proved.select(*proved.columns[:-1], F.expr("folded_root = root").alias("verified"), "path")
