"""Exact duplicates: group by a 128-bit content hash, then compare bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import ascii_lower, text_or_empty
from sprintlens.session import stored
from sprintlens.sources.tables import read_table


def content_digest(content: Column) -> Column:
    """128-bit digest of a text's UTF-8 bytes."""
    return F.unhex(F.md5(content))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    digest: Callable[[Column], Column] = content_digest,
) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and who stays.

    Texts are equal when they are the same bytes after lower-casing A to Z;
    a null text counts as empty. Of a group the row with the ``keep``
    (``"smallest"`` or ``"largest"``) id stays. Rows are grouped by
    ``digest`` and text together, so texts that merely share a digest are
    told apart, and each task sends one row per distinct text it has read,
    however many copies there are.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. A repeated row
    counts each time and is kept each time. A null id never wins over another
    id; a group of null ids only has a null ``keep_id`` and is kept. Other
    columns of ``docs`` are ignored. An empty table gives no rows.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    content = ascii_lower(text_or_empty(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), content.alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))

    def per_text(part: DataFrame) -> DataFrame:
        return part.groupBy("digest", "content").agg(
            best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )

    shared = (
        per_text(rows)
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("n_texts"),
            F.first("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
        .where("group_size > 1")
    )
    shared = stored(shared, "exact-groups")
    collided = shared.where("n_texts > 1").select("digest")

    labelled = rows.select("doc_id", "digest", F.sha2("content", 256).alias("text_sha256"))
    if collided.isEmpty():
        grouped = labelled.join(shared.drop("n_texts"), "digest", "left")
    else:
        same_bytes = per_text(rows.join(collided, "digest", "left_semi"))
        apart = (
            rows.join(same_bytes, ["digest", "content"])
            .withColumn("text_sha256", F.sha2("content", 256))
            .select("digest", "doc_id", "text_sha256", "keep_id", "group_size")
        )
        grouped = (
            labelled.join(collided, "digest", "left_anti")
            .join(shared.drop("n_texts"), "digest", "left")
            .unionByName(apart)
        )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``; the newest (largest) id of each stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
