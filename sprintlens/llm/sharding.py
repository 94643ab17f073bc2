"""Balanced shards by longest-processing-time scheduling of whole groups."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.llm.common import text_or_empty
from sprintlens.session import stored
from sprintlens.sources.tables import read_table

#: Groups above this fraction of a shard's fair share are scheduled one by one.
PIECES_PER_SHARD = 256
ROWS_PER_CHUNK = 20_000


def schedule(sizes: Iterable[tuple[str, int]], n_shards: int) -> dict[str, int]:
    """Give each unit, largest first, to the shard with the least load so far."""
    heap = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(
    docs: DataFrame, n_shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal ``docs`` into shards of near-equal bytes, equal texts staying together.

    A row's size is its text's UTF-8 bytes plus 1; a null text counts as
    empty. Groups larger than ``1 / PIECES_PER_SHARD`` of a fair share are
    scheduled by themselves; there can be at most ``n_shards *
    PIECES_PER_SHARD`` of them. All smaller groups are first bundled by hash
    into as many bundles, so the heap sees a bounded number of units for any
    input while every row's size counts. A group larger than a fair share
    makes its shard as large as that group.

    Returns ``doc_id, size, text_crc32, shard, slot``, with ``slot`` counting
    from 0 without gaps in each shard, by chunk and id. Repeated rows get a
    slot each; null ids are placed like others. An empty table gives no rows.
    """
    text = text_or_empty(text_col)
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("text_key"),
        ),
        "shard-rows",
    )
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    n_units = n_shards * PIECES_PER_SHARD
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(n_units)).cast("string")
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    alone = F.when(F.col("bytes") * n_units > total, F.hex("text_key"))
    units = (
        groups.select("bytes", "text_key", alone.alias("alone"))
        .groupBy(F.coalesce("alone", bundle).alias("unit"), F.col("alone").isNotNull().alias("single"))
        .agg(F.sum("bytes").alias("bytes"))
        .collect()
    )
    placed = schedule([(u.unit, u.bytes) for u in units], n_shards)
    single = {u.unit for u in units if u.single}

    def plan(names: list[str], key: str, shard: str) -> DataFrame:
        spark = rows.sparkSession
        return F.broadcast(
            spark.createDataFrame([(n, placed[n]) for n in names], f"{key} string, {shard} int")
        )

    dealt = (
        rows.withColumn("unit", F.hex("text_key"))
        .join(plan(sorted(single), "unit", "own_shard"), "unit", "left")
        .withColumn("bundle", bundle)
        .join(plan(sorted(placed.keys() - single), "bundle", "bundle_shard"), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
        .select("doc_id", "size", "text_crc32", "shard")
    )
    return number_slots(dealt, n_rows, n_shards)


def number_slots(dealt: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Number the rows of each shard from 0, chunk by chunk, so no task sorts a whole shard."""
    n_chunks = max(16, -(-n_rows // (ROWS_PER_CHUNK * n_shards)))
    order = [F.col("doc_id"), F.col("text_crc32")]
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(n_chunks)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "chunk")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy(*order)) - 1
    return (
        dealt.withColumn("within", within)
        .join(starts, ["shard", "chunk"])
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot")
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of near-equal bytes."""
    shards = assign_shards(read_table(spark, data_dir, "documents"))
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
