"""Prefix trie of conversations: what they share, and where they part.

Conversations are filed in Z-fast tries, one for each batch of a task. Such a
trie stores runs of turns without a fork as one node, under a handle: the
prefix whose length, of all in the node, the highest power of two divides. A
conversation finds the node where it leaves the trie by a binary search that
tries such lengths only. The nodes of all batches are then expanded to one row
for each prefix and added up, so shared prefixes shrink before they are sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.operators.ordered import with_row_number
from sprintlens.session import stored

#: Turns of one conversation that are handled together.
SLICE = 128
#: Prefixes that a task's trie holds before it is sent on and begun anew.
BATCH = 200_000
#: A prefix's key: its turns' 128-bit digests, each with its place, combined by exclusive or.
KEY = ("a", "b")


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & -(1 << (low ^ high).bit_length() - 1)


class Node:
    """The prefixes of lengths ``top + 1`` to ``end`` of one path, without a fork between them."""

    __slots__ = ("path", "top", "end", "above", "count", "low")

    def __init__(self, path: list, top: int, end: int, above: Node | None):
        self.path, self.top, self.end, self.above = path, top, end, above
        self.count, self.low = 0, None


class ZFastTrie:
    """A trie over paths, each a list of prefixes; equal prefixes are equal tuples.

    Paths may start at different prefixes; those of one start share a root.
    """

    def __init__(self):
        self.roots, self.handles, self.first, self.size = {}, {}, {}, 0

    def _file(self, node: Node) -> None:
        self.handles[node.path[fattest(node.top, node.end)]] = node
        self.first[node.path[node.top + 1]] = node

    def exit_node(self, path: list) -> Node:
        """The node in which ``path`` ends or leaves the trie."""
        node = self.roots.setdefault(path[0], Node(path, 0, 0, None))
        low, high = 0, len(path) - 1
        while low < high:
            length = fattest(low, high)
            found = self.handles.get(path[length])
            if found is None:
                high = length - 1
            elif found.end < len(path) and found.path[found.end] == path[found.end]:
                node, low = found, found.end
            else:
                return found
        return self.first.get(path[low + 1], node) if low + 1 < len(path) else node

    def insert(self, path: list, conversation: int) -> None:
        node = self.exit_node(path)
        low, high = node.top, min(node.end, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        if low < node.end:  # the path leaves inside the node, which is split there
            del self.handles[node.path[fattest(node.top, node.end)]]
            upper = Node(node.path, node.top, low, node.above)
            node.top, node.above = low, upper
            self._file(node)
            self._file(upper)
            node = upper
        if low < len(path) - 1:
            node = Node(path, low, len(path) - 1, node)
            self._file(node)
            self.size += node.end - node.top
        node.count += 1
        node.low = conversation if node.low is None else min(node.low, conversation)

    def expanded(self) -> Iterator[tuple]:
        """``(prefix, prefix above, conversations, smallest conversation)`` of every prefix."""
        for node in sorted(self.first.values(), key=lambda n: -n.end):
            node.above.count += node.count
            node.above.low = node.low if node.above.low is None else min(node.low, node.above.low)
            for place in range(node.top + 1, node.end + 1):
                yield node.path[place], node.path[place - 1], node.count, node.low


def running(rows: DataFrame, key: str, order: list, part: Column, totals: dict[str, tuple[Callable, Callable]]) -> DataFrame:
    """Replace columns by their running totals over ``key`` in ``order``.

    ``totals`` names for each column its aggregate and the addition of two
    totals. ``part`` must not fall along ``order``: totals run inside each part
    and start from those of the parts before, so no task holds a whole key.
    """
    rows = rows.withColumn("part", part)
    inside = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    parts = rows.groupBy(key, "part").agg(*[total(c).alias(c) for c, (total, _) in totals.items()])
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(key, "part", *[total(c).over(before).alias(f"before_{c}") for c, (total, _) in totals.items()])
    rows = rows.withColumns({c: total(c).over(inside) for c, (total, _) in totals.items()}).join(parts, [key, "part"])
    sums = {c: F.when(F.col(f"before_{c}").isNull(), F.col(c)).otherwise(add(F.col(c), F.col(f"before_{c}"))) for c, (_, add) in totals.items()}
    return rows.withColumns(sums).drop("part", *[f"before_{c}" for c in totals])


ADDED = (F.sum, Column.__add__)
COMBINED = (F.bit_xor, Column.bitwiseXOR)


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text``: each conversation's turns from 1, a null turn first.

    Turns of one number are ordered by role and text. Missing texts are empty.
    """
    words = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *words)
    part = F.coalesce(F.expr(f"turn div {SLICE}"), F.lit(-(1 << 60)))
    return with_row_number(rows, ["conv_id"], ["turn", "role", "text"], part, "depth").drop("turn")


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, size, a, b, above_a, above_b`` for every prefix of every conversation.

    ``turns`` comes from :func:`numbered`, with one more row of depth 0 for the
    empty prefix of each conversation. ``size`` is the length of the last text.
    """
    digest = F.sha2(F.concat_ws(":", "depth", F.length("role"), "role", "text"), 256)

    def half(start: int) -> Column:  # a signed long, from two unsigned halves
        high, low = (F.conv(F.substring("digest", at, 8), 16, 10).cast("long") for at in (start, start + 8))
        return F.when(F.col("depth") > 0, F.shiftleft(high, 32).bitwiseOR(low)).otherwise(0)

    rows = turns.select("conv_id", "depth", F.length("text").alias("size"), digest.alias("digest"))
    rows = rows.select("conv_id", "depth", "size", half(1).alias("a"), half(17).alias("b"))
    rows = rows.withColumns({f"own_{k}": F.col(k) for k in KEY})
    rows = running(rows, "conv_id", ["depth"], F.expr(f"depth div {SLICE}"), dict.fromkeys(KEY, COMBINED))
    # Above the empty prefix stands a key that no prefix has.
    own = {k: F.when(F.col("depth") > 0, F.col(f"own_{k}")).otherwise(-1) for k in KEY}
    return rows.select("conv_id", "depth", "size", *KEY, *[F.col(k).bitwiseXOR(own[k]).alias(f"above_{k}") for k in KEY])


def merged_nodes(paths: DataFrame) -> DataFrame:
    """One row for each distinct prefix in ``paths``: ``n_convs`` and the smallest ``conv_id`` that have it."""
    fields = [*KEY, "depth", "size"]
    turns = F.array_sort(F.collect_list(F.struct("depth", *KEY, "size", "above_a", "above_b")))
    slices = paths.groupBy("conv_id", F.expr(f"depth div {SLICE}")).agg(turns.alias("turns"))
    above = [F.col("turns")[0][f"above_{k}"].alias(f"above_{k}") for k in KEY]
    slices = slices.select("conv_id", *above, *[F.col("turns")[f].alias(f) for f in fields])
    names = [*fields, "above_a", "above_b", "n_convs", "conv_id"]

    def rows_of(trie: ZFastTrie) -> pd.DataFrame:
        return pd.DataFrame([(*at, *above[:2], n, low) for at, above, n, low in trie.expanded()], columns=names)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = ZFastTrie()
        for batch in batches:
            starts = zip(batch["above_a"], batch["above_b"])
            for conversation, start, *columns in zip(batch["conv_id"], starts, *(batch[f] for f in fields)):
                trie.insert([start, *zip(*(column.tolist() for column in columns))], conversation)
                if trie.size >= BATCH:
                    yield rows_of(trie)
                    trie = ZFastTrie()
        if trie.size:
            yield rows_of(trie)

    return (
        slices.mapInPandas(file, ", ".join(f"{name} long" for name in names))
        .groupBy(*fields, "above_a", "above_b")
        .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    )


def id_digests(paths: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: the ids of the conversations that end at a prefix, ascending, as one digest.

    Ids are joined in ranges of bounded size; the digest then reads the ranges in order.
    """
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("at")).select("conv_id", "at.*")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = last.groupBy(*KEY, F.shiftright("conv_id", 12).alias("range")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, read = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if at == (a, b):
                    read.update(f",{ids}".encode())
                    continue
                if at:
                    done.append((*at, read.hexdigest()))
                at, read = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if at:
            yield pd.DataFrame([(*at, read.hexdigest())], columns=[*KEY, "ends_sha256"])

    ordered = ranges.repartition(*KEY).sortWithinPartitions(*KEY, "range")
    return ordered.mapInPandas(digest, "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` holds ``conv_id, turn, role, text``; conversations without a
    turn count if ``conversations`` names their ``conv_id``. Returns
    ``conv_id`` (the smallest that begins so)``, depth`` (turns)``,
    parent_conv_id`` (that of the beginning one turn shorter, null for none)``,
    n_convs, n_children, n_leaves`` (endings below, or itself)``,
    saved_tokens`` (code points that need not be repeated from here on if each
    shared turn is stored once) and ``ends_sha256`` (the ids of the
    conversations that end here, ascending and joined by commas, as a digest).

    A null role or text is empty. Turns without a number come first; repeated
    rows are turns of their own, those of one number being ordered by role and
    text. Rows without a ``conv_id`` and other columns are ignored. Without conversations there are no rows.
    """
    turns = numbered(turns.where("conv_id is not null"))
    members = turns.select("conv_id")
    if conversations is not None:
        members = members.unionByName(conversations.select(F.col("conv_id").cast("long")).dropna())
    begun = members.distinct().select("conv_id", F.lit("").alias("role"), F.lit("").alias("text"), F.lit(0).cast("long").alias("depth"))
    paths = stored(prefixes(turns.unionByName(begun)), "prefixes")
    nodes = stored(merged_nodes(paths), "trie-nodes")

    above = ["above_a", "above_b"]
    children = nodes.groupBy(*above).agg(F.count(F.lit(1)).alias("n_children")).toDF(*KEY, "n_children")
    nodes = stored(nodes.join(children, [*KEY], "left").fillna(0, "n_children"), "trie-nodes")

    # What each node adds to all above it goes along the path of its smallest conversation.
    added = nodes.select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"), (F.col("n_children") == 0).cast("long").alias("n_leaves")
    )
    carried = paths.join(added.select("conv_id").distinct(), "conv_id", "left_semi").select("conv_id", "depth", *KEY)
    carried = carried.join(added, ["conv_id", "depth"], "left").fillna(0)
    totals = dict.fromkeys(("saved_tokens", "n_leaves"), ADDED)
    carried = running(carried, "conv_id", [F.desc("depth")], -F.expr(f"depth div {SLICE}"), totals)
    below = carried.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in totals])

    parents = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, above, "left").join(below, [*KEY]).join(id_digests(paths), [*KEY], "left")
    none = F.lit(hashlib.sha256().hexdigest())
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.select(*columns, F.coalesce("ends_sha256", none).alias("ends_sha256"))
