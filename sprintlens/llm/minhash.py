"""Near duplicates by SetSketch registers, checked on full shingle sets."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import broadcast_if_small, text_or_empty
from sprintlens.llm.components import connected_components
from sprintlens.session import stored
from sprintlens.sources.tables import read_table

SHINGLE_WORDS = 5
REGISTERS = 256
#: Registers in a band. Of pairs with a similarity of 0.8, three in a million share no band.
BAND = 6
#: A register holds minus the logarithm, to this base, of the smallest value it has met.
BASE = 1.001
RATE = 20.0
LARGEST_REGISTER = (1 << 16) - 1
#: Estimates near the limit err by 0.022 (one standard error); pairs estimated lower than the
#: limit by more than this are not compared.
ESTIMATE_MARGIN = 0.1
#: Buckets up to this size are compared pair by pair, larger ones through a hub first.
SMALL_BUCKET = 12
#: Nodes, and shingles of all nodes, that a block of a large group holds on average at most.
BLOCK_NODES = 1000
BLOCK_SHINGLES = 250_000
#: Shingles whose presence is held as a dense matrix at a time.
COLUMNS = 4096

STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from any 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are parted by ASCII white space, with A to Z lower-cased. Fewer words
    than ``size`` make one shingle.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = mixed(out + STEP) + hashes[k : k + len(out)]
    return np.unique(mixed(out))


def sketch(items: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes.

    Each item sends arrivals to random registers at exponentially spaced times,
    so a register's first arrival is the minimum of one exponential value for
    each item. Items whose next arrival comes after every register's first
    have nothing more to add. The registers of a union are the maxima of its
    parts' registers.
    """
    first = np.full(REGISTERS, np.inf)
    active, clock, sent = items, np.zeros(len(items)), 0
    while len(active):
        width = max(2, int(REGISTERS * 8 / len(items)))
        draws = mixed(active[:, None] + STEP * np.arange(sent + 1, sent + width + 1, dtype=np.uint64))
        uniform = ((draws >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52
        times = clock[:, None] - np.cumsum(np.log(uniform), axis=1) / REGISTERS
        np.minimum.at(first, (draws & np.uint64(REGISTERS - 1)).astype(np.intp).ravel(), times.ravel())
        going = times[:, -1] < first.max()
        active, clock, sent = active[going], times[going, -1], sent + width
    levels = np.floor(1 - np.log(first / RATE) / math.log(BASE))
    return np.clip(levels, 0, LARGEST_REGISTER).astype(np.uint16)


_BANDS = REGISTERS // BAND
_WEIGHTS = mixed(np.arange(1, _BANDS * BAND + 1, dtype=np.uint64)).reshape(_BANDS, BAND)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    bands = registers[: _BANDS * BAND].reshape(_BANDS, BAND).astype(np.uint64)
    return mixed((mixed(bands + _WEIGHTS)).sum(axis=1)).view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, given registers (one row each) and set sizes.

    The numbers of registers in which either side is larger, or neither, are
    judged jointly: each has a known probability for any similarity.
    """
    larger_a, larger_b = (a > b).sum(axis=1), (a < b).sum(axis=1)
    share_a, share_b = n_a / (n_a + n_b), n_b / (n_a + n_b)
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))
    for j in np.linspace(0, 1, 201):
        p_a, p_b = (
            -np.log1p(-np.clip(own - j * other, 1e-12, 1) * (BASE - 1) / BASE) / math.log(BASE)
            for own, other in ((share_a, share_b), (share_b, share_a))
        )
        neither = np.clip(1 - p_a - p_b, 1e-12, 1)
        likelihood = larger_a * np.log(p_a) + larger_b * np.log(p_b) + (REGISTERS - larger_a - larger_b) * np.log(neither)
        better = likelihood > best
        best, found = np.where(better, likelihood, best), np.where(better, j, found)
    return found


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, registers, bands`` from ``doc_id, text`` rows."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                items = shingles(text)
                if len(items):
                    registers = sketch(items)
                    key = hashlib.blake2b(items.tobytes(), digest_size=16).digest()
                    rows.append((len(items), key, registers.tobytes(), band_keys(registers)))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers", "bands"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), out], axis=1)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key binary, registers binary, bands array<long>"
    return docs.mapInPandas(sketched, schema)


def small_bucket_pairs(buckets: DataFrame) -> DataFrame:
    """``a, b``: all pairs of nodes that share a small bucket."""
    small = buckets.where(F.col("size") <= SMALL_BUCKET).groupBy("key").agg(F.array_sort(F.collect_set("node")).alias("nodes"))
    pairs = F.flatten(
        F.transform("nodes", lambda a, k: F.transform(F.slice("nodes", k + 2, SMALL_BUCKET), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    return small.select(F.explode(pairs).alias("p")).select("p.a", "p.b")


def hub_pairs(buckets: DataFrame) -> DataFrame:
    """``a, b``: every node with its bucket's hub, the node that meets most others over all bands."""
    top = buckets.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    met = buckets.select("key", "node").join(top, "key").where("node != hub.node")
    return met.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))


def likely_pairs(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The pairs whose sketches put their similarity at ``least`` or more."""

    def side(name: str) -> DataFrame:
        return classes.select(F.col("node").alias(name), F.struct("registers", "n_shingles").alias(f"of_{name}"))

    @F.pandas_udf("double")
    def estimated(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
        registers = [np.frombuffer(b"".join(x["registers"]), np.uint16).reshape(-1, REGISTERS) for x in (a, b)]
        return pd.Series(estimated_similarity(*registers, *(x["n_shingles"].to_numpy(float) for x in (a, b))))

    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.where(estimated("of_a", "of_b") >= least).select("a", "b")


def confirmed_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least ``percent`` of their union."""

    @F.pandas_udf("boolean")
    def linked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last_text, last_set = None, None
        for left, right in batches:
            found = []
            for a, b in zip(left, right):
                if a != last_text:
                    last_text, last_set = a, shingles(a)
                other = shingles(b)
                both = len(np.intersect1d(last_set, other, assume_unique=True))
                found.append(100 * both >= percent * (len(last_set) + len(other) - both))
            yield pd.Series(found, dtype=bool)

    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    texts = texts.join(broadcast_if_small(ends), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    joined = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return joined.where(linked("text_a", "text_b")).select("a", "b")


def open_buckets(large: DataFrame, groups: DataFrame) -> DataFrame:
    """``node, component, first`` for the large buckets that hold several components; ``first`` is a bucket's smallest node."""
    found = large.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    split = found.groupBy("key").agg(F.min("node").alias("first"), (F.min("component") != F.max("component")).alias("open"))
    return stored(found.join(split.where("open"), "key").select("node", "component", "first").distinct(), "open-buckets")


def node_blocks(apart: DataFrame, classes: DataFrame) -> DataFrame:
    """``cluster, node, component, block, last``: nodes of overlapping buckets, dealt into blocks by hash.

    The blocks of a cluster's largest component come after the others. A block
    is to be compared with the blocks from 0 to ``last``, which leaves out
    only pairs inside that component.
    """
    clusters = connected_components(apart.select(F.col("node").alias("a"), F.col("first").alias("b")))
    nodes = apart.select("node", "component").distinct().join(clusters.withColumnRenamed("component", "cluster"), "node")
    nodes = stored(nodes.join(classes.select("node", "n_shingles"), "node"), "apart")
    sizes = nodes.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("s"))
    sizes = sizes.groupBy("cluster").agg(F.max(F.struct("n", "s", "component")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"))

    def blocks(n: Column, s: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_NODES, s / BLOCK_SHINGLES)).cast("int")

    sizes = sizes.select(
        "cluster",
        F.col("main.component").alias("main"),
        blocks(F.col("main.n"), F.col("main.s")).alias("n_main"),
        blocks(F.col("n") - F.col("main.n"), F.col("s") - F.col("main.s")).alias("n_other"),
    )
    in_main, dealt = F.col("component") == F.col("main"), F.xxhash64("node")
    return nodes.join(sizes, "cluster").select(
        "cluster",
        "node",
        "component",
        F.when(in_main, F.col("n_other") + F.pmod(dealt, "n_main")).otherwise(F.pmod(dealt, "n_other")).cast("int").alias("block"),
        (F.col("n_other") - 1 + F.when(in_main, 0).otherwise(F.col("n_main"))).alias("last"),
    )


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many items each of the sets numbered ``left`` shares with each of those numbered ``right``."""
    items, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(items, return_inverse=True, return_counts=True)
    several = held > 1
    owners, column = owners[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column)
    owners, column = owners[order], column[order]
    both = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(several.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        present = np.zeros((len(sets), COLUMNS), np.float32)
        present[owners[part], column[part] - start] = 1
        both += (present[left] @ present[right].T).astype(np.int64)
    return both


def joining_links(nodes: pd.DataFrame, percent: int) -> pd.DataFrame:
    """``a, b``: links that join all components which any link between two blocks joins.

    ``nodes`` has ``node, component, block, items`` of one or two blocks. There
    are fewer links than nodes, however many pairs are alike.
    """
    block, node = nodes["block"].to_numpy(), nodes["node"].to_numpy()
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    sets = [np.frombuffer(items, np.uint64) for items in nodes["items"]]
    sizes = np.array([len(s) for s in sets])
    both = overlaps(sets, left, right)
    linked = 100 * both >= percent * (sizes[left][:, None] + sizes[right] - both)
    home, found = pd.factorize(nodes["component"])[0], []
    for k in np.flatnonzero(linked.any(axis=1)):
        others = right[linked[k]]
        joined, first = np.unique(home[others], return_index=True)
        found += [(node[left[k]], node[b]) for h, b in zip(joined, others[first]) if h != home[left[k]]]
        home[np.isin(home, joined)] = home[left[k]]
    return pd.DataFrame(found, columns=["a", "b"])


def block_links(blocks: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between components, from the full shingle sets of all blocks to be compared."""

    @F.pandas_udf("binary")
    def items(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingles(t).tobytes())

    node = blocks.schema["node"].dataType.simpleString()
    texts = texts.withColumnRenamed("doc_id", "node").join(blocks.select("node"), "node", "left_semi").dropDuplicates(["node"])
    held = stored(blocks.join(texts, "node").withColumn("items", items("text")).drop("text"), "block-sets")
    other = F.explode(F.sequence(F.lit(0), "last")).alias("other")
    met = held.select("cluster", "node", "component", "block", "items", other)
    return met.groupBy("cluster", F.least("block", "other"), F.greatest("block", "other")).applyInPandas(
        lambda nodes: joining_links(nodes, percent), f"a {node}, b {node}"
    )


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two texts are linked when ``100 * intersection >= percent * union`` of
    their shingle sets, and ``component_id`` is the smallest id that links
    reach; its row is kept. Texts with equal sets form one class, which is
    sketched and compared once. Classes that share a band of registers are
    candidates; the likelihood of their registers drops hopeless pairs, and
    full sets confirm the rest. In a large bucket, every class is first
    compared with the one that meets most others. Where this leaves several
    components, the full sets of all classes in different components are
    compared, block by block.

    Null and empty texts have no shingles and are linked with nothing.
    Repeated rows are answered each. Rows with a null id are linked with
    nothing either. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    rows = stored(sketches(texts), "sketches")
    filled = rows.where("set_key is not null and doc_id is not null")
    members = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("node")), "set-classes")
    classes = stored(
        filled.join(members.withColumnRenamed("node", "doc_id"), ["set_key", "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("node"), "n_shingles", "registers", "bands")
        .dropDuplicates(["node"]),
        "class-sketches",
    )
    keys = classes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = keys.join(shared, "key")
    weights = buckets.groupBy("node").agg(F.sum("size").alias("weight"))
    buckets = stored(buckets.join(weights, "node"), "buckets")
    large = buckets.where(F.col("size") > SMALL_BUCKET)

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.distinct(), "pairs")
        likely = stored(likely_pairs(pairs, classes, percent / 100 - ESTIMATE_MARGIN), "likely-pairs")
        return stored(confirmed_pairs(likely, texts, percent), "near-links")

    links = linked(small_bucket_pairs(buckets).unionByName(hub_pairs(large)))
    groups = stored(connected_components(links), "near-components")
    apart = open_buckets(large, groups)
    if not apart.isEmpty():
        new = stored(block_links(node_blocks(apart, classes), texts, percent), "block-links")
        merged = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(new)
        groups = stored(connected_components(merged), "near-components")

    classed = rows.join(members, "set_key", "left").join(groups, "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return classed.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal ``documents``, linked at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
