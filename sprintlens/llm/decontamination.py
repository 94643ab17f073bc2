"""Benchmark passages in training texts, found through a positional index of their runs of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import ascii_lower, broadcast_if_small, text_or_empty
from sprintlens.session import stored
from sprintlens.sources.tables import read_table

#: Closes every text's list of words; no word is empty.
END = ""
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Runs of digits, lower-cased letters and characters beyond ASCII."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def item_phrases(items: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``phrase_id, phrase, items``: each distinct window of item words and the items that hold it."""
    words = items.select(F.col(id_col).cast("string").alias("item"), text_words(text_or_empty(text_col)).alias("w"))
    last = F.greatest(F.size("w") - size, F.lit(0)) + 1
    starts = F.sequence(F.lit(1), last)
    windows = words.where(F.size("w") > 0).select("item", F.explode(F.transform(starts, lambda s: F.slice("w", s, size))).alias("phrase"))
    phrases = windows.groupBy("phrase").agg(F.collect_set("item").alias("items"))
    return phrases.select(F.md5(F.array_join("phrase", " ")).alias("phrase_id"), "phrase", "items")


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row, text``; ``row`` tells texts apart by id and content."""
    text = text_or_empty(text_col)
    return docs.select(F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("content")).alias("row"), text.alias("text"))


def run_key(words: list[Column]) -> Column:
    """One number for a run of words; nulls, which fill up shorter runs, leave it as it is."""
    return F.xxhash64(*words)


def phrase_runs(phrases: DataFrame, near: int, length: int) -> DataFrame:
    """``phrase_id, shift, offset, run``: ways to cut each phrase into runs of ``length`` words.

    Where all but m words of a phrase are in place, so is one whole run of any
    m + 1 that do not overlap. Each ``shift`` is one such set of runs.
    """
    n_runs = F.greatest(F.size("phrase") - near, F.lit(0)) + 1
    width = F.least(F.size("phrase"), F.lit(length))
    cut = phrases.select("phrase_id", "phrase", n_runs.alias("n"), width.alias("width"))
    cut = cut.withColumn("shift", F.explode(F.sequence(F.lit(0), F.size("phrase") - F.col("n") * F.col("width"))))
    cut = cut.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    cut = cut.withColumn("offset", F.col("shift") + F.col("place") * F.col("width"))
    words = [F.when(F.lit(k) < F.col("width"), F.get("phrase", F.col("offset") + k)) for k in range(length)]
    return cut.select("phrase_id", "shift", "offset", "width", run_key(words).alias("run"))


def run_postings(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``row, run, pos``: where each run of ``runs`` (``run, width``) starts in the texts.

    The word :data:`END` closes every text and counts as a run, so its place
    is the text's number of words.
    """
    widths = sorted(r.width for r in runs.select("width").distinct().collect())  # from 1 to length
    words = F.array_append(text_words(F.col("text")), F.lit(END))
    words = texts.select("row", words.alias("w"))
    beside = [F.slice("w", k + 1, F.greatest(F.size("w") - k, F.lit(0))).alias(f"w{k}") for k in range(length)]
    words = words.select("row", F.posexplode(F.arrays_zip(*beside)).alias("pos", "at"))
    keys = F.array(*[run_key([F.col("at")[f"w{k}"] for k in range(width)]) for width in widths])
    keys = F.when(F.col("at")["w0"] == END, F.array(run_key([F.lit(END)]))).otherwise(keys)
    found = words.select("row", "pos", keys[0].alias("run") if widths[1:] == [] else F.explode(keys).alias("run"))
    ends = texts.sparkSession.range(1).select(run_key([F.lit(END)]).alias("run"))
    return found.join(broadcast_if_small(stored(runs.select("run").union(ends).distinct(), "runs")), "run")


def phrase_starts(postings: DataFrame, runs: DataFrame) -> DataFrame:
    """``row, start, phrase_id`` wherever a run of a phrase stands, for the cut whose runs are rarest."""
    counts = postings.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum(F.coalesce("n", F.lit(0)))
    cuts = runs.join(counts, "run", "left").groupBy("phrase_id", "shift").agg(total.alias("n"))
    rarest = cuts.groupBy("phrase_id").agg(F.min_by("shift", F.struct("n", "shift")).alias("shift"))
    chosen = stored(runs.join(rarest, ["phrase_id", "shift"]).select("phrase_id", "offset", "run"), "rarest-runs")
    starts = postings.join(broadcast_if_small(chosen), "run")
    return starts.select("row", (F.col("pos") - F.col("offset")).alias("start"), "phrase_id").where("start >= 0").distinct()


def agreeing_places(texts: DataFrame, starts: DataFrame, phrases: DataFrame, near: int) -> DataFrame:
    """``row, start, phrase_id, size, same`` of the ``starts`` where at least ``near`` words stand in place.

    Of a phrase shorter than that, all must. Only texts with a start are
    opened again, for the postings of single words; each list is shifted by its
    word's offset, and lists are intersected at the starts.
    """
    words = phrases.select("phrase_id", F.size("phrase").alias("size"), F.posexplode("phrase").alias("offset", "word"))
    rows = broadcast_if_small(stored(starts.select("row").distinct(), "rows-with-starts"))
    there = texts.join(rows, "row", "left_semi").select("row", F.posexplode(text_words(F.col("text"))).alias("pos", "word"))
    there = there.join(broadcast_if_small(stored(words.select("word").distinct(), "phrase-words")), "word", "left_semi")
    asked = starts.join(broadcast_if_small(words), "phrase_id").withColumn("pos", F.col("start") + F.col("offset"))
    # A bit for each word in place: texts stored twice have each posting twice.
    same = F.bit_count(F.bit_or(F.expr("shiftleft(1L, offset)")))
    found = there.join(asked, ["row", "pos", "word"]).groupBy("row", "start", "phrase_id", "size").agg(same.alias("same"))
    return found.where(F.col("same") >= F.least("size", F.lit(near)))


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    size: int = 10,
    near: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """For every row of ``docs``, the benchmark passages inside it.

    A passage is a window of ``size`` (up to 63) consecutive words of an item,
    or the whole item if it is shorter. A passage of which at least ``near``
    words stand in place, whichever they are, is a proximity match. All texts
    are read once, into postings of the items' runs of words, and those where
    one of a passage's rarest runs stands a second time.

    Returns ``doc_id, n_words, n_hit`` (words inside an exact match), ``items``
    (ids with an exact match, sorted as strings) and ``n_near`` (places that
    match in part only). Null and empty texts have no words; repeated rows are
    answered each; an item id that repeats counts once. Other columns are
    ignored. An empty table gives no rows, and without items nothing matches.
    """
    phrases = stored(item_phrases(items, size, item_id_col, item_text_col), "test-phrases")
    texts, length = keyed_texts(docs, id_col, text_col), size // (size - near + 1)
    runs = stored(phrase_runs(phrases, near, length), "phrase-runs")
    postings = stored(run_postings(texts, runs, length), "postings")
    starts = stored(phrase_starts(postings, runs), "phrase-starts")
    found = stored(agreeing_places(texts, starts, phrases, near), "phrase-places")

    exact = found.where("same = size")
    covered = exact.select("row", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("pos"))
    n_hit = covered.distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    held = exact.select("row", "phrase_id").distinct().join(phrases.select("phrase_id", F.explode("items").alias("item")), "phrase_id")
    held = held.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    partly = found.where("same < size").groupBy("row").agg(F.count(F.lit(1)).cast("int").alias("n_near"))
    ends = postings.where(F.col("run") == run_key([F.lit(END)]))
    rows = ends.join(n_hit, "row", "left").join(held, "row", "left").join(partly, "row", "left")
    return rows.select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("pos").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words inside ``benchmark`` passages."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = benchmark_matches(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )
