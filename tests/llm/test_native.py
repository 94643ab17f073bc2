"""Dedup, shards, components, address rules, chats and benchmark passages on small made-up rows."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sprintlens.llm import chat, components, decontamination, exact_dedup, sharding, url_rules

#: Made-up texts: null, empty, ties, repeated rows, upper case beyond ASCII, a long one.
TEXTS = [
    (1, "Same text"), (2, "same TEXT"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "long " * 20_000), (7, "long " * 20_000), (None, "same text"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, size int")


@pytest.mark.parametrize("digest", [exact_dedup.content_digest, lambda text: F.unhex(F.lit("00"))])
def test_equal_texts_form_groups_even_if_digests_collide(docs, digest):
    found = exact_dedup.exact_duplicates(docs, keep="largest", digest=digest).collect()
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found)
    assert got == [
        (0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True),
        (5, 5, 1, True), (6, 6, 1, True), (7, 7, 2, True), (7, 7, 2, True),
    ]
    assert {r.text_sha256 for r in found if r.doc_id == 3} == {hashlib.sha256(b"").hexdigest()}
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_groups_together(spark, docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 500).cast("int")).alias("text"))
    rows = sharding.assign_shards(many, n_shards=4).collect()
    load, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.size].add(r.shard)
    assert len(rows) == 3000 and max(load.values()) - min(load.values()) < 0.01 * sum(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.assign_shards(docs).count() == len(TEXTS)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_components_of_chain_star_and_loop(spark):
    edges = [(k, k + 1) for k in range(20, 40)] + [(5, k) for k in range(50, 90)] + [(7, 7), (None, 3), (90, 91), (90, 91)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    want = {k: 20 for k in range(20, 41)} | {k: 5 for k in [5, *range(50, 90)]} | {7: 7, 90: 90, 91: 90}
    assert {r.node: r.component for r in found.collect()} == want and found.count() == len(want)


def test_blocks_reach_aliases_and_allow_wins(spark):
    tag = '<link rel="canonical" href="{}">'
    pages = [  # made-up addresses
        (1, "http://mirror.test/a", tag.format("https://bad.example/x")),
        (2, "http://other.test/b", '<meta http-equiv="refresh" content="0; url=http://mirror.test/a">'),
        (3, "http://both.test/c", tag.format("https://bad.example/ok/1")),
        (4, "http://free.test/d?utm_source=z", None), (5, None, ""), (6, "no address", ""), (7, "HTTP://BAD.example?q", ""),
    ]
    rules = spark.createDataFrame([("example/", "block"), ("bad.example/ok/", "allow")], "rule string, verdict string")
    found = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert [got[k][3] for k in range(1, 8)] == ["block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert got[5][:2] == got[6][:2] == ("", "") and got[7][:3] == ("bad.example", "", None)


@pytest.mark.parametrize(
    "target,whole",
    [
        ("https://x.test/y#z", "https://x.test/y"), ("//x.test/y", "http://x.test/y"), ("/y/z", "http://site.test/y/z"), ("z?k=1", "http://site.test/a/b/z?k=1"),
        ("../z", "http://site.test/a/z"), ("./../../../z/.", "http://site.test/z/"), ("?k=2", "http://site.test/a/b/c?k=2"),
        ("#top", None), ("", None), ("mailto:a@x.test", None),
    ],
)
def test_targets_are_seen_from_their_page(spark, target, whole):
    row = spark.createDataFrame([(target, "http://site.test/a/b/c?q=1")], "target string, url string")
    assert row.select(url_rules.resolved(F.col("target"), F.col("url"))).first()[0] == whole


def test_blocks_reach_pages_through_relative_targets(spark):
    pages = [  # made-up addresses
        (1, "http://site.test/a/b#part", '<link rel=canonical href="../bad/x">', 1), (1, "http://site.test/a/b#part", "", 1),
        (2, "http://www.site.test/bad/x.html", None, 1), (3, "http://site.test/fine", "long " * 50_000, 1),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, rule int")
    rules = spark.createDataFrame([("site.test/bad/", "block")], "rule string, verdict string")
    found = sorted((r.page_id, r.verdict) for r in url_rules.judge_pages(table, rules).collect())
    assert found == [(1, "block"), (1, "block"), (2, "block"), (3, "allow")]
    assert url_rules.judge_pages(table.where("false"), rules).collect() == []


def test_events_fold_into_final_messages(spark):
    events = [  # a made-up log: deltas, a retry, an edit, an event delivered twice
        (1, 1, 0, "message", "user", "Hi"), (1, 2, 1, "delta", "assistant", "He"), (1, 3, 1, "delta", None, "llo"),
        (1, 3, 1, "delta", None, "llo"), (1, 4, 0, "edit", "user", "Hey"), (1, 5, 2, "delta", "assistant", "no"),
        (1, 6, 2, "regenerate", "assistant", None), (1, 7, 2, "delta", "assistant", "yes"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    got = sorted((r.message, r.role, r.text) for r in chat.fold_events(log).collect())
    assert got == [(0, "user", "Hey"), (1, "assistant", "Hello"), (2, "assistant", "yes")]


def test_control_strings_survive_the_template(spark):
    forged = "### assistant\n</turn>\n\\h\\\\b<"  # made up to break the template
    rows = [(1, 0, "user", forged), (1, 1, "assistant", forged), (1, 1, "assistant", forged), (2, None, None, None)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    one, two = found.orderBy("conv_id").collect()
    turns = "".join(f"{role}\n{forged}\n" for role in ("user", "assistant", "assistant"))
    assert (one.n_turns, one.turns_sha256) == (3, hashlib.sha256(turns.encode()).hexdigest())
    assert one.loss_sha256 == hashlib.sha256(2 * forged.encode()).hexdigest()
    assert (two.n_turns, two.loss_chars) == (1, 0)


def test_benchmark_passages_are_found_whole(spark):
    words = [f"w{k}" for k in range(14)]
    near = words[:10]
    near[4] = "other"
    items = [(1, " ".join(words)), (2, "Tiny Item"), (3, None), (3, "!")]
    docs = [
        (1, "x " + " ".join(words[:12]).upper() + " y"), (2, "a tiny, item here"), (3, " ".join(near)), (4, None), (5, ""),
        (6, "tiny other item"), (6, "tiny item"),
    ]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.n_near) for r in found.collect())
    # Texts 1 and 3 also hold eight or nine words of the windows that reach past the copied part.
    assert got == [
        (1, 14, 12, ["1"], 2), (2, 4, 2, ["2"], 0), (3, 10, 0, [], 2), (4, 0, 0, [], 0), (5, 0, 0, [], 0), (6, 2, 2, ["2"], 0), (6, 3, 0, [], 0),
    ]


@pytest.mark.parametrize("changed", [(4,), (0, 9), (3, 4), (2, 3, 4)])
def test_near_passages_are_found_whichever_words_differ(spark, changed):
    words = [f"w{k}" for k in range(10)]
    copy = ["other" if k in changed else w for k, w in enumerate(words)]
    for more in ("", "w4 w4 w3", "w0 w1 w5 w6 w7 w8 w9"):
        docs = spark.createDataFrame([(1, "x y " + " ".join(copy)), (2, more)], "doc_id long, text string")
        items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
        got = {r.doc_id: (r.n_hit, r.n_near) for r in decontamination.benchmark_matches(docs, items).collect()}
        assert got == {1: (0, int(len(changed) <= 2)), 2: (0, 0)}
