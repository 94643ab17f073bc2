"""The dataset manifest against a plain recursive version."""

from hashlib import sha256

from sprintlens.llm.manifest import audit

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, now string, pos int, path string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [None if v is None else str(v) for v in (*row[:4], text)]
    return digest("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def tree(nodes):
    """The top of a list of digests, and for each of them its siblings by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place // 16 * 16
            run = nodes[first : first + 16]
            paths[k].append((run[: place - first], run[place - first + 1 :]))
            at[k] = place // 16
        nodes = [digest(nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r[0], leaf(r, r[4]), leaf(r, r[5])) for r in rows if r[1] == s)) for s in sources}
    trees = {s: tree([x[1] for x in leaves[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    found = []
    for s, above in zip(sources, tops):
        for (doc_id, own, now), below in zip(leaves[s], trees[s][1]):
            folded, siblings = now, []
            for left, right in below + above:
                folded = digest([*left, folded, *right])
                siblings += left + right
            found.append((doc_id, own, trees[s][0], root, digest(siblings), folded, folded == root))
    return sorted(found)


def proved(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    return sorted(tuple(r)[:7] for r in audit(docs, now={"text": "now"}).collect())


def test_proofs_equal_a_plain_version(spark):
    rows = [(k, "hot", "en", k, f"Text {k}", f"Text {k}") for k in range(0, 900, 3)]
    rows += [(k, f"s{k % 18}é", None, None, "é" * k, "é" * k) for k in range(1000, 1040)]
    rows += [(5000, None, "en", 1, None, None), (5001, "alone", "", 0, "", ""), (5001, "alone too", "", 0, "long " * 20_000, "cut")]
    rows += [(6000, "copies", "en", 1, "same", "same")] * 40  # one row stored many times
    rows[7] = (*rows[7][:5], "text 7")  # made up: altered since the manifest was made
    found = proved(spark, rows)
    assert found == expected(rows)
    assert sum(not r[6] for r in found) == 2


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    row = (1, "a", "en", 4, "text", "text")
    assert proved(spark, [row]) == [(1, *[leaf(row, "text")] * 3, digest([]), leaf(row, "text"), True)]
    assert proved(spark, []) == []
