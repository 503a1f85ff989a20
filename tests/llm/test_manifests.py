"""Manifests against a tree built by plain loops."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from branchbook.llm.manifests import completion_log, leaves_in, log_position, proof_steps, verified_documents

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, received string, root string, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def climb(levels, k):
    """The (left, right) siblings of leaf ``k`` at each level."""
    for level in levels[:-1]:
        first = k - k % 3
        yield "".join(level[first:k]), "".join(level[k + 1 : first + 3])
        k //= 3


def expected(rows):
    def key(text):
        return (text is not None, (text or "").encode())

    sources = sorted({r["source"] for r in rows}, key=key)
    trees = []
    for source in sources:
        own = [(leaf(r, r["text"]), r) for r in rows if r["source"] == source]
        own.sort(key=lambda p: (p[1]["doc_id"] is not None, p[1]["doc_id"] or 0, p[0]))
        trees.append((own, levels_of([d for d, _ in own])))
    top = levels_of([levels[-1][0] for _, levels in trees])
    out = []
    for s, (own, levels) in enumerate(trees):
        for k, (digest, row) in enumerate(own):
            steps = [*climb(levels, k), *climb(top, s)]
            end = leaf(row, row["received"])
            for left, right in steps:
                end = h(left, end, right)
            proof = h(*[part for step in steps for part in step])
            out.append((row["doc_id"], digest, levels[-1][0], top[-1][0], proof, end, end == top[-1][0]))
    return sorted(out, key=str)


def documents(count):
    rows = []
    for k in range(count):
        source = None if k % 7 == 0 else ["a", "ä", "", "hot", "hot"][k % 5]
        text = None if k % 11 == 0 else f"line {k % 13}\nend" * (k % 3)
        rows.append({
            "doc_id": None if k in (5, 6) else 1000 - k // 2, "source": source, "lang": "en" if k % 4 else None,
            "n_chars": k, "text": text, "received": text and text.replace("\n", "") if k % 2 else text,
            "root": "kept apart", "tree": None,
        })
    return rows + rows[:3]


@pytest.mark.parametrize("count,levels", [(0, 7), (1, 7), (120, 1), (120, 2), (60, 7)])
def test_equals_plain_tree(spark, count, levels):
    rows = documents(count) if count else []
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    got = verified_documents(frame, received={"text": "received"}, levels=levels)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_unchanged_copy_is_verified(spark):
    frame = spark.createDataFrame([tuple(r.values()) for r in documents(40)], SCHEMA)
    assert verified_documents(frame).where(~F.col("verified")).isEmpty()


@pytest.mark.parametrize("leaf_count", [1, 2, 3, 4, 9, 10, 26, 27])
def test_log_keeps_children_before_parents(leaf_count):
    leaves = [h(str(k)) for k in range(leaf_count)]
    log = completion_log(leaves, 3)
    assert leaves_in(log, 3) == leaf_count
    assert [log[log_position(k, 0)] for k in range(leaf_count)] == leaves
    for own, steps in zip(leaves, proof_steps(log, 3, []), strict=True):
        for left, right in zip(steps[::2], steps[1::2], strict=True):
            assert own in log and log.index(h(left, own, right)) > log.index(own)
            own = h(left, own, right)
        assert own == log[-1]
