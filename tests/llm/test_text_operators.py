"""Operators on texts, against brute force and on odd rows.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from branchbook.llm import fingerprints, length_batches, near_copies, positions, repeated_passages, source_mix, text_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, text_key string, position int, size string"


def texts():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    base = [[draw.choice(words) for _ in range(draw.choice([3, 40, 200]))] for _ in range(40)]
    for k in range(20):
        edited = list(draw.choice(base[:20]))
        for _ in range(draw.choice([0, 1, 2, 6])):
            edited[draw.randrange(len(edited))] = f"new{k}"
        base.append(edited)
    shared = " ".join(draw.choice(words) for _ in range(60))
    out = [" ".join(x) for x in base] + [f"{' '.join(x[:30])} {shared} tail{k}" for k, x in enumerate(base[:12])]
    return [*out, "", None, "  \n\t ", "Word", "WORD", "é" * 150, "é" * 150, "ab " * 4000, "same " * 50]


def frame(spark, rows):
    full = [(k, text, "en", source, 1, 7, "x", 3, "y") for k, text, source in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, None if k % 7 == 0 else f"s{k % 3}") for k, text in enumerate(texts())]
    rows += [rows[3], rows[3], (None, rows[4][1], "s1"), (None, None, None)]
    return frame(spark, rows).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return frame(spark, [])


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(documents):
    sets = {r.doc_id: shingles(r.text) for r in documents.where("doc_id is not null").collect()}
    root = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and root[b] > root[a]:
                    root[b], changed = root[a], True
    found = near_copies.near_copies(documents).collect()
    assert len(found) == documents.count()
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None}
    assert got == {k: (len(sets[k]), root[k], root[k] == k) for k in sets}
    kept = near_copies.one_of_each(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted(k for k in sets if root[k] == k)


def test_texts_that_share_an_id_are_judged_each_by_itself(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(1, one), (5, one + " more"), (5, two), (5, two), (6, two + " more"), (7, three), (7, three + " more"), (8, ""), (8, None)]
    documents = frame(spark, [(k, text, "s") for k, text in rows])
    kept = [(r.doc_id, r.text) for r in near_copies.one_of_each(documents).collect()]
    assert len(kept) == 5 and {(1, one), (5, two), (8, ""), (8, None)} < set(kept)
    assert [k for k, text in kept if text and text.startswith("c")] == [7]
    components = {(r.doc_id, r.component_id) for r in near_copies.near_copies(documents).collect()}
    assert components == {(1, 1), (5, 1), (5, 5), (6, 5), (7, 7), (8, 8)}


def test_texts_of_one_template_are_sent_a_few_times_each(spark, monkeypatch):
    """Nearly all pairs stay just below the threshold, so hardly any text is linked."""
    draw = random.Random(2)
    common = [f"c{k}" for k in range(270)]
    rows = [" ".join([*common, *[f"own{n}x{k}" for k in range(32)]]) for n in range(120)]
    rows += [f"{rows[n]} {draw.random()}" for n in (3, 50, 50)]
    sets = [shingles(text) for text in rows]
    assert 0.79 < len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
    counts = {}

    def counted(frame, name, store=near_copies.stored):
        table = store(frame, name)
        counts[name] = table.count()
        return table

    monkeypatch.setattr(near_copies, "stored", counted)
    documents = frame(spark, [(k, text, "s") for k, text in enumerate(rows)])
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(documents).collect()}
    assert found == {k: k for k in range(120)} | {120: 3, 121: 50, 122: 50}
    assert counts["promising-sets"] <= near_copies.BANDS * len(rows) and counts["all-links"] < 10


def test_sketches_tell_alike_sets_from_others():
    for shared in (0.6, 0.95):
        for size in (300, 3000):
            common = [f"a{k}" for k in range(int(size * shared))]
            left = near_copies.shingle_set(" ".join(common + [f"b{k}" for k in range(size - len(common))]))
            right = near_copies.shingle_set(" ".join(common + [f"c{k}" for k in range(size - len(common))]))
            a, b = (near_copies.odd_sketch(near_copies.min_samples(x)).view("uint64") for x in (left, right))
            bits = int(near_copies.np.bitwise_count(a ^ b).sum())
            assert (bits <= near_copies.most_differing_bits(0.85)) == (shared == 0.95)


@pytest.mark.parametrize("crowded", [1000, 1])
def test_repeated_spans_match_brute_force(documents, crowded):
    unique = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    seen, want = set(), {}
    for row in sorted(unique.collect(), key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[row.doc_id] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(map(bool, bytes(gone).split(b"\0"))))
    found = repeated_passages.repeated_spans(unique, crowded=crowded).collect()
    assert {r.document.doc_id: (bytes(r.kept_text), len(r.repeated_spans)) for r in found} == want


def test_a_passage_in_every_text_is_dealt_over_tasks(spark, monkeypatch):
    """Bucket 7 holds most runs, bucket 8 copies of one run; of each kind, all but the earliest repeat."""
    rows = [(7, k % 2500, k, k, 0, 1, False) for k in range(5000)] + [(8, 1, k, k, 0, 1, False) for k in range(2000)]
    rows += [(100 + k // 2, k % 4, k, k, 9, 1, k % 4 == 1) for k in range(400)]
    firsts, kinds = {}, {}
    for gram, span, k, *_, known in rows:
        firsts.setdefault((gram, span), k)
        if not known:
            kinds.setdefault(gram, set()).add(span)
    want = {
        (gram, k, firsts[gram, span] == k and not known) for gram, span, k, *_, known in rows
        if firsts[gram, span] != k or known or len(kinds[gram]) > 1
    }
    largest = []

    def measured(table, name, store=repeated_passages.stored):
        table = store(table, name)
        if name == "settled-runs":
            largest.append(table.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0])
        return table

    monkeypatch.setattr(repeated_passages, "stored", measured)
    changed = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        names = "gram long, span long, id long, text_key long, start int, count int, repeats boolean"
        found = repeated_passages._settled_runs(spark.createDataFrame(rows, names)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == len(want) and {(r.gram, r.id, r.open) for r in found} == want
    assert {r.kinds for r in found if r.gram == 7 and r.open} == {2500}
    assert largest[0] < len(rows) / 5


def test_cut_texts_stay_valid_and_keep_columns(documents):
    cut = repeated_passages.without_repeats(documents)
    assert cut.columns == documents.columns and cut.count() == documents.count()
    assert cut.where("text is null").count() == documents.where("text is null").count()
    assert cut.where("text = '' and doc_id > 0").count() > documents.where("text = ''").count()


def test_cuts_take_whole_characters_and_leave_replacement_characters(spark):
    """The replacement characters are put in for the test, as crawled text may hold them."""
    passage = "\u00a9" + "".join(f"{k} " for k in range(60)) + "\u00e9"
    rows = [(1, f"one {passage} end"), (2, f"t\ufffdwo \u00e9{passage[1:-1]}\u00e8 \ufffd end")]
    cut = {r.doc_id: r.text for r in repeated_passages.without_repeats(frame(spark, [(k, text, "s") for k, text in rows])).collect()}
    assert cut == {1: rows[0][1], 2: "t\ufffdwo  \ufffd end"}


def test_mix_takes_near_the_target(spark):
    rows = [(k, "w " * (k % 50), ["big", "mid", "tiny", None][0 if k % 10 < 7 else k % 10 - 6]) for k in range(4000)]
    mix = source_mix.sampled_copies(frame(spark, rows))
    groups = mix.groupBy("source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    whole = sum(len((text or "").split()) for _, text, _ in rows)
    assert abs(sum(g.target for g in groups) - 1.5 * whole) < 1e-6 * whole
    assert all(g.target <= 2 * g.source_size and abs(g.taken - g.target) < 0.03 * g.target for g in groups)
    assert mix.agg(F.max("copies")).first()[0] <= 2
    again = source_mix.sampled_copies(frame(spark, rows[::-1]))
    assert sorted(map(tuple, mix.select("id", "copies").collect())) == sorted(map(tuple, again.select("id", "copies").collect()))


def test_mix_and_batches_handle_odd_rows(documents):
    mixed = source_mix.mixed_sources(documents)
    copies = source_mix.sampled_copies(documents)
    assert copies.count() == documents.count()
    assert mixed.columns == documents.columns and mixed.count() == copies.agg(F.sum("copies")).first()[0]
    batches = length_batches.batched_documents(documents, buckets=4, budget=2000).collect()
    assert len(batches) == documents.count()
    filled = {}
    for row in batches:
        assert row.n_words <= row.padded_length
        filled.setdefault(row.batch, []).append((row.slot, row.padded_length))
    for slots in filled.values():
        assert sorted(s for s, _ in slots) == list(range(len(slots)))
        assert len(slots) == 1 or len(slots) * slots[0][1] <= 2000


def test_mix_and_batches_ignore_the_number_of_shuffle_partitions(spark, documents, monkeypatch):
    monkeypatch.setattr(positions.numbered, "__defaults__", (5,))  # several parts even for few rows
    found = []
    for partitions in ("4", "60"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            mix, batches = source_mix.sampled_copies(documents), length_batches.length_batches(documents, buckets=3, budget=500)
            found.append([sorted(map(tuple, x.collect()), key=str) for x in (mix, batches)])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_bucket_bounds_need_least_padding():
    import itertools

    import numpy as np

    lengths, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([7, 1, 4, 3, 9, 1])

    def cost(bounds):
        return sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts, strict=True))

    best = min(cost((*some, 30)) for some in itertools.combinations(lengths[:-1], 2))
    assert cost(length_batches.best_bounds(lengths, counts, 3)) == best


def test_long_documents_are_padded_to_the_longest_of_their_bucket(spark):
    rows = [(k, "w " * n, "s") for k, n in enumerate([3, 1025, 1027, 4097, 4099])]
    batches = length_batches.length_batches(frame(spark, rows), buckets=3).collect()
    assert {r.n_words: r.padded_length for r in batches} == {3: 3, 1025: 1027, 1027: 1027, 4097: 4099, 4099: 4099}


def test_fingerprints(spark, documents):
    left, right = " ".join(f"a{k}" for k in range(1000)), " ".join(f"a{k}" for k in range(500, 1500))
    row = spark.createDataFrame([(left, right, left.upper())], "a string, b string, c string").select(
        *[fingerprints.fingerprint(c).alias(c) for c in "abc"]
    ).select(
        "*", fingerprints.resemblance("a", "b").alias("near"), fingerprints.containment("a", "b").alias("part"),
        fingerprints.distinct_shingles("a").alias("distinct"),
        fingerprints.from_text(fingerprints.as_text("a")).alias("back"),
    ).first()
    assert row.a == row.c == row.back
    assert abs(row.near - 1 / 3) < 0.15 and abs(row.part - 0.5) < 0.2 and abs(row.distinct - 996) < 300
    odd = documents.select("doc_id", "text", fingerprints.fingerprint("text").alias("f")).collect()
    assert all(len(r.f) == min(128, len(shingles(r.text))) for r in odd)


def test_next_row_over_range_borders(spark):
    ids = [5, 3, 100, 7, 8, 900, 901, 2]
    rows = fingerprints.with_next(spark.createDataFrame([(k, k) for k in ids], "place long, v long"), "place", ["v"])
    order = sorted(ids)
    assert {r.place: r.next.v for r in rows.collect()} == dict(zip(order, order[1:] + order[:1], strict=True))


def test_quality_finds_the_bad_passage(spark):
    draw = random.Random(9)

    def clean(count):
        return " ".join(draw.choice(["tree", "house", "river", "the", "of"]) for _ in range(count))

    rows, labels = [], []
    for k in range(300):
        bad = k % 4 == 0
        rows.append((k, clean(200) + (" buy!!! NOW$$$" * 20 if bad else "") + clean(300), "s"))
        labels.append((k, int(not bad)))
    documents = frame(spark, [*rows, (1000, None, None), (1001, "", None)])
    labels = spark.createDataFrame([*labels, (None, 1), (2, None)], "doc_id long, quality int")
    score = text_quality.text_score(text_quality.fitted_model(documents, labels))
    scored = documents.select("doc_id", score("text").alias("score"), text_quality.is_held_out("doc_id").alias("out")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.out and r.doc_id < 300]
    assert sum((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in held) >= 0.95 * len(held)


def test_quality_tells_vocabularies_apart(spark):
    """Good and bad texts differ in nothing but which words they use."""
    draw = random.Random(4)
    letters = "bcdfghklmnprst"
    words = ["".join(draw.choices(letters, k=6)) for _ in range(400)]
    rows = [(k, " ".join(draw.choices(words[:250] if k % 2 else words[150:], k=150)), "s") for k in range(600)]
    documents = frame(spark, rows)
    labels = spark.createDataFrame([(k, k % 2) for k, *_ in rows], "doc_id long, quality int")
    score = text_quality.text_score(text_quality.fitted_model(documents, labels))
    held = documents.where(text_quality.is_held_out("doc_id")).select("doc_id", score("text").alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in held) >= 0.95 * len(held) > 90


def test_empty_tables(nothing, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        near_copies.near_copies(nothing), near_copies.one_of_each(nothing), repeated_passages.without_repeats(nothing),
        source_mix.mixed_sources(nothing), length_batches.batched_documents(nothing),
        text_quality.good_documents(nothing, labels), fingerprints.with_next(nothing, "doc_id", ["text"]),
    ):
        assert result.count() == 0
