"""Web archives, page text, host reputation and vectors.  All pages and addresses are made up for the tests."""

import io
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchbook.llm import host_reputation, main_text, near_vectors, page_tree, web_archives
from branchbook.llm.page_layouts import Layout
from branchbook.llm.page_tree import parsed


def test_archives_round_trip_over_small_ranges(spark, scratch):
    pages = [(k, f"http://h/{k}", "x" * (k * 37 % 5000)) for k in range(300)]
    pages += [(1000, None, None), (1001, "http://h/\r\nX: y", ""), (1002, "u", "same\r\n\r\n\x1f"), (1003, "u", "same\r\n\r\n\x1f"), (None, "n", "zz")]
    files = web_archives.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"file://{scratch}/warc", file_bytes=20_000
    )
    assert files.count() > 3
    for size in (700, 1 << 20):
        found = {r.id: r for r in web_archives.read_archives(files, range_bytes=size).collect()}
        assert len(found) == len(pages)
        for page, url, html in pages:
            row, data = found[page], (html or "").encode()
            assert row.payload_bytes == len(data) and row.payload_digest == web_archives.payload_digest(data)
            assert (row.record_type == "revisit") == (row.refers_to is not None)
            assert row.record_type == "revisit" or bytes(row.payload) == data
            assert row.url == (url and url.replace("\r", "%0D").replace("\n", "%0A"))
        assert found[1003].refers_to == 1002 and found[1001].refers_to == 0 == found[1000].refers_to
    assert web_archives.archive_files(spark, f"file://{scratch}/warc").count() == files.count()


def test_false_signatures_are_passed_over():
    import gzip

    data = b"\x1f\x8b\x08junk" + gzip.compress(b"no record") + gzip.compress(b"WARC/1.1 a") + gzip.compress(b"WARC/1.1 b")
    assert list(web_archives.members(io.BytesIO(data), 0, len(data))) == [b"WARC/1.1 a", b"WARC/1.1 b"]


PAGE = """<html><head><title>T</title><script>var a = "</p><article>";</script></head><body>
<div class="site-header">My site</div><nav><a href=/>Home</a> <a href=/x>More</a></nav>
<article><h1>A &amp; B</h1><p>The first paragraph, which is
   long enough to read.<br>It has <b>two</b> lines.<div class="ad">Buy now!</div>
<p>The second one, &eacute;t&eacute;, also has a few words in it.</article>
<div id="comments"><h3>Comments</h3><p>Nice article, thank you for it!</p></div>
<aside class="sidebar"><p>About us and other things.</p></aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<"), (5, "<p" * 50)], "page_id long, html string")
    found = dict(pages.select("page_id", main_text.main_text(main_text.layout_trees())("html")).collect())
    assert found[1] == (
        "A & B\n\nThe first paragraph, which is long enough to read. It has two lines.\n\n"
        "The second one, été, also has a few words in it."
    )
    assert found[2] == found[3] == "" and len(found) == 5


def test_formulas_stay_and_hidden_elements_end_no_paragraph():
    source = (
        "<p>So <math><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow></math> holds<script>let x = '<p>'</script>, as"
        "<svg><g><title>Icon</title></g></svg>drawn<noscript><div>Off</div></noscript>.</p><div>Next<p>Last</div>"
    )
    assert [text for _, text in parsed(source).blocks] == ["So a=2 holds, as drawn.", "Next", "Last"]


def test_trees_hold_on_unseen_layouts():
    trees, right, total = main_text.layout_trees(), 0, 0
    for seed in range(90_000, 90_100):
        page = parsed(Layout(seed).page())
        chosen = main_text.article_elements(page, trees.margins(main_text.node_features(page)))
        for element, text in page.blocks:
            total += len(text)
            right += len(text) * (chosen[element] == (page.marks[element] == "1"))
    assert right >= 0.97 * total


def test_rules_and_reputation(spark):
    urls = [f"http://bad.site.com/{k}" for k in range(60)] + [f"http://www.good.com/{k}" for k in range(60)]
    outcomes = spark.createDataFrame([(u, int("good" in u)) for u in urls] + [(None, 1), ("http://x.com/", None)], "url string, good int")
    asked = {
        "http://A.net/x": ("a.net", "/x", "net/", "block"), "http://a.net": ("a.net", "", None, "allow"),
        "https://m.example.net/en/1?q#f": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://bad.site.com/new": ("bad.site.com", "/new", None, "block"), "http://www.good.com/": ("www.good.com", "/", None, "allow"),
        "http://new.org/": ("new.org", "/", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1, "x") for u in asked], "url string, host int, verdict string")
    found = host_reputation.judged_pages(pages, outcomes).collect()
    assert {r.page.url: (r.host, r.path, r.rule, r.verdict) for r in found} == asked
    assert host_reputation.judged_pages(pages, outcomes.limit(0)).count() == len(asked)


def test_hosts_without_outcomes_follow_their_own_domain_under_any_suffix(spark):
    rows = [(f"{name}{k}.{name}.com.cn", int(name == "good")) for name in ("good", "bad") for k in range(40)] * 3
    outcomes = spark.createDataFrame(rows, "host string, good int")
    asked = spark.createDataFrame([("new.good.com.cn",), ("new.bad.com.cn",)], "host string")
    found = host_reputation.host_reputations(asked, outcomes, suffixes=["com", "cn", "com.cn"])
    expected = {r.host: r.expected for r in found.collect()}
    assert expected["new.good.com.cn"] > 0.8 and expected["new.bad.com.cn"] < 0.2


def test_registered_domains_by_suffix_rules():
    rules = {"com", "uk", "co.uk", "*.ck", "!www.ck", "k12.ma.us"}
    for host, parts in {
        "a.b.com": ("b.com", "com"), "a.b.co.uk": ("b.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "x.a.b.ck": ("a.b.ck", "b.ck"),
        "x.www.ck": ("www.ck", "ck"), "x.y.k12.ma.us": ("y.k12.ma.us", "k12.ma.us"), "a.b.new": ("b.new", "new"), "": ("", ""),
    }.items():
        assert host_reputation.registered_parts(host, rules, 3) == parts


@pytest.mark.parametrize("copies", [1, 30])
def test_vectors_match_brute_force(spark, copies):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 24))
    rows = [centres[k % 30] + draw.normal(size=24) * 0.16 * (k % 5) for k in range(300)]
    rows = [[float(v) for v in row] for row in rows] + [rows[0].tolist()] * copies
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23]
    table = list(enumerate([*rows, *odd]))
    x = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    root = np.arange(len(rows))
    for _ in range(len(rows)):
        root = np.minimum(root, np.where(near, root, len(rows)).min(axis=1))
    frame = spark.createDataFrame([*table, (None, rows[0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(frame).collect()}
    want = {k: (int(near[k].sum()), int(root[k])) for k in range(len(rows))} | {k: (0, k) for k, v in table[len(rows) :]}
    assert found.pop(None) == (0, None)
    assert sum(found[k] != want[k] for k in want) <= 3
    assert near_vectors.near_vectors(frame.where(F.lit(False))).count() == 0


def test_vectors_just_near_enough_are_found(spark, monkeypatch):
    """Pairs at a cosine just above 0.9 among vectors without other links, in crowded buckets too."""
    draw = np.random.default_rng(2)
    one, other = draw.normal(size=(2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    rows = np.concatenate([one, 0.9001 * one + np.sqrt(1 - 0.9001**2) * other])
    frame = spark.createDataFrame([(k, row) for k, row in enumerate(rows.tolist())], "vec_id long, embedding array<float>")
    for block in (near_vectors.BLOCK, 3):
        monkeypatch.setattr(near_vectors, "BLOCK", block)
        found = near_vectors.near_vectors(frame).where("n_links > 0").collect()
        assert len(found) >= 0.99 * len(rows)
        assert all(r.n_links == 1 and r.component_id == r.vec_id % 2000 for r in found)


def test_ten_outcomes_block_no_unseen_host(spark):
    outcomes = spark.createDataFrame([(f"host{k}.com", int(k < 3)) for k in range(10)], "host string, good int")
    found = host_reputation.host_reputations(spark.createDataFrame([("unseen.com",), ("other.org",)], "host string"), outcomes)
    assert found.where("host in ('unseen.com', 'other.org') and upper < 0.5").isEmpty()


def test_upper_bound_covers_the_true_shares(spark):
    """Hosts with known shares of good pages, spread around those of their domains."""
    draw = np.random.Generator(np.random.PCG64(4))
    truth, outcomes = {}, []
    for d in range(150):
        share = draw.beta(3, 3)
        for h in range(4):
            truth[f"h{h}.d{d}.com"] = own = draw.beta(8 * share + 0.01, 8 * (1 - share) + 0.01)
            outcomes += [(f"h{h}.d{d}.com", int(draw.random() < own)) for _ in range(draw.integers(0, 30))]
    hosts = spark.createDataFrame([(h,) for h in truth], "host string")
    found = host_reputation.host_reputations(hosts, spark.createDataFrame(outcomes, "host string, good int")).collect()
    above = np.mean([truth[r.host] > r.upper for r in found])
    assert len(found) == len(truth) and above < 0.05
    assert np.mean([r.upper - r.expected for r in found if r.pages > 20]) < 0.2


def test_broken_pages_take_time_in_proportion():
    assert page_tree.parsed("super<wbr>long<br>line").blocks == [(0, "superlong line")]
    assert page_tree.parsed("a<p>b<!-- never > ends").blocks == [(0, "a"), (1, "b")]
    start = time.perf_counter()
    for source in ("<a " * 300_000, "<div>" * 60_000 + "</section>" * 60_000, "<i><div>" + "<b>" * 60_000 + "</i>" * 60_000):
        page_tree.parsed(source)
    assert time.perf_counter() - start < 20
