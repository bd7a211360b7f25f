"""WARC round trips with damage, and exact search against brute force."""

import gzip
import math
import pickle
import random

import numpy as np
from pyspark.sql import functions as F

from skytrail.llm import m_tree, warc


def test_archives_return_every_page(spark, scratch):
    html = ["<p>a</p>", "<p>b</p>", None, "", "<p>a</p>", "é" * 40_000, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "<p>a</p>"]
    pages = spark.createDataFrame([(i + 3, None if i == 1 else "http://x/ y\n", h, "t") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{scratch}/warc")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/warc", with_payload=True).collect()}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        r, first = found[f"<urn:page:{i + 3}>"], [x or "" for x in html].index(h or "")
        data = (h or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.digest(data))
        assert r.record_type == ("response" if first == i else "revisit")
        assert r.refers_to == (None if first == i else f"<urn:page:{first + 3}>")
        assert bytes(r.payload) == (data if first == i else b"")
    warc.write_archives(pages, f"{scratch}/large", min_revisit_bytes=9)
    assert {r.record_type for r in warc.read_archives(spark, f"{scratch}/large").collect()} == {"response"}
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_salvage_recovers_what_lies_behind_damage():
    # Deliberately corrupted archives, made up for the test.
    members = [warc.record(str(i), "u", bytes([65 + i]) * 500, None, "d") for i in range(6)]
    for join in (b"".join, lambda parts: b"".join(map(gzip.decompress, parts))):
        whole = join(members)
        assert [f.problem for f in warc.salvage(whole)] == [None] * 6
        sizes = [len(join([m])) for m in members]
        start = sum(sizes[:2])
        broken = bytearray(whole)
        broken[start + sizes[2] // 2] ^= 0xFF
        found = list(warc.salvage(bytes(broken)))
        good = [f.headers["warc-record-id"] for f in found if f.problem is None]
        gaps = [(f.offset, f.length) for f in found if f.problem]
        assert good == [f"<urn:page:{i}>" for i in (0, 1, 3, 4, 5)] and gaps == [(start, sizes[2])]
        cut = list(warc.salvage(b"junk" + whole[: -sizes[5] // 2]))
        assert [f.problem is None for f in cut] == [False] + [True] * 5 + [False]
        assert sum(f.length for f in cut) == len(whole[: -sizes[5] // 2]) + 4


def test_salvage_keeps_what_a_damaged_member_gave():
    # Deliberately corrupted archives, made up for the test: all records in a single member.
    rng = random.Random(4)
    plain = [gzip.decompress(warc.record(str(i), "u", rng.randbytes(9000).hex().encode(), None, "d")) for i in range(20)]
    whole = gzip.compress(b"".join(plain))
    after = warc.record("after", "u", b"x", None, "d")
    broken = bytearray(whole)
    broken[len(whole) // 2] ^= 0xFF
    for data, last in ((whole[: len(whole) // 2], []), (bytes(broken) + after, ["<urn:page:after>"])):
        found = list(warc.salvage(data))
        good = [f.headers["warc-record-id"] for f in found if f.problem is None]
        assert good[:9] == [f"<urn:page:{i}>" for i in range(9)] and good[len(good) - len(last) :] == last
        assert len(good) == len(set(good)) and any(f.problem for f in found)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    vectors = [[rng.gauss(i % 5, 1) for _ in range(6)] for i in range(900)]
    vectors += [vectors[0]] * 150 + [[0.0] * 6, None, [None, 1.0, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6]
    rows = list(enumerate(vectors)) + [(None, vectors[1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("x"))
    monkeypatch.setattr(m_tree, "TREE_ROWS", 300)
    monkeypatch.setattr(m_tree, "QUERY_ROWS", 20)
    found = {}
    for r in m_tree.largest_products(table, F.col("vec_id") % 20 == 0, k=7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.floor(np.array(vectors[:1051], np.float32).astype(float) * 1024)
    assert sorted(found) == list(range(0, 1051, 20))
    for q, got in found.items():
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1051), -scores)).tolist() if i != q][:7]
        assert sorted(got) == [(n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert m_tree.largest_products(table.limit(0), F.lit(True)).count() == 0
    few = m_tree.largest_products(table.where("vec_id < 3"), F.lit(True)).collect()
    assert len(few) == 6
    assert m_tree.largest_products(table, F.lit(False)).count() == 0


def test_trees_are_built_once_for_all_queries(spark, scratch, monkeypatch):
    monkeypatch.setattr(m_tree, "TREE_ROWS", 100)
    monkeypatch.setattr(m_tree, "QUERY_ROWS", 50)
    monkeypatch.setattr(m_tree, "fresh_folder", lambda spark, name: f"{scratch}/{name}")
    table = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    assert m_tree.largest_products(table, F.lit(True), k=3).count() == 1200
    trees = [pickle.loads(r.tree) for r in spark.read.parquet(f"{scratch}/largest-products/trees").collect()]
    assert len(trees) == 5 and sorted(i for tree in trees for i in tree.ids) == list(range(400))


def test_uneven_vectors_and_repeated_ids(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [0.5, 9.0]), (2, []), (3, [3.0]), (4, [0.0, 1.0, 5.0]), (4, [0.0, 1.0, 5.0]), (5, [-1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = m_tree.largest_products(table, F.col("vec_id") < 3, k=3, scale=1).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 3), (1, 2, 4, 2), (1, 3, 2, 0), (2, 1, 1, 0), (2, 2, 3, 0), (2, 3, 4, 0)]
    empty = m_tree.largest_products(spark.createDataFrame([(1, []), (2, [])], table.schema), F.lit(True)).collect()
    assert sorted(map(tuple, empty)) == [(1, 1, 2, 0), (2, 1, 1, 0)]
