"""Web archives by a round trip, vector search against all products."""
import hashlib

from pyspark.sql import functions as F

from lifelens.llm.archives import read_archives, resolve_revisits, web_archives, write_archives
from lifelens.llm.nearest import top_matches


def test_archive_round_trip(spark, tmp_path):
    # Pages made up for the test; some hold what separates records.
    long = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a/ b\r\n", long), (5, None, long), (3, "u", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None), (7, "u", "\r\n\r\n\r\n"), (8, "u", "WARC/1.1\r\n\r\n")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        raw = (html or "").encode()
        assert got[i].digest == hashlib.sha1(raw).hexdigest()
        revisit = i in (1, 3)
        assert got[i].type == ("revisit" if revisit else "response") and bytes(got[i].payload) == (b"" if revisit else raw)
        assert not revisit or got[i].refers_to_id == got[5].record_id
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert resolve_revisits(none).count() == 0


def test_top_matches(spark):
    rows = [(i, [float((i * j * 7919) % 23 - 11) / 8 for j in range(1, 9)]) for i in range(40)]
    rows += [(40, None), (41, []), (42, [1.0] * 7 + [None]), (43, [1.0] * 7 + [float("nan")]), (44, [float("inf")] * 8), (45, [1.0, 2.0]), (46, rows[3][1]), (47, rows[3][1])]
    v = {i: [int(1024 * x // 1) for x in e] for i, e in rows if i < 40 or i > 45}
    want = set()
    for q in (i for i in v if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(v[q], v[i])), i) for i in v if i != q)[:10]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in top_matches(frame, F.col("vec_id") % 10 == 0).collect()} == want
    assert top_matches(frame.where("vec_id > 99"), F.lit(True)).count() == 0


def test_repeated_pages_give_one_record_each(spark, tmp_path):
    page = "<p>" + "made up for the test " * 60
    rows = [(5, "http://a", page), (5, "http://a", page), (1, "http://b", page), (2, "http://c", "short"), (None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    out = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in web_archives(spark, str(tmp_path)).collect())
    assert out == [(0, "response", None), (1, "revisit", 5), (2, "response", None), (5, "response", None), (5, "response", None)]
