import random

from pyspark.sql import functions as F

from tripflow.llm import web_archive

PAGES = [
    (4, "http://www.b.org/x", "<p>one</p>"), (2, "https://b.org/x", "<p>one</p>"), (9, "http://a.com:8080/?q=1", "<p>one</p>"),
    (5, None, None), (6, "http://a.com/two words\r\nWARC-Type: fake", ""), (7, "http://a.com/", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"),
    (2, "https://b.org/x", "<p>one</p>"), (None, "http://[broken", "<p>one</p>"), (8, "http://b.org/x", "long " * 100_000),
]


def archived(spark, tmp_path, rows, least=0):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds("page_id"))
    web_archive.write_archives(pages.withColumn("payload_digest", F.lit("clash")), f"{tmp_path}/warc", least)
    return web_archive.capture_index(web_archive.capture_runs(spark, f"{tmp_path}/warc")).collect()


def test_round_trip_and_order(spark, tmp_path):
    got = archived(spark, tmp_path, PAGES)
    payloads = [(i, (h or "").encode()) for i, _, h in PAGES]
    first = {}
    for i, p in sorted((x for x in payloads if x[0] is not None)):
        first.setdefault(p, i)
    want = [(i, len(p), web_archive.digest(p), "response" if i in (None, first[p]) else "revisit", None if i in (None, first[p]) else first[p])
            for i, p in payloads]
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=repr) == sorted(want, key=repr)
    keys = [(r.url_key, r.captured_at, r.page_id is None, r.page_id or 0) for r in got]
    assert keys == sorted(keys)
    assert [r.page_id for r in got if r.url_key == "org,b)/x"] == [2, 2, 4, 8]


def test_small_payloads_are_not_revisited(spark, tmp_path):
    assert {r.record_type for r in archived(spark, tmp_path, PAGES[:5], least=11)} == {"response"}


def test_no_pages(spark, tmp_path):
    assert archived(spark, tmp_path, PAGES[:0]) == []


def test_merge_equals_sorting():
    rng = random.Random(6)
    for count in range(12):
        runs = [[(rng.choice("abc"), str(rng.randrange(9)), rng.choice([None, 1, 2]), "", 0, "", None, str(i), j)
                 for j in range(rng.randrange(9))] for i in range(count)]
        runs = [sorted(r, key=web_archive._order) for r in runs]
        assert list(web_archive.merge_runs(runs)) == sorted(sum(runs, []), key=web_archive._order)


def test_large_page_ids(spark, tmp_path):
    ids = [2**62, 3 * 10**11, -5, 7]
    spark.createDataFrame([(i, f"http://a.b/{i}", f"<p>{i}") for i in ids], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = web_archive.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(r.page_id for r in got) == sorted(ids) and len({len(r.captured_at) for r in got}) == 1
