"""Jobs on web pages and the whole pipeline."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import numpy as np
from pyspark.sql import functions as F

from cellwatch.llm import main_text, url_cascade, warc


def test_cascade_is_exact_for_its_universe(spark):
    keys = [f"site{k}.example" for k in range(3000)]
    frame = lambda found: spark.createDataFrame([(k,) for k in found], "key string")
    cascade = url_cascade.build_cascade(frame(keys[::7]), frame([*keys, None]))
    hashes = frame(keys).select("key", *url_cascade.key_hashes(F.col("key"))).toPandas()
    listed = cascade.contains(hashes["h1"].to_numpy(), hashes["h2"].to_numpy())
    assert set(hashes["key"][listed]) == set(keys[::7])


def test_longest_rule_decides(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en", "http://x.com/de/", "http://x.com", "http://bad.com/fr", "none", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_cascade.judge_urls(pages, rules, spark.createDataFrame([("bad.com",)], "key string"))
    assert sorted(map(tuple, judged.collect()), key=str) == [
        (0, "a.example.org", "/es/1", "example.org/es/", "block"),
        (1, "example.org", "/en", "org/", "allow"),
        (2, "x.com", "/de/", "com/de/", "block"),
        (3, "x.com", "", None, "allow"),
        (4, "bad.com", "/fr", None, "block"),
        (5, "", "", None, "allow"),
        (6, "", "", None, "allow"),
    ]


def test_archives_round_trip(spark):
    table = [(4, "u", "<p>é</p>"), (2, "u", "<p>é</p>"), (2, "u", "<p>é</p>"), (3, None, None), (5, "v", ""), (None, "w\r\nx: y", "z" * 100_000)]
    got = warc.archive_round_trip(spark.createDataFrame(table, "page_id long, url string, html string")).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in got) == sorted(
        (str(i), len((t or "").encode()), digest(t)) for i, _, t in table
    )
    assert sorted((str(r.page_id), r.refers_to) for r in got if r.record_type == "revisit") == [("2", 2), ("4", 2), ("5", 3)]


def test_archives_keep_large_ids_beside_missing_ones(spark):
    large = 2**60
    rows = [(large + 3, "u", "same"), (large + 1, "u", "same"), (None, "u", "same"), (None, "u", "other"), (large + 5, "u", "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = [(r.page_id, r.record_type, r.refers_to) for r in warc.archive_round_trip(pages).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (large + 3, "revisit", large + 1),
            (large + 1, "response", None),
            (None, "revisit", large + 1),
            (None, "response", None),
            (large + 5, "response", None),
        ],
        key=str,
    )


def test_any_gzip_layout_is_split_into_records():
    records = [warc.format_record("http://a", f"urn:{k}", b"x" * k) for k in (0, 5, 3_000_000)]
    whole, members = gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))
    for data in (whole, members):
        assert list(warc.split_records(warc.inflate(io.BytesIO(data)))) == records


def test_main_text_leaves_the_rest_of_the_page_out():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>site</header><nav><ul><li>menu</ul></nav>
    <!-- no --><div class="ad">buy</div><article><h1>Title</h1><p><b>On<i>e</i> &amp;<br>two<p>three <script>var a="</p>";</script></p>
    <div class='comments'><p>me too</p></div></article><footer>&copy;</footer></body>"""
    assert main_text.main_text(page) == "Title One & two three"
    assert main_text.main_text(None) == main_text.main_text("<nav>x</nav>") == ""
    assert main_text.main_text("plain <b>te</b>xt") == "plain text"


def test_branches_that_repeat_on_a_site_are_removed(spark):
    page = "<body><div class='x1'>All rights kept</div><div class='x2'><p>Story {0}, told {0} times</p></div></body>".format
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", page(k)) for k in range(30)], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert texts == {k: f"Story {k}, told {k} times" for k in range(30)}


def test_repeated_words_above_an_article_leave_it_in_place(spark):
    page = "<body>Skip to content<div class='x1'>Follow us<p class='k{0}'>here</p></div><div class='x2'>All rights kept<p>Story {0}</p></div></body>".format
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", page(k)) for k in range(30)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {k: f"Story {k}" for k in range(30)}


def test_a_heading_that_all_articles_share_stays(spark):
    page = "<body><div class='x1'>All rights kept</div><article><h2>Ingredients</h2><p>Story {0}</p><div class='x3'>Share this</div></article></body>"
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", page.format(k)) for k in range(30)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {k: f"Ingredients Story {k}" for k in range(30)}


def test_copies_of_a_page_do_not_make_its_article_a_menu(spark):
    page = "<body><div class='x1'>All rights kept</div><div class='x2'><p>{}</p></div></body>".format
    told = ["Page not found" if k % 10 else f"Story {k}" for k in range(300)]
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", page(t)) for k, t in enumerate(told)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == dict(enumerate(told))


def test_pipeline_packs_what_it_keeps(spark, small):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, small).toPandas()
    ids = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    assert 0.5 * len(ids) < packed["doc_id"].nunique() < len(ids)
    assert np.all(packed.groupby("sequence_id")["length"].sum() <= 2048)
