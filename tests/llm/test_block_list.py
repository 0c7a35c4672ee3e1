"""Domains put on the block list by their names."""

from __future__ import annotations

from cellwatch.llm import url_cascade


def test_a_word_in_any_label_lists_the_domain(spark):
    hosts = ["www.casino.com", "a.b.Cheap-Pills.example.co.uk", "www.example.com", "spam.example.org", ""]
    pages = spark.createDataFrame([(k, f"http://{h}/x") for k, h in enumerate(hosts)] + [(5, None)], "page_id long, url string")
    listed = url_cascade.domains_with_words(pages, ["casino", "pills", "spam"])
    assert sorted(r.key for r in listed.collect()) == ["casino.com", "cheap-pills.example.co.uk", "spam.example.org"]
    verdicts = {r.page_id: r.verdict for r in url_cascade.judge_urls(pages, {"org/": "allow"}, listed).collect()}
    assert verdicts == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}
