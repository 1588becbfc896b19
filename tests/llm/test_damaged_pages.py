"""One damaged page must not end the extraction of all. The pages are damaged on purpose for the test."""

from viewlens.llm.html_text import extract_main_text, main_text


def test_character_references_with_endless_numbers():
    assert main_text(f"<p>a &#{'9' * 5000}; b &#{'0' * 5000}65; c &#00000066;</p>") == "a \ufffd b A c B"


def test_bytes_that_are_no_text(spark):
    pages = spark.sql("select 1L page_id, 'http://a.example/' url, cast(unhex('3C703E6F6B20FF3C2F703E') as string) html")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, "http://a.example/", "ok \ufffd", 4)]
