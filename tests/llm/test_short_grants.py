"""Licence grants of a few words, without any general word such as 'license'. All are made up for the test."""

from viewlens.llm.licenses import detect_licenses, license_summary

GRANTS = {
    "The code is released under GPL v3": "gpl-3.0",
    "available under Apache 2.0": "apache-2.0",
    "distributed under CC0": "cc0",
    "published under the Expat": "mit",
    "provided under libpng": "zlib",
    "shared under CC Attribution": "cc-by",
    "not to be copied without prior written permission": "reserved",
    "a text that grants nothing": "",
}


def test_short_grants_are_found(spark):
    docs = spark.createDataFrame(list(enumerate(GRANTS)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_summary(detect_licenses(docs)).collect()}
    assert [got[i].labels for i in range(len(GRANTS))] == list(GRANTS.values())
    assert all((got[i].score > 0) == bool(label) for i, label in enumerate(GRANTS.values()))
