"""Boxes leave uploads and tables, and nothing else does. All uploads are made up for the test."""

import json
from viewlens.sources.erasure import erase_from_uploads
from viewlens.sources.tables import EVENT_DOCUMENTS_SCHEMA

GONE, STAYS = "aa:bb:cc:dd:ee:01", "aa:bb:cc:dd:ee:02"


def erased(spark, *bodies):
    uploads = spark.createDataFrame([(i, f"f{i}", b) for i, b in enumerate(bodies)], EVENT_DOCUMENTS_SCHEMA)
    boxes = spark.createDataFrame([(GONE,), (GONE,), (None,)], "mac string")
    found = {r.doc_id: r.body for r in erase_from_uploads(uploads, boxes).collect()}
    return [found.get(i, "removed") for i in range(len(bodies))]


def test_events_leave_arrays_and_all_else_stays(spark):
    body = f'{{"a": [{{"mac": "{GONE}"}}, {{"mac": "{STAYS}", "ts": 1.50, "x": {{"y": [1]}}}}, null, {{"mac": null}}, {{"mac": ["{STAYS}"]}}], "b": "text é"}}'
    bare = f'[{{"mac": "{GONE}"}}, {{"mac": "{STAYS}", "chname": "\\ud800"}}]'
    one, two = erased(spark, body, bare)
    expected = json.loads(body)
    del expected["a"][0]
    assert json.loads(one) == expected and "1.50" in one
    assert json.loads(two) == json.loads(bare)[1:]


def test_uploads_that_still_name_a_box_are_removed(spark):
    elsewhere = f'{{"note": "{GONE}", "a": [{{"mac": "{STAYS}"}}]}}'
    cut_off = f'{{"a": [{{"mac": "{GONE}"}}, {{"mac": "{STAYS}"'
    deep = f'{{"a": [{{"mac": "{GONE}", "x": {"[" * 100_000 + "]" * 100_000}}}]}}'
    assert erased(spark, elsewhere, cut_off, deep) == ["removed"] * 3


def test_uploads_without_the_box_stay_as_they_are(spark):
    bodies = [f'{{ "a" : [ {{"mac": "{STAYS}"}} ] }}', f'{{"a": [{{"mac": "{STAYS}"', "", None, "{}"]
    assert erased(spark, *bodies) == bodies
