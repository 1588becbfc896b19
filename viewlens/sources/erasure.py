"""Removal of given boxes from raw uploads, whatever else the uploads hold."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.sources.documents import _JSON, _json_text

#: A box id in any text. Looking ahead finds ids that overlap too.
BOX_ID = "(?=([0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}))"
HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def _without(body: str, boxes: set[str]) -> str | None:
    """The upload without the boxes' events, or None if it names one of the boxes elsewhere."""

    def erased(event: object) -> bool:
        box = dict(event).get("mac") if isinstance(event, tuple) else None
        return isinstance(box, str) and box in boxes

    def others(events: object) -> object:
        return [e for e in events if not erased(e)] if isinstance(events, list) else events

    try:
        top = _JSON.decode(body)
        top = tuple((key, others(value)) for key, value in top) if isinstance(top, tuple) else others(top)
        # Half of a surrogate pair can only be written as an escape.
        body = HALF_CHARACTER.sub(lambda c: f"\\u{ord(c[0]):04x}", _json_text(top))
    except (ValueError, RecursionError):
        pass  # can't be edited, so it goes if it names a box
    return None if any(box in body for box in boxes) else body


def erase_from_uploads(documents: DataFrame, boxes: DataFrame) -> DataFrame:
    """`documents` (doc_id, file_name, body) without the events of `boxes` (mac).

    Events leave the arrays under top-level keys and bare top-level arrays; all else that an
    upload holds stays, as compact JSON. An upload that still names an erased box, in another
    place or because it is cut off or nested too deeply to edit, is removed whole. Uploads that
    name none of the boxes stay as they are, byte for byte. Box ids are six pairs of hex digits,
    written without JSON escapes.

    Box ids found in the texts are joined with the erased ones, so that a task only gets the few
    that its own uploads name, however many boxes are erased.
    """
    named = documents.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("body", F.lit(BOX_ID), 1))).alias("mac"))
    hits = named.join(boxes.select("mac").distinct(), "mac").groupBy("doc_id").agg(F.collect_list("mac").alias("erased"))

    def erase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("body"), batch.column("erased"), strict=True)
            bodies = [body.as_py() if not boxes.is_valid else _without(body.as_py(), set(boxes.as_py())) for body, boxes in rows]
            kept = pa.array([new is not None or not old.is_valid for new, old in zip(bodies, batch.column("body"), strict=True)], pa.bool_())
            out = [batch.column("doc_id"), batch.column("file_name"), pa.array(bodies, pa.string())]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "file_name", "body"]).filter(kept)

    joined = documents.select("doc_id", "file_name", "body").join(hits, "doc_id", "left")
    return joined.mapInArrow(erase, "doc_id long, file_name string, body string")
