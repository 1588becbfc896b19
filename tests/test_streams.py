"""Streams over landed files. The uploads are made up for the tests."""

from viewlens.session import run_dir
from viewlens.sources.tables import EVENT_DOCUMENTS_SCHEMA
from viewlens.streaming import jobs


def test_waiting_uploads_share_a_batch_and_a_restart_repeats_none(spark):
    root = run_dir(spark, "stream-test")

    def land(*ids):
        for i in ids:
            body = '{"k": [{"mac": "a"}, {"mac": "b"}]}'
            spark.createDataFrame([(i, f"{i}.json", body)], EVENT_DOCUMENTS_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/{i:03d}")

    land(1, 2, 3, 4)
    assert jobs.stream_ingest_documents(spark, f"{root}/landing", f"{root}/out").count() == 8
    land(5, 6)
    events = jobs.stream_ingest_documents(spark, f"{root}/landing", f"{root}/out")
    assert sorted(r.doc_id for r in events.collect()) == sorted([1, 2, 3, 4, 5, 6] * 2)
    assert spark.read.parquet(f"{root}/out/events").select("batch").distinct().count() == 2
