"""Streaming jobs survive a stop and restart without loss or duplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from privara.operators import keys as K
from privara.session import new_run_dir
from privara.sources import landing as L
from privara.streaming import events as SE
from privara.streaming import landing as SL

T0 = dt.datetime(2025, 3, 1, 9, 0)


def _deliver(spark, rows, schema, folder, staging):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    for st in fs.listStatus(src):
        name = st.getPath().getName()
        if name.endswith(".parquet"):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{folder}/{staging.rsplit('/', 1)[1]}-{name}"))


# Made-up landing deliveries: file a arrives twice, file b once, split over two waves.
WAVE1 = [
    ("landing/a.csv", T0, 1, "ID,NAME_,EMAIL"),
    ("landing/a.csv", T0, 2, "1,Ann,a@example.com"),
    ("landing/a.csv", T0, 3, "2,Bob,"),
]
WAVE2 = [
    ("landing/a.csv", T0 + dt.timedelta(days=1), 1, "ID,NAME_,EMAIL"),
    ("landing/a.csv", T0 + dt.timedelta(days=1), 2, "1,Ann,a@example.com"),
    ("landing/a.csv", T0 + dt.timedelta(days=1), 3, "2,Bob,"),
    ("landing/b.csv", T0 + dt.timedelta(days=1), 1, "EMAIL;ID"),
    ("landing/b.csv", T0 + dt.timedelta(days=1), 2, "c@example.com;1"),
    ("landing/b.csv", T0 + dt.timedelta(days=1), 3, "x;"),
    ("landing/b.csv", T0 + dt.timedelta(days=1), 4, "broken"),
]


def test_ingest_and_protect_restart(spark):
    base = new_run_dir(spark, "test_stream_landing")
    watched = f"{base}/watched"
    for i, wave in enumerate([WAVE1, WAVE2]):
        _deliver(spark, wave, L.LINE_SCHEMA, watched, f"{base}/staging{i}")
        q1 = SL.start_ingest(SL.landing_line_stream(spark, watched), f"{base}/raw", f"{base}/bad", f"{base}/log",
                             f"{base}/ck1", available_now=True)
        q1.awaitTermination()
        q2 = SL.start_protect(SL.landing_line_stream(spark, watched), f"{base}/prot", f"{base}/bad2", f"{base}/log2",
                              f"{base}/keys", f"{base}/ck2", available_now=True)
        q2.awaitTermination()
    raw = SL.read_batches(spark, f"{base}/raw")
    got = sorted((r["source_file"], r["line_no"], r["ID"], r["EMAIL"]) for r in raw.collect())
    assert got == [
        ("landing/a.csv", 2, 1, "a@example.com"),
        ("landing/a.csv", 3, 2, None),
        ("landing/b.csv", 2, 1, "c@example.com"),
        ("landing/b.csv", 3, None, "x"),
    ]
    prot = SL.read_batches(spark, f"{base}/prot")
    assert prot.count() == 3
    keys = K.read_key_table(spark, f"{base}/keys")
    assert sorted(r["ID"] for r in keys.collect()) == [1, 2]


def test_event_dedupe_restart(spark):
    base = new_run_dir(spark, "test_stream_events")
    watched = f"{base}/watched"
    cols = [f.name for f in SE.EVENT_SCHEMA.fields]

    def ev(eid, minutes, sid=7):
        t = T0 + dt.timedelta(minutes=minutes)
        return (eid, sid, t - dt.timedelta(days=30), t, "login", None, "web", None, None, None)

    waves = [[ev(1, 0), ev(1, 0), ev(2, 1)], [ev(2, 1), ev(3, 2), ev(4, 3, None), ev(5, -5 * 24 * 60)], [ev(5, -5 * 24 * 60), ev(1, 0)]]
    for i, rows in enumerate(waves):
        _deliver(spark, rows, SE.EVENT_SCHEMA, watched, f"{base}/staging{i}")
        SE.start_dedupe(SE.event_stream(spark, watched), f"{base}/out", f"{base}/ck", available_now=True).awaitTermination()
        SE.start_pseudonymize(SE.event_stream(spark, watched), f"{base}/pseudo", f"{base}/ck2", "s",
                              available_now=True).awaitTermination()
    out = SE.read_events(spark, f"{base}/out")
    assert out.columns == cols
    assert sorted(r["event_id"] for r in out.collect()) == [1, 2, 3, 4, 5]  # 5 arrived five days out of order
    pseudo = SE.read_events(spark, f"{base}/pseudo")
    assert sorted(r["event_id"] for r in pseudo.collect()) == [1, 2, 3, 4, 5]
    assert pseudo.where(F.col("event_id") == 4).first()["subject_pseudo_id"] is None


def test_a_long_backlog_makes_few_files(spark, sf001):
    base = new_run_dir(spark, "test_event_files")
    events = spark.read.schema(SE.EVENT_SCHEMA).parquet(f"{sf001}/account_events.parquet")
    write = SE.new_event_writer(f"{base}/out")
    write(events.where("event_id % 3 = 0").repartition(8), 0)
    for _ in range(2):  # the second batch is replayed after a stop
        write(events.repartition(8), 1)
    assert len(SE.read_events(spark, f"{base}/out").inputFiles()) < 2 * 40
    assert SE.read_events(spark, f"{base}/out").exceptAll(events.dropDuplicates(["event_id"])).count() == 0
    assert SE.read_events(spark, f"{base}/out").count() == events.select("event_id").distinct().count()


def test_permitted_events_heed_requests_made_meanwhile(spark):
    base = new_run_dir(spark, "test_stream_permitted")
    # Made-up events (event, subject, hours after the start); subject 1 objects at hour 5, subject 2 at hour 1.
    event = lambda n, subject, hour: (n, subject, T0, T0 + dt.timedelta(hours=hour), "login", 1.0, "web", "ip", "device", "note")
    request = lambda subject, hour, status: (subject, "objection", status, T0 + dt.timedelta(hours=hour))
    waves = [[event(1, 1, 0), event(2, 2, 0), event(3, None, 2)], [event(1, 1, 0), event(4, 1, 5), event(5, 2, 4), event(6, 3, 6)]]
    made = [[request(3, 0, "rejected")], [request(3, 0, "rejected"), request(1, 5, "open"), request(1, 9, "open"), request(2, 1, "done")]]
    for i, (wave, requests) in enumerate(zip(waves, made, strict=True)):
        _deliver(spark, wave, SE.EVENT_SCHEMA, f"{base}/watched", f"{base}/staging{i}")
        now = spark.createDataFrame(requests, "ID bigint, request_type string, status string, received_at timestamp_ntz")
        SE.start_permitted(SE.event_stream(spark, f"{base}/watched"), f"{base}/feed", f"{base}/ck", "made-up secret", lambda now=now: now,
                           available_now=True).awaitTermination()
    rows = SE.read_events(spark, f"{base}/feed").collect()
    assert sorted(r["event_id"] for r in rows) == [1, 2, 3, 6]
    assert [r["event_id"] for r in rows if r["subject_pseudo_id"] is None] == [3]
    assert "note" not in rows[0].asDict()
