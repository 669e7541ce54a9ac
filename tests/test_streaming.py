"""Topic codec, change filter and checkpointed streams."""

from __future__ import annotations

import datetime as _dt
import os
import random

from pyspark.sql import functions as F

from transitlake.operators import marts
from transitlake.operators.live import stage_live_departures
from transitlake.plans import jobs
from transitlake.streaming import changes, codec, landing, refresh

from rows import BASE_EPOCH, LIVE_DDL, live_df, live_row


def test_encode_decode_round_trip(spark):
    rows = [live_row("a", BASE_EPOCH, 5), live_row("b", None, None, trip=None, real=None)]
    rows[1] = rows[1][:3] + ("Łąkowa – São Lorenzo",) + rows[1][4:]
    src = live_df(spark, rows)
    enc = codec.encode_events(src)
    keys = sorted(r["key"] for r in enc.collect())
    assert keys == ["BART:1_BART:50000_", "BART:1_BART:50000_BART:t1"]
    assert '"delay_seconds":null' in [r["value"] for r in enc.collect() if r["key"].endswith("_")][0]
    dec = codec.decode_events(enc).drop("id")
    expected = src.select(*codec.MESSAGE_NAMES).withColumn(
        "is_real_time", F.coalesce("is_real_time", F.lit(False)))
    assert sorted(dec.collect()) == sorted(expected.collect())


def test_decode_rejects_non_objects(spark):
    # Records made up for the test: one valid object, a JSON list and junk text.
    recs = spark.createDataFrame([("k", '{"global_stop_id": "s", "global_route_id": "r", '
                                        '"scheduled_departure_time": 5}'),
                                  ("k", "[1, 2]"), ("k", "not json")], "key string, value string")
    dec = codec.decode_events(recs).collect()
    assert len(dec) == 1
    import hashlib
    assert dec[0]["id"] == hashlib.md5(b"s_r_5").hexdigest()
    assert dec[0]["is_real_time"] is False
    assert codec.rejected_records(recs).count() == 2


def _changes_rows(preds):
    out = []
    for i, p in enumerate(preds):
        ts = _dt.datetime(2026, 3, 2, 8, i)
        out.append(live_row(f"c{i}", BASE_EPOCH, 0, actual=p, consumed=ts,
                            timestamp=ts.isoformat() + ("Z" if i % 2 else "")))
    return out


def test_change_filter_batch(spark):
    a, b = BASE_EPOCH, BASE_EPOCH + 60
    got = changes.prediction_changes_batch(live_df(spark, _changes_rows([None, a, a, b, a]))) \
        .orderBy("consumed_at").collect()
    assert [r["departure_time"] for r in got] == [a, b, a]


def test_change_filter_stream_across_batches_and_restart(spark, scratch):
    a, b = BASE_EPOCH, BASE_EPOCH + 60
    rows = _changes_rows([a, a, b, a, a, b])
    src = os.path.join(scratch, "landing")
    schema = live_df(spark, rows[:1]).schema
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        changes.write_change_log(stream, out, ckpt)

    live_df(spark, rows[:2]).coalesce(1).write.mode("append").parquet(src)
    live_df(spark, rows[2:4]).coalesce(1).write.mode("append").parquet(src)
    run()
    live_df(spark, rows[4:]).coalesce(1).write.mode("append").parquet(src)
    run()  # restarted from the checkpoint
    result = changes.changes_from_log(spark.read.parquet(out))
    got = [r["departure_time"] for r in result.orderBy("consumed_at").collect()]
    assert got == [a, b, a, b]


def test_change_filter_stream_with_late_message(spark, scratch):
    # A message observed before the others of its key arrives in a later batch:
    # it is inserted in place and its successor's verdict is retracted.
    a, b = BASE_EPOCH, BASE_EPOCH + 60
    early = live_row("late", BASE_EPOCH, 0, actual=a, consumed=_dt.datetime(2026, 3, 2, 9, 0),
                     timestamp="2026-03-02T07:00:00")
    rows = _changes_rows([a, b]) + [early]
    src = os.path.join(scratch, "landing")
    schema = live_df(spark, rows[:1]).schema
    live_df(spark, rows[:2]).coalesce(1).write.mode("append").parquet(src)
    live_df(spark, rows[2:]).coalesce(1).write.mode("append").parquet(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    changes.write_change_log(stream, out, ckpt)
    got = changes.changes_from_log(spark.read.parquet(out))
    expected = changes.prediction_changes_batch(live_df(spark, rows))
    assert sorted(got.collect()) == sorted(expected.collect())
    assert {r["id"] for r in got.collect()} == {"late", "c1"}


def test_land_stream_exactly_once_after_restart(spark, scratch):
    rows = [live_row(f"l{i}", BASE_EPOCH + i, i) for i in range(6)]
    topic = os.path.join(scratch, "topic")
    src = live_df(spark, rows)
    landing.write_topic_files(codec.encode_events(src.limit(3)).coalesce(1), topic)
    # A record that is not a JSON object, made up for the test.
    spark.createDataFrame([("k", "garbage")], "key string, value string") \
        .write.mode("append").json(topic)

    def run():
        recs = landing.read_topic_files(spark, topic, max_files=1)
        for q in landing.land_stream(recs, os.path.join(scratch, "landed"),
                                     os.path.join(scratch, "rejects"),
                                     os.path.join(scratch, "ckpt")):
            q.awaitTermination()

    run()
    landing.write_topic_files(
        codec.encode_events(src.join(src.limit(3).select("id"), "id", "left_anti")).coalesce(1),
        topic)
    run()
    run()
    landed = spark.read.parquet(os.path.join(scratch, "landed"))
    assert landed.count() == 6 and landed.select("id").distinct().count() == 6
    assert spark.read.parquet(os.path.join(scratch, "rejects")).count() == 1
    assert landed.filter(F.col("load_date") != F.to_date("consumed_at")).count() == 0


def test_streaming_refresh_equals_batch_with_late_events(spark, scratch):
    day = 1772409600
    rows = []
    for i in range(40):
        consumed = _dt.datetime(2026, 3, 2, 1, 0) + _dt.timedelta(minutes=10 * i)
        rows.append(live_row(f"r{i % 30}", day + 3600 * (i % 6) + 37 * i, (i * 53) % 700 - 200,
                             stop=f"S{i % 2}", consumed=consumed))
    # A late event for an hour that already has rows, and a revision of r3.
    rows.append(live_row("late", day + 3600 + 5, 900, consumed=_dt.datetime(2026, 3, 2, 9, 0)))
    rows.append(live_row("r3", day + 3600 * 3 + 111, -30, consumed=_dt.datetime(2026, 3, 2, 9, 1)))
    landing_dir = os.path.join(scratch, "landing")
    for part in (rows[:15], rows[15:30], rows[30:]):
        live_df(spark, part).coalesce(1).write.mode("append").parquet(landing_dir)
    schema = spark.createDataFrame([], LIVE_DDL).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing_dir)
    root = os.path.join(scratch, "marts")
    refresh.refresh_marts(stream, root, os.path.join(scratch, "ckpt")).awaitTermination()
    staged = stage_live_departures(live_df(spark, rows))
    expected = marts.reliability_metrics(staged)
    got = refresh.read_mart(spark, root, "reliability").select(*expected.columns)
    assert sorted(got.collect()) == sorted(expected.collect())
    exp_dem = marts.demand_metrics(staged)
    got_dem = refresh.read_mart(spark, root, "demand").select(*exp_dem.columns)
    assert sorted(got_dem.collect()) == sorted(exp_dem.collect())


def _brute_force_changes(rows):
    """Sort each key's messages and compare every prediction with the one before."""
    def instant(text):
        if text is None:
            return None
        return _dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)

    def nulls_first(v):
        return (0, 0) if v is None else (1, v)

    by_key = {}
    for r in rows:
        by_key.setdefault((r["global_stop_id"], r["trip_search_key"]), []).append(r)
    out = []
    for msgs in by_key.values():
        msgs.sort(key=lambda r: (nulls_first(instant(r["timestamp"])),
                                 nulls_first(r["consumed_at"]), nulls_first(r["id"]),
                                 nulls_first(r["departure_time"])))
        prev = None
        for r in msgs:
            if r["departure_time"] != prev:
                out.append((r["id"], r["departure_time"]))
            prev = r["departure_time"]
    return sorted(out, key=str)


def test_change_filter_batch_across_hours_and_null_keys(spark):
    a, b = BASE_EPOCH, BASE_EPOCH + 60
    rows = []
    start = _dt.datetime(2026, 3, 2, 7, 50)
    preds = [a, a, b, b, None, a, a, b, a, a, None, None, b]
    for i, p in enumerate(preds):
        ts = start + _dt.timedelta(minutes=7 * i)  # crosses several hour boundaries
        for trip in ("t1", None):
            rows.append(live_row(f"m{i}{trip}", BASE_EPOCH if p else None, 0, actual=p,
                                 consumed=ts, trip=trip,
                                 timestamp=ts.isoformat() + ("Z" if i % 3 else "")))
    # A message without a timestamp sorts first; a repeated message; an empty hour in between.
    early = live_row("early", BASE_EPOCH, 0, actual=b, consumed=start)
    rows.append((early[0], None) + early[2:])
    rows.append(rows[0])
    late = start + _dt.timedelta(hours=5)
    rows.append(live_row("after_gap", BASE_EPOCH, 0, actual=b, consumed=late,
                         timestamp=late.isoformat()))
    df = live_df(spark, rows)
    got = sorted(((r["id"], r["departure_time"])
                  for r in changes.prediction_changes_batch(df).collect()), key=str)
    assert got == _brute_force_changes([r.asDict() for r in df.collect()])


def test_change_filter_stream_splits_a_large_key_by_hour(spark, scratch):
    # Half of the messages have neither stop nor trip; they arrive in random order, some of them twice.
    rng = random.Random(3)
    start, rows = _dt.datetime(2026, 3, 2, 7, 0), []
    for i in range(160):
        ts = start + _dt.timedelta(minutes=rng.randrange(0, 400, 5))
        row = live_row(f"m{i}", BASE_EPOCH, 0, actual=rng.choice([None, BASE_EPOCH, BASE_EPOCH + 60]), consumed=ts,
                       trip=rng.choice(["t1", None]), timestamp=ts.isoformat())
        rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    df = live_df(spark, rows).withColumn("global_stop_id", F.when(F.col("trip_search_key").isNotNull(), F.col("global_stop_id")))
    parts = [rows[i::3] for i in range(3)]
    src, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for part in parts:
        live_df(spark, part).withColumn("global_stop_id", F.when(F.col("trip_search_key").isNotNull(), F.col("global_stop_id"))) \
            .coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    changes.write_change_log(stream, out, os.path.join(scratch, "ckpt"))
    log = spark.read.parquet(out)
    got = sorted(((r["id"], r["departure_time"]) for r in changes.changes_from_log(log).collect()), key=str)
    assert got == _brute_force_changes([r.asDict() for r in df.collect()])
    assert log.where("trip_search_key is null").select("hour").distinct().count() == 7


def test_refresh_moves_events_and_sees_unscheduled_predecessors(spark, scratch):
    from transitlake.operators import marts
    from transitlake.operators.live import stage_live_departures
    day = 86_400
    first = [live_row("a", BASE_EPOCH, 0), live_row("b", BASE_EPOCH + 600, 30), live_row("c", BASE_EPOCH + 1200, 0),
             live_row("n", None, 0, actual=BASE_EPOCH + 300)]  # unscheduled, but ahead of b
    moved = live_row("a", BASE_EPOCH + 5 * day, 0, consumed=_dt.datetime(2026, 3, 28))
    batches = [live_df(spark, first), live_df(spark, [moved]), live_df(spark, first[1:2])]
    for number, batch in enumerate(batches):
        refresh.refresh_batch(spark, batch, scratch, number)
    refresh.refresh_batch(spark, batches[-1], scratch, len(batches) - 1)  # replayed
    expected = marts.reliability_metrics(stage_live_departures(live_df(spark, [*first, moved])))
    got = refresh.read_mart(spark, scratch, "reliability").select(*expected.columns)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_many_keys_share_a_state(spark, scratch):
    rows = [live_row(f"k{i}", BASE_EPOCH, 0, trip=f"t{i}", consumed=_dt.datetime(2026, 3, 2, 8), timestamp="2026-03-02T08:00:00") for i in range(500)]
    place = live_df(spark, rows[:1]).columns.index("departure_time")
    rows = [(*r[:place], None if i % 3 else 2**60 + i, *r[place + 1:]) for i, r in enumerate(rows)]  # large numbers stay exact beside NULLs
    src = os.path.join(scratch, "landing")
    live_df(spark, rows).coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(LIVE_DDL).parquet(src)
    query = changes.write_change_log(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    states = max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"])
    assert 0 < states <= changes.KEY_GROUPS
    got = changes.changes_from_log(spark.read.parquet(os.path.join(scratch, "out")))
    assert sorted(got.collect()) == sorted(changes.prediction_changes_batch(live_df(spark, rows)).collect()) and got.count() == 167


def test_landing_splits_messages_of_one_instant(spark, scratch):
    rows = [live_row(f"m{i}", BASE_EPOCH, 0, consumed=_dt.datetime(2026, 3, 2, 8)) for i in range(400)]
    landed = live_df(spark, rows)
    stream = jobs.landing_stream(landed, os.path.join(scratch, "landing"), batches=2)
    files = spark.read.parquet(os.path.join(scratch, "landing")).groupBy(F.input_file_name()).count().collect()
    assert len(files) >= int(spark.conf.get("spark.sql.shuffle.partitions")) and max(r["count"] for r in files) < 200
    sizes = []
    query = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", os.path.join(scratch, "ckpt")) \
        .foreachBatch(lambda batch, number: sizes.append(batch.count())).start()
    query.awaitTermination()
    assert len(sizes) == 2 and sum(sizes) == 400


def test_revenue_follows_from_the_stored_hours(spark, scratch, monkeypatch):
    plans, revenue = [], marts.revenue_metrics
    monkeypatch.setattr(marts, "revenue_metrics", lambda hours: plans.append(hours._jdf.queryExecution().optimizedPlan().toString()) or revenue(hours))
    rows = [live_row(f"v{i}", BASE_EPOCH + 600 * i, 400 * (i % 2)) for i in range(300)]
    for number in range(2):
        refresh.refresh_batch(spark, live_df(spark, rows[number::2]), scratch, number)
    assert len(plans) == 2 and not any("Window" in p for p in plans)  # headways are worked out once
    expected = revenue(marts.reliability_metrics(stage_live_departures(live_df(spark, rows))))
    assert sorted(refresh.read_mart(spark, scratch, "revenue").select(*expected.columns).collect()) == sorted(expected.collect())
