"""Request validation rules, and the intake stream's exactly-once behaviour."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from cardsentry.streaming import intake as I
from cardsentry.streaming import traffic as T

T0 = dt.datetime(2020, 3, 1, 12, 0)


def _write(spark, folder, rows, name):
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_intake_drops_redeliveries_across_batches_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="intake-")
    src = os.path.join(root, "src")
    body = '{"Amount": 1, "Hour": 1, "Year": 2020, "Month": 1, "Day": 2, "Use_Chip": "x"}'
    _write(spark, src, [(1, T0, body), (2, T0, "{bad"), (1, T0, body)], "a")
    q = I.run_intake(spark, src + "/*", f"{root}/sink", f"{root}/ckpt")
    q.awaitTermination()
    # A later file re-delivers request 1 and brings request 3, out of time order.
    _write(spark, src, [(1, T0, body), (3, T0 - dt.timedelta(days=1), body)], "b")
    q = I.run_intake(spark, src + "/*", f"{root}/sink", f"{root}/ckpt")
    q.awaitTermination()
    q = I.run_intake(spark, src + "/*", f"{root}/sink", f"{root}/ckpt")  # nothing new
    q.awaitTermination()
    valid = sorted(r.request_id for r in I.read_valid(spark, f"{root}/sink").collect())
    bad = [(r.request_id, r.reasons) for r in I.read_quarantine(spark, f"{root}/sink").collect()]
    assert valid == [1, 3]
    assert bad == [(2, ["body_invalid"])]


def test_stream_responses_equal_batch_scores(spark):
    import dataclasses

    from cardsentry.operators import modelling as M
    from cardsentry.operators.scoring import decide
    from tests.test_models import _sample

    model = M.fit(_sample(spark), dataclasses.replace(M.SERVING_MODEL, max_iter=5, max_bins=32))
    root = tempfile.mkdtemp(prefix="scoring-")
    src = os.path.join(root, "src")
    bodies = [
        '{"Amount": 250, "Hour": 11, "Year": 2019, "Month": 6, "Day": 15, "Use_Chip": "Online Transaction"}',
        '{"Amount": "12.5", "Hour": 23, "Year": 2020, "Month": 1, "Day": 2, "Use_Chip": "Chip Transaction", "Errors": "Bad CVV"}',
        '{"Amount": 3, "Hour": 2, "Year": 2018, "Month": 3, "Day": 4, "Use_Chip": "Swipe Transaction", "Errors": ""}',
        '{"Amount": 3, "Year": 2018}',
    ]
    _write(spark, src, [(i, T0, b) for i, b in enumerate(bodies)], "a")
    q = I.run_intake(spark, src + "/*", f"{root}/sink", f"{root}/ckpt", model=model)
    q.awaitTermination()
    streamed = {r.request_id: (r.score_risque, r.decision) for r in I.read_responses(spark, f"{root}/sink").collect()}
    valid = I.read_valid(spark, f"{root}/sink")
    batch = decide(M.fraud_probability(model.transform(valid)), keep=("request_id",))
    expected = {r.request_id: (r.score_risque, r.decision) for r in batch.collect()}
    assert streamed == expected and sorted(streamed) == [0, 1, 2]
    assert all(0.0 <= s <= 1.0 for s, _ in streamed.values())


def test_live_traffic_equals_a_batch_count_after_late_files_redeliveries_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="traffic-")
    src, out, checkpoint = (os.path.join(root, x) for x in ("src", "out", "checkpoint"))
    # Made-up requests.
    good, bad = '{"Amount": 1, "Hour": 1, "Year": 2020, "Month": 1, "Day": 2, "Use_Chip": "x"}', "{bad"
    hour = [dt.datetime(2020, 3, 1, h, m) for h, m in ((11, 59), (12, 0), (13, 30))]
    files = [
        [(1, hour[0], good), (2, hour[1], bad), (2, hour[1], bad)],
        [(3, hour[1], good), (1, hour[0], good), (4, hour[2], good)],
        [(5, hour[0], bad), (4, hour[2], good)],  # late for the first hour
    ]
    assert T.read_traffic(spark, out).count() == 0
    for k, rows in enumerate(files):
        _write(spark, src, rows, f"f{k}")
        if k != 1:  # the second file waits until the query is started again
            T.run_traffic(spark, src + "/*", out, checkpoint, max_files_per_trigger=1).awaitTermination()
    T.run_traffic(spark, src + "/*", out, checkpoint).awaitTermination()  # nothing new
    live = sorted(map(tuple, T.read_traffic(spark, out).collect()))
    floor = [h.replace(minute=0) for h in hour]
    assert live == [(floor[0], 3, 2, 1, 1), (floor[1], 3, 2, 1, 1), (floor[2], 2, 1, 1, 0)]
    assert live == sorted(map(tuple, T.hourly_traffic(spark.read.parquet(src + "/*")).collect()))


def test_ids_seen_by_a_stream_are_kept_on_disk(spark):
    root, before = tempfile.mkdtemp(prefix="traffic-"), spark.conf.get(I.STATE_STORE)
    _write(spark, f"{root}/src", [(1, T0, "{}"), (1, T0, "{}"), (2, T0, "{}")], "f")  # made-up requests
    for start in (T.run_traffic, I.run_intake):
        query = start(spark, f"{root}/src/*", f"{root}/{start.__name__}", f"{root}/{start.__name__}-state")
        query.awaitTermination()
        states = [state for batch in query.recentProgress for state in batch["stateOperators"]]
        assert states and all("rocksdbPutCount" in state["customMetrics"] for state in states)
    assert spark.conf.get(I.STATE_STORE) == before
