"""Hourly backlog of a stream against a count at every instant, on made-up batches."""

import random
from datetime import datetime, timedelta

import pytest

from firesight.operators.stream_progress import hourly_backlog

START = datetime(2026, 7, 1)
HOUR = timedelta(hours=1)


@pytest.mark.parametrize("seed", [1, 2])
def test_backlog_equals_count_at_every_instant(spark, seed):
    rng = random.Random(seed)
    # Whole quarters of an hour, so that arrivals and outputs often fall on one instant or on the hour.
    time = lambda: START + timedelta(minutes=15 * rng.randrange(60)) + 30 * HOUR * rng.randrange(2)
    arrivals = [time() for _ in range(60)]
    batches = []
    for n in range(14):
        first = rng.randrange(60)
        batches.append((n // 2, first, first + rng.randrange(9), time() if n % 4 else None))
    batches.append((99, None, None, START))
    done = [min((out for _, a, b, out in batches if out and a is not None and a <= i <= b), default=None) for i in range(60)]
    instants = [t for t in arrivals + done if t]
    hour, expected = min(instants).replace(minute=0), []
    waiting = lambda t: sum(a <= t and (d is None or t < d) for a, d in zip(arrivals, done))
    while hour <= max(instants):
        inside = lambda t: t is not None and hour <= t < hour + HOUR
        expected.append((hour, sum(map(inside, arrivals)), sum(map(inside, done)),
                         waiting(hour + HOUR - timedelta(microseconds=1)),
                         max(waiting(hour + timedelta(minutes=m)) for m in (0, 15, 30, 45))))
        hour += HOUR
    found = hourly_backlog(
        spark.createDataFrame(batches, "batch_id long, first_msg_id long, last_msg_id long, output_at timestamp"),
        spark.createDataFrame(list(enumerate(arrivals)), "msg_id long, arrival_ts timestamp"))
    assert sorted(map(tuple, found.collect())) == expected


def test_no_messages(spark):
    batches = spark.createDataFrame([], "batch_id long, first_msg_id long, last_msg_id long, output_at timestamp")
    assert hourly_backlog(batches, spark.createDataFrame([], "msg_id long, arrival_ts timestamp")).collect() == []
