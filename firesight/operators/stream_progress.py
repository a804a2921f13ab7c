"""How far behind its messages a stream is, from the record of its micro-batches.

A record has one row for each run of a micro-batch: ``batch_id``, the first and last
``msg_id`` it read, ``started_at``, and ``output_at``, null unless the run finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = 4096    # message ids that are matched to batches together
_COUNTS = ("arrived", "processed", "change")


def covering_batches(batches: DataFrame, messages: DataFrame) -> DataFrame:
    """``messages`` (msg_id and others) with each batch_id that finished them and the
    earliest ``output_at`` of its runs that did: a replay counts once."""
    runs = batches.filter(F.col("output_at").isNotNull() & (F.col("first_msg_id") <= F.col("last_msg_id")))
    runs = runs.select("batch_id", "first_msg_id", "last_msg_id", "output_at", F.explode(F.sequence(
        F.floor(F.col("first_msg_id") / RANGE), F.floor(F.col("last_msg_id") / RANGE))).alias("_range"))
    found = messages.withColumn("_range", F.floor(F.col("msg_id") / RANGE)).join(runs, "_range").filter(
        F.col("msg_id").between(F.col("first_msg_id"), F.col("last_msg_id")))
    return found.groupBy("batch_id", *messages.columns).agg(F.min("output_at").alias("output_at"))


def batch_lag(batches: DataFrame, alerting: DataFrame, target_s: float = 30.0) -> DataFrame:
    """Per batch that finished: its alerts and the mean, least and greatest seconds from
    the arrival of an alert's message to its output, and whether the mean meets the target.

    ``alerting``: msg_id, arrival_ts and the number of ``alerts`` of each message that has
    any.  A batch without alerts has null times."""
    lag = (F.unix_micros("output_at") - F.unix_micros("arrival_ts")) / 1e6
    measured = covering_batches(batches, alerting).withColumn("lag", lag).groupBy("batch_id").agg(
        F.sum("alerts").alias("alerts"), (F.sum(F.col("lag") * F.col("alerts")) / F.sum("alerts")).alias("mean_lag_s"),
        F.min("lag").alias("min_lag_s"), F.max("lag").alias("max_lag_s"))
    finished = batches.filter(F.col("output_at").isNotNull()).select("batch_id").distinct()
    return finished.join(measured, "batch_id", "left").fillna(0, "alerts").withColumn(
        "meets_target", F.col("mean_lag_s") < target_s)


def hourly_backlog(batches: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC hour, the messages that arrived, those processed, those still waiting at its
    end, and the most that waited at one instant.

    ``messages``: msg_id and arrival_ts.  A message waits from its arrival until the first
    output of a batch that finished it.  Waiting ones are counted by running sums, first
    within each second, then over the seconds of an hour, then over the hours, so that a
    busy hour is spread over many tasks."""
    done = covering_batches(batches, messages.select("msg_id")).groupBy("msg_id").agg(
        F.min("output_at").alias("done_at"))
    waits = F.when(F.col("done_at") <= F.col("arrival_ts"), 0).otherwise(1)
    step = lambda *values: F.struct(*[v.alias(name) for v, name in zip(values, ("at", *_COUNTS))])
    steps = messages.join(done, "msg_id", "left").select(F.inline(F.array(
        step(F.unix_micros("arrival_ts"), F.lit(1), F.lit(0), waits),
        step(F.unix_micros("done_at"), F.lit(0), F.lit(1), -waits))))
    steps = steps.filter(F.col("at").isNotNull()).groupBy("at").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    steps = steps.withColumn("second", F.floor(F.col("at") / 1_000_000))
    seconds = steps.withColumn("peak", F.sum("change").over(Window.partitionBy("second").orderBy("at"))).groupBy(
        "second").agg(*[F.sum(c).alias(c) for c in _COUNTS], F.max("peak").alias("peak"), F.min("at").alias("at"))
    seconds = seconds.withColumn("hour", F.floor(F.col("second") / 3600))
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("second")) - F.col("change")
    hours = seconds.withColumn("peak", before + F.col("peak")).groupBy("hour").agg(
        *[F.sum(c).alias(c) for c in _COUNTS], F.max("peak").alias("peak"), F.min("at").alias("at"))
    # Those left from the hour before wait at its first instant, unless that changes their number.
    peak = F.when(F.col("at") == F.col("hour") * 3_600_000_000, F.col("peak")).otherwise(F.greatest("peak", F.lit(0)))
    in_order = Window.orderBy("hour")    # one row an hour
    hours = hours.withColumn("waiting", F.sum("change").over(in_order)).withColumn(
        "peak", F.col("waiting") - F.col("change") + peak)
    following = F.coalesce(F.lead("hour").over(in_order), F.col("hour") + 1)
    hours = hours.withColumn("last", following - 1).withColumn("each", F.explode(F.sequence("hour", "last")))
    busy = F.col("each") == F.col("hour")
    return hours.select(
        F.timestamp_seconds(F.col("each") * 3600).alias("hour"), F.when(busy, F.col("arrived")).otherwise(0).alias("arrived"),
        F.when(busy, F.col("processed")).otherwise(0).alias("processed"), "waiting",
        F.when(busy, F.col("peak")).otherwise(F.col("waiting")).alias("peak_waiting"))
