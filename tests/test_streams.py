"""Streams over pages and events that arrive in odd order end where the batch jobs end."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pitchside.plans import matches
from pitchside.sources.tables import read_table
from pitchside.streaming import  xg_race


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def land(df, folder, arrival, batches):
    """Write ``df`` as one file per arrival number, earliest first."""
    for n in range(batches):
        df.filter(F.pmod(arrival, F.lit(batches)) == n).coalesce(1).write.mode("append").parquet(folder)


def test_live_race_equals_batch(spark, scratch):
    root = data_dir("sf0.001")
    events = read_table(spark, root, "match_events")
    land(events, f"{scratch}/events", F.hash("file_seq"), 3)
    xg_race.start_live_xg_race(spark, f"{scratch}/events", f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=1,
                               buckets=4).awaitTermination()
    columns = ["match_id", "team_id", "point_seq", "point_kind", "time", "cum_xg", "xg"]
    assert rows(xg_race.read_race(spark, f"{scratch}/out"), columns) == rows(matches.xg_race(spark, root), columns)
