"""Cases that once went wrong: folder tables in streams, time zones, stores that do not exist yet."""

import datetime as dt

from feedlake.operators.flags import default_flags
from feedlake.operators.graph import connected
from feedlake.plans import store
from feedlake.streaming import polling
from feedlake.workspace import unique_name


def test_ticks_are_long(spark, sf01):
    assert polling.poll_stream(spark, sf01, ticks=1).schema["tick"].dataType.simpleString() == "bigint"


def test_seeded_setting_has_the_time_of_the_run(spark):
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        seconds = default_flags(spark).selectExpr("unix_micros(set_at) / 1e6 AS s").first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before - 1 <= seconds <= before + 60


def test_load_creates_an_absent_store(spark, sf01):
    name = unique_name("fresh_store")
    assert store.load_lines_into_store(spark, sf01, store=name).count() == spark.table(name).count() > 0


def test_long_chains_are_one_component(spark):
    edges = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    assert connected(edges, "a", "b").agg({"root": "max", "node": "count"}).first().asDict() == {"max(root)": 0, "count(node)": 1001}
