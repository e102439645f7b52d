"""Sinks: JDBC upsert and append (embedded in-memory Derby, in this process), files and catalog."""

from __future__ import annotations

import tempfile
from datetime import datetime

from tidewater import schemas
from tidewater.sinks import jdbc
from tidewater.sinks.messages import as_messages, write_messages, write_text_lines
from tidewater.sources.catalog import create_table_like, insert_into, register_feeds

URL = "jdbc:derby:memory:tidewater_sinks;create=true"


def test_jdbc_upsert_replaces_by_key_and_replays_cleanly(spark):
    jdbc.run_statements(
        spark,
        URL,
        ["CREATE TABLE spend_report (account_id BIGINT NOT NULL, log_ts TIMESTAMP NOT NULL, amount BIGINT, "
         "PRIMARY KEY (account_id, log_ts))"],
    )
    ts = datetime(2020, 1, 1)
    first = spark.createDataFrame([(1, ts, 5)], schemas.SPEND_REPORT)
    second = spark.createDataFrame([(1, ts, 7), (2, ts, 3)], schemas.SPEND_REPORT)
    jdbc.jdbc_upsert(first, URL, "spend_report", ["account_id", "log_ts"])
    jdbc.jdbc_upsert(second, URL, "spend_report", ["account_id", "log_ts"])
    jdbc.jdbc_upsert(second, URL, "spend_report", ["account_id", "log_ts"])
    rows = sorted(tuple(r) for r in spark.read.jdbc(URL, "spend_report").collect())
    assert [(a, v) for a, _, v in rows] == [(1, 7), (2, 3)]


def test_jdbc_append(spark):
    jdbc.run_statements(
        spark,
        URL,
        ["CREATE TABLE behavior_events (id BIGINT GENERATED ALWAYS AS IDENTITY, user_id BIGINT NOT NULL, "
         "item_id BIGINT NOT NULL, behavior CLOB)"],
    )
    rows = spark.createDataFrame([(1, 2, "view"), (3, 4, None)], "user_id long, item_id long, behavior string")
    jdbc.jdbc_append(rows, URL, "behavior_events")
    got = spark.read.jdbc(URL, "behavior_events").orderBy("user_id").collect()
    assert [(r.USER_ID, r.BEHAVIOR) for r in got] == [(1, "view"), (3, None)]
    assert len({r.ID for r in got}) == 2


def test_message_and_text_files(spark):
    work = tempfile.mkdtemp(prefix="sinks-", dir="/tmp")
    df = spark.createDataFrame([("a", b"k", datetime(2020, 1, 1))], "v string, k binary, t timestamp")
    write_messages(as_messages(df, "v", "k", "t"), f"{work}/msgs")
    assert spark.read.parquet(f"{work}/msgs").columns == ["value", "key", "timestamp"]
    write_text_lines(df, f"{work}/lines", "v")
    assert [r.value for r in spark.read.text(f"{work}/lines").collect()] == ["a"]


def test_catalog_reads_by_name_and_inserts(spark, sf0001):
    work = tempfile.mkdtemp(prefix="catalog-", dir="/tmp")
    register_feeds(spark, sf0001, ["payment_feed"])
    create_table_like(spark, "payments_copy", "payment_feed", f"{work}/copy")
    insert_into(spark.sql("SELECT * FROM payment_feed WHERE msg_offset < 10"), "payments_copy")
    assert spark.table("payments_copy").count() == 10
    assert spark.read.parquet(f"{work}/copy").count() == 10


def test_broker_records_map_to_the_feed_layout(spark):
    from tidewater.sources.messages import kafka_to_feed
    from tidewater.sources.payments import parsed_payments

    # A record shaped like Spark's Kafka source output, made up for the test.
    records = spark.createDataFrame(
        [(b"\x00\x00\x00\x00\x00\x00\x00\x01", b"1, 188, 2020-01-01 00:12:00", "payments", 3, 42, datetime(2020, 1, 1))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    feed = kafka_to_feed(records)
    assert feed.columns == ["msg_offset", "msg_partition", "msg_key", "body", "msg_time"]
    row = parsed_payments(feed).collect()[0]
    assert (row.msg_offset, row.account_id, row.amount) == (42, 1, 188)


def test_command_line_runs_a_job(spark, sf0001):
    from tidewater.__main__ import jobs, main

    assert {"spend_report_job", "ride_count_job", "cell_flow_rank"} <= set(jobs())
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/report"
    main(["spend_report_job", sf0001, out])
    assert spark.read.parquet(out).columns == ["account_id", "log_ts", "amount"]


def test_read_lines_and_compaction(spark):
    from tidewater.sinks.tables import KeyedTable
    from tidewater.sources.text import read_lines

    work = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    with open(f"{work}/a.txt", "w") as fh:
        fh.write(" a  b  \n\nlast line")
    rows = read_lines(spark, f"{work}/a.txt").collect()
    assert [r.line for r in rows] == [" a  b  ", "", "last line"] and rows[0].arrival_time is not None
    t = KeyedTable(f"{work}/t", ["account_id", "log_ts"])
    ts = datetime(2020, 1, 1)
    t.upsert(spark.createDataFrame([(1, ts, 5)], schemas.SPEND_REPORT), 0)
    t.upsert(spark.createDataFrame([(1, ts, 7)], schemas.SPEND_REPORT), 1)
    t.compact(spark)
    assert [tuple(r) for r in t.read(spark).collect()] == [(1, ts, 7)]


def test_trip_table_rerun_gives_the_same_table(spark, sf0001):
    from tidewater.plans import pairing
    from tidewater.sinks.tables import write_table

    path = tempfile.mkdtemp(prefix="trips-", dir="/tmp") + "/trip_facts"
    write_table(pairing.trip_facts(spark, sf0001), path)
    first = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    write_table(pairing.trip_facts(spark, sf0001), path, mode="overwrite")
    again = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert first == again and len(first) == pairing.trip_facts(spark, sf0001).count()


def test_new_checkpoint_and_snapshot_lose_no_batch(spark, tmp_path):
    """A stream goes on after a compaction, and a second stream on the same table starts at batch 0 again."""
    from tidewater.sinks.tables import KeyedTable

    table, source = KeyedTable(str(tmp_path / "table"), ["k"]), str(tmp_path / "in")

    def run(checkpoint: str, *values: int) -> None:
        for v in values:
            spark.createDataFrame([(v, v)], "k long, v long").write.mode("append").parquet(source)
            stream = spark.readStream.schema("k long, v long").parquet(source)
            query = stream.writeStream.foreachBatch(table.upsert).option("checkpointLocation", str(tmp_path / checkpoint))
            query.trigger(availableNow=True).start().awaitTermination()

    run("first", 1, 2)
    table.compact(spark)
    run("first", 3, 4)
    assert sorted(r.k for r in table.read(spark).collect()) == [1, 2, 3, 4]
    run("second", 5)
    assert sorted(r.k for r in table.read(spark).collect()) == [1, 2, 3, 4, 5]


def test_number_text_reads_back(spark):
    from tidewater.functions.formats import shortest_decimal

    values = [float(f"{sign}{digits}e{e}") for e in range(-30, 31) for digits in ("1", "1.5", "9.87654321") for sign in ("", "-")]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", shortest_decimal("x").alias("t")).collect()
    assert all(float(r.t) == r.x and "E" not in r.t and "." in r.t for r in rows)
