"""The jobs as Structured Streaming queries.

Each builder takes a streaming DataFrame of the raw feed (from files with
:func:`tidewater.tables.read_table_stream`, or from a broker), output paths
and a checkpoint location, and returns the started ``StreamingQuery``.  The
checkpoint holds source positions and operator state, so a stopped query
resumes where it left off.  The batch functions in :mod:`tidewater.operators`
define the results; these builders add watermarks, state and sinks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import reports
from tidewater.operators import rides as ride_ops
from tidewater.operators.joins import merged_sides
from tidewater.plans.clicks import click_statistics_messages
from tidewater.plans.text import word_count_lines
from tidewater.sinks.messages import as_messages
from tidewater.sinks.tables import KeyedTable, SummedTable, append_batch
from tidewater.sources import behavior as behavior_source
from tidewater.sources import payments as payment_source
from tidewater.sources.clicks import decode_clicks
from tidewater.streaming import state

SPEND_WATERMARK = "5 seconds"
CLICK_WATERMARK = "200 milliseconds"
RIDE_WATERMARK = "100 seconds"


def _to_sink(df: DataFrame, sink: dict | None, default_path: str | None, output_mode: str = "append"):
    """A stream writer for the chosen sink.

    ``sink`` is None (Parquet files at ``default_path``) or a dict with
    ``format`` ('parquet', 'json', 'text', 'console' or 'kafka'), an optional
    ``path`` and ``options`` (for Kafka: 'kafka.bootstrap.servers' and 'topic';
    the rows must then carry ``value`` and optionally ``key``).
    """
    sink = sink or {"format": "parquet", "path": default_path}
    writer = df.writeStream.outputMode(output_mode).format(sink["format"])
    if sink.get("path"):
        writer = writer.option("path", sink["path"])
    for k, v in (sink.get("options") or {}).items():
        writer = writer.option(k, v)
    return writer


def _task() -> Column:
    """Spreads a batch's messages over tasks, for steps that need neither keys nor order."""
    return F.pmod(F.xxhash64("msg_offset"), F.lit(200))


def _start(writer, checkpoint: str, name: str | None, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def spend_report_stream(
    feed: DataFrame,
    report_path: str,
    rejects_path: str,
    checkpoint: str,
    watermark: str | None = SPEND_WATERMARK,
    trigger: dict | None = None,
    name: str | None = "spend_report",
    jdbc_target: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Hourly spend per account, upserted into a table keyed on (account_id, log_ts).

    Returns the report query and the query that sets rejects aside.

    With a watermark (5 s by default) the hour is the event-time window of the
    payment; messages arriving after their hour fell behind the watermark are
    left out, as the report allows.  With ``watermark=None`` every
    message updates its row however late (the floored-hour report).  Rejected
    bodies go, with their offsets, to ``rejects_path``.  With ``jdbc_target``
    ({'url', 'table', 'properties'}) each batch is also upserted into a
    database table keyed the same way.
    """
    report = KeyedTable(report_path, ["account_id", "log_ts"])
    decoded = payment_source.decode_payments(feed)
    parsed = decoded.where(F.col("parsed").isNotNull()).select("msg_offset", "parsed.*")
    if watermark:
        parsed = parsed.withWatermark("payment_time", watermark)
        totals = reports.spend_report(parsed)
    else:
        totals = reports.spend_by_hour_floor(parsed)

    def write(batch: DataFrame, batch_id: int) -> None:
        report.upsert(batch, batch_id)
        if jdbc_target:
            from tidewater.sinks.jdbc import jdbc_upsert

            jdbc_upsert(
                batch, jdbc_target["url"], jdbc_target["table"], ["account_id", "log_ts"], jdbc_target.get("properties")
            )

    rejects = decoded.where(F.col("parsed").isNull()).select("msg_offset", "msg_partition", "body")
    reject_query = _start(
        rejects.writeStream.foreachBatch(lambda b, i: append_batch(b, rejects_path, i)),
        f"{checkpoint}/rejects",
        f"{name}_rejects" if name else None,
        trigger,
    )
    report_query = _start(totals.writeStream.outputMode("update").foreachBatch(write), f"{checkpoint}/report", name, trigger)
    return report_query, reject_query


def click_count_stream(
    feed: DataFrame,
    out_path: str,
    checkpoint: str,
    watermark: str = CLICK_WATERMARK,
    trigger: dict | None = None,
    name: str | None = "click_count",
    time_col: str = "click_time",
    sink: dict | None = None,
) -> StreamingQuery:
    """Clicks per page per 15 s window, published as JSON statistics messages.

    A body that does not decode fails the query.  Windows are emitted once,
    when the watermark (200 ms) passes their end; delivery to files is
    exactly once per batch, to a broker (``sink={'format': 'kafka', ...}``)
    at least once.  ``time_col='msg_time'`` counts by broker arrival time.
    """
    clicks = decode_clicks(feed).withWatermark(time_col, watermark)
    counts = reports.click_counts(clicks, time_col=time_col)
    messages = click_statistics_messages(counts)
    return _start(_to_sink(messages, sink or {"format": "text", "path": out_path}, out_path), checkpoint, name, trigger)


def late_click_stream(
    feed: DataFrame, late_path: str, checkpoint: str, watermark: str = CLICK_WATERMARK, trigger: dict | None = None
) -> StreamingQuery:
    """Route clicks whose 15 s window had closed behind the watermark to a side table."""
    clicks = decode_clicks(feed).withWatermark("click_time", watermark).select(
        _task().alias("task"), "msg_offset", "msg_time", "click_time", "page"
    )
    schema = "task long, msg_offset long, msg_time timestamp, click_time timestamp, page string, is_late boolean"
    tagged = state.tag_behind_watermark(clicks, "task", "click_time", schema, window_ms=15_000)
    late = tagged.where("is_late").select(
        "msg_offset", F.window("click_time", "15 seconds").start.alias("window_start"), "page", "msg_time"
    )
    return _start(late.writeStream.format("parquet").option("path", late_path), checkpoint, "late_clicks", trigger)


def late_payment_stream(
    feed: DataFrame, late_path: str, checkpoint: str, watermark: str = SPEND_WATERMARK, trigger: dict | None = None
) -> StreamingQuery:
    """Route parsed payments whose hour had closed behind the watermark to a side table.

    Rows: msg_offset, account_id, log_ts (start of the payment's hour), amount.
    """
    parsed = (
        payment_source.decode_payments(feed)
        .where(F.col("parsed").isNotNull())
        .select(_task().alias("task"), "msg_offset", "parsed.*")
        .withWatermark("payment_time", watermark)
    )
    schema = "task long, msg_offset long, account_id long, amount long, payment_time timestamp, is_late boolean"
    tagged = state.tag_behind_watermark(parsed, "task", "payment_time", schema, window_ms=3_600_000)
    late = tagged.where("is_late").select(
        "msg_offset", "account_id", F.date_trunc("hour", "payment_time").alias("log_ts"), "amount"
    )
    return _start(late.writeStream.format("parquet").option("path", late_path), checkpoint, "late_payments", trigger)


def click_export_stream(
    feed: DataFrame, out_path: str | None, checkpoint: str, trigger: dict | None = None, sink: dict | None = None
) -> StreamingQuery:
    """Re-encode every click message in the feed's wire format, unkeyed, to text files or a topic."""
    from tidewater.plans.clicks import click_messages

    messages = click_messages(decode_clicks(feed)).select("value")
    return _start(_to_sink(messages, sink or {"format": "text", "path": out_path}, out_path), checkpoint, "click_export", trigger)


def payment_export_stream(
    txns: DataFrame, out_path: str | None, checkpoint: str, trigger: dict | None = None, sink: dict | None = None
) -> StreamingQuery:
    """Publish card transactions as CSV messages keyed by account, to files or a topic.

    Rows: ``key``, ``value`` and, in files, ``timestamp`` (a broker sets its own).
    """
    from tidewater.plans.payments import payment_messages

    messages = as_messages(payment_messages(txns), "value", "msg_key", "msg_time")
    if sink and sink["format"] == "kafka":
        messages = messages.drop("timestamp")
    return _start(_to_sink(messages, sink, out_path), checkpoint, "payment_export", trigger)


def card_spend_stream(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hourly card spend per account from the messages of ``payment_export_stream``, added up in a ``SummedTable``.

    Late messages count too.  The query keeps no state: every batch only adds its own sums.
    """
    spend = SummedTable(table_path, ["account_id", "log_ts"])
    writer = messages.writeStream.foreachBatch(lambda batch, number: spend.upsert(reports.card_spend(batch), number))
    return _start(writer, checkpoint, "card_spend", trigger)


def fleet_status_stream(rides: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The latest event of every driver, upserted by event time into a table keyed by driver."""
    status = KeyedTable(table_path, ["driver_id"], newest=ride_ops.LATEST_EVENT)
    writer = rides.writeStream.foreachBatch(lambda batch, number: status.upsert(ride_ops.latest_events(batch), number))
    return _start(writer, checkpoint, "fleet_status", trigger)


def behavior_load_stream(
    feed: DataFrame, table_path: str, rejects_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append decodable behaviour rows and set aside the rows the table cannot hold."""
    decoded = behavior_source.decode_behavior(feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(
            behavior_source.stored_columns(batch.where("storable")),
            table_path,
            batch_id,
        )
        append_batch(
            batch.where(~F.col("storable")).select("msg_offset", "body", "user_id", "item_id", "behavior"),
            rejects_path,
            batch_id,
        )
        batch.unpersist()

    return _start(decoded.writeStream.foreachBatch(write), checkpoint, "behavior_load", trigger)


def word_count_stream(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    time_col: str = "arrival_time",
    watermark: str = "0 seconds",
    trigger: dict | None = None,
    slide: str | None = None,
) -> StreamingQuery:
    """Token counts per 5 s window offset by 1 s, written as 'word : count' text lines.

    With ``slide`` (for instance '1 second') the windows slide instead.

    Plain text files have no arrival column; stamp one at ingest with
    ``current_timestamp()`` for processing-time windows.
    """
    timed = lines.withColumnRenamed(time_col, "arrival_time").withWatermark("arrival_time", watermark)
    counts = reports.word_counts(timed, "5 seconds", slide, None) if slide else reports.word_counts(timed)
    return _start(
        word_count_lines(counts).writeStream.outputMode("append").format("text").option("path", out_path),
        checkpoint,
        "word_count",
        trigger,
    )


def ride_count_stream(rides: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of events per driver, one output row per event, counts kept across restarts."""
    keyed = rides.select("driver_id", "ride_id", "is_start", "arrival_time", ride_ops.kind_rank().alias("kind"))
    schema = "driver_id long, ride_id long, is_start boolean, arrival_time timestamp, kind int, ride_count long"
    counted = state.running_counts(keyed, "driver_id", ["arrival_time", "ride_id", "kind"], "ride_count", schema)
    return _start(
        counted.drop("kind").writeStream.format("parquet").option("path", out_path), checkpoint, "ride_count", trigger
    )


def rides_and_fares_stream(
    rides: DataFrame,
    fares: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    within: str | None = None,
) -> StreamingQuery:
    """Every START paired with every fare of its ride, whichever arrives first.

    A stream-stream inner join: unmatched rows of either side wait in state
    until their partner arrives, across restarts.  By default there is no time
    bound, as rides may be paid any time later; ``within`` (say '6 hours')
    bounds how far apart the two arrivals may be, so state is dropped once
    the arrival-time watermark passes it.
    """
    starts = rides.where("is_start").select("ride_id", "start_time", "driver_id", "taxi_id", "arrival_time")
    f = fares.select(
        F.col("ride_id").alias("fare_ride_id"), "payment_type", "tip", "tolls", "total_fare",
        F.col("arrival_time").alias("fare_arrival"),
    )
    cond = F.col("ride_id") == F.col("fare_ride_id")
    if within:
        starts = starts.withWatermark("arrival_time", within)
        f = f.withWatermark("fare_arrival", within)
        bound = F.expr(f"INTERVAL {within}")
        cond = cond & F.col("fare_arrival").between(F.col("arrival_time") - bound, F.col("arrival_time") + bound)
    pairs = starts.join(f, cond).select(
        "ride_id", "start_time", "driver_id", "taxi_id", "payment_type", "tip", "tolls", "total_fare"
    )
    return _start(pairs.writeStream.format("parquet").option("path", out_path), checkpoint, "rides_and_fares", trigger)


def long_rides_stream(
    rides: DataFrame,
    out_path: str,
    checkpoint: str,
    timeout: timedelta = timedelta(hours=2),
    watermark: str = RIDE_WATERMARK,
    remember: timedelta = timedelta(days=7),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Alert once per ride that has no END within ``timeout`` of its first START.

    The alert comes when the watermark (100 s behind the newest event) passes
    the deadline.  A small state per ride lives ``remember`` longer, so that
    repeated and later STARTs of the same ride raise no further alert.
    """
    # Spark drops rows behind the watermark before they reach the state, but a late END must still cancel its alert.
    # So each event comes twice: once without a clock, which is never late, and once to move the watermark.
    moment = ride_ops.event_time()
    event = F.struct(F.unix_micros(moment).alias("event_us"), F.lit(None).cast("timestamp").alias("clock"))
    tick = F.struct(F.lit(None).cast("long").alias("event_us"), moment.alias("clock"))
    timed = (
        rides.where(moment.isNotNull())
        .select("ride_id", "is_start", "driver_id", F.inline(F.array(event, tick)))
        .withWatermark("clock", watermark)
    )
    millisecond = timedelta(milliseconds=1)
    overdue = state.overdue_rides(
        timed, timeout // millisecond, remember // millisecond, "ride_id long, start_us long, driver_id long"
    )
    alerts = overdue.select("ride_id", F.timestamp_micros("start_us").alias("start_time"), "driver_id")
    return _start(alerts.writeStream.format("parquet").option("path", out_path), checkpoint, "long_rides", trigger)


def fraud_alert_stream(
    txns: DataFrame,
    out_path: str,
    checkpoint: str,
    small: float = 1.00,
    large: float = 500.00,
    within_seconds: int = 60,
    watermark: str = "1 minute",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Fraud alerts with per-account state that lives only until the time limit passes."""
    unique = (
        txns.withWatermark("txn_time", watermark)
        .dropDuplicatesWithinWatermark(["txn_id"])
        .select("account_id", "txn_id", "amount", "txn_time")
    )
    schema = "account_id long, txn_id long, amount double, txn_time timestamp, small_txn_id long"
    alerts = state.small_then_large(unique, small, large, within_seconds * 1000, schema)
    return _start(alerts.writeStream.format("parquet").option("path", out_path), checkpoint, "fraud_alerts", trigger)


def dedup_stream(
    rides: DataFrame, out_path: str, checkpoint: str, within: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Drop exact repeats arriving within ``within`` of the first copy; write the rest to a table."""
    unique = rides.withWatermark("arrival_time", within).dropDuplicatesWithinWatermark()
    return _start(unique.writeStream.format("parquet").option("path", out_path), checkpoint, "ride_dedup", trigger)


def quarantine_stream(
    rides: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write clean ride events to one table and rejected ones, with their reason, to another."""
    tagged = ride_ops.with_quarantine_reason(rides)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(batch.where(F.col("reason").isNull()).drop("reason"), clean_path, batch_id)
        append_batch(
            batch.where(F.col("reason").isNotNull()).select("ride_id", "is_start", "arrival_time", "reason"),
            quarantine_path,
            batch_id,
        )
        batch.unpersist()

    return _start(tagged.writeStream.foreachBatch(write), checkpoint, "ride_quarantine", trigger)


def cleansing_stream(
    rides: DataFrame, out_path: str | None, checkpoint: str, trigger: dict | None = None, sink: dict | None = None
) -> StreamingQuery:
    """Emit events whose start and end lie in the city box to the chosen sink (Parquet by default)."""
    return _start(_to_sink(ride_ops.cleanse(rides), sink, out_path), checkpoint, "ride_cleansing", trigger)


def route_late_fares_stream(
    fares: DataFrame,
    on_time_path: str,
    late_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Tag each fare against the current watermark (delay 0) and store on-time and late fares apart.

    Tagging happens once, in this query; the hourly sums read the stored
    on-time fares (:func:`hourly_tips_window_stream`), so two queries cannot
    disagree about which fares were late.
    """
    cols = (
        "ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, "
        "tip float, tolls float, total_fare float, arrival_time timestamp"
    )
    tagged = state.tag_behind_watermark(
        fares.withWatermark("start_time", "0 seconds"), "driver_id", "start_time", cols + ", is_late boolean"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(batch.where("is_late").drop("is_late"), late_path, batch_id)
        append_batch(batch.where(~F.col("is_late")).drop("is_late"), on_time_path, batch_id)
        batch.unpersist()

    return _start(tagged.writeStream.foreachBatch(write), checkpoint, "route_late_fares", trigger)


def hourly_tips_window_stream(
    on_time: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Tip sum per driver per hour over on-time fares, emitted once when the watermark passes the hour.

    Rows: driver_id, window_ts (the hour's last millisecond), tip_sum.  The top
    driver per hour is :func:`tidewater.operators.fares.hourly_top_driver` over
    this table, and :func:`hourly_top_driver_stream` gives it as a stream.
    """
    from tidewater.operators.fares import hourly_tips_on_time

    hourly = hourly_tips_on_time(on_time.withWatermark("start_time", "0 seconds").withColumn("is_late", F.lit(False)))
    return _start(hourly.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint, "hourly_tips", trigger)


def hourly_top_driver_stream(
    on_time: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Each hour's driver with the largest tip sum over on-time fares, emitted once when the watermark closes the hour.

    Rows: window_ts (the hour's last millisecond), driver_id, tip_sum; ties go
    to the lowest driver id.
    """
    tips = F.round(F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)), 2)
    sums = (
        on_time.withWatermark("start_time", "0 seconds")
        .groupBy(F.window("start_time", "1 hour").alias("hour"), "driver_id")
        .agg(tips.alias("tip_sum"))
    )
    best = F.min(F.struct((-F.col("tip_sum")).alias("negative"), "driver_id"))
    top = (
        sums.groupBy(F.window(F.window_time("hour"), "1 hour").alias("hour"))
        .agg(best.alias("best"))
        .select(
            (F.col("hour.end") - F.expr("INTERVAL 1 MILLISECOND")).alias("window_ts"),
            "best.driver_id",
            (-F.col("best.negative")).alias("tip_sum"),
        )
    )
    return _start(top.writeStream.format("parquet").option("path", out_path), checkpoint, "hourly_top_driver", trigger)


def running_max_tips_stream(
    hourly: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Best hourly tip result so far per driver over a stream of hourly results (driver_id, window_ts, tip_sum)."""
    schema = "driver_id long, input_window_ts timestamp, window_ts timestamp, tip_sum double"
    best = state.running_best(hourly.select("driver_id", "window_ts", "tip_sum"), schema)
    return _start(best.writeStream.format("parquet").option("path", out_path), checkpoint, "running_max_tips", trigger)


def consume_once_stream(
    rides: DataFrame, fares: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pair STARTs and fares one at a time per ride, pending rows kept across batches and restarts."""
    return pairing_stream(merged_sides(rides, fares), out_path, checkpoint, trigger)


def pairing_stream(sides: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The same for STARTs and fares in one stream, as ``merged_sides`` gives them.

    A single stream keeps both sides in their common order of arrival wherever it is cut into batches.
    """
    pairs = state.pair_one_at_a_time(sides)
    return _start(pairs.writeStream.format("parquet").option("path", out_path), checkpoint, "consume_once", trigger)


def control_filter_stream(
    control: DataFrame, data: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Data words whose key has not been blocked yet, with blocks kept across restarts.

    A null key is never blocked, so those rows bypass the keyed state.
    """
    tagged = control.select("seq", "key", "arrival_time", F.lit(True).alias("is_control")).unionByName(
        data.where(F.col("key").isNotNull()).select("seq", "key", "arrival_time", F.lit(False).alias("is_control"))
    )
    passed = state.block_list_filter(tagged, "seq long, key string, arrival_time timestamp")
    unkeyed = data.where(F.col("key").isNull()).select("seq", "key", "arrival_time")
    return _start(
        passed.unionByName(unkeyed).writeStream.format("parquet").option("path", out_path),
        checkpoint,
        "control_filter",
        trigger,
    )
