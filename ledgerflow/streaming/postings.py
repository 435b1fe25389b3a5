"""Streaming ingestion of postings and the marts kept current from that stream.

The posting feed folder is watched with the file source, a bounded number of
bytes per micro-batch; every query keeps its progress in a checkpoint folder, so a stop
and restart neither loses nor repeats rows:

* ingestion and quarantine use the exactly-once file sink;
* turnover is computed from the stored postings for the days that a micro-batch
  touched, so late postings count and no state grows with the stream;
* balances are recomputed from the earliest day that a micro-batch touched;
* the warehouse stream stores the postings and everything computed from them
  in one commit a micro-batch, which also holds the batch's number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow import schemas
from ledgerflow.functions.expressions import DASHED_DATE, MONEY, exact_decimal
from ledgerflow.plans import changes, marts, runs
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sources.feeds import parse_postings

RAW_POSTING_SCHEMA = StructType([
    StructField("oper_date", StringType()), StructField("credit_account_rk", LongType()),
    StructField("debet_account_rk", LongType()), StructField("credit_amount", StringType()),
    StructField("debet_amount", StringType())])

CHANGE_SCHEMA = StructType([StructField("posting_id", LongType()), StructField("change_no", LongType()), StructField("change_type", StringType()),
                            StructField("recorded_on", StringType()), *RAW_POSTING_SCHEMA.fields])

#: Postings of unknown accounts; ``unknown_side`` is credit, debet or both.
UNKNOWN_ACCOUNT_SCHEMA = StructType([*schemas.POSTING.schema.fields, StructField("unknown_side", StringType())])


def _feed_stream(spark: SparkSession, schema: StructType, feeds_dir: str, name: str, bytes_per_batch: int) -> DataFrame:
    """A feed as a stream of raw rows; ``name`` is a file of ``feeds_dir``, a folder of files, or a pattern of such names.

    A micro-batch takes files up to ``bytes_per_batch``, one at least.
    """
    # In braces any name is a pattern: a stream's plain path may not be a single file.
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{feeds_dir.rstrip('/')}/{{{name}}}"))


def posting_stream(spark: SparkSession, feeds_dir: str, file_name: str = "ft_posting_f.parquet", bytes_per_batch: int = 16 << 30) -> DataFrame:
    """The posting feed as a stream of raw rows (see ``_feed_stream``)."""
    return _feed_stream(spark, RAW_POSTING_SCHEMA, feeds_dir, file_name, bytes_per_batch)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def parseable_postings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed postings among raw rows, and the other rows as raw text with the ``reason``, the first bad column."""
    date = F.try_to_date(F.col("oper_date"), DASHED_DATE)
    credit = exact_decimal(F.col("credit_amount"), MONEY)
    debet = exact_decimal(F.col("debet_amount"), MONEY)
    reason = (F.when(date.isNull(), F.lit("oper_date"))
              .when(F.col("credit_account_rk").isNull() | F.col("debet_account_rk").isNull(), F.lit("account"))
              .when(F.col("credit_amount").isNotNull() & credit.isNull(), F.lit("credit_amount"))
              .when(F.col("debet_amount").isNotNull() & debet.isNull(), F.lit("debet_amount")))
    tagged = raw.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(
        date.alias("oper_date"), "credit_account_rk", "debet_account_rk", credit.alias("credit_amount"),
        debet.alias("debet_amount"))
    return good, tagged.where(F.col("reason").isNotNull())


def ingest_postings(raw: DataFrame, posting_dir: str, quarantine_dir: str, checkpoint_dir: str) -> None:
    """Append parseable rows to the posting folder and the rest, as raw text, to a quarantine folder."""
    good, bad = parseable_postings(raw)
    q1 = (good.writeStream.format("parquet").option("path", posting_dir)
          .option("checkpointLocation", f"{checkpoint_dir}/postings").trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine_dir)
          .option("checkpointLocation", f"{checkpoint_dir}/quarantine").trigger(availableNow=True).start())
    _run(q1)
    _run(q2)


def warehouse_stream(raw: DataFrame, wh: Warehouse, report_dates: list[dt.date], checkpoint_dir: str, name: str = "ft_posting_f",
                     span_end: dt.date = marts.SPAN_END) -> None:
    """Store streamed postings and keep turnover, balances and Form 101 current.

    The other feeds must be loaded. Each micro-batch is one commit of all the
    tables, marked with its number. A stop leaves the tables as they were after
    the last whole batch, and a batch that comes again is skipped.
    """
    def store(batch: DataFrame, number: int) -> None:
        if wh.has_batch(name, number):
            return
        with wh.together(name, number):
            good, bad = parseable_postings(batch)
            days = wh.append(schemas.POSTING, good)
            wh.append(schemas.POSTING_QUARANTINE, bad)
            runs.bring_up_to_date(wh, sorted(map(dt.date.fromisoformat, days)), report_dates, span_end)

    _run(raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def posting_change_stream(spark: SparkSession, feeds_dir: str, file_name: str = "posting_change_feed.parquet", bytes_per_batch: int = 16 << 30) -> DataFrame:
    """Changes of numbered postings as a stream of raw rows with their table order."""
    return (_feed_stream(spark, CHANGE_SCHEMA, feeds_dir, file_name, bytes_per_batch).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")))


def change_stream(raw: DataFrame, wh: Warehouse, checkpoint_dir: str, name: str = "posting_change_feed") -> None:
    """Keep the numbered postings in their latest version; one commit a micro-batch, a repeated batch is skipped."""
    def store(batch: DataFrame, number: int) -> None:
        if not wh.has_batch(name, number):
            with wh.together(name, number):
                changes.store_changes(wh, batch)

    _run(raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def quarantine_unknown_accounts(raw: DataFrame, accounts: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Route streamed postings naming an account unknown to the account table into a quarantine folder."""
    known = accounts.select("account_rk").distinct()
    p = parse_postings(raw)
    kc = known.select(F.col("account_rk").alias("_kc"), F.lit(True).alias("_credit_known"))
    kd = known.select(F.col("account_rk").alias("_kd"), F.lit(True).alias("_debet_known"))
    j = (p.join(kc, p["credit_account_rk"] == kc["_kc"], "left")
         .join(kd, p["debet_account_rk"] == kd["_kd"], "left"))
    side = (F.when(F.col("_credit_known").isNull() & F.col("_debet_known").isNull(), F.lit("both"))
            .when(F.col("_credit_known").isNull(), F.lit("credit"))
            .when(F.col("_debet_known").isNull(), F.lit("debet")))
    out = j.select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount",
                   side.alias("unknown_side")).where(F.col("unknown_side").isNotNull())
    _run(out.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def daily_posting_totals(raw: DataFrame, out_dir: str, checkpoint_dir: str, spark: SparkSession) -> None:
    """Running control totals per posting day; each micro-batch rewrites the whole (small) result."""
    p = parse_postings(raw)
    c, d = F.col("credit_amount"), F.col("debet_amount")
    totals = p.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,8)").alias("credit_total"),
        F.coalesce(F.sum(d), F.lit(0)).cast("decimal(38,8)").alias("debet_total"),
        F.count_if(c.isNull() | d.isNull()).alias("null_amounts"),
        F.count_if(c.isNotNull() & d.isNotNull() & (c != d)).alias("unequal_legs"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    _run(totals.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def turnover_stream(raw: DataFrame, wh: Warehouse, checkpoint_dir: str, then: Callable[[Warehouse, list[dt.date]], None] | None = None,
                    name: str = "ft_posting_f") -> None:
    """Keep the stored turnover mart equal to the documented turnover of all postings seen.

    Every micro-batch stores its postings and computes the turnover of their
    days from the stored ones, late postings of a day included, in one commit;
    a batch that comes again is skipped. ``then(wh, days)`` runs within it with
    the batch's days in order (used to refresh balances).
    """
    def store(batch: DataFrame, number: int) -> None:
        if wh.has_batch(name, number):
            return
        with wh.together(name, number):
            days = sorted(map(dt.date.fromisoformat, wh.append(schemas.POSTING, parse_postings(batch))))
            if days:
                runs.write_turnover(wh, days=days)
                if then is not None:
                    then(wh, days)

    _run(raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def refresh_balances_from(wh: Warehouse, days: list[dt.date]) -> None:
    """Recompute the stored balances from the earliest of the changed ``days`` on."""
    first = max(days[0], marts.SPAN_START)
    if first <= marts.SPAN_END:
        runs.write_balances(wh, first, marts.SPAN_END)
