"""Bad and unusual values in feeds, and stored tables that survive a failed write, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs, schemas
from ledgerflow.plans import loaders, sketches
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sources.feeds import parse_form_101, parse_postings

POSTINGS = "oper_date string, credit_account_rk long, debet_account_rk long, credit_amount string, debet_amount string"


def test_a_bad_value_in_a_later_repeat_is_dropped(spark, tmp_path):
    rows = [("31.12.2017", 1, 34, "10.5", "f", 0), ("31.12.2017", 1, 34, "not a number", "f", 1), ("31.12.2017", 2, None, None, "f", 2)]
    raw = spark.createDataFrame(rows, "on_date string, account_rk long, currency_rk long, balance_out string, _file string, _row long")
    wh = Warehouse(spark, f"{tmp_path}/wh")
    stats = loaders.load_keyed_feed(wh, raw, "ft_balance_f")
    assert (stats.rows_read, stats.rows_dropped, stats.rows_inserted) == (3, 1, 2)
    assert {(r.account_rk, r.balance_out and str(r.balance_out)) for r in wh.table(schemas.BALANCE).collect()} == {(1, "10.50000000"), (2, None)}


def test_an_amount_that_needs_rounding_fails_and_leaves_the_stored_postings(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    loaders.load_posting_feed(wh, spark.createDataFrame([("01-01-2018", 1, 2, "1.12345678", None)], POSTINGS))
    with pytest.raises(Exception, match="credit_amount"):
        loaders.load_posting_feed(wh, spark.createDataFrame([("02-01-2018", 1, 2, "1.123456789", "1")], POSTINGS))
    stored = Warehouse(spark, f"{tmp_path}/wh").table(schemas.POSTING).collect()
    assert [str(r.credit_amount) for r in stored] == ["1.12345678"]


def test_blank_amounts_of_an_edited_report_stay_null(spark):
    fields = schemas.FORM_101_COPY.columns
    values = {"from_date": "2018-01-01", "to_date": "2018-01-31", "chapter": "A", "ledger_account": "40702", "characteristic": "А"}
    raw = spark.createDataFrame([tuple(values.get(c, " ") for c in fields)], ", ".join(f"{c} string" for c in fields))
    row = parse_form_101(raw).first()
    assert row.balance_in_rub is None and row.ledger_account == "40702"


def test_the_audit_sample_depends_on_seed_and_input_only(spark, tmp_path):
    rows = spark.range(40_000).select(F.lit("01-01-2018").alias("oper_date"), F.col("id").alias("credit_account_rk"), F.lit(1).alias("debet_account_rk"),
                                      F.lit("1").alias("credit_amount"), F.lit("1").alias("debet_amount"))
    rows.coalesce(1).write.parquet(f"{tmp_path}/p")
    feed = spark.read.parquet(f"{tmp_path}/p").select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    one, many = (sorted(r.credit_account_rk for r in sketches.sample_postings_for_audit(parse_postings(df), 0.01).collect()) for df in (feed, feed.repartition(7)))
    assert one == many and 300 < len(one) < 500
    assert one != sorted(r.credit_account_rk for r in sketches.sample_postings_for_audit(parse_postings(feed), 0.01, seed=1).collect())


def test_unknown_accounts_of_a_feed_without_files_yet(spark, tmp_path):
    (tmp_path / "ft_posting_f.parquet").mkdir()
    spark.createDataFrame([(1,)], "account_rk long").write.parquet(f"{tmp_path}/md_account_d.parquet")
    rows = jobs.stream_unknown_account_postings(spark, str(tmp_path))
    assert rows.count() == 0 and rows.columns[-1] == "unknown_side"
