"""Commits of the warehouse: switches of many slices at once, merges of a few keys, and streams that stop and go on.

All rows here are made up for the test.
"""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import loaders
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.streaming import postings as streams

OPEN_END = dt.date(2050, 12, 31)
ACTIVE = "А"


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="ledgerflow-wh-"))


def turnover(spark, *rows):
    return spark.createDataFrame([(dt.date(2018, 3, d), a, D(x), D(x), D(x), D(x)) for d, a, x in rows], schemas.TURNOVER.schema)


def stored(wh, spec):
    return sorted(map(tuple, Warehouse(wh.spark, wh.root).table(spec).collect()), key=str)


def accounts(spark, ids):
    return spark.createDataFrame([(dt.date(2018, 1, 1), OPEN_END, a, "30102810" + f"{a:012}", ACTIVE, 34, "810") for a in ids], schemas.ACCOUNT.schema)


def test_a_stopped_write_changes_no_day(spark, wh):
    wh.replace_slices(schemas.TURNOVER, turnover(spark, (1, 1, 1), (2, 1, 2), (3, 1, 3)))
    before = stored(wh, schemas.TURNOVER)
    broken = turnover(spark, (1, 1, 9), (2, 1, 9)).withColumn("account_rk", F.when(F.dayofmonth("on_date") < 2, 1).otherwise(F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        wh.replace_slices(schemas.TURNOVER, broken)
    with pytest.raises(ValueError, match="between"), wh.together():
        wh.replace_slices(schemas.TURNOVER, turnover(spark, (1, 1, 9)))
        assert wh.table(schemas.TURNOVER).where("credit_amount = 9").count() == 1
        raise ValueError("stop between two writes")
    assert stored(wh, schemas.TURNOVER) == sorted(map(tuple, wh.table(schemas.TURNOVER).collect()), key=str) == before
    with pytest.raises(ValueError, match="key repeated"):
        wh.replace_slices(schemas.TURNOVER, turnover(spark, (1, 1, 9), (1, 1, 8)))
    wh.replace_slices(schemas.TURNOVER, turnover(spark, (2, 1, 7)), days=[dt.date(2018, 3, d) for d in (1, 2, 9)])
    assert [(r[0].day, r[2]) for r in stored(wh, schemas.TURNOVER)] == [(2, D(7)), (3, D(3))]


def test_a_merge_rewrites_only_the_parts_with_its_keys(spark, wh):
    loaders.upsert(wh, schemas.ACCOUNT, accounts(spark, range(200)))
    files = set(wh.table(schemas.ACCOUNT).inputFiles())
    read = {r[0] for r in wh.table(schemas.ACCOUNT).select(F.input_file_name()).distinct().collect()}
    stats = loaders.upsert(wh, schemas.ACCOUNT, accounts(spark, [7]).withColumn("currency_code", F.lit("643")))
    after = {r[0] for r in wh.table(schemas.ACCOUNT).select(F.input_file_name()).distinct().collect()}
    assert len(files) > 10 and len(read - after) == len(after - read) == 1
    assert (stats.rows_inserted, stats.rows_updated) == (0, 1)
    rows = wh.table(schemas.ACCOUNT).collect()
    assert len(rows) == 200 and [r.account_rk for r in rows if r.currency_code == "643"] == [7]


def test_slices_with_many_additions_are_joined(spark, wh):
    row = spark.createDataFrame([(dt.date(2018, 3, 1), 1, 2, D(1), None)], schemas.POSTING.schema)
    for _ in range(5):
        wh.append(schemas.POSTING, row, most_versions=3)
    assert len(stored(wh, schemas.POSTING)) == 5 and len(wh._slices["ft_posting_f"]) < 4


def test_a_stopped_stream_goes_on_without_loss_or_repeats(spark, wh, monkeypatch):
    feed = tempfile.mkdtemp(prefix="ledgerflow-feed-")
    loaders.upsert(wh, schemas.ACCOUNT, accounts(spark, [1, 2]))
    loaders.upsert(wh, schemas.LEDGER, schemas.LEDGER.conform(spark.createDataFrame(
        [(ACTIVE, 30102, dt.date(2018, 1, 1))], "chapter string, ledger_account int, start_date date")))

    def deliver(*rows):
        spark.createDataFrame(list(rows), streams.RAW_POSTING_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    reports = [dt.date(2018, 2, 1), dt.date(2018, 3, 1)]

    def run(warehouse):
        stream = streams.posting_stream(spark, feed, "*.parquet")
        streams.warehouse_stream(stream, warehouse, reports, f"{wh.root}/_streams", span_end=dt.date(2018, 2, 28))
    deliver(("05-01-2018", 1, 2, "10", "10"), ("05-01-2018", 1, 2, "10", "10"), ("31-02-2018", 1, 2, "5", "5"), ("07-02-2018", 2, 1, "4", None))
    real, calls = Warehouse.replace_slices, []

    def stops(self, spec, *args, **kwargs):
        calls.append(spec.name)
        if spec.name == "dm_f101_round_f":
            raise RuntimeError("stopped before the report")
        return real(self, spec, *args, **kwargs)
    monkeypatch.setattr(Warehouse, "replace_slices", stops)
    with pytest.raises(Exception, match="stopped"):
        run(Warehouse(spark, wh.root))
    assert calls[-2:] == ["dm_account_balance_f", "dm_f101_round_f"]
    assert all(stored(wh, t) == [] for t in (schemas.POSTING, schemas.TURNOVER, schemas.BALANCE_MART, schemas.POSTING_QUARANTINE))
    monkeypatch.setattr(Warehouse, "replace_slices", real)
    run(Warehouse(spark, wh.root))
    deliver(("06-01-2018", 2, 1, "1", "1"))
    run(Warehouse(spark, wh.root))
    again = Warehouse(spark, wh.root)
    assert again.has_batch("ft_posting_f", 1) and not again.has_batch("ft_posting_f", 2)
    assert len(stored(wh, schemas.POSTING)) == 4 and [r[0] for r in stored(wh, schemas.POSTING_QUARANTINE)] == ["31-02-2018"]
    balances = {(r[1], r[0]): r[2] for r in stored(wh, schemas.BALANCE_MART)}
    assert [balances[1, dt.date(2018, m, d)] for m, d in ((1, 4), (1, 5), (1, 6), (2, 7))] == [0, -20, -19, -19]
    assert balances[2, dt.date(2018, 2, 28)] == 20 - 1 - 4
    assert [(r[0].month, r[12 - 4], r[-1]) for r in stored(wh, schemas.FORM_101)] == [(1, D(21), D(0)), (2, D(0), D(-4))]
