"""Differences between two Form 101 reports, value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import FORM_101, FORM_101_COPY, FORM_101_MEASURES, MONEY

MATCH_KEYS = ["from_date", "ledger_account", "characteristic"]


def changed_values(before: DataFrame, after: DataFrame, keys: list[str], before_name: str, after_name: str) -> DataFrame:
    """One row per key and measure whose number differs between two reports with unique ``keys``.

    NULL equals NULL; a row missing on one side has NULL for every measure.
    """
    def cells(report: DataFrame, name: str) -> DataFrame:
        return report.select(*keys, F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY).alias(name)) for m in FORM_101_MEASURES])))

    both = cells(before, before_name).unionByName(cells(after, after_name), allowMissingColumns=True)
    values = both.groupBy(*keys, "measure").agg(F.max(before_name).alias(before_name), F.max(after_name).alias(after_name))
    return values.where(~F.col(before_name).eqNullSafe(F.col(after_name)))


def report_differences(computed: DataFrame, edited: DataFrame) -> DataFrame:
    """Every value that a hand edit changed, in the periods that the edited report has."""
    periods = edited.select("from_date").distinct()
    return changed_values(computed.join(periods, "from_date", "left_semi"), edited, MATCH_KEYS, "computed_value", "edited_value")


def restated_values(filed: DataFrame, restated: DataFrame) -> DataFrame:
    """Every filed value that differs in the restated report, and by how much."""
    changed = changed_values(filed, restated, list(FORM_101.key), "filed_value", "restated_value")
    return changed.withColumn("difference", (F.col("restated_value") - F.col("filed_value")).cast("decimal(24,8)"))


def round_trip_losses(report: DataFrame, copy: DataFrame, set_aside: DataFrame) -> DataFrame:
    """Every value of ``report`` that ``copy`` lacks or has otherwise, and whether its line was set aside on import."""
    lost = changed_values(report, copy, list(FORM_101.key), "exported_value", "imported_value")
    named = set_aside.select(*FORM_101_COPY.key).distinct().withColumn("aside", F.lit("repeated_key"))
    return lost.join(named, list(FORM_101_COPY.key), "left").select(
        *FORM_101.key, "measure", "exported_value", "imported_value", F.coalesce("aside", F.lit("changed")).alias("reason"))


def merged_values(filed: DataFrame, edits: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Three-way merge of a report as filed, its hand-edited rows and the recomputed report, value by value.

    ``edits`` holds only rows that were edited or added, unique by key; all
    other rows count as filed. NULL equals only NULL, and a missing row is NULL
    throughout. ``outcome`` is ``unchanged``, ``edited`` or ``recomputed`` (the
    one that differs from the filed value is taken), ``same`` (both changed
    alike) or ``conflict``, where the edited value stays.
    """
    keys = list(FORM_101.key)

    def cells(report: DataFrame, name: str) -> DataFrame:
        return report.select(*keys, F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY).alias(name), F.lit(True).alias(f"in_{name}")) for m in FORM_101_MEASURES])))

    names = ["filed_value", "edited_value", "recomputed_value"]
    stacked = cells(filed, names[0])
    for report, name in ((edits, names[1]), (recomputed, names[2])):
        stacked = stacked.unionByName(cells(report, name), allowMissingColumns=True)
    values = stacked.groupBy(*keys, "measure").agg(*[F.max(n).alias(n) for n in names], F.max("in_edited_value").alias("touched"))
    values = values.withColumn("edited_value", F.when(F.col("touched"), F.col("edited_value")).otherwise(F.col("filed_value")))
    kept, same = (F.col(n).eqNullSafe(F.col("filed_value")) for n in ("edited_value", "recomputed_value"))
    alike = F.col("edited_value").eqNullSafe(F.col("recomputed_value"))
    outcome = F.when(kept & same, "unchanged").when(same, "edited").when(kept, "recomputed").when(alike, "same").otherwise("conflict")
    return values.withColumn("outcome", outcome).select(
        *keys, "measure", *names, F.when(F.col("outcome") == "recomputed", F.col("recomputed_value")).otherwise(F.col("edited_value")).alias("merged_value"), "outcome")


def as_report(values: DataFrame) -> DataFrame:
    """The merged values as rows of a report."""
    return values.groupBy(*FORM_101.key).agg(*[F.max(F.when(F.col("measure") == m, F.col("merged_value"))).alias(m) for m in FORM_101_MEASURES])
