"""Find benchmark items in a corpus, also when their numbers, names or units were exchanged.

Texts are read as templates: numbers, capitalised words within a sentence and
units after a number become typed placeholders, other words are lower-cased.
Windows of template words are hashed and joined with those of the benchmark. A
document holds an item when it has at least ``least_share`` of the item's
windows, and either the words are the same too, or the exchanged values are
consistent: equal values of the item became equal values in the document, and
different ones stayed different. Values are compared within aligned passages, so
a passage may repeat a window with other values, or the document have it elsewhere.

A document with that share of an item's windows must have one of any
``1 - least_share`` of them and one more. So only each item's rarest windows
are looked up in the corpus, and wording that many items share finds no pairs.
Windows of plain words are looked up too: in a copy in capitals or small letters
only, names can't be told from other words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.sizing import broadcast_if_small
from ledgerflow.runtime import new_run_dir

#: Marks in front of names and units, and inside numbers: private characters that no text should hold.
NAME, UNIT, POINT = "\ue001", "\ue002", "\ue003"
#: Units of measure and money that may follow a number.
UNITS = ("mm cm dm m km in inch inches ft feet foot yd yards mi mile miles g mg kg t lb lbs oz ml cl l litres liters s sec seconds min minutes "
         "h hours days weeks months years km/h mph m/s w kw kwh v a hz khz mhz ghz b kb mb gb tb k c f % percent usd eur gbp dollars euros pounds cents").split()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def marked_words(text: Column) -> Column:
    """The words and numbers of a text; names and units carry a mark in front."""
    s = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=[\p{Ll},;] )(?=\p{Lu})", NAME)
    s = F.regexp_replace(s, r"(?<=\p{Nd})[.,:/](?=\p{Nd})", POINT)
    s = F.regexp_replace(s, rf"(?i)(?<=\p{{Nd}}) ?({'|'.join(sorted(UNITS, key=lambda u: (-len(u), u)))})(?![\p{{L}}\p{{Nd}}])", f" {UNIT}$1")
    return F.filter(F.split(s, rf"[^\p{{L}}\p{{M}}\p{{Nd}}%{NAME}{UNIT}{POINT}]+"), lambda w: w != "")


def slot_kind(word: Column) -> Column:
    """The placeholder of a marked word, or null for an ordinary one."""
    first = F.substring(word, 1, 1)
    return F.when(first == NAME, F.lit(NAME)).when(first == UNIT, F.lit(UNIT)).when(first.between("0", "9"), F.lit("0"))


def template(words: Column) -> Column:
    return F.transform(words, lambda w: F.coalesce(slot_kind(w), F.lower(w)))


def plain(words: Column) -> Column:
    """The words without marks and case; sharp s as its capitals are written."""
    return F.transform(words, lambda w: F.replace(F.translate(F.lower(w), NAME + UNIT, ""), F.lit("ß"), F.lit("ss")))


def windows(words: Column, width: int) -> Column:
    """A hash of every ``width`` consecutive words; none for shorter texts."""
    return let(words, lambda ws: F.when(F.size(ws) >= width, F.transform(
        F.sequence(F.lit(1), F.size(ws) - (width - 1)), lambda i: F.xxhash64(F.slice(ws, i, width)))).otherwise(F.array().cast("array<bigint>")))


def benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Every distinct item with its words and the windows of its template and of its plain words."""
    words = benchmark.where("item_id is not null").select("item_id", marked_words(F.col("text")).alias("item_words")).distinct()
    return words.select("item_id", "item_words", windows(template(F.col("item_words")), width).alias("item_windows"),
                        windows(plain(F.col("item_words")), width).alias("item_plain")).where(F.size("item_windows") > 0)


def rarest_windows(items: DataFrame, column: str, least_share: float) -> DataFrame:
    """(``window``, ``item_id``) such that a document with ``least_share`` of an item's windows in ``column`` has one of the item's rows."""
    each = items.select("item_id", F.explode(F.array_distinct(column)).alias("window")).distinct()
    common = each.groupBy("window").agg(F.count(F.lit(1)).alias("items"))
    own = Window.partitionBy("item_id")
    ranked = each.join(common, "window").select(
        "window", "item_id", F.row_number().over(own.orderBy("items", "window")).alias("rank"), F.count(F.lit(1)).over(own).alias("n"))
    return ranked.where(F.col("rank") <= F.floor(F.col("n") * (1 - least_share) + 1e-9) + 1).select("window", "item_id")


def _matches(item_words: Column, item_windows: Column, doc_words: Column, doc_windows: Column, width: int) -> Column:
    """Every place where the document has a window of the item.

    ``shift`` is the window's place in the document less that in the item
    (``at``); ``slots`` are the (item value, document value) pairs of its placeholders.
    """
    def of_window(h: Column, i: Column, shared: Column) -> Column:
        def aligned(s: Column) -> Column:
            both = F.arrays_zip(F.slice(item_words, i + 1, width).alias("item"), F.slice(doc_words, s["place"] + 1, width).alias("doc"))
            return F.struct((s["place"] - i).alias("shift"), i.alias("at"), F.filter(both, lambda p: slot_kind(p["item"]).isNotNull()).alias("slots"))
        return F.transform(F.filter(shared, lambda s: s["window"] == h), aligned)
    placed = F.transform(doc_windows, lambda h, j: F.struct(h.alias("window"), j.alias("place")))
    return let(F.filter(placed, lambda s: F.array_contains(item_windows, s["window"])),
               lambda shared: F.flatten(F.transform(item_windows, lambda h, i: of_window(h, i, shared))))


def _one_to_one(pairs: Column) -> Column:
    return let(pairs, lambda p: (F.size(p) == F.size(F.array_distinct(p["item"]))) & (F.size(p) == F.size(F.array_distinct(p["doc"]))))


def _consistent_windows(matches: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``covered``: how many of the item's windows lie in passages with consistent values.

    Matches with one shift are a passage. Words put in or left out divide a copy
    into several; they count together, from the longest on, while their values agree.
    """
    passages = matches.groupBy(*keys, "shift").agg(F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
    alone = passages.where(_one_to_one(F.col("slots"))).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.size("at").alias("n"), "shift", "at", "slots")), asc=False).alias("passages"))

    def added(done: Column, p: Column) -> Column:
        both = F.struct(F.array_union(done["at"], p["at"]).alias("at"), F.array_union(done["slots"], p["slots"]).alias("slots"))
        return let(both, lambda b: F.when((F.size(b["at"]) > F.size(done["at"])) & _one_to_one(b["slots"]), b).otherwise(done))
    first = F.struct(F.col("passages")[0]["at"].alias("at"), F.col("passages")[0]["slots"].alias("slots"))
    return alone.select(*keys, F.size(F.aggregate("passages", first, added)["at"]).alias("covered"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = 5, least_share: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: ``doc_id``, ``item_id``, ``share`` (of the item's template windows),
    ``plain_share`` (of its windows in plain words) and ``kind``: ``verbatim`` or
    ``reparameterised``. ``text_hash`` tells apart rows with one ``doc_id``;
    repeated rows are reported once. Null and empty texts hold nothing, and
    items shorter than ``width`` words are too common to be looked for. Other
    columns are ignored.
    """
    folder = new_run_dir(spark, "decontamination")
    benchmark_items(benchmark, width).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    both = let(marked_words(F.col("text")), lambda words: F.concat(windows(template(words), width), windows(plain(words), width)))
    seen = keyed.select("doc_id", "text_hash", F.explode(both).alias("window"))
    rarest = rarest_windows(items, "item_windows", least_share).union(rarest_windows(items, "item_plain", least_share)).distinct()
    looked_up = broadcast_if_small(rarest, 1_000_000)
    seen.join(looked_up, "window").select("doc_id", "text_hash", "item_id").distinct().write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "item_id")
    pairs = keyed.join(candidates, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).join(items, "item_id")

    def share(own: str, other: Column) -> Column:
        return F.size(F.array_intersect(F.col(own), other)) / F.size(F.array_distinct(own))

    def compared(words: Column) -> Column:
        both = F.struct(windows(template(words), width).alias("templates"), windows(plain(words), width).alias("plain"))
        shares = let(both, lambda doc: F.struct(doc["templates"].alias("templates"), share("item_windows", doc["templates"]).alias("share"),
                                                share("item_plain", doc["plain"]).alias("plain_share")))
        return let(shares, lambda s: F.struct(s["share"], s["plain_share"], F.when(
            (s["plain_share"] < least_share) & (s["share"] >= least_share),
            _matches(F.col("item_words"), F.col("item_windows"), words, s["templates"], width)).alias("matches")))

    names = ["doc_id", "text_hash", "item_id", "share", "plain_share"]
    judged = pairs.select("doc_id", "text_hash", "item_id", F.xxhash64("item_words").alias("item_hash"), F.size("item_windows").alias("n"),
                          F.inline(F.array(let(marked_words(F.col("text")), compared))))
    judged.where((F.col("plain_share") >= least_share) | (F.col("share") >= least_share)).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    keys = [*names, "item_hash", "n"]
    exchanged = _consistent_windows(judged.select(*keys, F.inline("matches")), keys).where(F.col("covered") >= F.col("n") * least_share - 1e-9)
    return judged.where(F.col("plain_share") >= least_share).select(*names, F.lit("verbatim").alias("kind")).unionByName(
        exchanged.select(*names, F.lit("reparameterised").alias("kind"))).distinct()


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """``docs`` without the rows named in ``leaks``."""
    named = leaks.select(F.col("doc_id").alias("leak_id"), "text_hash").distinct()
    return docs.join(named, F.col("doc_id").eqNullSafe(F.col("leak_id")) & (F.xxhash64("text") == F.col("text_hash")), "left_anti")
