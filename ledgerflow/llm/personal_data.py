"""Find personal data: fixed patterns first, then number groups judged by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and check. Other groups of digits may be personal too (a local phone
number, an account number) or harmless (a date, a price), and so may identifiers
of capitals and digits (an IBAN, a passport or a part number). Labelers vote on
each: patterns of its form, an IBAN's check digits, word lists applied to the
text before it, and the characters around it. Expectation-maximisation estimates from all votes how
reliable each labeler is, and the posteriors train a logistic span classifier
on the span's own form and surroundings. Both work on counts of vote and
feature combinations, whose number is fixed, so a corpus of any size is used
whole. The classifier is applied as a column expression.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The fixed kinds in their order, and their patterns. Possessive repeats and run starts keep matching linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OTHER = "other"
NUMBER_GROUP = r"\+?+[0-9(][0-9 ().-]*+"
#: An IBAN, in groups of four or without spaces, or 7 to 13 capitals and digits such as a passport number.
IDENTIFIER = r"(?<![\p{L}\p{N}])(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[A-Z]{1,2}[0-9][A-Z0-9]{5,10})(?![\p{L}\p{N}])"
IBAN_LENGTH = "^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11}"
SPANS = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"
BLOCK = 512

#: Words that announce personal numbers, and words that announce others.
PERSONAL_WORDS = "phone tel telephone mobile cell fax call contact whatsapp ssn passport iban account telefon handy konto ausweis téléphone portable compte teléfono móvil cuenta".split()
HARMLESS_WORDS = "model serial part isbn page pages year version vol no figure chapter total price order seite jahr band preis année prix página año precio".split()


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def totals_before(values: Column) -> Column:
    """For each element, the sum of those before it. Blocks keep the work linear but for very long arrays."""
    def running(numbers: Column, start: Column) -> Column:
        return F.aggregate(numbers, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    zero = F.lit(0).cast("bigint")
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, BLOCK))

    def joined(parts: Column) -> Column:
        return let(running(F.transform(parts, lambda p: F.aggregate(p, zero, lambda a, x: a + x)), zero), lambda starts: F.flatten(
            F.transform(parts, lambda p, i: F.slice(running(p, F.get(starts, i)), 1, F.size(p)))))
    return let(blocks, joined)


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches with their places in code points and up to 40 characters around."""
    def placed(both: Column) -> Column:
        pieces, found = both["pieces"], both["found"]
        steps = F.transform(found, lambda m, i: (F.length(F.get(pieces, i)) + F.length(m)).cast("bigint"))
        return let(totals_before(steps), lambda before: F.transform(found, lambda m, i: let(
            F.get(before, i) + F.length(F.get(pieces, i)), lambda start: F.struct(
                start.alias("start"), (start + F.length(m)).alias("end"), m.alias("value"),
                F.right(F.get(pieces, i), F.lit(40)).alias("before"), F.left(F.get(pieces, i + 1), F.lit(2)).alias("after")))))
    both = F.struct(F.split(text, pattern, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return let(both, placed).cast(SPANS)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits ends in its right check digit."""
    def worth(d: Column, i: Column) -> Column:
        n = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(n > 9, n - 9).otherwise(n)
    each = F.transform(F.split(F.reverse(number), "(?<=.)(?=.)"), worth)
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def passes_iban_check(value: Column) -> Column:
    """Whether an IBAN's check digits are right: with its first four characters last and letters as 10 to 35, it leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "))

    def extended(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "(?<=.)(?=.)"), F.lit(0), extended) == 1


def fixed_spans(text: Column) -> dict[str, Column]:
    """The spans of each fixed kind in ``text``."""
    none = F.array().cast(SPANS)
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    checks = {
        "email": (text.contains("@"), lambda s: F.lit(True)),
        "ip": (text.rlike("[0-9]\\.[0-9]"), lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        "card": (text.rlike("[0-9]"), lambda s: let(digits(s["value"]), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False))),
        "phone": (text.contains("+"), lambda s: F.length(digits(s["value"])).between(9, 15)),
    }
    return {kind: F.when(may, F.filter(matches(text, PATTERNS[kind]), check)).otherwise(none) for kind, (may, check) in checks.items()}


def candidates(text: Column) -> Column:
    """Groups of 7 to 12 digits that no fixed kind covers, without trailing separators, and identifiers of capitals and digits."""
    def trimmed(s: Column) -> Column:
        value = F.regexp_replace(s["value"], "[^0-9]+$", "")
        return F.struct(s["start"], (s["start"] + F.length(value)).alias("end"), value.alias("value"), s["before"].alias("before"),
                        F.concat(F.substring(s["value"], F.length(value) + 1, F.lit(2)), s["after"]).alias("after"))

    def apart(s: Column) -> Column:
        return (F.length(digits(s["value"])).between(7, 12) & ~F.startswith(s["value"], F.lit("+")) & ~s["value"].rlike(r"[0-9]+(\.[0-9]+){3}")
                & ~s["before"].rlike(r"[\p{L}\p{N}@._%+/=#$-]$") & ~s["after"].rlike(r"^[\p{L}\p{N}@_%+/=-]"))
    found = F.filter(F.transform(matches(text, NUMBER_GROUP), trimmed), apart)
    none = F.array().cast(SPANS)
    numbers = F.when(text.rlike("[0-9][0-9 ().-]{5}"), found.cast(SPANS)).otherwise(none)
    identifiers = F.when(text.rlike("[A-Z][0-9][A-Z0-9]"), F.filter(matches(text, IDENTIFIER), lambda s: ~s["before"].rlike("[@._%+/=#$-]$") & ~s["after"].rlike("^[@_%+/=-]")))
    return F.array_sort(F.concat(numbers, F.coalesce(identifiers, none)))


def _near(words: list[str]) -> str:
    return rf"(?i)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def votes(s: Column) -> list[Column]:
    """Each labeler's vote on a candidate: 1 personal, 0 harmless, null for no opinion."""
    value, before = s["value"], s["before"]
    return [
        F.when(value.rlike(r"^(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{2,4}[ -][0-9 -]{5,})$"), 1),
        F.when(value.rlike(r"^(?:[0-9]{4}[-. ][0-9]{1,2}[-. ][0-9]{1,2}|[0-9]{1,2}[-. ][0-9]{1,2}[-. ][0-9]{4}|[0-9]+\.[0-9]+|[12][0-9]{3} ?- ?[12][0-9]{3})$"), 0),
        F.when(before.rlike(_near(PERSONAL_WORDS)), 1),
        F.when(before.rlike(_near(HARMLESS_WORDS)), 0),
        F.when(value.rlike(IBAN_LENGTH), passes_iban_check(value).cast("int")),
        F.when(before.rlike(r":\s*$"), 1).when(before.rlike(r"[(\[{<\"'*]\s*$") | s["after"].rlike(r"^\s*[%€$£*/]"), 0),
    ]


def features(s: Column) -> list[Column]:
    """What the classifier sees of a candidate, as 0 or 1."""
    value, n = s["value"], F.length(digits(s["value"]))
    seen = [value.rlike("[ -]"), value.contains("."), value.contains("("), n.between(9, 11), F.startswith(value, F.lit("0")),
            s["before"].rlike(_near(PERSONAL_WORDS)), s["before"].rlike(_near(HARMLESS_WORDS)), s["before"].rlike(r":\s*$"), value.rlike(r"[0-9]{7}"),
            value.rlike("[A-Z]"), value.rlike(IBAN_LENGTH) & passes_iban_check(value)]
    return [f.cast("int") for f in seen]


def label_by_agreement(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """P(personal) of every combination of votes, with each labeler's reliability estimated by expectation-maximisation."""
    labelers = range(len(next(iter(counts), ())))
    share, right = 0.3, [0.8 for _ in labelers]
    posterior: dict[tuple, float] = {}
    for _ in range(rounds):
        for v in counts:
            yes, no = share, 1 - share
            for i in labelers:
                if v[i] is not None:
                    yes *= right[i] if v[i] else 1 - right[i]
                    no *= 1 - right[i] if v[i] else right[i]
            posterior[v] = yes / (yes + no)
        share = (1 + sum(n * posterior[v] for v, n in counts.items())) / (4 + sum(counts.values()))
        for i in labelers:
            cast = [(n, posterior[v] if v[i] else 1 - posterior[v]) for v, n in counts.items() if v[i] is not None]
            right[i] = min(0.99, max(0.51, (8 + sum(n * p for n, p in cast)) / (10 + sum(n for n, _ in cast))))
    return posterior


def fit_logistic(rows: list[tuple[tuple, float, int]], rounds: int = 400) -> list[float]:
    """Weights (the last is the bias) for rows of (features, target, count), lightly regularised."""
    if not rows:
        return []
    weights, total = [0.0] * (len(rows[0][0]) + 1), sum(n for *_, n in rows)
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for x, y, n in rows:
            error = (1 / (1 + math.exp(-weights[-1] - sum(w for w, f in zip(weights, x, strict=False) if f))) - y) * n / total
            for i, f in enumerate((*x, 1)):
                slope[i] += error * f
        weights = [w - 2 * g for w, g in zip(weights, slope, strict=True)]
    return weights


def train(docs: DataFrame) -> list[float]:
    """The span classifier's weights, learned from all candidates of ``docs``."""
    spans = docs.select(F.explode(candidates(F.col("text"))).alias("s"))
    combined = spans.select(F.array(*votes(F.col("s"))).alias("votes"), F.array(*features(F.col("s"))).alias("features"))
    rows = combined.groupBy("votes", "features").agg(F.count(F.lit(1)).alias("n")).collect()  # bounded by the combinations there are
    counts: dict[tuple, int] = defaultdict(int)
    for r in rows:
        counts[tuple(r["votes"])] += r["n"]
    personal = label_by_agreement(counts)
    return fit_logistic(sorted((tuple(r["features"]), personal[tuple(r["votes"])], r["n"]) for r in rows))


def personal_data(docs: DataFrame, least: float = 0.7) -> DataFrame:
    """``doc_id`` and a list of spans (``start``, ``end``) for each kind: ``email``, ``ip``, ``card``, ``phone`` and ``other``.

    Places count code points; ends are exclusive. Spans of one kind don't
    overlap. ``other`` has the candidates that the classifier gives at least
    ``least``. Null and empty texts have no spans. Repeated rows are returned
    each; other columns are ignored.
    """
    weights, text = train(docs), F.coalesce("text", F.lit(""))
    found = fixed_spans(text)
    if weights:
        def personal(s: Column) -> Column:
            total = sum((f * w for f, w in zip(features(s), weights, strict=False)), F.lit(weights[-1]))
            return total >= math.log(least / (1 - least))
        found[OTHER] = F.filter(candidates(text), personal)
    else:
        found[OTHER] = F.array().cast(SPANS)
    return docs.select("doc_id", *[F.transform(spans, lambda s: F.struct(s["start"], s["end"])).alias(kind) for kind, spans in found.items()])


def listed(kinds: list[str]) -> Column:
    """The spans of ``kinds`` as ``kind:start:end``, comma-joined in that order."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    return F.array_join(F.concat(*map(named, kinds)), ",")
