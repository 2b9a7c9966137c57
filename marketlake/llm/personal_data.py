"""Find personal data in texts: by form, and by boosted trees where the form alone doesn't tell.

Email and IP addresses, card numbers and phone numbers with a country code are
found by their form.  Beyond those, wide patterns propose local phone numbers and
email addresses that are written out ("name at host dot com").  Boosted trees
judge these by their format and by the words before them, and a threshold set on
rows kept apart from fitting selects what counts.

All of it is Spark's own functions and its tree learner; the fitted trees become an
expression that scores candidates inside the row of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .store import folded

# A search goes on where the last match ended (\G) or at the start of a run, never
# inside one, and repeats give nothing back, so that long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Whole runs of 7 to 15 digits, not part of a word, an address or an international number.
NUMBER = (r"(?<![\p{L}0-9@_%+.,/-])(?<![0-9+][ ().-]{1,2})\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}"
          r"(?![ ().-]{0,2}[0-9])(?![\p{L}@_%+])")
# A name, "at" as a word or in brackets, and a host whose dots may be written out too.
WRITTEN = (r"(?<![\p{L}0-9@._%+-])[A-Za-z0-9._%+-]{1,64} ?(?:(?<= )at |[(\[] ?at ?[)\]]) ?[A-Za-z0-9-]{1,63}"
           r"(?: ?(?:(?<= )dot |[(\[] ?dot ?[)\]]|\.) ?[A-Za-z0-9-]{1,63}){0,4}? ?(?:(?<= )dot |[(\[] ?dot ?[)\]]|\.) ?[A-Za-z]{2,24}"
           r"(?![\p{L}0-9@_%+-])")

#: The kinds of spans in the order of results, with their patterns; the last two are candidates.
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "number": NUMBER, "written": WRITTEN}
BASE_KINDS = ("email", "ip", "card", "phone")

#: Spans that are added up one by one; longer lists go block by block.
BLOCK = 256
#: Made-up candidates to learn from, half of them kept apart for the threshold.
TAUGHT_ROWS = 6000
#: The share of selected candidates that must be right on the rows kept apart.
PRECISION = 0.99

PHONE_WORDS = "phone|call|tel|fax|mobil|cell|dial|ruf|fon|appel|llam|móvil"
CODE_WORDS = "order|isbn|id|no|nr|code|total|version|date|ref|invoice|ticket|sku"
MAIL_WORDS = "mail|contact|write|reach|schreib|kontakt|écri|escrib|correo"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has the check digit of a card number."""
    places = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def confirmed(kind: str, found: Column) -> Column:
    """Whether a match of a kind's pattern counts."""
    size = F.length(digits(found))
    return {"ip": found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "phone": size.between(8, 15),
            "card": F.when(size.between(16, 19), passes_luhn(digits(found))).otherwise(False)}.get(kind, F.lit(True))


def kept_apart(rows: DataFrame, **columns: Column) -> DataFrame:
    """Rows with more columns that are computed once, however often later expressions use them.

    Spark repeats an expression wherever its column is used, inside the function of
    ``transform`` even for each element.  It doesn't do so across a generator.
    """
    return rows.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def steps_of(kind: str) -> Column:
    """How far the end of each match lies behind that of the match before it."""
    return F.transform(f"{kind}_found", lambda m, i: F.length(m) + F.length(F.get(f"{kind}_gaps", i)))


def with_matches(rows: DataFrame) -> DataFrame:
    """Every match of every pattern in ``text``: its place, itself, and the text before and after it."""
    text = F.col("text")
    digit = text.rlike("[0-9]")                        # most texts hold no candidate of most kinds
    hints = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": digit, "phone": text.contains("+"),
             "number": digit, "written": text.rlike(r"[ (\[]at[ )\]]")}
    parts = {}
    for kind, pattern in PATTERNS.items():
        parts[f"{kind}_gaps"] = F.when(hints[kind], F.split(text, pattern, -1)).otherwise(F.array(text))
        parts[f"{kind}_found"] = F.when(hints[kind], F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    rows = kept_apart(rows, **parts)
    rows = kept_apart(rows, **{f"{k}_steps": steps_of(k) for k in PATTERNS})

    def block_ends(steps: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int"))
        totals = F.transform(starts, lambda b: total(F.slice(steps, b * BLOCK + 1, F.lit(BLOCK))))
        return F.aggregate(totals, F.array(F.lit(0)), lambda ends, t: F.concat(ends, F.array(F.element_at(ends, -1) + t)))

    total = lambda steps: F.aggregate(steps, F.lit(0), lambda a, b: a + b)
    rows = kept_apart(rows, **{f"{k}_blocks": block_ends(F.col(f"{k}_steps")) for k in PATTERNS})

    def located(kind: str) -> Column:
        steps, gaps = F.col(f"{kind}_steps"), F.col(f"{kind}_gaps")

        def place(match: Column, i: Column) -> Column:
            block = F.floor(i / BLOCK).cast("int")
            end = F.get(f"{kind}_blocks", block) + total(F.slice(steps, block * BLOCK + 1, i % BLOCK + 1))
            return F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("found"),
                            F.right(F.get(gaps, i), F.lit(30)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"))

        return F.transform(f"{kind}_found", place)

    return kept_apart(rows, **{kind: located(kind) for kind in PATTERNS}).drop(
        *(f"{k}_{part}" for k in PATTERNS for part in ("gaps", "found", "steps", "blocks")))


def features(found: Column, before: Column, after: Column) -> Column:
    """What the trees see of a candidate: its format and what stands around it."""
    groups = F.split(F.regexp_replace(found, "^[^0-9]+|[^0-9]+$", ""), "[^0-9]+")
    count = lambda pattern: F.regexp_count(found, F.lit(pattern))
    word = lambda words: F.lower(before).rlike(rf"(?<!\p{{L}})(?:{words})\p{{L}}*[^\p{{L}}]*$")
    last = F.regexp_extract(found, "([A-Za-z]*)$", 1)
    return F.array(*(x.cast("double") for x in (
        F.length(digits(found)), F.size(groups), F.length(F.element_at(groups, 1)), F.length(F.element_at(groups, -1)),
        F.array_max(F.transform(groups, F.length)), count(r"\("), count("-"), count(r"\."), count(" "), found.startswith("0"),
        found.rlike(r"^(?:19|20)[0-9]{2}[ .-]|[ .-](?:19|20)[0-9]{2}$"), word(PHONE_WORDS), word(CODE_WORDS),
        before.rlike(r"[$€£#=]\s*$"), after.rlike("[%€$]"), count(r"[(\[] ?(?:at|dot) ?[)\]]"), count(r" dot "), count(r"\. "),
        F.length(last), last.rlike("^[A-Z]"), last.rlike("^(?i:com|org|net|edu|gov|io|info|eu|de|fr|es|uk)$"), word(MAIL_WORDS))))


def taught_candidates(spark: SparkSession, rows: int = TAUGHT_ROWS) -> DataFrame:
    """Made-up candidates with ``label`` 1 for personal data: the same digits and names, written in different ways.

    There are no labelled texts to learn from.  What tells a phone number from a date, a price or a code is how its
    digits are grouped and which word stands before it, and that can be stated.
    """
    spark_rows = spark.range(rows).select("id", *(F.xxhash64("id", F.lit(i)).alias(f"h{i}") for i in range(5)))
    number = F.lpad(F.pmod("h0", F.lit(10 ** 15)).cast("string"), 15, "7")
    part = lambda start, size: F.substring(number, start, size)
    year, month, day = F.concat(F.lit("20"), part(1, 2)), *(F.lpad((F.pmod(h, F.lit(n)) + 1).cast("string"), 2, "0") for h, n in (("h1", 12), ("h2", 28)))
    name = F.element_at(F.array(*map(F.lit, ("anna", "j.smith", "info", "paul7", "sales", "look", "arrived", "meet", "was", "stay"))), (F.pmod("h1", F.lit(10)) + 1).cast("int"))
    host = F.element_at(F.array(*map(F.lit, ("example", "mail-host", "corp", "home", "noon", "work", "school"))), (F.pmod("h2", F.lit(7)) + 1).cast("int"))
    end = F.element_at(F.array(*map(F.lit, ("com", "org", "net", "de", "fr", "io"))), (F.pmod("h0", F.lit(6)) + 1).cast("int"))
    follow = F.element_at(F.array(*map(F.lit, ("The", "We", "then", "It", "and", "Later"))), (F.pmod("h0", F.lit(6)) + 1).cast("int"))
    # Each way: label, words that may stand before it, and the parts it is joined from.
    phone, code, mail = PHONE_WORDS, CODE_WORDS, MAIL_WORDS
    a, b, c, d = part(1, 3), part(4, 3), part(7, 4), part(11, 2)
    ways = [
        (1, phone, ["(", a, ") ", b, "-", c]), (1, phone, [a, "-", b, "-", c]), (1, phone, [a, ".", b, ".", c]), (1, phone, ["(", a, ")", b, "-", c]),
        (1, phone, ["0", a, " ", b, c]), (1, phone, ["0", part(1, 1), *(x for i in (2, 4, 6, 8) for x in (" ", part(i, 2)))]), (1, phone, ["1-", a, "-", b, "-", c]),
        (0, code, [year, "-", month, "-", day]), (0, code, [day, ".", month, ".", year]), (0, code, [year, "-", month, "-", day, " ", d]), (0, code, [year, month, day]),
        (0, code, [a, b, c]), (0, code, [a, b, c, d, a]), (0, code, [a, " ", b, " ", part(7, 3)]), (0, code, [a, ".", b, ".", part(7, 3)]), (0, code, ["978-", part(1, 1), "-", part(2, 4), "-", c, "-", part(11, 1)]),
        (0, code, [c, "-", part(3, 4), "-", part(1, 4)]), (0, code, [c, a, "-", b]), (0, code, [b, c]), (0, code, [part(1, 2), "-", part(3, 5)]),
        (1, mail, [name, " (at) ", host, " (dot) ", end]), (1, mail, [name, "[at]", host, ".", end]), (1, mail, [name, " at ", host, " dot ", end]), (1, mail, [name, "(at)", host, "[dot]", end]),
        (0, "he|they|to|and", [name, " at ", host, ". ", follow]), (0, "he|they|to|and", [name, " at ", host, ".", follow]), (0, "she|the|will", [name, " at ", host, " . ", follow])]
    plain = [F.lit(x) for x in ("", "and ", "the ", ". ")]
    choices = F.array(*(F.struct(
        F.lit(float(label)).alias("label"), F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts)).alias("found"),
        F.array(*plain, *(F.lit(f"{w}{s}") for w in words.split("|") for s in (" ", ": ", ". "))).alias("words")) for label, words, parts in ways))
    chosen = spark_rows.select("id", "h4", F.get(choices, F.pmod("h3", F.lit(len(ways))).cast("int")).alias("way"))
    before = F.when(F.col("h4") % 3 == 0, F.get("way.words", F.pmod("h4", F.lit(4)).cast("int"))).otherwise(
        F.get("way.words", F.pmod("h4", F.size("way.words")).cast("int")))
    return chosen.select("id", "way.label", "way.found", F.when(F.col("way.found").rlike("[A-Za-z]"), "written").otherwise("number").alias("kind"),
                         features(F.col("way.found"), before, F.lit(" ")).alias("seen"))


def tree_value(lines: Iterator[str], seen: Column) -> Column:
    """A fitted tree, as Spark prints it, as an expression over an array of features."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split()[1]))
    _, _, feature, _, limit = line.replace("(", " ").replace(")", " ").split()
    low = tree_value(lines, seen)
    next(lines)                                       # the line of the other branch
    return F.when(seen[int(feature)] <= float(limit), low).otherwise(tree_value(lines, seen))


class Judge:
    """Boosted trees and the thresholds from which their candidates count."""

    def __init__(self, model: GBTClassificationModel, thresholds: dict[str, float]):
        self.trees = [tree.toDebugString.splitlines()[1:] for tree in model.trees]
        self.weights, self.thresholds = list(model.treeWeights), thresholds

    def probability(self, seen: Column) -> Column:
        margin = sum((w * tree_value(iter(lines), seen) for w, lines in zip(self.weights, self.trees)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    @classmethod
    def fitted(cls, spark: SparkSession, rows: int = TAUGHT_ROWS, precision: float = PRECISION) -> Judge:
        taught = taught_candidates(spark, rows).withColumn("features", array_to_vector("seen")).cache()
        model = GBTClassifier(maxIter=12, maxDepth=4, seed=1).fit(taught.where("id % 2 = 0"))
        judge = cls(model, {})
        held = taught.where("id % 2 = 1").select("kind", "label", judge.probability(F.col("seen")).alias("p"))
        steps = [i / 50 for i in range(25, 50)]
        right = held.groupBy("kind").agg(*(F.avg(F.when(F.col("p") >= s, F.col("label"))).alias(str(i)) for i, s in enumerate(steps))).collect()
        judge.thresholds = {r["kind"]: next((s for i, s in enumerate(steps) if (r[str(i)] or 0) >= precision), 1.0) for r in right}
        taught.unpersist()
        return judge


def find_personal_data(documents: DataFrame, judge: Judge | None = None) -> DataFrame:
    """Each document row with ``spans`` of personal data: ``kind``, ``start`` and ``end`` in code points, the end exclusive.

    Spans come by kind in the order of ``PATTERNS`` and then by place; those of different kinds may overlap.  Next to
    ``text`` and ``spans`` comes ``rest``, a struct of the other columns.

    A NULL or empty text has no spans.  Rows are judged one by one, whatever their ids; an empty table gives an
    empty table.
    """
    judge = judge or Judge.fitted(documents.sparkSession)
    rows = with_matches(folded(documents).withColumn("text", F.coalesce("text", F.lit(""))))

    def selected(kind: str) -> Column:
        if kind in BASE_KINDS:
            return F.filter(kind, lambda m: confirmed(kind, m["found"]))
        own = F.filter(kind, lambda m: ~m["found"].rlike(IP) & ~m["before"].rlike(r"\+[0-9][ ().0-9-]*$") & (
            F.lit(True) if kind == "number" else ~m["found"].rlike("[0-9]{8}")))
        seen = F.transform(own, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), features(m["found"], m["before"], m["after"]).alias("seen")))
        return F.filter(seen, lambda m: judge.probability(m["seen"]) >= judge.thresholds.get(kind, 1.0))

    def spans(kind: str) -> Column:
        return F.transform(selected(kind), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].cast("long").alias("start"), m["end"].cast("long").alias("end")))

    return rows.select("text", "rest", F.concat(*map(spans, PATTERNS)).alias("spans"))
