"""Finding and redacting personal data with patterns and boosted trees.

Four kinds of data have an exact form that can be checked: email addresses, IPv4
addresses, payment cards and telephone numbers.  Spans that pass their check are
always reported.  Much personal data has no such form: a card number with a typo,
an extension without a country code, an access key.  High-recall generators
therefore propose further, overlapping spans, and gradient-boosted trees judge
each by its format and by the text around it.

The trees learn from the corpus itself.  A proposed span counts as personal in
training when it covers a checked one, or when a name such as ``token`` introduces
it; the trees see neither the check nor the name.  They are fitted on a bounded sample,
with an equal part for each generator.  Then all such spans of the corpus are scored, and
for each generator the score that all but a few of them reach is the threshold for the
rest.  Spans that a name introduces are reported whatever their score.

Everything runs on built-in functions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.storage import read_documents, saved

# Each pattern begins only where its first run of characters does (or right after the last match), and
# never gives characters back, so that searching takes time in proportion to the text.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "address": r"(?<![^\s@<>])[^\s@<>]++@[^\s@<>]++",
    "number": r"[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
}
INTRODUCED = r"(?i)(token|secret|password|passwd|api[_ -]?key)[\"' ]{0,2}[:=][\"' ]{0,2}$"
#: Characters of context on either side of a proposed span.
CONTEXT = 24
#: Most proposed spans the trees learn from, by the hash of their row and place.
MAX_TRAINING_SPANS = 20_000
#: Share of the known personal spans that a threshold may miss.
MISSED = 0.05
#: Least threshold, and that of a generator without known personal spans.
LEAST_SCORE = 0.5

_SPAN = "struct<kind:string,start:int,end:int,found:string,before:string,after:string>"


def _spans(kind: str, matches: Column, gaps: Column) -> Column:
    """The places of the matches, from the matches and the texts between them."""
    count = F.size(matches)
    turns = F.arrays_zip(matches.alias("found"), F.slice(gaps, 1, count).alias("before"), F.slice(gaps, 2, count).alias("after"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["before"])
        end = start + F.length(turn["found"])
        context = F.right(turn["before"], F.lit(CONTEXT)).alias("before"), F.left(turn["after"], F.lit(CONTEXT)).alias("after")
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), turn["found"].alias("found"), *context)
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.when(count > 0, F.aggregate(turns, empty, add, lambda state: state["spans"])).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _passes(kind: str, found: Column) -> Column:
    """Whether a match of a checked kind is what its form suggests."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _check(kind: str) -> Callable[[Column], Column]:
    return lambda span: _passes(kind, span["found"])


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def scanned(docs: DataFrame) -> DataFrame:
    """Add the checked spans (``_checked``) and the proposed ones (``_proposed``) to each document."""
    patterns = CHECKED | PROPOSED
    text = F.coalesce("text", F.lit(""))
    found = docs.select("*", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_{k}") for k, p in patterns.items()])
    split = found.select("*", *[F.when(F.size(f"_{k}") > 0, F.split(text, p, -1)).alias(f"_{k}_gaps") for k, p in patterns.items()])
    spans = {k: _spans(k, F.col(f"_{k}"), F.col(f"_{k}_gaps")) for k in patterns}
    checked = F.concat(*[F.filter(spans[k], _check(k)) for k in CHECKED])
    places = F.transform(checked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return split.select(*docs.columns, places.alias("_checked"), F.concat(*[spans[k] for k in PROPOSED]).alias("_proposed"))


def _features() -> dict[str, Column]:
    """Format and context of a proposed span."""
    found, before, after = F.col("span.found"), F.col("span.before"), F.col("span.after")
    length = F.length(found)

    def share(pattern: str) -> Column:
        return (length - F.length(F.regexp_replace(found, pattern, ""))) / length

    return {
        "length": F.least(length, F.lit(200)),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "hexadecimal": share("[0-9a-f]"),
        "separators": share("[ ().-]"),
        "dots": F.least(length - F.length(F.replace(found, F.lit("."), F.lit(""))), F.lit(20)),
        "international": found.startswith("+").cast("int"),
        "bracketed": found.contains("(").cast("int"),
        "domain": found.rlike(r"@[A-Za-z0-9-]+\.[A-Za-z]").cast("int"),
        "quoted": before.rlike("[\"']$").cast("int"),
        "assigned": before.rlike("[:=][\"' ]{0,2}$").cast("int"),
        "after_space": before.rlike(r"\s$").cast("int"),
        "before_space": after.rlike(r"^\s").cast("int"),
        "digits_near": F.concat(before, after).rlike("[0-9]").cast("int"),
    }


def _candidates(table: DataFrame) -> DataFrame:
    """One row per proposed span, with its features and whether it is known to be personal."""
    rows = table.select("_row", "_checked", F.explode("_proposed").alias("span"))
    covers = F.exists("_checked", lambda c: (c["start"] < F.col("span.end")) & (F.col("span.start") < c["end"]))
    known = covers | ((F.col("span.kind") == "secret") & F.col("span.before").rlike(INTRODUCED))
    named = {k: v.cast("double").alias(k) for k, v in _features().items()}
    rows = rows.select("_row", "span.kind", "span.start", "span.end", covers.alias("covered"), known.cast("double").alias("known"), *named.values())
    return VectorAssembler(inputCols=list(named), outputCol="features").transform(rows).drop(*named)


def _learnt(candidates: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Trees and a threshold for each generator; nothing when the corpus has no two kinds of spans to tell apart."""
    order = F.pmod(F.xxhash64("_row", "start", "kind"), F.lit(1 << 30))
    totals = dict(candidates.groupBy("kind").count().collect())
    each = MAX_TRAINING_SPANS / max(1, len(totals))
    chosen = [(F.col("kind") == kind) & (order < int(min(1, each / total) * (1 << 30))) for kind, total in totals.items()]
    sample = saved(candidates.where(reduce(or_, chosen, F.lit(False))).select("known", "features"), "spans").coalesce(2)
    if len(sample.select("known").distinct().collect()) < 2:
        return None
    trees = GBTClassifier(labelCol="known", maxIter=10, maxDepth=4, stepSize=0.3, seed=5).fit(sample)
    reached = trees.transform(candidates.where("known = 1")).groupBy("kind").agg(F.percentile_approx(vector_to_array("probability")[1], MISSED))
    return trees, {kind: max(LEAST_SCORE, score) for kind, score in reached.collect()}


def personal_data(docs: DataFrame) -> DataFrame:
    """Add the array ``personal`` of spans to each document, by kind and then start.

    A span has ``kind``, ``start`` and ``end``, in characters of the text from 0,
    the end not included.  The checked kinds come first; spans of the kinds
    ``address``, ``number`` and ``secret`` follow where they cover no checked one.
    Other columns stay as they are.  Null and empty texts have no spans, repeated
    rows have the same ones, and in a corpus without examples to learn from only
    the checked kinds are reported.
    """
    columns = [c for c in docs.columns if c != "personal"]
    table = saved(scanned(docs.select(*columns)).withColumn("_row", F.monotonically_increasing_id()), "scanned")
    candidates = _candidates(table)
    learnt = _learnt(candidates)
    checked = F.col("_checked")
    if learnt is None:
        return table.select(*columns, checked.alias("personal"))
    trees, thresholds = learnt
    enough = F.coalesce(*[F.when(F.col("kind") == k, F.lit(t)) for k, t in thresholds.items()], F.lit(LEAST_SCORE))
    chosen = trees.transform(candidates.where("not covered")).where((F.col("known") == 1) | (vector_to_array("probability")[1] >= enough))
    added = chosen.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return table.join(added, "_row", "left").select(*columns, F.concat(checked, F.coalesce("added", nothing)).alias("personal"))


def redacted(docs: DataFrame) -> DataFrame:
    """Replace all personal data in ``text`` by the kind in brackets; ``n_chars``, where present, follows the new text."""
    found = personal_data(docs)
    by_place = F.array_sort("personal", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))

    def add(state: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        pieces = F.concat(state["pieces"], F.array(kept, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        apart = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, pieces).otherwise(state["pieces"]).alias("pieces"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["pieces"], ""), F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    text = F.when(F.size("personal") > 0, F.aggregate(by_place, start, add, finish)).otherwise(F.col("text"))
    clean = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("personal") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the personal data in every document."""
    text = read_documents(spark, folder).select("doc_id", "text")
    found = personal_data(text)
    counts = [F.size(F.filter("personal", _is(k))).cast("long").alias(f"n_{k}") for k in CHECKED]
    checked = F.filter("personal", lambda s: s["kind"].isin(*CHECKED))
    return found.select("doc_id", *counts, F.sha2(_listed(checked).cast("binary"), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans"))
