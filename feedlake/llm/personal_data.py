"""Personal data in texts: verified formats, and look-alikes that boosted trees accept."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import saved, unused_name

KINDS = ("email", "ip", "card", "phone")

# What counts as found by format alone. The look-behinds and possessive repeats change no match:
# they keep the search from starting again inside a run that has already failed.
_LOCAL = r"[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Wide nets: addresses written out, any longer run of digits and separators, and inside such runs
# the common single forms, which a format misses where two numbers stand side by side.
GENERATORS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+[\x20]?+(?:@|\((?i:at)\)|\[(?i:at)\])[\x20]?+[A-Za-z0-9-]++(?:(?:\.|[\x20]?\((?i:dot)\)[\x20]?|[\x20]?\[(?i:dot)\][\x20]?)[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().:/-]{0,2}[0-9]){6,30}+",
    "digits": r"(?<![0-9A-Za-z])[0-9]{14,19}+(?![0-9A-Za-z])",
    "grouped": r"\+[0-9]{1,3}[\x20]?\([0-9]{2,4}\)[\x20]?[0-9]{3,4}[\x20-][0-9]{4}(?![0-9A-Za-z])",
}
# A character without which a format can't match, where there is one.
NEEDED = {"email": "@", "phone": "+"}
CONTEXT = 24
# Thresholds are multiples of one part in this many.
SCORE_STEPS = 10_000

# Measures of a candidate ``c``: its form and the text around it.
FEATURES = {
    "characters": "length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]', ''))",
    "groups": "size(split(c.value, '[^0-9A-Za-z]+'))",
    "plus": "if(startswith(c.value, '+'), 1, 0)",
    "dots": "length(c.value) - length(replace(c.value, '.', ''))",
    "brackets": "if(contains(c.value, '(') OR contains(c.value, '['), 1, 0)",
    "is_email": "if(c.kind = 0, 1, 0)",
    "is_ip": "if(c.kind = 1, 1, 0)",
    "is_card": "if(c.kind = 2, 1, 0)",
    "touches_before": "if(rlike(c.before, '[0-9A-Za-z]$'), 1, 0)",
    "touches_after": "if(rlike(c.after, '^[0-9A-Za-z]'), 1, 0)",
    "contact_word": "if(rlike(c.before, '(?i)(phone|tel|call|mobile|cell|fax|mail|contact|write to)[^0-9a-z]*$'), 1, 0)",
    "payment_word": "if(rlike(c.before, '(?i)(card|visa|mastercard|amex|account|iban)[^0-9a-z]*$'), 1, 0)",
    "other_number_word": "if(rlike(c.before, '(?i)(isbn|issn|order|invoice|version|no|id|ref)[^0-9a-z]*$'), 1, 0)",
}


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places in code points: the texts between matches give the distances."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        one = F.array(F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value")))
        return F.when(pair["value"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["found"], one).alias("found")))

    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, start, add)["found"]


def _verified(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


NO_SPANS = "CAST(array() AS array<struct<start:int,kind:int,end:int>>)"


def _verified_of(number: int, kind: str, text: Column) -> Column:
    right = F.filter(_matches(text, FORMATS[kind]), lambda m: _verified(kind, m["value"]))
    spans = F.transform(right, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end")))
    return F.when(F.contains(text, F.lit(NEEDED[kind])), spans).otherwise(F.expr(NO_SPANS)) if kind in NEEDED else spans


def verified_spans(text: Column) -> Column:
    """Spans that a format and its check confirm: an array of start, kind number, end, in that order."""
    return F.array_sort(F.concat(*[_verified_of(number, kind, text) for number, kind in enumerate(KINDS)]))


def _number_kind(value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return F.when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1).when(digits >= 14, 2).otherwise(3)


def candidates(text: Column) -> Column:
    """Everything the wide nets catch, with its likeliest kind and the text around it."""

    def in_context(kind: Column, m: Column) -> Column:
        before = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
        after = F.substring(text, m["end"] + 1, F.lit(2))
        return F.struct(
            m["start"].alias("start"), kind.alias("kind"), m["end"].alias("end"), m["value"].alias("value"), before.alias("before"), after.alias("after")
        )

    emails = F.transform(_matches(text, GENERATORS["email"]), lambda m: in_context(F.lit(0), m))
    numbers = F.concat(*[_matches(text, GENERATORS[net]) for net in ("number", "digits", "grouped")])
    return F.concat(emails, F.transform(numbers, lambda m: in_context(_number_kind(m["value"]), m)))


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def trees_as_sql(description: str) -> str:
    """One SQL expression for the summed trees of a boosted model, from the model's printed form."""
    lines = [line.strip() for line in description.splitlines()[1:] if line.strip()]
    names = list(FEATURES)
    place = 0

    def node() -> str:
        nonlocal place
        line = lines[place]
        place += 1
        if line.startswith("Predict:"):
            return f"{float(line.split(':')[1])}D"
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        place += 1
        return f"CASE WHEN {FEATURES[names[int(feature)]]} <= {float(limit)}D THEN {low} ELSE {node()} END"

    trees = []
    while place < len(lines):
        weight = re.search(r"weight (\S+)\)", lines[place])[1]
        place += 1
        trees.append(f"{float(weight)}D * ({node()})")
    return f"1 / (1 + exp(-2 * ({' + '.join(trees)})))"


@dataclass(frozen=True)
class SpanModel:
    """The trees' probability as SQL over a candidate ``c``, and the least one accepted per kind number."""

    probability: str
    thresholds: dict[int, float]


def train(docs: DataFrame, text_col: str, precision: float = 0.95, trees: int = 10) -> SpanModel | None:
    """Learn which candidates look and stand like verified spans.

    Every text takes part. A candidate counts as right if a verified span of any kind overlaps it.
    The trees see only its form and context, not the check. They learn from half of the texts; on the other half each kind
    gets the least threshold, 0.5 or more, from which at least ``precision`` of the candidates are right. A kind that never gets there
    accepts nothing. Returns None if the texts to learn from have no right or no wrong candidates.
    """
    text = F.col("text")
    texts = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"))
    found = texts.withColumn("verified", verified_spans(text)).withColumn("caught", candidates(text))
    found = found.select((F.xxhash64(F.lit(1), text) % 2 == 0).alias("learning"), "verified", F.explode("caught").alias("c"))
    right = F.exists("verified", lambda span: _overlaps(F.col("c"), span))
    measures = [F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    rows = saved(found.select("learning", "c", right.cast("double").alias("label"), *measures))
    learning = rows.where("learning")
    if learning.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(learning)
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=5, cacheNodeIds=False).fit(vectors.select("features", "label"))
    probability = trees_as_sql(model.toDebugString)

    # Counted by score first, so that no task holds all candidates of a kind.
    step = F.floor(F.expr(probability) * SCORE_STEPS) / SCORE_STEPS
    held = rows.where("NOT learning").groupBy(F.col("c.kind").alias("kind"), step.alias("score")).agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    downwards = Window.partitionBy("kind").orderBy(F.desc("score"))
    reliable = held.withColumn("precision", F.sum("right").over(downwards) / F.sum("all").over(downwards)).where(F.col("precision") >= precision)
    limits = reliable.groupBy("kind").agg(F.min("score").alias("least")).collect()
    return SpanModel(probability, {row["kind"]: max(row["least"], 0.5) for row in limits})


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def merged_spans(spans: str) -> str:
    """SQL for an array of spans in which each chain of overlapping ones is one span, of the first one's kind."""
    last = "try_element_at(done, -1)"
    longer = f"named_struct('start', {last}.start, 'kind', {last}.kind, 'end', greatest({last}.end, c.end))"
    joined = f"concat(slice(done, 1, size(done) - 1), array({longer}))"
    return f"aggregate(array_sort({spans}), {NO_SPANS}, (done, c) -> CASE WHEN {last}.end > c.start THEN {joined} ELSE concat(done, array(c)) END)"


def find_personal_data(docs: DataFrame, text_col: str, into: str, model: SpanModel | None) -> DataFrame:
    """Add the personal data of every text as a struct ``into`` of ``verified`` and ``spans``.

    Both are arrays of start, kind (its number in ``KINDS``) and end in code points, sorted. ``verified`` has the
    emails, IP addresses, card numbers (Luhn) and phone numbers that their formats confirm. ``spans`` also has
    the candidates that the model accepts and no verified span overlaps; a chain of overlapping ones becomes one. Every
    text is read whole where it lies. Null counts as empty, and repeated rows give equal results.
    """
    text, verified, caught = (unused_name(docs, name) for name in ("whole_text", "verified_spans", "caught_spans"))
    found = docs.withColumn(text, F.coalesce(docs[text_col], F.lit(""))).withColumn(verified, verified_spans(F.col(text)))
    extra = NO_SPANS
    if model and model.thresholds:
        found = found.withColumn(caught, candidates(F.col(text)))
        least = " ".join(f"WHEN {kind} THEN {limit}D" for kind, limit in model.thresholds.items())
        apart = f"NOT exists(`{verified}`, v -> v.start < c.end AND c.start < v.end)"
        accepted = f"filter(`{caught}`, c -> {apart} AND {model.probability} >= CASE c.kind {least} ELSE 2D END)"
        found = found.withColumn(caught, F.expr(f"transform({accepted}, c -> named_struct('start', c.start, 'kind', c.kind, 'end', c.end))"))
        extra = merged_spans(f"`{caught}`")
    spans = F.array_sort(F.array_distinct(F.concat(F.col(verified), F.expr(extra))))
    return found.withColumn(into, F.struct(F.col(verified).alias("verified"), spans.alias("spans"))).drop(text, verified, caught)
