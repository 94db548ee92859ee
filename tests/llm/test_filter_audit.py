"""Filter interactions against a plain replay of every order."""

from __future__ import annotations

import itertools
from collections import Counter

from pyspark.sql import functions as F

from feedlake.llm.filter_audit import failure_combinations, order_effects

# Made-up documents: copies, a null and an empty text, null ids and parts, and a repeated row.
DOCS = [
    (1, "en", "short"), (2, "en", "short"), (3, "fr", "short"), (4, "en", "A LONG LOUD TEXT"), (5, "en", "a long calm text"),
    (5, "en", "a long calm text"), (6, None, None), (7, "en", ""), (None, "en", "short"), (8, "en", "LOUD"), (9, "en", "LOUD"),
]
LABELS = [(1, 1), (2, 1), (2, 0), (8, 1), (77, 1)]


def test_every_order_equals_a_replay(spark):
    docs, labels = spark.createDataFrame(DOCS, "id long, lang string, text string"), spark.createDataFrame(LABELS, "id long, good int")
    failures = {"S": F.length("text") < 6, "U": F.col("text").rlike("[A-Z]")}
    combinations = failure_combinations(docs, "id", "text", "lang", failures, labels, {"good": labels["good"] == 1})
    got = {(row.part, row.filter_order, row.step): row.asDict() for row in order_effects(combinations, ["S", "U", "R"], ["good"]).collect()}

    expected, shares = {}, Counter()
    orders = ["".join(order) for order in itertools.permutations("SUR")]
    for part, order, step in itertools.product({"en", "fr", ""}, orders, (1, 2, 3)):
        expected[part, order, step] = Counter()
    for number, lang, text in DOCS:
        failed = {"S"} if text is not None and len(text) < 6 else set()
        failed |= {"U"} if text and any(letter.isupper() for letter in text) else set()
        failed |= {"R"} if number and any(other and other < number and (known or "") == (text or "") for other, _, known in DOCS) else set()
        for order in orders:
            for step, name in enumerate(order, 1):
                row, earlier = expected[lang or "", order, step], failed & set(order[: step - 1])
                removed = name in failed and not earlier
                row["kept"] += not earlier and name not in failed
                row["removed"] += removed
                row["redundant"] += name in failed and bool(earlier)
                row["unique_fails"] += failed == {name}
                row["good_lost"] += removed and (number, 1) in LABELS
                shares[lang or "", name] += removed
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        row["shapley"] = shares[key[0], key[1][key[2] - 1]]
        assert {name: got[key][name] for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "shapley")} == {
            name: row[name] for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "shapley")
        }


def test_no_documents(spark):
    docs, labels = spark.createDataFrame([], "id long, lang string, text string"), spark.createDataFrame([], "id long, good int")
    assert order_effects(failure_combinations(docs, "id", "text", "lang", {"S": F.length("text") < 6}, labels, {}), "SR", []).count() == 0
