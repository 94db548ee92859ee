"""Corpus operators against plain versions, on small invented rows with odd cases among them.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import compression_quality, decontamination, embedding_codes, personal_data, simhash, web_archive
from feedlake.llm.components import connected_components
from feedlake.llm.embedding_codes import near_duplicate_vectors
from feedlake.llm.license_scan import find_licenses
from feedlake.llm.line_templates import drop_repeated_lines
from feedlake.llm.mixing import mix_sources
from feedlake.llm.sharding import shard_rows
from feedlake.llm.simhash import near_duplicates, text_fingerprint

DOCS = "doc_id long, text string, source string, size string, shard int"


def words(count: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null, empty and very long texts, repeated rows, and columns named like results."""
    base = words(400, 1)
    texts = [base, base, base + " end", None, "", "  \n", "one two", words(60_000, 2), *[words(50, seed) for seed in range(3, 20)]]
    rows = [(number, text, f"s{number % 4}" if number % 5 else None, "x", 9) for number, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, words(50, 99), "s1", None, None)], DOCS)


def smallest_reachable(nodes, linked):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(docs):
    rows = near_duplicates(docs, "doc_id", "text").collect()
    assert len(rows) == docs.count()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows if r["doc_id"] is not None}
    want = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == want
    assert prints[3] == prints[4] == prints[5] == 0
    assert near_duplicates(docs.limit(0), "doc_id", "text").count() == 0


def test_fingerprint_of_short_texts():
    import xxhash

    assert text_fingerprint(b"One  TWO", 4) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert text_fingerprint(None, 4) == 0


def test_vectors_match_exact_cosines(spark):
    draw = random.Random(4)
    centres = [[draw.gauss(0, 1) for _ in range(32)] for _ in range(12)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in centres[i % 12]]) for i in range(90)]
    rows += [(90, rows[0][1]), (91, [2 * x for x in rows[0][1]]), (92, None), (93, [0.0] * 32), (94, [math.nan] * 32), (95, [None] * 32), (96, []), (97, [1.0, 2.0])]

    def linked(a, b):
        x, y = rows[a][1], rows[b][1]
        return a < 92 and b < 92 and sum(map(float.__mul__, x, y)) >= 0.9 * math.hypot(*x) * math.hypot(*y)

    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v").collect()
    want = smallest_reachable(range(98), linked)
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        a: (sum(linked(a, b) for b in range(98) if b != a), want[a], want[a] == a) for a in range(98)
    }


@pytest.mark.parametrize("common", [0.5, 0.8, 0.9])
def test_vectors_with_a_large_common_part_are_linked(spark, common):
    draw = np.random.default_rng(3)
    own = draw.standard_normal((300, 64))
    own[:, 0] = 0
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    # Each second vector has a cosine with the first outside the common part that makes 0.91 with it.
    near = (0.91 - common) / (1 - common)
    away = own[1::2] - (own[1::2] * own[::2]).sum(axis=1, keepdims=True) * own[::2]
    own[1::2] = near * own[::2] + math.sqrt(1 - near**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    vectors = math.sqrt(1 - common) * own
    vectors[:, 0] = math.sqrt(common)
    want = int(((vectors @ vectors.T) >= 0.9).sum()) - len(vectors)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    assert 0.93 * want <= near_duplicate_vectors(table, "vec_id", "v").agg(F.sum("n_links")).first()[0] <= want


def test_two_vectors_alone_are_linked(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0, 0.2]), (2, [1.0, 0.1, 0.0]), (3, None)], "vec_id long, v array<double>")
    found = near_duplicate_vectors(table, "vec_id", "v").collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in found} == {(1, 1, 1), (2, 1, 1), (3, 0, 3)}
    assert near_duplicate_vectors(table.where("vec_id > 3"), "vec_id", "v").isEmpty()


def test_verified_spans_match_plain_search(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(part) < 256 for part in value.split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    draw = random.Random(8)
    pieces = ["a.b@c.de", "@", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+", "\U0001f600", " ", ".", "x", "-7", "_"]
    texts = [None, "", *["".join(draw.choices(pieces, k=12)) for _ in range(300)], "a" * 100_000, "1." * 20_000]
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "found", None)
    for row in found.select("text", personal_data.spans_as_text(F.col("found.spans")).alias("spans")).collect():
        spans = [(m.start(), number, f"{kind}:{m.start()}:{m.end()}") for number, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, row["text"] or "") if passes(kind, m[0])]
        assert row["spans"] == ",".join(span for _, _, span in sorted(spans)), row["text"]


def test_trees_add_spans_that_no_format_verifies(spark):
    # The last text has a phone and a card number side by side, which read as one number too long for either.
    rows = [(f"{words(5, i)} +1 (555) 010-{1000 + i} {words(3, i + 1)} ref {i:07d}",) for i in range(300)] + [("call +1 (555) 010-1234 4111111111111111 now",)]
    docs = spark.createDataFrame(rows, "text string")
    model = personal_data.train(docs, "text")
    found = personal_data.find_personal_data(docs, "text", "found", model).select("text", "found.*").collect()
    assert all(set(row["verified"]) <= set(row["spans"]) for row in found)
    assert all(len(row["spans"]) == 1 for row in found if "ref" in row["text"])
    assert personal_data.train(docs.limit(0), "text") is None


def test_chains_of_overlapping_spans_become_one(spark):
    spans = [(20, 1, 25), (0, 2, 5), (4, 0, 9), (8, 1, 12), (12, 3, 15), (21, 0, 23)]
    frame = spark.createDataFrame([(spans,), ([],)], "spans array<struct<start:int,kind:int,end:int>>")
    found = [[tuple(span) for span in row[0]] for row in frame.selectExpr(personal_data.merged_spans("spans")).collect()]
    assert found == [[(0, 2, 12), (12, 3, 15), (20, 1, 25)], []]


def test_repeated_lines_stay_once(spark):
    rows = [(2, "Posted by Anna on the web at 99\nother line of that sort\nab"), (1, "Posted by Anna on the web at 12\nunique line of this one\nab"), (3, None), (4, ""), (2, "x y z 2"), (None, "x y z 1")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"), "doc_id", "text", "o").collect()
    assert sorted((r["text"] or "", r["o"]["n_lines"], r["o"]["dropped"]) for r in found) == sorted(
        [(rows[0][1], 3, [0, 2]), (rows[1][1], 3, []), ("", 0, []), ("", 1, []), ("x y z 2", 1, [0]), ("x y z 1", 1, [])]
    )


def lines_left(spark, texts):
    """The lines that stay of texts in the order of their ids, without the emptied texts."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = drop_repeated_lines(docs, "doc_id", "text", "o").orderBy("doc_id").select("o.text").collect()
    return [r["text"] for r in found if r["text"]]


def test_short_repeated_lines_and_those_without_spaces_stay_once(spark):
    texts = ["Menu\nRead more", "Read more\nMenu", "版权所有\na\tb\n\n", "a\tb\n\n版权所有\nend"]
    assert lines_left(spark, texts) == [texts[0], texts[2], "\nend"]


def test_sentences_that_differ_in_a_word_stay(spark):
    texts = [f"The value of the constant is roughly {number} in all cases" for number in ("three", "seven", "nine", "forty")]
    assert lines_left(spark, texts) == texts
    # However many there are, a few common words make no template.
    texts = [f"It is a very {words(1, seed)} day" for seed in range(40)]
    assert lines_left(spark, texts) == list(dict.fromkeys(texts))


def test_repeated_lines_equal_a_plain_version(spark):
    draw = random.Random(5)
    pool = ["one word 7", "one word 8", "1 2 3", "1 2 4", " ab", "ab ", "", "  ", "é 9 ü", "no number here", "x", "  tab\tbed 4"]
    rows = [(number, "\n".join(draw.choices([*pool, words(5, number)], k=draw.randint(1, 6)))) for number in range(60)]

    def masked(line: str) -> str:
        tokens = line.strip(" ").split(" ")
        has_word = any(re.search(r"[^\W\d_]", token) and not re.search("[0-9]", token) for token in tokens)
        return " ".join("#" if has_word and re.search("[0-9]", token) else token for token in tokens)

    owner: dict[str, int] = {}
    for number, text in rows:
        for line in text.split("\n"):
            owner.setdefault(masked(line), number)
    expected = {number: [at for at, line in enumerate(text.split("\n")) if line.strip() and owner[masked(line)] != number] for number, text in rows}
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", "o").collect()
    assert {row["doc_id"]: row["o"]["dropped"] for row in found} == expected
    for row in found:
        lines = row["text"].split("\n")
        assert row["o"]["text"] == "\n".join(line for at, line in enumerate(lines) if at not in expected[row["doc_id"]])


def test_a_leaf_holds_several_templates(spark):
    names = [f"{first}{last}" for first in ("An", "Ber", "Car", "Do", "Em") for last in ("a", "en", "il", "os", "ut")]
    first = [f"Written for you by {name} in our new office" for name in names]
    second = [f"Written for you with {name} at the old harbour" for name in names]
    exact = ["Written for you under some quite other heading here"] * 20
    assert lines_left(spark, [*first, *second, *exact]) == [first[0], second[0], exact[0]]


def test_rows_of_figures_are_equal_only_by_their_text(spark):
    rows = ["2019 34.5 12.1", "1987 2.0 7.7", "| 12 | 34 |", "| 56 | 78 |", "1 2 3 4 5 6 7 8 9 10", "1 2 3 4 5 6 7 8 9 11"]
    assert lines_left(spark, [*rows, rows[0], "Page 1 of 9", "Page 2 of 9"]) == [*rows, "Page 1 of 9"]


def test_mix_meets_targets(docs):
    rows = mix_sources(docs, "doc_id", "text", "source", "mix").select("source", "mix.*").collect()
    assert len(rows) == docs.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert own[0]["target"] <= 3 * own[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert max(r["copies"] for r in own) <= 3
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_shards_are_gapless_and_even(docs):
    rows = shard_rows(docs, 4).collect()
    slots = {shard: sorted(r["slot"] for r in rows if r["shard"] == shard) for shard in range(4)}
    assert len(rows) == docs.count()
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(str, shard_rows(docs, 4).collect())) == sorted(map(str, rows))
    assert shard_rows(docs.limit(0), 4).count() == 0


def test_quality_on_held_out_texts(spark):
    rows = [(i, words(120, i) if i % 2 else words(40, i).upper().replace(" ", "!! "), i % 2) for i in range(400)] + [(400, None, 1), (401, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = compression_quality.train(table, "doc_id", "text", table.where("doc_id < 200"), "doc_id", "quality")
    scored = table.select("doc_id", "quality", model.score(F.col("text")).alias("score")).collect()
    held = [r for r in scored if 200 <= r["doc_id"] < 400]
    assert sum((r["score"] >= 0.5) == r["quality"] for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in scored)
    unlabelled = compression_quality.train(table, "doc_id", "text", table.limit(0), "doc_id", "quality")
    assert table.select(F.min(unlabelled.score(F.col("text")))).first()[0] > 0.99


def test_overlap_matches_plain_search(spark):
    items = [(1, words(30, 1)), (2, "short item"), (3, None), (4, ""), (5, words(30, 1)), (None, words(14, 5))]
    passage = words(30, 1).split()
    texts = [None, "", "a Short  ITEM, and short item", words(40, 7) + " " + " ".join(passage[4:20]), " ".join(passage[:12]), words(14, 5), "Été " + words(30, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for table_bytes in (1 << 20, 100):
        found = decontamination.benchmark_overlap(docs, "text", benchmark, "item_id", "text", "o", table_bytes=table_bytes).select("text", "o.*").collect()
        for row in found:
            have, hit, named = decontamination.words_of((row["text"] or "").encode()), set(), set()
            for item, text in items:
                want = decontamination.words_of((text or "").encode())
                size = min(13, len(want))
                for start in range(len(want) - size + 1 if want else 0):
                    for at in range(len(have) - size + 1):
                        if have[at : at + size] == want[start : start + size]:
                            hit |= set(range(at, at + size))
                            named |= {str(item)} - {"None"}
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(have), len(hit), sorted(named))


def test_licenses_in_long_and_short_texts(spark):
    texts = {
        words(500, 1) + " Licensed under the Apache License, Version 2.0. " + words(700, 2): ["Apache-2.0"],
        "released under the MIT  license": ["MIT"],
        "released under the license of MIT": [],
        "": [],
    }
    found = find_licenses(spark.createDataFrame([*[(t,) for t in texts], (None,)], "text string"), "text", "licenses").collect()
    assert {r["text"]: r["licenses"] for r in found} == texts | {None: []}


def test_licenses_are_told_from_their_siblings(spark):
    texts = {
        "This project is licensed under the MIT License": ["MIT"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License": ["LGPL-3.0"],
        "This work is licensed under the GNU General Public License, version 9": [],
        "SPDX-License-Identifier: BSD-2-Clause": ["BSD-2-Clause"],
        "available under the ISC license": ["ISC"],
        "To the public domain under CC0 1.0 Universal": ["CC0-1.0"],
    }
    found = find_licenses(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "licenses").collect()
    assert {r["text"]: r["licenses"] for r in found} == texts


def test_archive_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://www.A.example/x#top", page), (5, "https://a.example/x", page), (3, None, page), (4, "http://b.example:80/\r\nq", "small"), (6, "x", "small"), (7, "y", None), (8, "y", "")]
    found = web_archive.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html").collect()
    body = lambda html: (html or "").encode()
    assert sorted((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found) == sorted(
        (i, len(body(h)), hashlib.sha1(body(h)).hexdigest(), "revisit" if i in (1, 3) else "response", 5 if i in (1, 3) else None) for i, _, h in rows
    )
    assert all(r["intact"] for r in found)
    assert web_archive.url_key("http://user@www.B.example.com:8080/p?q#f") == "com,example,b:8080)/p?q"


def test_a_url_spread_over_many_blocks_is_found_whole(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a.example/" if i % 3 else f"http://a.example/{i}", f"{i}") for i in range(60)], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    index_files = web_archive.write_archive(pages, "page_id", "url", "html", folder, block_lines=4)
    asked = spark.createDataFrame([("https://www.a.example",), ("http://missing.example/",)], "url string")
    found = web_archive.read_captures(asked, "url", index_files, folder)
    assert sorted(r["page_id"] for r in found.collect()) == [i for i in range(60) if i % 3]


def joins_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_cells_of_few_fingerprints_are_not_broadcast(spark):
    points = spark.range(50).select(F.col("id").alias("fingerprint"), F.col("id").alias("dense"))
    assert "Broadcast" not in joins_of(simhash._grid_links(points, 4))


def test_runs_of_few_fingerprints_are_not_broadcast(spark):
    assert "Broadcast" not in joins_of(simhash._dense_links(spark.range(50).select(F.col("id").alias("fingerprint")), 4))


def test_buckets_of_few_codes_are_not_broadcast(spark):
    codes = spark.range(50).select(F.col("id").alias("class"), F.col("id").alias("code"), F.lit(64).alias("dimensions"))
    assert "Broadcast" not in joins_of(embedding_codes._candidate_pairs(codes, [[0, 1, 2, 3]], 8))


def test_every_text_teaches_the_trees(spark):
    plain = spark.range(40_000).select(F.concat(F.lit("plain text "), F.col("id").cast("string")).alias("text"))
    telling = spark.range(400).select(F.expr("if(id % 2 = 0, concat('write to name', id, '@example.com'), concat('ref ', 100000000 + id))").alias("text"))
    # Texts that a draw of half of them by hash would miss, all on the side that the trees learn from.
    missed = telling.where("pmod(xxhash64(text), 40020) >= 20000 AND xxhash64(1, text) % 2 = 0").orderBy(F.xxhash64("text")).limit(20)
    assert personal_data.train(plain.union(missed), "text", trees=1) is not None
