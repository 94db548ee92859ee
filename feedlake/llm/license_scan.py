"""License notices inside documents, retrieved by MinHash over text windows."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import unused_name

SHINGLE_WORDS = 4
# Windows of this many shingles start at every half of it, so that each shorter notice lies whole in one.
WINDOW = 16
# One row per band: a window and a notice that share a sixteenth of their shingles meet in some band
# with a probability of 1 - (15/16)^128 = 0.9997.
BANDS = 128

# Notices of fewer words count only if they are whole: each word may tell a license from its siblings.
PASSAGE_WORDS = 20

# Names that common notices put behind "under the", and passages of their own, by SPDX identifier.
NAMES = (
    ("Apache-2.0", ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0")),
    ("MIT", ("MIT License", "terms of the MIT License")),
    ("ISC", ("ISC License", "terms of the ISC License")),
    ("BSD-2-Clause", ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License")),
    ("BSD-3-Clause", ("BSD 3-Clause", "3-Clause BSD", "New BSD License")),
    ("MPL-2.0", ("MPL 2.0",)),
)
PASSAGES = (
    ("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "under CC0 1.0"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
)
GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def common_notices() -> tuple[tuple[str, str], ...]:
    """Pairs of SPDX identifier and notice, for the common licenses, versions and wordings."""
    found = [*PASSAGES, *((license_id, f"under the {name}") for license_id, names in NAMES for name in names)]
    for license_id, kind, version in GNU:
        name, short = f"GNU {kind} Public License", license_id.split("-")[0]
        found += [(license_id, f"{name}{joint}{version}") for joint in (" version ", " v", " ", f" ({short}) version ")]
        found += [(license_id, f"version {version} of the {name}"), (license_id, f"{name} as published by the Free Software Foundation, either version {version} of the License")]
        found += [(license_id, f"{name} as published by the Free Software Foundation, version {version}")]
        found += [(license_id, f"under the {short}{joint}{version}") for joint in (" version ", " v", " ")] + [(license_id, f"licensed under the {short}v{version}")]
    for short, name in CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            wordings = (f"CC {short} {version}", f"Creative Commons {name} {version}", f"creativecommons.org/licenses/{short}/{version}")
            found += [(f"CC-{short}-{version}", wording) for wording in wordings]
    return tuple(found + [(license_id, f"SPDX-License-Identifier: {license_id}") for license_id in sorted({license_id for license_id, _ in found})])


NOTICES = common_notices()


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of four words: ASCII letters and digits, lower-cased."""
    words = F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))
    enough = F.filter(F.array(words), lambda all_words: F.size(all_words) >= SHINGLE_WORDS)
    # The outer array holds the one word list, so that it is made once and not for every shingle.
    return F.flatten(F.transform(enough, _hashes_of))


def _hashes_of(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
    return F.transform(starts, lambda at: F.xxhash64(*[words[at + step] for step in range(SHINGLE_WORDS)]))


def _signature(hashes: str) -> str:
    """SQL for the least hash of a shingle array in each band's own order."""
    return f"transform(sequence(1, {BANDS}), band -> array_min(transform({hashes}, h -> xxhash64(h, band))))"


def _longs(values: Iterable[int]) -> str:
    """SQL for an array of longs."""
    return f"array({', '.join(f'{value}L' for value in values)})"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_licenses(docs: DataFrame, text_col: str, into: str, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = 0.8) -> DataFrame:
    """Add the licenses whose notices a text holds, as a sorted array ``into`` of identifiers.

    Windows over the whole text are compared with each notice by MinHash: they meet if any band has the same least
    shingle. A notice then counts if the text around the window has all of its shingles, or at least ``containment`` of
    them if it has ``PASSAGE_WORDS`` words or more. Only a window with a band's least shingle of some notice can meet it, so no other gets a signature.

    ``notices`` are pairs of identifier and text, a short list with at least four words and at most 256 shingles
    each; it is written into the plan. A column named ``into`` is replaced. Null texts and texts
    of fewer than four words have no license. Rows stay where they are, and repeated ones give equal results.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(list(notices), "name string, notice string").withColumn("shingles", shingle_hashes(F.col("notice")))
    known = table.withColumn("bands", F.expr(_signature("shingles"))).withColumn(
        "pivots", F.expr("array_distinct(transform(bands, (least, i) -> filter(shingles, h -> xxhash64(h, i + 1) = least)[0]))")
    ).collect()
    if any(not 1 <= len(row["shingles"]) <= 256 for row in known):
        raise ValueError("a notice needs from 4 to 259 words")

    pivots = _longs(sorted({pivot for row in known for pivot in row["pivots"]}))

    def needed(shingles: list[int]) -> int:
        """How many different shingles of a notice a text must have."""
        passage = len(shingles) + SHINGLE_WORDS > PASSAGE_WORDS
        return math.ceil(len(set(shingles)) * (containment if passage else 1))

    notice_list = ", ".join(
        f"named_struct('name', {_quoted(row['name'])}, 'shingles', {_longs(set(row['shingles']))}, 'needed', {needed(row['shingles'])}, 'bands', {_longs(row['bands'])})" for row in known
    )
    shingles, windows = unused_name(docs, "shingle_hashes"), unused_name(docs, "windows_to_check")
    half = WINDOW // 2
    pivot_places = f"filter(sequence(0, size(`{shingles}`) - 1), i -> array_contains({pivots}, `{shingles}`[i]))"
    starts = f"array_distinct(flatten(transform({pivot_places}, i -> array(i - i % {half}, greatest(0, i - i % {half} - {half})))))"
    # Cheap, and true wherever a band can agree.
    shares = f"arrays_overlap(n.shingles, slice(`{shingles}`, w.start + 1, {WINDOW}))"
    meets = "exists(zip_with(w.bands, n.bands, (a, b) -> a = b), same -> same)"
    around = f"slice(`{shingles}`, greatest(1, w.start + 2 - size(n.shingles)), {WINDOW} + 2 * size(n.shingles))"
    holds = f"size(array_intersect(n.shingles, {around})) >= n.needed"
    found = docs.withColumn(shingles, F.coalesce(shingle_hashes(docs[text_col]), F.expr("CAST(array() AS array<bigint>)")))
    signed = f"transform({starts}, start -> named_struct('start', start, 'bands', {_signature(f'slice(`{shingles}`, start + 1, {WINDOW})')}))"
    found = found.withColumn(windows, F.expr(f"CASE WHEN arrays_overlap(`{shingles}`, {pivots}) THEN {signed} END"))
    names = f"flatten(transform(`{windows}`, w -> transform(filter(array({notice_list}), n -> {shares} AND {meets} AND {holds}), n -> n.name)))"
    return found.withColumn(into, F.expr(f"coalesce(array_sort(array_distinct({names})), CAST(array() AS array<string>))")).drop(shingles, windows)
