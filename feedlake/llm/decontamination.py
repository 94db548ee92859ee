"""Benchmark passages inside documents, found by Wu-Manber search over words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import saved, unused_name
from feedlake.session import ship_package

# Digits, lower-case Latin letters and every character beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SCAN_TYPE = "n_words long, n_hit long, items array<string>, marks binary"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased; a null text has none."""
    return WORD.findall((text or b"").lower())


class PassageTable:
    """Search tables for word sequences that all have the same length.

    A block is the last two words under the search position (one, for one-word
    passages). ``shift`` tells how far the position may move for a block that some passage holds,
    and all other blocks allow the largest move. Where a block ends a passage the
    shift is zero, and ``buckets`` has the passages to compare.
    """

    def __init__(self, length: int, passages: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.largest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for passage, items in passages.items():
            for end in range(self.block, length + 1):
                block = passage[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.largest), length - end)
            self.buckets.setdefault(passage[-self.block :], {})[passage] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of every occurrence."""
        end, block, largest, shift = self.length, self.block, self.largest, self.shift
        while end <= len(words):
            last = tuple(words[end - block : end])
            move = shift.get(last, largest)
            if move == 0:
                start = end - self.length
                items = self.buckets[last].get(tuple(words[start:end]))
                if items is not None:
                    yield start, items
                move = 1
            end += move


def passage_tables(items: Iterable[tuple[str | None, bytes | None]], window: int) -> list[PassageTable]:
    """Tables for every run of ``window`` words of the items, and for shorter items whole."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            found = by_length.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set())
            if item_id is not None:
                found.add(item_id)
    return [PassageTable(length, passages) for length, passages in sorted(by_length.items())]


def scan_text(text: bytes | None, tables: list[PassageTable], earlier: bytes | None, named: Iterable[str]) -> tuple:
    """Words, hit words, sorted items and the bitmap of hit words, added to an earlier scan's."""
    words = words_of(text)
    hit = np.zeros(len(words), dtype=bool)
    if earlier:
        hit |= np.unpackbits(np.frombuffer(earlier, dtype=np.uint8), count=len(words)).astype(bool)
    found = set(named)
    for table in tables:
        for start, items in table.occurrences(words):
            hit[start : start + table.length] = True
            found |= items
    n_hit = int(np.count_nonzero(hit))
    return len(words), n_hit, sorted(found), np.packbits(hit).tobytes() if n_hit else None


def _scan_column(tables: list[PassageTable]):
    """A column function of texts and of the marks and items of an earlier scan."""

    @F.pandas_udf(SCAN_TYPE)
    def scan(texts: pd.Series, marks: pd.Series, named: pd.Series) -> pd.DataFrame:
        rows = [scan_text(t, tables, m, () if n is None else n) for t, m, n in zip(texts, marks, named)]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "marks"])

    return scan


def benchmark_overlap(
    docs: DataFrame,
    text_col: str,
    benchmark: DataFrame,
    item_col: str,
    item_text_col: str,
    into: str,
    window: int = 13,
    table_bytes: int = 16 << 20,
) -> DataFrame:
    """Add to each document what it shares with a set of benchmark items.

    A document word is hit if it lies in any occurrence of ``window`` consecutive words of an
    item, or of a whole item that is shorter. The new column ``into`` is a struct of ``n_words``,
    ``n_hit`` and ``items``, the ids of the items found as sorted strings. It replaces a
    column of that name.

    Null and wordless texts have no words, and such items match nothing. Items without an id mark
    words but are not listed; repeated items count once. Documents never move
    between tasks. The search tables of at most about ``table_bytes`` of benchmark text are sent
    to the tasks; a larger benchmark is searched in several passes.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"), F.encode(benchmark[item_text_col], "utf-8").alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + total // table_bytes
    state = unused_name(docs, "overlap_so_far")
    docs = docs.withColumn(state, F.lit(None).cast(f"struct<{SCAN_TYPE.replace(' ', ':').replace(',:', ',')}>"))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        tables = passage_tables(((row["item"], row["text"]) for row in part.toLocalIterator()), window)
        docs = docs if number == 0 else saved(docs)
        docs = docs.withColumn(state, _scan_column(tables)(F.encode(docs[text_col], "utf-8"), F.col(f"{state}.marks"), F.col(f"{state}.items")))
    return docs.withColumn(into, F.col(state).dropFields("marks")).drop(state)


def is_contaminated(overlap: str, least_share: int = 20):
    """True where at least one word in ``least_share`` is hit."""
    return (F.col(f"{overlap}.n_hit") > 0) & (F.col(f"{overlap}.n_hit") * least_share >= F.col(f"{overlap}.n_words"))
