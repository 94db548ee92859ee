"""Declaring feeds: the rows of the ``sources`` table, written as code.

A feed is described by its shape (how records sit in a response), its mode,
the fields that give a job ID (first usable one wins) and the fields every
record must carry. Every job reads feeds only through this table, so a new
provider of a known shape needs a spec, not code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedlake.sources.landed import Landed

# Feed shapes the parsers understand, with the mode each one runs in.
SHAPE_MODES = {
    "cursor_json": "incremental",
    "notice_array": "snapshot",
    "counted_envelope": "snapshot",
    "rss": "snapshot",
}

SOURCES_DDL = (
    "source string, shape string, mode string, endpoint string, id_fields array<string>, "
    "required_fields array<string>, feeds array<string>, page_limit int, max_pages int, "
    "initial_lookback_hours int, overlap_seconds int, enabled boolean, added_at timestamp"
)


@dataclass(frozen=True)
class SourceSpec:
    source: str
    shape: str
    endpoint: str
    id_fields: tuple[str, ...]
    required_fields: tuple[str, ...] = ()
    feeds: tuple[str, ...] | None = None
    page_limit: int | None = None
    max_pages: int | None = None
    initial_lookback_hours: int | None = None
    overlap_seconds: int | None = None
    enabled: bool = True
    added_at: dt.datetime = field(default_factory=lambda: dt.datetime(1970, 1, 1))

    def __post_init__(self):
        if self.shape not in SHAPE_MODES:
            raise ValueError(f"unknown feed shape {self.shape!r}; expected one of {sorted(SHAPE_MODES)}")
        if not self.id_fields:
            raise ValueError("a feed needs at least one ID field")

    @property
    def mode(self) -> str:
        return SHAPE_MODES[self.shape]

    def row(self) -> tuple:
        return (
            self.source, self.shape, self.mode, self.endpoint, list(self.id_fields), list(self.required_fields),
            list(self.feeds) if self.feeds is not None else None, self.page_limit, self.max_pages,
            self.initial_lookback_hours, self.overlap_seconds, self.enabled, self.added_at,
        )


def sources_frame(spark: SparkSession, specs: list[SourceSpec]) -> DataFrame:
    return spark.createDataFrame([s.row() for s in specs], SOURCES_DDL)


class WithSources(Landed):
    """Landed tables whose configured feeds are extended (or overridden) by specs."""

    def __init__(self, landed: Landed, specs: list[SourceSpec]):
        super().__init__(landed.spark, landed.base)
        self._landed = landed
        self._specs = specs

    @property
    def sources(self) -> DataFrame:
        declared = sources_frame(self.spark, self._specs)
        kept = self._landed.sources.join(declared.select("source"), "source", "left_anti")
        return kept.unionByName(declared.select(*kept.columns))

    @property
    def responses(self) -> DataFrame:
        return self._landed.responses

    @property
    def attempts(self) -> DataFrame:
        return self._landed.attempts

    @property
    def run_requests(self) -> DataFrame:
        return self._landed.run_requests

    @property
    def stage_events(self) -> DataFrame:
        return self._landed.stage_events

    @property
    def run_manifests(self) -> DataFrame:
        return self._landed.run_manifests
