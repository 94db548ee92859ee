"""The shared per-run plan: parse once, check once, decide once.

``RunHistory`` builds, lazily and at most once per job, the frames most
queries share: the gated pages of every run's effective try (bodies replaced
by their hash once parsed), their records, the validation report, the change
decisions and the cursor sweeps. Each is checkpointed to the shared folder
when first used, so the Python parse runs once per body, later plans stay
short, and a lost executor does not force a recomputation.

A later pass over a lake starts from the state that earlier ones stored, so its
frames hold only runs that no earlier pass has taken in.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import sha256_hex
from feedlake.operators import changes, parse, quality, runs, state, sweep
from feedlake.operators.runs import RUN, TRY
from feedlake.session import materialize
from feedlake.sources.landed import Landed

RECORD_KEEP = ("ingestion_date", "fetched_at", "url", "context", "shape", "required_fields")


class RunHistory:
    """Per-run frames of the landed tables.

    ``stored`` is the state of each source after the runs in ``known``, which are left out; ``only`` narrows the rest.
    """

    def __init__(self, landed: Landed, stored: DataFrame | None = None, known: DataFrame | None = None, only: DataFrame | None = None):
        self.landed = landed
        self.stored = stored
        self.known = known
        self.only = only

    def new_responses(self) -> DataFrame:
        """Landed responses of the runs that these frames are about, repeats included."""
        responses = self.landed.responses
        if self.known is not None:
            responses = responses.join(self.known.select(*RUN), RUN, "left_anti")
        if self.only is not None:
            responses = responses.join(self.only.select(*RUN).distinct(), RUN, "left_semi")
        return responses

    @cached_property
    def distinct(self) -> DataFrame:
        return runs.distinct_responses(self.new_responses())

    @cached_property
    def pages(self) -> DataFrame:
        """Gated pages of each run's effective try; the body is kept only as its hash."""
        effective = runs.effective_responses(self.distinct)
        shaped = parse.with_shape(effective, self.landed.sources)
        gated = parse.gate_pages(shaped)
        return materialize(gated.withColumn("body_hash", sha256_hex("body")).drop("body"))

    @cached_property
    def records(self) -> DataFrame:
        return parse.explode_records(self.pages, *RECORD_KEEP)

    @cached_property
    def validation(self) -> DataFrame:
        report = quality.validation_report(self.pages, self.records, self.landed.attempts)
        return materialize(report)

    @cached_property
    def facts(self) -> DataFrame:
        f = changes.run_facts(self.pages, self.validation, self.landed.run_requests)
        return materialize(f)

    @cached_property
    def decisions(self) -> DataFrame:
        return materialize(changes.decisions(self.pages, self.facts, self.stored))

    @cached_property
    def sweeps(self) -> DataFrame:
        s = sweep.sweeps(self.pages, self.facts, self.landed.sources, self.stored)
        return materialize(s)

    @cached_property
    def commits(self) -> DataFrame:
        reads = state.read_times(self.landed.run_manifests, self.distinct)
        return materialize(state.state_commit(reads))

    def kept_pages(self) -> DataFrame:
        """Pages a run actually uses: for cursor feeds only those up to the sweep's stop."""
        cut = self.sweeps.select(*TRY, "last_kept_seq")
        p = self.pages.join(cut, TRY, "left")
        keep = (F.col("shape") != "cursor_json") | (F.col("seq") <= F.col("last_kept_seq"))
        return p.where(F.coalesce(keep, F.lit(False))).drop("last_kept_seq")
