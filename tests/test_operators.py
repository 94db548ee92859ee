"""Operators on small landed tables built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from conftest import T0, Tables, accepted_attempts, response

from feedlake.operators import changes, parse, quality, runs, state
from feedlake.plans.context import RunHistory


def jobs(n, missing=0, prefix="j"):
    """A counted envelope with ``n`` jobs, the first ``missing`` of them without an ID."""
    items = [{"id": None if i < missing else f"{prefix}{i}", "title": "t", "publication_date": "d"} for i in range(n)]
    return json.dumps({"job-count": n, "jobs": items})


def test_gate_labels_each_failure_first(spark):
    # Made-up responses for the test, the HTML page and the broken bodies included.
    rows = [
        response("counted_feed", "r1", jobs(2), seq=1),
        response("counted_feed", "r1", "<html>oops</html>", seq=2, headers={"content-TYPE": "text/html; charset=utf-8"}),
        response("counted_feed", "r1", b"\xff{}", seq=3),
        response("counted_feed", "r1", "", seq=4, status=304),
        response("counted_feed", "r1", '{"jobs": 3}', seq=5),
        response("counted_feed", "r1", jobs(2), seq=1),  # an exact repeat
    ]
    t = Tables(spark, rows)
    pages = parse.gate_pages(parse.with_shape(runs.distinct_responses(t.responses), t.sources))
    got = {r["seq"]: (r["gate"], r["reason"]) for r in pages.select("seq", "gate", "reason").collect()}
    assert got == {
        1: ("ok", None),
        2: ("format_error", "html_content_type"),
        3: ("format_error", "invalid_utf8"),
        4: ("not_modified", None),
        5: ("schema_error", "wrong_envelope"),
    }


def test_record_hash_is_sha256_of_canonical_text(spark):
    body = '{"jobs": [{"b": 1.0, "a": " x"}]}'
    t = Tables(spark, [response("counted_feed", "r1", body)])
    pages = parse.gate_pages(parse.with_shape(t.responses, t.sources))
    rec = parse.lineage(parse.explode_records(pages, "ingestion_date", "fetched_at", "url", "context")).first()
    canonical = '{"a":" x","b":1.0}'
    assert rec["record"] == canonical
    assert rec["_record_sha256"] == hashlib.sha256(canonical.encode("utf-8")).hexdigest()


def _report(spark, rows):
    t = Tables(spark, rows, attempts=accepted_attempts(rows))
    h = RunHistory(t)
    return {(r["pipeline_run_id"]): r for r in h.validation.collect()}


def test_missing_id_threshold_is_strict(spark):
    rows = [
        response("counted_feed", "one", jobs(20, missing=1)),
        response("counted_feed", "two", jobs(20, missing=2), fetched_at=T0 + dt.timedelta(hours=1)),
    ]
    rep = _report(spark, rows)
    assert rep["one"]["ok"] and "missing_source_job_id" in rep["one"]["warnings"]
    assert not rep["two"]["ok"] and "missing_source_job_id" in rep["two"]["errors"]
    assert rep["two"]["missing_source_job_id"] == 2


def test_archive_mismatch_and_empty_snapshot_fail(spark):
    rows = [
        response("counted_feed", "bad", jobs(2), sha="0" * 64),
        response("counted_feed", "empty", jobs(0), fetched_at=T0 + dt.timedelta(hours=1)),
    ]
    rep = _report(spark, rows)
    assert rep["bad"]["errors"] == ["checksum_mismatch"] and rep["bad"]["records"] is None
    assert rep["empty"]["errors"] == ["empty_response", "no_records"]


def test_snapshot_compares_with_last_applied_body(spark):
    good_a = json.dumps([{"legal": "n"}, {"id": "1", "epoch": 1, "position": "p"}])
    bad_b = json.dumps([{"legal": "n"}, {"id": None, "epoch": 1, "position": "p"}])
    rows = [
        response("notice_feed", "r1", good_a, fetched_at=T0),
        response("notice_feed", "r2", bad_b, fetched_at=T0 + dt.timedelta(days=1)),
        response("notice_feed", "r3", good_a, fetched_at=T0 + dt.timedelta(days=2)),
        response("notice_feed", "r4", good_a, fetched_at=T0 + dt.timedelta(days=3)),
    ]
    t = Tables(spark, rows, attempts=accepted_attempts(rows))
    out = {r["pipeline_run_id"]: r["decision"] for r in changes.snapshot_change(RunHistory(t).facts).collect()}
    assert out == {"r1": "fetched", "r2": "fetched", "r3": "not_modified", "r4": "not_modified"}


def test_validators_carry_forward(spark):
    body = jobs(2)
    rows = [
        response("counted_feed", "a", body, fetched_at=T0, headers={"ETag": "e1", "Last-Modified": "m1"}),
        response("counted_feed", "b", b"", status=304, fetched_at=T0 + dt.timedelta(days=1),
                 request_headers={"If-None-Match": "e1"}),
        response("counted_feed", "c", body, fetched_at=T0 + dt.timedelta(days=2), headers={"etag": "e2"}),
        response("counted_feed", "d", jobs(3), fetched_at=T0 + dt.timedelta(days=3)),
    ]
    t = Tables(spark, rows, attempts=accepted_attempts(rows))
    out = {r["pipeline_run_id"]: r for r in changes.validator_change(RunHistory(t).facts).collect()}
    assert (out["a"]["decision"], out["a"]["etag_after"]) == ("fetched", "e1")
    assert (out["b"]["reason"], out["b"]["etag_after"]) == ("http_304_not_modified", "e1")
    assert (out["c"]["reason"], out["c"]["etag_after"], out["c"]["last_modified_after"]) == (
        "content_sha256_unchanged", "e2", "m1")
    assert (out["d"]["decision"], out["d"]["etag_after"], out["d"]["last_modified_after"]) == ("fetched", None, None)


def _rss(items):
    body = "".join(f"<item><guid>{i}</guid><title>t</title><pubDate>d</pubDate></item>" for i in items)
    return f'<?xml version="1.0"?><rss version="2.0"><channel><title>c</title>{body}</channel></rss>'


def test_multi_feed_lists_changed_feeds(spark):
    def run(name, day, design, product):
        at = T0 + dt.timedelta(days=day)
        hdr = {"Content-Type": "application/rss+xml"}
        return [
            response("rss_feed", name, _rss(design), seq=1, context={"feed": "design", "page": 1}, fetched_at=at, headers=hdr),
            response("rss_feed", name, _rss(product), seq=2, context={"feed": "product", "page": 2}, fetched_at=at, headers=hdr),
        ]

    rows = run("r1", 0, ["a"], ["b"]) + run("r2", 1, ["a"], ["b"]) + run("r3", 2, ["a"], ["c"])
    t = Tables(spark, rows, attempts=accepted_attempts(rows))
    h = RunHistory(t)
    out = {r["pipeline_run_id"]: r for r in changes.multi_feed_change(h.pages, h.facts).collect()}
    assert out["r1"]["changed_feeds"] == ["design", "product"]
    assert (out["r2"]["decision"], out["r2"]["reason"]) == ("not_modified", "all_feed_hashes_unchanged")
    assert (out["r3"]["decision"], out["r3"]["changed_feeds"], out["r3"]["feeds"]) == ("fetched", ["product"], 2)


def _cursor_page(run, seq, pub_dates, cursor, at, context=None):
    items = [{"guid": f"{run}-{seq}-{i}", "pubDate": p, "title": "t"} for i, p in enumerate(pub_dates)]
    body = json.dumps({"nextCursor": cursor, "jobs": items})
    return response("cursor_feed", run, body, seq=seq, fetched_at=at, context=context or {"page": seq, "cursor": None})


def test_first_sweep_stops_on_the_crossing_page(spark):
    now = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    cut = now - 48 * 3600 - 3600
    rows = [
        _cursor_page("s1", 1, [now - 10, now - 20], "c2", T0),
        _cursor_page("s1", 2, [now - 30, cut - 1], "c3", T0),
        _cursor_page("s1", 3, [cut - 100], None, T0),
    ]
    t = Tables(spark, rows, attempts=accepted_attempts(rows))
    s = RunHistory(t).sweeps.first()
    assert (s["stop_reason"], s["pages_kept"], s["records_kept"]) == ("watermark_reached", 2, 4)
    assert s["watermark_after"] == now - 10 and s["cursor_after"] is None


def test_page_cap_saves_cursor_and_resume_inherits_high_mark(spark):
    now = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    first = [_cursor_page("s1", i, [now - i], f"c{i + 1}", T0) for i in range(1, 6)]
    later = T0 + dt.timedelta(hours=1)
    resumed = [_cursor_page("s2", 1, [now - 100], None, later, context={"page": 1, "cursor": "c6", "resumed_sweep": True})]
    rows = first + resumed
    t = Tables(spark, rows, attempts=accepted_attempts(rows))
    out = {r["pipeline_run_id"]: r for r in RunHistory(t).sweeps.collect()}
    assert (out["s1"]["stop_reason"], out["s1"]["cursor_after"], out["s1"]["high_mark_after"]) == ("max_pages", "c6", now - 1)
    assert out["s2"]["stop_reason"] == "end_of_feed"
    assert out["s2"]["watermark_after"] == max(out["s2"]["watermark_used"], now - 1)


def test_stale_commit_is_skipped(spark):
    def t(m):
        return T0 + dt.timedelta(minutes=m)

    rows = [
        response("notice_feed", "a", "[]", fetched_at=t(0)),
        response("notice_feed", "b", "[]", fetched_at=t(1)),
        response("notice_feed", "c", "[]", fetched_at=t(10)),
    ]
    manifests = [
        ("k1", "notice_feed", "a", T0.date(), 1, 1, "snapshot", t(5), "x"),
        ("k2", "notice_feed", "b", T0.date(), 1, 1, "snapshot", t(6), "x"),
        ("k3", "notice_feed", "c", T0.date(), 1, 1, "snapshot", t(11), "x"),
    ]
    tables = Tables(spark, rows, manifests=manifests)
    reads = state.read_times(tables.run_manifests, tables.responses)
    out = {r["pipeline_run_id"]: r for r in state.state_commit(reads).collect()}
    assert [out[k]["outcome"] for k in "abc"] == ["applied", "stale_skipped", "applied"]
    assert [out[k]["version_after"] for k in "abc"] == [1, 1, 2]
    assert [out[k]["version_at_read"] for k in "abc"] == [0, 0, 1]


def test_declared_feed_is_parsed_by_its_shape(spark):
    from feedlake.sources.specs import SourceSpec, WithSources

    spec = SourceSpec("new_feed", "counted_envelope", "https://new.example/api", ("id",), ("id", "title"))
    rows = [response("new_feed", "r1", jobs(3))]
    t = WithSources(Tables(spark, rows, attempts=accepted_attempts(rows)), [spec])
    h = RunHistory(t)
    assert h.records.count() == 3
    assert h.validation.first()["ok"]


def test_unknown_shape_is_rejected():
    import pytest

    from feedlake.sources.specs import SourceSpec

    with pytest.raises(ValueError):
        SourceSpec("x", "csv", "https://x.example", ("id",))


def test_one_empty_feed_warns_and_all_empty_fail(spark):
    hdr = {"Content-Type": "application/rss+xml"}
    rows = [
        response("rss_feed", "some", _rss(["a"]), seq=1, context={"feed": "design", "page": 1}, headers=hdr),
        response("rss_feed", "some", _rss([]), seq=2, context={"feed": "product", "page": 2}, headers=hdr),
        response("rss_feed", "none", _rss([]), seq=1, context={"feed": "design", "page": 1}, headers=hdr,
                 fetched_at=T0 + dt.timedelta(hours=1)),
    ]
    t = Tables(spark, rows, attempts=accepted_attempts(rows))
    facts = quality.page_facts(RunHistory(t).pages)
    out = {r["pipeline_run_id"]: r for r in quality.empty_feed_check(facts).collect()}
    assert (out["some"]["level"], out["some"]["code"], out["some"]["empty_feeds"]) == ("warning", "empty_feed", ["product"])
    assert (out["none"]["level"], out["none"]["code"]) == ("error", "all_feeds_empty")


def test_not_modified_only_tries_skip_the_record_count_check(spark):
    rows = [
        response("counted_feed", "r304", b"", status=304, request_headers={"If-None-Match": "e"}),
        response("counted_feed", "r200", jobs(1), fetched_at=T0 + dt.timedelta(hours=1)),
    ]
    t = Tables(spark, rows, attempts=accepted_attempts(rows))
    checked = {r["pipeline_run_id"] for r in quality.record_count_check(quality.page_facts(RunHistory(t).pages)).collect()}
    assert checked == {"r200"}
