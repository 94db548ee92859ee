"""Records that hold numbers too long for Spark's JSON functions keep their other fields everywhere."""

from __future__ import annotations

import pytest
from conftest import Tables, response

from feedlake import catalog
from feedlake.operators import lake, quality, schema


@pytest.fixture(scope="module")
def records(spark):
    """A made-up record with numbers of 1,500 and 5,000 digits, and a plain one."""
    long = '{"id": "a", "position": "Cook", "epoch": 5, "views": %s, "clicks": %s}' % ("7" * 1500, "8" * 5000)
    tables = Tables(spark, [response("notice_feed", "r1", f'[{{"legal": "x"}}, {long}, {{"id": 2, "position": "Baker", "epoch": 6, "views": 1}}]')])
    return tables, catalog.effective_records(catalog.effective_pages(tables))


def test_required_fields_are_found(records):
    found = quality.required_fields_check(records[1]).collect()
    assert {row["field"]: row["missing"] for row in found} == {"id": 0, "epoch": 0, "position": 0}


def test_reports_read_other_fields(spark, records):
    tables, rows = records
    committed = catalog.parse.lineage(rows)
    assert [(row["value"], row["id"]) for row in lake.top_by_field(committed, "position", 5).collect()] == [("Baker", "2"), ("Cook", "a")]
    profile = {(row["id_type"], row["records"]) for row in lake.run_profile(committed, tables.sources).collect()}
    assert profile == {("string", 1), ("integer", 1)}
    assert lake.provider_preview(committed).count() == 2


def test_typed_columns_keep_the_record(spark, records):
    rows = catalog.parse.lineage(records[1])
    types = schema.source_field_types(rows.selectExpr("_source AS source", "record"))
    wide = schema.widen(rows, schema.source_schemas(spark, types)["notice_feed"]).orderBy("epoch").collect()
    assert [(row["id"], row["position"], row["epoch"]) for row in wide] == [("a", "Cook", 5), ("2", "Baker", 6)]
    assert [row["views"] for row in wide] == ["7" * 1500, "1"]
