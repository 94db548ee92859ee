"""Per-page parsing, canonical JSON and type merging (no Spark needed)."""

from __future__ import annotations

import hashlib
import json

import pandas as pd


# A made-up RSS document for the tests.
RSS = (
    '<?xml version="1.0"?><rss version="2.0" xmlns:media="http://search.yahoo.com/mrss/">'
    "<channel><title>Feed</title><ttl>60</ttl>"
    '<item a="dropped"><title> Keep  </title><state/><guid isPermaLink="false">  g-1 </guid>'
    '<media:content url="u" medium="image"/><skill>a</skill><skill>b</skill>'
    '<n xmlns="urn:x">v</n></item>'
    "<item><guid> </guid><link>https://x.example/2</link></item>"
    "</channel></rss>"
)


def test_python_gets_few_large_bodies_at_once(spark):
    from pyspark.sql import functions as F

    @F.pandas_udf("int")
    def together(bodies: pd.Series) -> pd.Series:
        return pd.Series([len(bodies)] * len(bodies))

    bodies = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("body"))
    assert bodies.select(together("body").alias("n")).agg(F.max("n")).first()[0] < 10
