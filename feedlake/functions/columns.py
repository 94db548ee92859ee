"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Response headers kept in the request log, after lower-casing their names.
KEPT_HEADERS = (
    "age",
    "cache-control",
    "cf-cache-status",
    "content-encoding",
    "content-length",
    "content-type",
    "date",
    "etag",
    "expires",
    "last-modified",
    "retry-after",
)
# Header name prefixes that are always kept (rate-limit families).
KEPT_HEADER_PREFIXES = ("ratelimit", "x-ratelimit")

# The ten lineage columns every bronze record carries, in their stored order.
LINEAGE_COLUMNS = (
    "_source",
    "_source_job_id",
    "_pipeline_run_id",
    "_ingestion_date",
    "_extracted_at",
    "_request_seq",
    "_request_url",
    "_request_context",
    "_record_index",
    "_record_sha256",
)


def sha256_hex(col: Column | str) -> Column:
    """Lower-case hex SHA-256 of a binary column (strings hash their UTF-8 bytes)."""
    return F.sha2(F.col(col) if isinstance(col, str) else col, 256)


def body_hash(df) -> Column:
    """SHA-256 of each response body, reusing a precomputed ``body_hash`` column."""
    return F.col("body_hash") if "body_hash" in df.columns else sha256_hex("body")


def run_slug(col: Column | str) -> Column:
    """Storage slug of a run ID: runs of unsafe characters become one ``_``."""
    c = F.col(col) if isinstance(col, str) else col
    replaced = F.regexp_replace(c, r"[^A-Za-z0-9._-]+", "_")
    stripped = F.regexp_replace(replaced, r"^_+|_+$", "")
    return F.when(stripped == "", F.lit("run")).otherwise(stripped)


def header(map_col: str, name: str) -> Column:
    """Case-insensitive header lookup; of names equal after lower-casing, the
    original name that sorts last by code point wins."""
    return F.expr(
        f"try_element_at(array_sort(filter(map_entries({map_col}), e -> lower(e.key) = '{name}')), -1).value"
    )


def has_header(map_col: str, name: str) -> Column:
    return F.expr(f"exists(map_keys({map_col}), k -> lower(k) = '{name}')")


def kept_headers(map_col: str) -> Column:
    """Lower-cased response headers limited to the audited names."""
    names = ", ".join(f"'{n}'" for n in KEPT_HEADERS)
    prefixes = " or ".join(f"startswith(e.key, '{p}')" for p in KEPT_HEADER_PREFIXES)
    return F.expr(
        "map_from_entries(filter(transform(array_sort(map_entries({m})), "
        "e -> named_struct('key', lower(e.key), 'value', e.value)), "
        "e -> e.key in ({names}) or {prefixes}))".format(m=map_col, names=names, prefixes=prefixes)
    )


def epoch_seconds(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def sorted_codes(*pairs: tuple[Column, str]) -> Column:
    """Sorted array of the codes whose condition holds."""
    items = [F.when(cond, F.lit(code)) for cond, code in pairs]
    return F.array_sort(F.array_compact(F.array(*items)))
