"""Jobs that read APIs through the ``rest_api`` source or the table-driven fetch
and report on what was read: per-status revenue of an orders API, typed
records, pages per range, chains per user, lookups, echoes, keyset and
computed paging, link following, placement, limits, retries, error rows,
pacing, SQL views, lateral table functions, resumable scans.

Every job takes the API's base URL and reader options (the request spec,
inline or through ``specPath``); nothing here knows where the API runs.
"""

from __future__ import annotations

import json
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..fetch import PAGE_COLUMNS, range_mode
from ..functions.json import parsed, token
from ..functions.records import parse_records
from ..operators.fetch_pages import fetch_pages
from ..session import new_table_path, register
from ..spec import load_spec
from .common import persist_table
from .paging import page_state_of

# Record shape of the orders API (one order per element of $.data).
ORDERS_SCHEMA = ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
                 "o_orderdate timestamp_ntz, o_orderpriority string")
# Record shape of the events API.
EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
# Record shape of the parts API.
PARTS_SCHEMA = ("p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
                "p_retailprice double")


def scan(spark: SparkSession, base_url: str, options: Mapping[str, str]) -> DataFrame:
    """The API as a table of pages (the registered ``rest_api`` source).

    A chain scan is one task by nature (each request needs the previous
    response); its pages are spread over the cluster before they are parsed.
    """
    register(spark)
    pages = spark.read.format("rest_api").options(**dict(options)).load(base_url)
    if not range_mode(load_spec(dict(options), base_url)):
        # dealt by number: without a key, Spark first sorts all bodies in the one task that read them
        pages = pages.withColumn("_page", F.monotonically_increasing_id()).repartition(
            spark.sparkContext.defaultParallelism, "_page").drop("_page")
    return pages


def status_revenue(orders: DataFrame) -> DataFrame:
    """Order count and revenue per status; money summed as decimal(18,2) so order does not matter."""
    return orders.groupBy("o_orderstatus").agg(
        F.count("*").alias("n_orders"),
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("double").alias("revenue"),
    )


def orders_status_revenue_scan(spark: SparkSession, base_url: str, options: Mapping[str, str]) -> DataFrame:
    """Read an orders API page by page, parse the records at $.data, report count and revenue per status."""
    return status_revenue(parse_records(scan(spark, base_url, options), "$.data", ORDERS_SCHEMA))


def typed_records_scan(spark: SparkSession, base_url: str, options: Mapping[str, str], path: str,
                       schema: str) -> DataFrame:
    """One typed row per record of every page (pages are landed first, then parsed)."""
    pages = persist_table(spark, scan(spark, base_url, options), "landed_pages")
    return parse_records(pages, path, schema)


def records_on_page(value: Column, path: str) -> Column:
    """Number of elements of the array at ``path`` of a body (0 when absent)."""
    return F.coalesce(F.size(F.try_variant_get(parsed(value), path, "array<variant>")), F.lit(0)).cast("bigint")


def page_range_profile(spark: SparkSession, base_url: str, options: Mapping[str, str], key: str = "o_orderkey"
                       ) -> DataFrame:
    """One row per page of a page-numbered scan: page_index, records on it, smallest key on it."""
    opts = {**dict(options), "includeMetadata": "true"}
    pages = scan(spark, base_url, opts)
    keys = F.transform(F.try_variant_get(parsed("value"), "$.data", "array<variant>"),
                       lambda r: F.try_variant_get(r, f"$.{key}", "bigint"))
    return pages.select("page_index", records_on_page(F.col("value"), "$.data").alias("n"),
                        F.array_min(keys).alias("first_key"))


def cursor_counts_per_row(requests_df: DataFrame, options: Mapping[str, str], key: str,
                          partitions: int | None = None) -> DataFrame:
    """Run one chain per request row; per ``key``: records (at $.data) and pages fetched."""
    pages = fetch_pages(requests_df, options, partitions=partitions)
    return pages.groupBy(key).agg(
        F.sum(records_on_page(F.col("value"), "$.data")).cast("bigint").alias("n_events"),
        F.count("*").alias("n_pages"),
    )


def lookup_bodies(requests_df: DataFrame, options: Mapping[str, str], key: str,
                  partitions: int | None = None) -> DataFrame:
    """One unpaginated request per row (the row's ``endpoint``); the decoded body per ``key``.

    Like a left join: a row whose request fails keeps its key with a null body.
    """
    opts = {**dict(options), "onError": "keep"}
    return fetch_pages(requests_df, opts, partitions=partitions).select(key, "value")


def echo_projection(requests_df: DataFrame, options: Mapping[str, str], key: str,
                    partitions: int | None = None) -> DataFrame:
    """Send per-row ``params``/``headers`` to an echo route and read back what the server received."""
    pages = fetch_pages(requests_df, options, partitions=partitions)
    return pages.select(
        key,
        F.get_json_object("value", "$.query.name").alias("param"),
        F.get_json_object("value", "$.headers.X-Segment").alias("header"),
    )


def keyset_pages(spark: SparkSession, base_url: str, options: Mapping[str, str]) -> DataFrame:
    """Pages of a keyset scan: index, the key asked from, and records on the page."""
    pages = scan(spark, base_url, {**dict(options), "includeMetadata": "true"})
    return pages.select("page_index", F.col("request_value").cast("bigint").alias("from_id"),
                        records_on_page(F.col("value"), "$.data").alias("n"))


def daily_counts(spark: SparkSession, base_url: str, options: Mapping[str, str]) -> DataFrame:
    """Records per day of a day-by-day scan; days without records give no row."""
    pages = scan(spark, base_url, {**dict(options), "includeMetadata": "true"})
    return pages.select("request_value", records_on_page(F.col("value"), "$.data").alias("n")).where("n > 0")


def placement_counts(spark: SparkSession, scans: Mapping[str, tuple[str, Mapping[str, str]]]) -> DataFrame:
    """Records read by each of several scans that differ only in where the paging value goes."""
    frames = [
        scan(spark, base_url, opts).select(F.lit(location).alias("location"),
                                           records_on_page(F.col("value"), "$.data").alias("n"))
        for location, (base_url, opts) in scans.items()
    ]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union.groupBy("location").agg(F.sum("n").cast("bigint").alias("n"))


def attempts_per_page(spark: SparkSession, base_url: str, options: Mapping[str, str]) -> DataFrame:
    """Per page: index, records and requests sent for it (retries included)."""
    pages = scan(spark, base_url, {**dict(options), "includeMetadata": "true"})
    return pages.select("page_index", records_on_page(F.col("value"), "$.data").alias("n"), "attempts")


def error_rows_scan(spark: SparkSession, base_url: str, options: Mapping[str, str]) -> DataFrame:
    """A scan that keeps failed requests as rows: status, attempts, error flag and records per request."""
    pages = scan(spark, base_url, {**dict(options), "onError": "keep", "includeMetadata": "true"})
    return pages.select(
        "page_index", "status", "attempts", F.col("error").isNotNull().alias("has_error"),
        F.when(F.col("error").isNull(), records_on_page(F.col("value"), "$.data")).alias("n_records"),
    )


def sql_view_status_revenue(spark: SparkSession, base_url: str, options: Mapping[str, str],
                            view: str = "orders_api") -> DataFrame:
    """The orders aggregate through a SQL temporary view over the registered source."""
    register(spark)
    opts = {"path": base_url, **dict(options)}
    rendered = ", ".join(f"{k} {_sql_literal(v)}" for k, v in opts.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} USING rest_api OPTIONS ({rendered})")
    return spark.sql(f"""
        SELECT o_orderstatus, count(*) AS n_orders,
               CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
        FROM (
          SELECT inline(from_json(get_json_object(value, '$.data'),
                 'array<struct<o_orderkey:bigint,o_orderstatus:string,o_totalprice:double>>'))
          FROM {view}
        ) GROUP BY o_orderstatus
    """)


def _sql_literal(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_lateral_counts(spark: SparkSession, requests_view: str, base_url: str, spec: Mapping, key: str) -> DataFrame:
    """Per request row of a view: records and pages of its chain, fetched by the ``fetch_chain`` table function."""
    register(spark)
    spec_text = _sql_literal(json.dumps(dict(spec)))
    return spark.sql(f"""
        SELECT r.{key}, CAST(coalesce(sum(size(from_json(get_json_object(p.value, '$.data'), 'array<string>'))), 0)
                             AS BIGINT) AS n_events,
               count(*) AS n_pages
        FROM (SELECT /*+ REPARTITION({spark.sparkContext.defaultParallelism}) */ * FROM {requests_view}) r,
             LATERAL fetch_chain({_sql_literal(base_url)}, {spec_text},
                                 map('{key}', CAST(r.{key} AS STRING))) p
        GROUP BY r.{key}
    """)


def landed_then_parsed(requests_df: DataFrame, options: Mapping[str, str], path: str, schema: str,
                       partitions: int | None = None) -> DataFrame:
    """Fetch one chain per row, land the pages as a table, then parse records to typed rows."""
    spark = requests_df.sparkSession
    pages = persist_table(spark, fetch_pages(requests_df, options, partitions=partitions), "landed_pages")
    return parse_records(pages, path, schema)


def scan_in_two_runs(spark: SparkSession, base_url: str, options: Mapping[str, str], first_run_pages: int) -> DataFrame:
    """Scan in two runs.  The first run lands ``first_run_pages`` pages with metadata; the second reads the
    landed table, takes its last page, derives the next paging value and appends the rest.  Landed pages
    are never fetched again.  Returns the landed table; ``run_no`` tells which run landed a page."""
    spec = load_spec(dict(options), base_url)
    path = new_table_path(spark, "resumable_landed")
    run1 = scan(spark, base_url, {**dict(options), "includeMetadata": "true", "numValues": str(min(first_run_pages, spec.num_values))})
    run1.withColumn("run_no", F.lit(1)).write.parquet(path)
    landed = spark.read.parquet(path)
    state = page_state_of(landed.select(*PAGE_COLUMNS), spec)
    last = state.orderBy(F.col("page_index").desc()).limit(1).select("page_index", "has_next", "next_value").collect()
    left = spec.num_values - landed.where(F.col("error").isNull()).count()
    if left > 0 and last and last[0]["has_next"] and last[0]["next_value"] is not None:
        resumed = dict(options)
        if spec.location == "endpoint":
            resumed["endpoint"] = last[0]["next_value"]
        else:
            placed = dict(getattr(spec, spec.location))
            placed[spec.attr_name] = last[0]["next_value"]
            resumed[spec.location] = json.dumps(placed)
        resumed = {**{k: v for k, v in resumed.items() if k.lower() != "numvalues"}, "numValues": str(left)}
        offset = int(last[0]["page_index"]) + 1
        run2 = scan(spark, base_url, {**resumed, "includeMetadata": "true"})
        run2.withColumn("page_index", F.col("page_index") + offset).withColumn("run_no", F.lit(2)).select(
            *landed.columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def resumable_scan(spark: SparkSession, base_url: str, options: Mapping[str, str], first_run_pages: int) -> DataFrame:
    """Page index, records on the page and the run that landed it, for a scan that stops and goes on."""
    table = scan_in_two_runs(spark, base_url, options, first_run_pages)
    return table.select("page_index", records_on_page(F.col("value"), "$.data").alias("n"),
                        F.col("run_no").cast("int").alias("run_no"))


def resumed_list_pages(spark: SparkSession, base_url: str, options: Mapping[str, str], key: str, first_run_pages: int) -> DataFrame:
    """Pages of an API that answers with bare lists, scanned in two runs.

    Nothing in the bodies tells how to go on but the last item's ``key``; the second run reads it off the landed pages.
    """
    table = scan_in_two_runs(spark, base_url, options, first_run_pages)
    return table.select("page_index", F.col("request_value").try_cast("bigint").alias("from_key"),
                        token("value", "$.length()").try_cast("bigint").alias("n_items"),
                        token("value", f"$[-1].{key}").try_cast("bigint").alias("last_key"), F.col("run_no").cast("int").alias("run_no"))


def routes_status_revenue(spark: SparkSession, routes: Mapping[str, tuple[str, Mapping[str, str]]]) -> DataFrame:
    """The orders aggregate for each of several routes of the same API, with a ``route`` column."""
    frames = [orders_status_revenue_scan(spark, base, opts).select(F.lit(route).alias("route"), "*")
              for route, (base, opts) in routes.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def record_keys_scan(spark: SparkSession, base_url: str, options: Mapping[str, str], path: str, schema: str,
                     key: str) -> DataFrame:
    """The ``key`` field of every record read (for scans bounded by a page limit)."""
    return parse_records(scan(spark, base_url, options), path, schema).select(key)


FETCHED_CHAIN_COLUMNS = ("chain_id", "page_index", "request_value", "status", "error_present", "value")


def fetch_chain_table(requests_df: DataFrame, options: Mapping[str, str], partitions: int | None = None
                      ) -> DataFrame:
    """Fetch every chain of a request table (one chain per row, rows in parallel, failures kept as rows),
    land the pages with metadata as a table, and return one row per request sent."""
    spark = requests_df.sparkSession
    opts = {**dict(options), "onError": "keep", "includeMetadata": "true"}
    pages = fetch_pages(requests_df, opts, partitions=partitions)
    landed = persist_table(spark, pages, "chain_pages")
    return landed.select("chain_id", "page_index", "request_value", "status",
                         F.col("error").isNotNull().alias("error_present"), "value")
