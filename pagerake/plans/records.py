"""Jobs over the records inside landed pages: one typed row per record, latest
versions, history, duplicates across pages, run-to-run diffs, sync marks,
schema inference and drift, page sizes, freshness and distinct counts.

Every job starts from the same record extraction: the freshest good copy of
each chain page (status 200, no error, JSON body), the chain's spec (valid,
with a records path), and the records at that path; only JSON objects count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import is_object, kind_of, number_or_numeric_text, parsed, record_array, utc_time
from ..functions.time import hours_between
from ..sources.landed import chain_requests, page_log
from .common import PAGE_LOG_COLUMNS, good, keep_table, persist_table, winners
from .specs import specs

RECORD_COLUMNS = ("spec_id", "chain_id", "account_id", "page_index", "record_pos", "record_id", "updated_at",
                  "status", "amount", "name", "tags", "region", "score", "currency")


def spec_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Chains whose spec is valid and names a records path: chain_id, spec_id, records_path."""
    s = specs(spark, folder).where("valid AND records_path IS NOT NULL").select("spec_id", "records_path")
    return chain_requests(spark, folder, "chain_id", "spec_id").join(s, "spec_id")


def known_paths(spark: SparkSession, folder: str) -> list[str]:
    """Distinct record paths of the spec table (one small row per API resource)."""
    rows = specs(spark, folder).where("valid AND records_path IS NOT NULL").select("records_path").distinct()
    return sorted(r["records_path"] for r in rows.collect())


def page_records(pages: DataFrame, keep: list[str], paths: list[str]) -> DataFrame:
    """Records of pages that carry ``records_path``: ``keep`` columns, record_pos and the record variant."""
    body = F.col("v") if "v" in pages.columns else parsed("value")
    exploded = pages.select(*keep, F.posexplode(record_array(body, F.col("records_path"), paths)).alias(
        "record_pos", "rec"))
    return exploded.where(is_object(F.col("rec"))).withColumn("record_pos", F.col("record_pos").cast("int"))


def record_fields(rec: Column) -> list[Column]:
    """Typed fields of one record, the same for every API."""
    def at(path: str) -> Column:
        return F.try_variant_get(rec, path, "variant")

    return [
        F.try_variant_get(rec, "$.id", "string").alias("record_id"),
        utc_time(at("$.updated_at")).alias("updated_at"),
        F.try_variant_get(rec, "$.status", "string").alias("status"),
        number_or_numeric_text(at("$.amount")).alias("amount"),
        F.try_variant_get(rec, "$.name", "string").alias("name"),
        F.try_variant_get(rec, "$.tags", "array<string>").alias("tags"),
        F.try_variant_get(rec, "$.attrs.region", "string").alias("region"),
        F.try_variant_get(rec, "$.attrs.score", "int").alias("score"),
        F.try_variant_get(rec, "$.currency", "string").alias("currency"),
    ]


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every page winner as variants, with the page's fetched_at and run_id."""
    w = winners(page_log(spark, folder, *PAGE_LOG_COLUMNS), good_only=True, keep_parsed=True)
    pages = w.join(spec_paths(spark, folder), "chain_id")
    return page_records(pages, ["spec_id", "chain_id", "account_id", "page_index", "run_id", "fetched_at"],
                        known_paths(spark, folder))


def typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records with their page's fetched_at (not part of the published record columns)."""
    raw = raw_records(spark, folder)
    return raw.select("spec_id", "chain_id", "account_id", "page_index", "record_pos", "fetched_at", "run_id",
                      *record_fields(F.col("rec")))


def landed_records_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per record of the deduplicated landed pages, written partitioned by spec_id."""
    records = typed_records(spark, folder).select(*RECORD_COLUMNS)
    written = persist_table(spark, records, "records", partition_by=["spec_id"])
    return written.withColumn("spec_id", F.col("spec_id").cast("bigint")).select(*RECORD_COLUMNS)


def latest_rank() -> Column:
    """Greatest for the newest update (missing ones last), then later fetch, smaller chain, later page, earlier position."""
    return F.struct("updated_at", "fetched_at", (-F.col("chain_id")).alias("chain"), "page_index", (-F.col("record_pos")).alias("pos"))


def latest_versions(records: DataFrame) -> DataFrame:
    """Per (spec_id, record_id): the latest record and how many record rows share the key."""
    keyed = records.where(F.col("record_id").isNotNull())
    rest = [c for c in keyed.columns if c not in ("spec_id", "record_id")]
    latest = keyed.groupBy("spec_id", "record_id").agg(
        F.max_by(F.struct(*rest), latest_rank()).alias("latest"), F.count("*").alias("n_versions"))
    return latest.select("spec_id", "record_id", "latest.*", "n_versions")


def record_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every record across pages, runs and repeated chains, merged into a keyed table."""
    latest = latest_versions(typed_records(spark, folder)).select(
        "spec_id", "record_id", "updated_at", "status", "amount", "name", "n_versions")
    return keep_table(spark, latest, "records_latest")


def status_by_day(records: DataFrame, api: str = "spec_id", key: str = "record_id", at: str = "updated_at", status: str = "status",
                  rank: Column | None = None) -> DataFrame:
    """How many records of each API stood in each status at the end of every day (UTC).

    Only days on which a record changed its status count: one more in the new status, one less in the old.  A running sum
    per API and status then gives every day's number, so the work follows the changes, not records times days.
    """
    day, order = F.to_date(at), rank if rank is not None else F.col(at)
    ends = records.groupBy(api, key, day.alias("day")).agg(F.max_by(F.struct(F.col(status).alias("status")), order).alias("state"))
    history = Window.partitionBy(api, key).orderBy("day")
    moved = ends.withColumn("before", F.lag("state").over(history)).where("before IS NULL OR NOT (before.status <=> state.status)")
    steps = F.array(F.struct(F.col("state.status").alias("status"), F.lit(1).alias("step")),
                    F.when(F.col("before").isNotNull(), F.struct(F.col("before.status").alias("status"), F.lit(-1).alias("step"))))
    changes = moved.select(api, "day", F.explode(F.filter(steps, lambda x: x.isNotNull())).alias("x")).groupBy(
        api, "day", F.col("x.status").alias("status")).agg(F.sum("x.step").alias("step"))
    over = Window.partitionBy(api, "status").orderBy("day")
    levels = changes.withColumn("n_records", F.sum("step").over(over.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "until", F.lead("day").over(over))
    last = ends.groupBy(F.col(api).alias("_api")).agg(F.max("day").alias("last_day"))  # one row per API
    held = levels.where("n_records > 0").join(F.broadcast(last), F.col(api).eqNullSafe(F.col("_api")))
    days = F.sequence("day", F.coalesce(F.date_sub("until", 1), "last_day"))
    return held.select(api, F.explode(days).alias("day"), "status", "n_records")


def record_status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every API by status at the end of each day, to follow backlogs over time."""
    known = typed_records(spark, folder).where("record_id IS NOT NULL AND updated_at IS NOT NULL")
    return status_by_day(known, rank=latest_rank())


def cross_page_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records seen on more than one chain page, with how many repeat on the adjacent page."""
    places = typed_records(spark, folder).where(F.col("record_id").isNotNull()).select(
        "spec_id", "record_id", "chain_id", "page_index").distinct()
    prev = places.select("spec_id", "record_id", "chain_id", (F.col("page_index") + 1).alias("page_index"),
                         F.lit(1).alias("adjacent"))
    flagged = places.join(prev, ["spec_id", "record_id", "chain_id", "page_index"], "left")
    return flagged.groupBy("spec_id", "record_id").agg(
        F.count("*").alias("n_places"),
        F.countDistinct("chain_id").alias("n_chains"),
        F.count("adjacent").alias("same_page_pairs"),
    ).where("n_places >= 2")


def run_content_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What a chain page returned in its first and in its last run: added, removed and changed records."""
    pages = page_log(spark, folder, *PAGE_LOG_COLUMNS)
    run_start = pages.groupBy("chain_id", "run_id").agg(F.min("fetched_at").alias("run_started"))
    good_rows = pages.where(good()).join(run_start, ["chain_id", "run_id"])
    latest_in_run = Window.partitionBy("chain_id", "page_index", "run_id").orderBy(
        F.col("fetched_at").desc(), F.col("value").cast("binary").asc_nulls_last())
    per_run = good_rows.withColumn("_r", F.row_number().over(latest_in_run)).where("_r = 1").drop("_r")
    page_w = Window.partitionBy("chain_id", "page_index")
    run_order = F.struct("run_started", "run_id")
    per_run = per_run.withColumn("n_runs", F.count("*").over(page_w)).where("n_runs >= 2")
    per_run = per_run.withColumn("first_key", F.min(run_order).over(page_w)).withColumn(
        "last_key", F.max(run_order).over(page_w))
    ends = per_run.where((run_order == F.col("first_key")) | (run_order == F.col("last_key"))).withColumn(
        "side", F.when(run_order == F.col("first_key"), "first").otherwise("last"))
    pair = ends.groupBy("chain_id", "page_index").agg(
        F.max(F.when(F.col("side") == "first", F.col("run_id"))).alias("first_run_id"),
        F.max(F.when(F.col("side") == "last", F.col("run_id"))).alias("last_run_id"),
        F.max(F.when(F.col("side") == "first", F.col("value"))).alias("first_value"),
        F.max(F.when(F.col("side") == "last", F.col("value"))).alias("last_value"),
    ).withColumn("same_body", F.col("first_value") == F.col("last_value"))
    sides = ends.join(spec_paths(spark, folder), "chain_id")
    recs = page_records(sides, ["chain_id", "page_index", "side"], known_paths(spark, folder)).select(
        "chain_id", "page_index", "side", F.try_variant_get("rec", "$.id", "string").alias("record_id"),
        F.to_json("rec").alias("canonical"))
    recs = recs.where(F.col("record_id").isNotNull()).groupBy("chain_id", "page_index", "record_id").agg(
        F.max(F.when(F.col("side") == "first", F.col("canonical"))).alias("a"),
        F.max(F.when(F.col("side") == "last", F.col("canonical"))).alias("b"),
    )
    counts = recs.groupBy("chain_id", "page_index").agg(
        F.count(F.when(F.col("a").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("b").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")), 1)).alias("changed"),
    )
    return pair.join(counts, ["chain_id", "page_index"], "left").select(
        "chain_id", "page_index", "first_run_id", "last_run_id", "same_body",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed")],
    )


def incremental_sync_marks(spark: SparkSession, folder: str) -> DataFrame:
    """High-water mark of record update times per (API, account), written for the next incremental run."""
    marks = typed_records(spark, folder).groupBy("spec_id", "account_id").agg(
        F.max("updated_at").alias("high_water"),
        F.count("*").alias("n_records"),
        F.countDistinct("record_id").alias("n_ids"),
    )
    return keep_table(spark, marks, "sync_marks")


def record_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed version of each record with its validity interval (a slowly changing history)."""
    recs = typed_records(spark, folder).where(F.col("record_id").isNotNull() & F.col("updated_at").isNotNull())
    key = ["spec_id", "record_id"]
    versions = recs.groupBy(*key, "updated_at", "status", "amount", "name").agg(F.count("*").alias("n_seen"))
    stamps = recs.select(*key, "updated_at").distinct().withColumn(
        "valid_to", F.lead("updated_at").over(Window.partitionBy(*key).orderBy("updated_at")))
    history = versions.join(stamps, [*key, "updated_at"]).select(
        *key, F.col("updated_at").alias("valid_from"), "status", "amount", "name", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "n_seen")
    return keep_table(spark, history, "records_history")


def _fields(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_records(spark, folder)
    return raw.select("spec_id", "fetched_at", F.explode(F.try_variant_get("rec", "$", "map<string,variant>")).alias(
        "field", "v"))


def record_schema_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Each API's record fields with an inferred type, presence and null counts."""
    f = _fields(spark, folder)
    schema = F.schema_of_variant("v")
    integer = schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | schema.rlike(r"^DECIMAL\(\d+,0\)$")
    kind = kind_of(F.col("v"))
    agg = f.groupBy("spec_id", "field").agg(
        F.count("*").alias("n_present"),
        F.count(F.when(kind == "null", 1)).alias("n_null"),
        F.count(F.when((kind == "number") & integer, 1)).alias("n_int"),
        F.count(F.when(kind == "number", 1)).alias("n_num"),
        F.count(F.when(kind == "string", 1)).alias("n_str"),
        F.count(F.when(kind == "boolean", 1)).alias("n_bool"),
        F.count(F.when(kind == "array", 1)).alias("n_arr"),
        F.count(F.when(kind == "object", 1)).alias("n_obj"),
    )
    nonnull = F.col("n_present") - F.col("n_null")
    inferred = (
        F.when(nonnull == 0, F.lit(None))
        .when(F.col("n_int") == nonnull, "bigint")
        .when(F.col("n_num") == nonnull, "double")
        .when(F.col("n_str") == nonnull, "string")
        .when(F.col("n_bool") == nonnull, "boolean")
        .when(F.col("n_arr") == nonnull, "array")
        .when(F.col("n_obj") == nonnull, "struct")
        .otherwise("string")
    )
    return agg.select("spec_id", "field", inferred.alias("inferred_type"), "n_present", "n_null")


def field_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """When each record field first and last appeared per API, and whether its JSON kind changed."""
    f = _fields(spark, folder).withColumn("kind", kind_of(F.col("v")))
    agg = f.groupBy("spec_id", "field").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("n_records"),
        F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("kinds"),
    )
    return agg.withColumn("drifted", F.size("kinds") > 1)


def page_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records and bytes per page for each API, to size pages and task memory."""
    w = winners(page_log(spark, folder, *PAGE_LOG_COLUMNS), good_only=True, keep_parsed=True).join(
        spec_paths(spark, folder), "chain_id")
    items = record_array(F.col("v"), F.col("records_path"), known_paths(spark, folder))
    n_records = F.coalesce(F.size(F.filter(items, lambda r: is_object(r))), F.lit(0))
    sized = w.select("spec_id", n_records.alias("n_records"), F.octet_length("value").alias("n_bytes"))
    sized = sized.withColumn("n_records", F.when(F.col("n_records") < 0, 0).otherwise(F.col("n_records")))
    return sized.groupBy("spec_id").agg(
        F.count("*").alias("n_pages"),
        F.min("n_records").cast("bigint").alias("min_records"),
        F.avg("n_records").alias("avg_records"),
        F.max("n_records").cast("bigint").alias("max_records"),
        F.avg("n_bytes").alias("avg_bytes"),
        F.max("n_bytes").cast("bigint").alias("max_bytes"),
    )


def freshness_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hours between a record's update time and its fetch, per API and fetch day."""
    recs = typed_records(spark, folder).where(F.col("updated_at").isNotNull())
    lag = hours_between(F.col("updated_at"), F.col("fetched_at"))
    return recs.withColumn("lag_h", lag).groupBy("spec_id", F.to_date("fetched_at").alias("fetch_day")).agg(
        F.count("*").alias("n_records"),
        F.avg("lag_h").alias("avg_lag_h"),
        F.max("lag_h").alias("max_lag_h"),
        F.count(F.when(F.col("lag_h") < 0, 1)).alias("negative"),
    )


def distinct_records_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Record rows (exact) and distinct record ids (HyperLogLog++, relative error about ``rsd``) per API."""
    return typed_records(spark, folder).groupBy("spec_id").agg(
        F.count("*").alias("n_records"),
        F.approx_count_distinct("record_id", rsd).cast("double").alias("approx_ids"),
    )
