"""Jobs over the table of spec files: validation, resolved settings, continue
tests and stored credentials."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.spec_table import spec_table
from ..sources.landed import api_specs
from .common import persist_table

# Header names whose values are credentials (compared without case).
CREDENTIAL_HEADERS = ("authorization", "proxy-authorization", "cookie", "x-api-key")
# Query or form parameter names whose values are credentials (compared without case).
CREDENTIAL_PARAMS = ("api_key", "key", "token", "access_token", "password", "secret")
# sslContext entries that hold passwords.
CREDENTIAL_SSL = ("identityPassword", "trustPassword")


_SPEC_TABLES: dict = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Length, file count and modification time of a table path, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def specs(spark: SparkSession, folder: str) -> DataFrame:
    """The spec-file table parsed and validated, written once per session and table version.

    Spec files are a small dimension table; parsing them is Python work, so
    the typed table is kept and reused by every job of the session until the
    spec files change.
    """
    path = os.path.join(folder, "api_specs.parquet")
    key = (spark.sparkContext.applicationId, id(spark._jsparkSession), path, _fingerprint(spark, path))
    if key not in _SPEC_TABLES:
        parsed = spec_table(api_specs(spark, folder, "spec_id", "base_url", "records_path", "spec_json"))
        _SPEC_TABLES[key] = persist_table(spark, parsed, "spec_table")
    return _SPEC_TABLES[key]


def spec_file_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every spec file with defaults applied, split into valid and invalid with the first failing reason.

    The full typed settings of valid specs and the reasons of invalid ones are
    written as a table for the fetch jobs and for review.
    """
    table = persist_table(spark, specs(spark, folder), "spec_settings")
    return table.select("spec_id", "valid", "reason", "page_type")


def connection_settings_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Connection and scan settings a fetch task would use, defaults applied, per parseable spec."""
    return specs(spark, folder).where("parsed").select(
        "spec_id",
        F.col("connect_timeout_ms"),
        F.col("read_timeout_ms"),
        "compress",
        F.col("max_redirects"),
        F.col("verify_certs"),
        F.col("auto_decompress"),
        "proxy",
        F.col("num_partitions"),
        F.col("num_values"),
        F.col("wait_ms"),
    )


def legacy_predicate_translate(spark: SparkSession, folder: str) -> DataFrame:
    """Continue tests as declared operator and operand; legacy code text is translated, never run."""
    t = specs(spark, folder).where("parsed AND paginator_object")
    legacy_op = F.regexp_extract(F.trim("filter_text"), r'^(==|!=) "([^"]*)"$', 1)
    legacy_operand = F.regexp_extract(F.trim("filter_text"), r'^(==|!=) "([^"]*)"$', 2)
    supported = F.trim("filter_text").rlike(r'^(==|!=) "([^"]*)"$')
    return t.select(
        "spec_id",
        F.col("token_key").alias("key_path"),
        F.col("legacy"),
        F.when(F.col("legacy"), F.when(supported, F.when(legacy_op == "==", "eq").otherwise("ne")))
        .otherwise(F.col("declared_op"))
        .alias("op"),
        F.when(F.col("legacy"), F.when(supported, legacy_operand)).otherwise(F.col("declared_value")).alias("operand"),
    )


def spec_secret_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials stored in spec files, by place and name only; values never leave the job."""
    t = specs(spark, folder).where("parsed")

    def entries(location: str, column: str) -> DataFrame:
        return t.select("spec_id", F.lit(location).alias("location"), F.explode(column).alias("name", "value"))

    headers = entries("headers", "headers").where(F.lower("name").isin(*CREDENTIAL_HEADERS))
    params = entries("params", "params").where(F.lower("name").isin(*CREDENTIAL_PARAMS))
    data = entries("data", "data").where(F.lower("name").isin(*CREDENTIAL_PARAMS))
    cookies = entries("cookies", "cookies").where(F.length("value") > 0)
    ssl = entries("sslContext", "ssl").where(F.col("name").isin(*CREDENTIAL_SSL))
    found = headers.unionByName(params).unionByName(data).unionByName(cookies).unionByName(ssl)
    return found.where(F.col("value").isNotNull()).select(
        "spec_id", "location", "name", F.length("value").cast("int").alias("value_chars")
    )


# Reference SQL (DuckDB dialect, tables registered as views by name) for the jobs above.
CONNECTION_SETTINGS_RESOLVE_SQL = """
WITH s AS (SELECT spec_id, CAST(spec_json AS JSON) AS j FROM api_specs
           WHERE json_valid(spec_json) AND json_type(spec_json) = 'OBJECT')
SELECT spec_id,
       coalesce(TRY_CAST(j->>'connectTimeoutMili' AS INT), 30000) AS connect_timeout_ms,
       coalesce(TRY_CAST(j->>'readTimeoutMili' AS INT), 30000) AS read_timeout_ms,
       CASE WHEN lower(j->>'compress') IN ('gzip', 'deflate') THEN lower(j->>'compress') ELSE 'none' END AS compress,
       coalesce(TRY_CAST(j->>'maxRedirects' AS INT), 0) AS max_redirects,
       coalesce(TRY_CAST(j->>'verifySslCerts' AS BOOLEAN), true) AS verify_certs,
       coalesce(TRY_CAST(j->>'autoDecompress' AS BOOLEAN), true) AS auto_decompress,
       CASE WHEN coalesce(j->>'proxyHost', '') <> '' AND coalesce(TRY_CAST(j->>'proxyPort' AS INT), 0) <> 0
            THEN (j->>'proxyHost') || ':' || (j->>'proxyPort') END AS proxy,
       coalesce(TRY_CAST(j->>'numPartitions' AS INT), 200) AS num_partitions,
       coalesce(TRY_CAST(j->>'numValues' AS INT), 2147483647) AS num_values,
       coalesce(TRY_CAST(j->>'waitMili' AS BIGINT), 1001) AS wait_ms
FROM s
"""

LEGACY_PREDICATE_TRANSLATE_SQL = """
WITH s AS (SELECT spec_id, CAST(spec_json AS JSON) -> 'paginator' AS p FROM api_specs
           WHERE json_valid(spec_json) AND json_type(spec_json) = 'OBJECT'),
f AS (SELECT spec_id, p->>'key' AS key_path, p->>'validationFilter' AS vf, p->>'op' AS op, p->>'value' AS operand
      FROM s WHERE json_type(p) = 'OBJECT')
SELECT spec_id, key_path, vf IS NOT NULL AS legacy,
       CASE WHEN vf IS NULL THEN op
            WHEN regexp_matches(trim(vf), '^(==|!=) "([^"]*)"$')
            THEN CASE WHEN regexp_extract(trim(vf), '^(==|!=) "([^"]*)"$', 1) = '==' THEN 'eq' ELSE 'ne' END END AS op,
       CASE WHEN vf IS NULL THEN operand
            WHEN regexp_matches(trim(vf), '^(==|!=) "([^"]*)"$') THEN regexp_extract(trim(vf), '^(==|!=) "([^"]*)"$', 2)
       END AS operand
FROM f
"""

SPEC_SECRET_INVENTORY_SQL = """
WITH s AS (SELECT spec_id, CAST(spec_json AS JSON) AS j FROM api_specs
           WHERE json_valid(spec_json) AND json_type(spec_json) = 'OBJECT'),
e AS (
  SELECT spec_id, loc, k AS name, (j -> loc) ->> k AS v
  FROM s, (VALUES ('headers'), ('params'), ('data'), ('cookies'), ('sslContext')) AS l(loc),
       LATERAL unnest(CASE WHEN json_type(j -> loc) = 'OBJECT' THEN json_keys(j -> loc) ELSE [] END) AS t(k))
SELECT spec_id, loc AS location, name, length(v)::INT AS value_chars FROM e
WHERE v IS NOT NULL AND (
  (loc = 'headers' AND lower(name) IN ('authorization', 'proxy-authorization', 'cookie', 'x-api-key'))
  OR (loc IN ('params', 'data') AND lower(name) IN ('api_key', 'key', 'token', 'access_token', 'password', 'secret'))
  OR (loc = 'cookies' AND v <> '')
  OR (loc = 'sslContext' AND name IN ('identityPassword', 'trustPassword')))
"""

SPEC_FILE_VALIDATE_SQL = """
WITH s AS (
  SELECT spec_id, base_url, spec_json,
         coalesce(CASE WHEN json_valid(spec_json) THEN json_type(spec_json) END = 'OBJECT', false) AS is_obj
  FROM api_specs),
j AS (SELECT *, CASE WHEN is_obj THEN TRY_CAST(spec_json AS JSON) END AS doc FROM s),
f AS (
  SELECT spec_id, base_url, is_obj, doc, doc -> 'paginatorAttr' AS pa, doc -> 'paginator' AS pg,
         doc -> 'sslContext' AS ssl,
         doc -> 'paginatorAttr' ->> 'type' AS t, doc -> 'paginatorAttr' ->> 'reqLocation' AS loc,
         doc -> 'paginatorAttr' ->> 'attrName' AS attr
  FROM j),
r AS (
  SELECT spec_id, t, CASE
    WHEN NOT is_obj THEN 'parse'
    WHEN base_url IS NULL OR trim(base_url) = '' THEN 'base_url'
    WHEN (json_type(pg) = 'OBJECT' AND json_keys(pg) <> []) OR (json_type(pa) = 'OBJECT' AND json_keys(pa) <> [])
    THEN CASE
      WHEN t IS NULL OR t NOT IN ('increment', 'value_inc', 'value', 'eval') THEN 'type'
      WHEN loc IS NULL OR loc NOT IN ('params', 'headers', 'data', 'cookies', 'endpoint') THEN 'location'
      WHEN loc <> 'endpoint' AND attr IS NULL THEN 'attr_name'
      WHEN t = 'increment' AND loc <> 'endpoint' AND (doc -> loc) ->> attr IS NULL THEN 'start'
      WHEN t = 'eval' AND (pa ->> 'eval' IS NOT NULL OR (pa ->> 'addDays' IS NULL AND pa ->> 'template' IS NULL
                                                         AND pa ->> 'regex' IS NULL)) THEN 'eval'
      WHEN pg ->> 'key' IS NULL OR NOT (
             coalesce(regexp_matches(trim(pg ->> 'validationFilter'), '^(==|!=) "([^"]*)"$'), false)
             OR (coalesce(pg ->> 'op' IN ('eq', 'ne', 'in', 'matches', 'lt', 'le', 'gt', 'ge'), false)
                 AND pg ->> 'value' IS NOT NULL)) THEN 'predicate'
      END
    END AS reason,
    ssl
  FROM f)
SELECT spec_id,
       coalesce(reason, CASE WHEN ssl ->> 'secureRandom' IS NOT NULL
                              OR lower(ssl ->> 'identityMaterial') LIKE '%.jks'
                              OR lower(ssl ->> 'trustMaterial') LIKE '%.jks' THEN 'ssl' END) IS NULL AS valid,
       coalesce(reason, CASE WHEN ssl ->> 'secureRandom' IS NOT NULL
                              OR lower(ssl ->> 'identityMaterial') LIKE '%.jks'
                              OR lower(ssl ->> 'trustMaterial') LIKE '%.jks' THEN 'ssl' END) AS reason,
       t AS page_type
FROM r
"""
