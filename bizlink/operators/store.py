"""Keyed stores that accumulate across runs: merges, ids, flags and constraints.

A store is a plain table; a merge takes the current table and a batch and
returns the next table, built with set-based joins (no per-row lookups). New
surrogate ids are dense numbers above the greatest stored id. Publishing
writes all tables of a run as one new version and then appends one commit
record, so readers see either the whole run or none of it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink import config
from bizlink.operators.dedup import keep_first, sequence_rows
from bizlink.operators.frames import attach_single_row

REGISTRY_ATTRS = ["entity_name", "entity_type", "entity_status", "postcode", "state", "start_date",
                  "address"]
REGISTRY_STORE_COLUMNS = ["id", "abn", *REGISTRY_ATTRS, "match_flag", "created_at", "updated_at"]
WEB_STORE_COLUMNS = ["id", "domain", "web_key", "base_url", "extracted_index", "match_flag",
                     "created_at", "updated_at"]
MATCH_ATTRS = [*REGISTRY_ATTRS, "base_url", "domain", "match_type", "match_score"]
MATCH_STORE_COLUMNS = ["id", "abn", *REGISTRY_ATTRS, "base_url", "domain", "web_key", "match_type",
                       "match_score", "created_at", "updated_at"]


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def assign_ids(store: DataFrame, new_rows: DataFrame, order_by: Sequence[str],
               id_col: str = "id") -> DataFrame:
    """Give rows not yet stored dense ids above the greatest stored id, in ``order_by`` order.

    The greatest id is a one-row aggregate joined to the numbered rows, so
    nothing passes through the driver.
    """
    top = store.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_top"))
    numbered = sequence_rows(new_rows, order_by, "_seq")
    return (attach_single_row(numbered, top)
            .withColumn(id_col, (F.col("_top") + F.col("_seq") + 1).cast("bigint"))
            .drop("_top", "_seq"))


def merge_rows(store: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           insert_cols: dict, run_ts, columns: Sequence[str]) -> DataFrame:
    """Set-based upsert: update stored rows found in the batch, insert the rest with new ids.

    ``update_cols`` take the batch value even when it is null. Stored rows keep
    id, flag and ``created_at``; every updated row gets ``updated_at = run_ts``.
    """
    ts = _ts(run_ts)
    b = batch.select(*keys, *update_cols).withColumn("_in_batch", F.lit(True))
    renamed = b.select(*keys, "_in_batch", *[F.col(c).alias(f"_b_{c}") for c in update_cols])
    existing = store.join(renamed, list(keys), "left")
    hit = F.coalesce(F.col("_in_batch"), F.lit(False))
    updated = existing.select(*[
        (F.when(hit, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols
         else F.when(hit, ts).otherwise(F.col(c)).alias(c) if c == "updated_at"
         else F.col(c))
        for c in columns])
    fresh = b.join(store.select(*keys), list(keys), "left_anti").drop("_in_batch")
    fresh = assign_ids(store, fresh, list(keys)).select(*[
        F.col(c) if c in fresh.columns or c == "id"
        else insert_cols[c].alias(c) if c in insert_cols
        else ts.alias(c) if c in ("created_at", "updated_at")
        else F.lit(None).alias(c)
        for c in columns])
    fresh = fresh.select(*[F.col(c).cast(store.schema[c].dataType) for c in columns])
    return updated.select(*[F.col(c).cast(store.schema[c].dataType) for c in columns]).unionByName(fresh)


def upsert_registry(store: DataFrame, batch: DataFrame, run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """Merge a clean register batch (one row per abn) into the stored register."""
    return merge_rows(store.select(*REGISTRY_STORE_COLUMNS), batch, ["abn"], REGISTRY_ATTRS,
                  {"match_flag": F.lit(0)}, run_ts, REGISTRY_STORE_COLUMNS)


def upsert_web(store: DataFrame, batch: DataFrame, run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """Merge a clean site batch into the stored sites by (domain, web_key)."""
    b = batch.select("domain", "web_key", "base_url", "extracted_index")
    return merge_rows(store.select(*WEB_STORE_COLUMNS), b, ["domain", "web_key"],
                  ["base_url", "extracted_index"], {"match_flag": F.lit(0)}, run_ts,
                  WEB_STORE_COLUMNS)


def match_batch(matched: DataFrame) -> DataFrame:
    """One batch row per (abn, web_key): matches sharing a key collapse to the smallest domain.

    The score is rounded half-up to 4 places as stored (decimal(5,4)).
    """
    rows = matched.select("abn", "web_key", *MATCH_ATTRS)
    first = keep_first(rows, ["abn", "web_key"], ["domain", "base_url"])
    score = F.round(F.col("match_score").cast("decimal(20,10)"), 4).cast("decimal(5,4)")
    return first.withColumn("match_score", score)


def upsert_matches(store: DataFrame, matched: DataFrame, run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """Merge one run's matched rows into the stored matches by (abn, web_key); nothing is removed."""
    batch = match_batch(matched)
    return merge_rows(store.select(*MATCH_STORE_COLUMNS), batch, ["abn", "web_key"], MATCH_ATTRS,
                  {}, run_ts, MATCH_STORE_COLUMNS)


def propagate_flags(registry: DataFrame, web: DataFrame, matched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raise flags to 1 on stored businesses and sites present in a run's matches; never lower them.

    Every matched row counts, including those that collapse when matches are
    stored. Returns the two updated stores.
    """
    abns = matched.select("abn").distinct().withColumn("_hit", F.lit(1))
    sites = matched.select("domain", "web_key").distinct().withColumn("_hit", F.lit(1))
    reg = (registry.join(abns, "abn", "left")
                   .withColumn("match_flag", F.when(F.col("_hit") == 1, F.lit(1))
                               .otherwise(F.col("match_flag")).cast("int"))
                   .drop("_hit"))
    site = (web.join(sites, ["domain", "web_key"], "left")
               .withColumn("match_flag", F.when(F.col("_hit") == 1, F.lit(1))
                           .otherwise(F.col("match_flag")).cast("int"))
               .drop("_hit"))
    return reg.select(*registry.columns), site.select(*web.columns)


def _length_rules(df: DataFrame) -> list[Column]:
    return [F.length(c) > n for c, n in config.LENGTH_LIMITS.items() if c in df.columns]


def _row_rules(df: DataFrame, table: str) -> Column:
    """Array of the row-level rules a stored row breaks (null passes all but not_null)."""
    checks = []
    required = (["base_url", "domain", "web_key"] if table == "web"
                else ["abn", "entity_name"])
    checks.append((F.lit("not_null"), F.greatest(*[F.col(c).isNull() for c in required])
                   if len(required) > 1 else F.col(required[0]).isNull()))
    lengths = _length_rules(df)
    if lengths:
        checks.append((F.lit("length"), F.coalesce(F.greatest(*lengths), F.lit(False))
                       if len(lengths) > 1 else F.coalesce(lengths[0], F.lit(False))))
    if "abn" in df.columns:
        checks.append((F.lit("abn_digits"), F.coalesce(~F.col("abn").rlike(r"^[0-9]{11}\z"), F.lit(False))))
    if "match_flag" in df.columns:
        checks.append((F.lit("flag"), F.coalesce(~F.col("match_flag").isin(0, 1), F.lit(False))))
    if "match_type" in df.columns:
        checks.append((F.lit("match_type"),
                       F.coalesce(~F.col("match_type").isin("exact", "hybrid"), F.lit(False))))
    if "match_score" in df.columns:
        s = F.col("match_score").cast("double")
        checks.append((F.lit("score"), F.coalesce((s < 0) | (s > 1), F.lit(False))))
    return F.filter(F.array(*[F.when(cond, name) for name, cond in checks]), lambda x: x.isNotNull())


def check_table(df: DataFrame, table: str, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows ``(table_name, id, rule)`` for every rule a stored row breaks, uniqueness included."""
    row_level = (df.select("id", F.explode(_row_rules(df, table)).alias("rule"))
                   .select(F.lit(table_name).alias("table_name"), "id", "rule"))
    all_keys = F.lit(True)
    for k in keys:
        all_keys = all_keys & F.col(k).isNotNull()
    keyed = df.where(all_keys)
    shared = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    dupes = (keyed.join(shared.select(*keys), list(keys), "left_semi")
                  .select(F.lit(table_name).alias("table_name"), "id", F.lit("unique").alias("rule")))
    return row_level.unionByName(dupes).distinct()


def check_constraints(registry: DataFrame, web: DataFrame, matches: DataFrame) -> DataFrame:
    """Violations of the stored tables' rules, one row per (table, id, rule)."""
    return (check_table(registry, "registry", "abr_store", ["abn"])
            .unionByName(check_table(web, "web", "site_store", ["domain", "web_key"]))
            .unionByName(check_table(matches, "matches", "link_store", ["abn", "web_key"])))


class ConstraintViolation(RuntimeError):
    pass


def assert_no_violations(violations: DataFrame) -> None:
    """Abort before publishing when any rule is broken (reads at most a few sample rows)."""
    sample = violations.limit(5).collect()
    if sample:
        raise ConstraintViolation(f"stored tables break their rules, for example: {sample}")


def publish_version(spark: SparkSession, root: str, tables: dict[str, DataFrame], run_id: str) -> str:
    """Write every table of one run into a fresh attempt folder, then commit it.

    Tables go to ``root/version=<run_id>/attempt=<uuid>/<name>``; the commit is
    one appended row in ``root/_commits`` naming that folder. Readers take the
    newest commit only, so a failed run leaves nothing visible, a rerun of the
    same run id supersedes the earlier attempt without deleting it, and
    earlier versions stay readable.
    """
    base = f"{root.rstrip('/')}/version={run_id}/attempt={uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    (spark.createDataFrame([(run_id, base, _dt.datetime.now())],
                           "run_id string, path string, committed_at timestamp")
          .coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_commits"))
    return base


def read_version(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """One table of the newest committed version (or of the newest commit of ``run_id``)."""
    commits = spark.read.parquet(f"{root.rstrip('/')}/_commits")
    if run_id is not None:
        commits = commits.where(F.col("run_id") == run_id)
    latest = commits.orderBy(F.desc("run_id"), F.desc("committed_at")).first()
    if latest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{latest['path']}/{name}")
