"""Loading jobs: merge one run into the stored tables, check them and publish.

A load computes the next version of each stored table with set-based joins
(``bizlink.operators.store``), checks the stored tables' rules on that
version, and only then writes it as a new committed version under a folder
of the cluster's shared storage. Readers of the store see a whole run or
nothing of it; earlier versions stay readable.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink import config
from bizlink.operators import reports
from bizlink.operators import store as S
from bizlink.operators.cleaning import clean_registry
from bizlink.operators.frames import attach_single_row
from bizlink.plans.linking_jobs import UNIFIED_CHAIN_SQL, clean_inputs, link_tables
from bizlink.plans.sql_common import REGISTRY_CLEAN_CTE, RUN_TS_SQL, WEB_CLEAN_CTE
from bizlink.session import cut_lineage, new_output_dir
from bizlink.sinks.files import write_snapshot
from bizlink.sources.snapshots import read_snapshot
from bizlink.sources.tables import read_table

_log = logging.getLogger(__name__)

MATCHED_TYPES = ("exact", "hybrid")

# Key columns of each stored table, for the uniqueness rule.
STORE_KEYS = {
    "abr_store": ("registry", ["abn"]),
    "site_store": ("web", ["domain", "web_key"]),
    "link_store": ("matches", ["abn", "web_key"]),
}


def _run_id(run_ts) -> str:
    return str(run_ts).replace("-", "").replace(":", "").replace(" ", "T")


def checked_publish(spark: SparkSession, tables: dict[str, DataFrame], run_ts,
                    out_root: str | None = None, strict: bool = True
                    ) -> tuple[dict[str, DataFrame], DataFrame, bool]:
    """Check every table's rules, then publish all of them as one committed version.

    Each table is cut from its lineage first, so the check, the write and the
    caller read the same materialised rows. Any violation aborts the publish
    before anything is written: it raises, or without ``strict`` it logs the
    violations and leaves the store as it was. Returns the tables (as
    read back from the store when published), the violations and whether the
    version was published.
    """
    ready = {name: cut_lineage(df) for name, df in tables.items()}
    violations = None
    for name, df in ready.items():
        kind, keys = STORE_KEYS[name]
        v = S.check_table(df, kind, name, keys)
        violations = v if violations is None else violations.unionByName(v)
    violations = cut_lineage(violations)
    sample = violations.limit(5).collect()
    if sample:
        if strict:
            raise S.ConstraintViolation(f"stored tables break their rules, for example: {sample}")
        _log.warning("not publishing %s: stored rows break their rules, for example %s",
                     ", ".join(ready), sample)
        return ready, violations, False
    out_root = out_root or new_output_dir(spark, "store")
    run_id = _run_id(run_ts)
    S.publish_version(spark, out_root, ready, run_id)
    return ({name: S.read_version(spark, out_root, name, run_id) for name in ready},
            violations, True)


def _clean_registry_batch(spark: SparkSession, root: str, run_ts) -> DataFrame:
    return clean_registry(read_table(spark, root, "abr_entries"), run_ts)


def _matched_rows(spark: SparkSession, root: str, run_ts) -> DataFrame:
    registry, web = clean_inputs(spark, root, run_ts)
    t = link_tables(registry, web, matched_at=run_ts)
    matched = t["unified"].where(F.col("match_type").isin(*MATCHED_TYPES))
    return matched.join(t["registry"].select("abn", *S.REGISTRY_ATTRS), "abn")


# ---- merges -------------------------------------------------------------------------------

def upsert_registry(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """Next stored register: the clean register merged into ``abr_store`` by abn, published."""
    merged = S.upsert_registry(read_table(spark, root, "abr_store"),
                               _clean_registry_batch(spark, root, run_ts), run_ts)
    return checked_publish(spark, {"abr_store": merged}, run_ts, strict=False)[0]["abr_store"]


def upsert_web(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """Next stored site table: the clean sites merged into ``site_store`` by (domain, web_key)."""
    _, web = clean_inputs(spark, root, run_ts)
    merged = S.upsert_web(read_table(spark, root, "site_store"), web, run_ts)
    return checked_publish(spark, {"site_store": merged}, run_ts, strict=False)[0]["site_store"]


def upsert_matches(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """Next stored match table: one run's exact and fuzzy matches merged by (abn, web_key)."""
    merged = S.upsert_matches(read_table(spark, root, "link_store"),
                              _matched_rows(spark, root, run_ts), run_ts)
    return checked_publish(spark, {"link_store": merged}, run_ts, strict=False)[0]["link_store"]


def propagate_flags(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """Flags of the merged register and site stores after raising those a run matched.

    One row per stored row: ``store='registry'`` with its abn, or
    ``store='web'`` with its domain and web key.
    """
    registry, web = clean_inputs(spark, root, run_ts)
    t = link_tables(registry, web, matched_at=run_ts)
    matched = t["unified"].where(F.col("match_type").isin(*MATCHED_TYPES))
    reg_store = S.upsert_registry(read_table(spark, root, "abr_store"), t["registry"], run_ts)
    site_store = S.upsert_web(read_table(spark, root, "site_store"), t["web"], run_ts)
    reg_next, site_next = S.propagate_flags(reg_store, site_store, matched)
    none = F.lit(None).cast("string")
    return (reg_next.select(F.lit("registry").alias("store"), "abn", none.alias("domain"),
                            none.alias("web_key"), "match_flag")
            .unionByName(site_next.select(F.lit("web").alias("store"), none.alias("abn"),
                                          "domain", "web_key", "match_flag")))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stored abns with their ids, and new abns of the clean register with fresh ids above them."""
    store = read_table(spark, root, "abr_store").select("abn", "id")
    batch = _clean_registry_batch(spark, root, config.DEFAULT_RUN_TS).select("abn")
    fresh = batch.join(store.select("abn"), "abn", "left_anti")
    new_ids = S.assign_ids(store, fresh, ["abn"]).select("abn", "id", F.lit(True).alias("is_new"))
    return store.select("abn", "id", F.lit(False).alias("is_new")).unionByName(new_ids)


# ---- checks and reports ---------------------------------------------------------------------

def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every (table, id, rule) that the stored tables break."""
    return S.check_constraints(read_table(spark, root, "abr_store"),
                               read_table(spark, root, "site_store"),
                               read_table(spark, root, "link_store"))


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored table and matched versus unmatched rows of register and sites."""
    return reports.store_summary(read_table(spark, root, "abr_store"),
                                 read_table(spark, root, "site_store"),
                                 read_table(spark, root, "link_store"))


def match_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored matches per match type."""
    return reports.match_type_distribution(read_table(spark, root, "link_store"))


# ---- whole loads ----------------------------------------------------------------------------

def load_run(spark: SparkSession, registry: DataFrame, web: DataFrame, stores: dict[str, DataFrame],
             run_ts=config.DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    """Link one run's clean register and sites, merge all three stores and publish them.

    ``stores`` holds the current ``abr_store``, ``site_store`` and
    ``link_store``. The three next tables are checked together and published
    as one version only if no stored rule is broken. The result has one row
    per stored table: its rows, matched and unmatched rows, the number of
    broken rules and whether the version was published.
    """
    t = link_tables(registry, web, matched_at=run_ts, apply_to="all")
    unified_matched = t["unified"].where(F.col("match_type").isin(*MATCHED_TYPES))
    matched = unified_matched.join(t["registry"].select("abn", *S.REGISTRY_ATTRS), "abn")
    reg_store = S.upsert_registry(stores["abr_store"], t["registry"], run_ts)
    site_store = S.upsert_web(stores["site_store"], t["web"], run_ts)
    reg_next, site_next = S.propagate_flags(reg_store, site_store, unified_matched)
    links_next = S.upsert_matches(stores["link_store"], matched, run_ts)
    published, violations, done = checked_publish(
        spark, {"abr_store": reg_next, "site_store": site_next, "link_store": links_next},
        run_ts, out_root, strict=False)
    summary = reports.store_summary(published["abr_store"], published["site_store"],
                                    published["link_store"])
    broken = violations.groupBy(F.col("table_name").alias("_t")).agg(
        F.count(F.lit(1)).alias("violations"))
    names = F.create_map(*[x for k, (kind, _) in STORE_KEYS.items()
                           for x in (F.lit(kind), F.lit(k))])
    return (summary.join(F.broadcast(broken), names[F.col("table_name")] == F.col("_t"), "left")
                   .select("table_name", "total_rows", "matched", "unmatched",
                           F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                           F.lit(done).alias("published")))


def load_stores(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS,
                out_root: str | None = None) -> DataFrame:
    """Merge one run's register, sites and matches into the three stores and raise flags.

    See :func:`load_run` for the checks, the publish and the result.
    """
    registry, web = clean_inputs(spark, root, run_ts, max_shards=None)
    stores = {name: read_table(spark, root, name) for name in STORE_KEYS}
    return load_run(spark, registry, web, stores, run_ts, out_root)


def daily_registry_refresh(spark: SparkSession, root: str, as_of=None,
                           run_ts=config.DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    """Clean the chosen day's register snapshot, keep it under its date and merge it into the store.

    The clean snapshot is stored as a committed attempt of this run, so a
    rerun after a stop supersedes that run only and never deletes anything;
    the merged store is checked and published as a new version.
    """
    out_root = out_root or new_output_dir(spark, "daily")
    snapshot = read_snapshot(read_table(spark, root, "abr_entries"), as_of)
    clean = clean_registry(snapshot, run_ts)
    dated = attach_single_row(clean, snapshot.agg(F.max("run_date").alias("run_date")))
    write_snapshot(dated, f"{out_root}/registry_snapshots", _run_id(run_ts))
    merged = S.upsert_registry(read_table(spark, root, "abr_store"), clean, run_ts)
    return checked_publish(spark, {"abr_store": merged}, run_ts, f"{out_root}/store",
                           strict=False)[0]["abr_store"]


# ---- the same results in DuckDB SQL ---------------------------------------------------------

def _merge_sql(store: str, batch: str, keys: list[str], update_cols: list[str], columns: list[str],
               insert: dict[str, str]) -> str:
    """Upsert of ``batch`` into ``store``: updated stored rows, then new rows with ids above the top."""
    on = " AND ".join(f"s.{k} = b.{k}" for k in keys)
    hit = f"b.{keys[0]} IS NOT NULL"

    def stored(c: str) -> str:
        if c in update_cols:
            return f"CASE WHEN {hit} THEN b.{c} ELSE s.{c} END AS {c}"
        if c == "updated_at":
            return f"CASE WHEN {hit} THEN {RUN_TS_SQL} ELSE s.updated_at END AS updated_at"
        return f"s.{c}"

    def fresh(c: str) -> str:
        if c == "id":
            return (f"(SELECT coalesce(max(id), 0) FROM {store}) + "
                    f"row_number() OVER (ORDER BY {', '.join('b.' + k for k in keys)}) AS id")
        if c in insert:
            return f"{insert[c]} AS {c}"
        if c in ("created_at", "updated_at"):
            return f"{RUN_TS_SQL} AS {c}"
        return f"b.{c}"

    return f"""
SELECT {', '.join(stored(c) for c in columns)}
FROM {store} s LEFT JOIN {batch} b ON {on}
UNION ALL
SELECT {', '.join(fresh(c) for c in columns)}
FROM {batch} b WHERE NOT EXISTS (SELECT 1 FROM {store} s WHERE {on})"""


UPSERT_REGISTRY_SQL = f"WITH {REGISTRY_CLEAN_CTE}" + _merge_sql(
    "abr_store", "registry_clean", ["abn"], S.REGISTRY_ATTRS, S.REGISTRY_STORE_COLUMNS,
    {"match_flag": "0"})

UPSERT_WEB_SQL = f"WITH {WEB_CLEAN_CTE}" + _merge_sql(
    "site_store", "web_clean", ["domain", "web_key"], ["base_url", "extracted_index"],
    S.WEB_STORE_COLUMNS, {"match_flag": "0"})

_MATCHED_CTE = """,
matched AS (SELECT * FROM unified WHERE match_type IN ('exact', 'hybrid'))"""

UPSERT_MATCHES_SQL = UNIFIED_CHAIN_SQL + _MATCHED_CTE + """,
match_batch AS (
  SELECT abn, entity_name, entity_type, entity_status, postcode, state, start_date, address,
         base_url, domain, web_key, match_type,
         CAST(round(CAST(match_score AS DECIMAL(20, 10)), 4) AS DECIMAL(5, 4)) AS match_score
  FROM (SELECT m.*, r.entity_name, r.entity_type, r.entity_status, r.postcode, r.state,
               r.start_date, r.address,
               row_number() OVER (PARTITION BY m.abn, m.web_key
                                  ORDER BY m.domain, m.base_url) AS rn
        FROM matched m JOIN registry_clean r USING (abn))
  WHERE rn = 1
)""" + _merge_sql("link_store", "match_batch", ["abn", "web_key"], S.MATCH_ATTRS,
                  S.MATCH_STORE_COLUMNS, {})

PROPAGATE_FLAGS_SQL = UNIFIED_CHAIN_SQL + _MATCHED_CTE + """
SELECT 'registry' AS store, abn, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS web_key,
       CASE WHEN abn IN (SELECT abn FROM matched) THEN 1 ELSE match_flag END AS match_flag
FROM (SELECT abn, match_flag FROM abr_store
      UNION ALL SELECT abn, 0 FROM registry_clean WHERE abn NOT IN (SELECT abn FROM abr_store))
UNION ALL
SELECT 'web', NULL, domain, web_key,
       CASE WHEN EXISTS (SELECT 1 FROM matched m WHERE m.domain = t.domain AND m.web_key = t.web_key)
            THEN 1 ELSE match_flag END
FROM (SELECT domain, web_key, match_flag FROM site_store
      UNION ALL SELECT domain, web_key, 0 FROM web_clean w
      WHERE NOT EXISTS (SELECT 1 FROM site_store s WHERE s.domain = w.domain AND s.web_key = w.web_key)) t"""


def _checks_sql(table: str, required: list[str], extra: list[tuple[str, str]], keys: list[str]) -> str:
    lengths = " OR ".join(f"length({c}) > {n}" for c, n in config.LENGTH_LIMITS.items()
                          if c in _TABLE_COLUMNS[table])
    rules = [("not_null", " OR ".join(f"{c} IS NULL" for c in required)), ("length", lengths), *extra]
    parts = [f"SELECT '{table}' AS table_name, id, '{name}' AS rule FROM {table} WHERE {cond}"
             for name, cond in rules]
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    parts.append(f"""SELECT '{table}', id, 'unique' FROM {table}
WHERE ({key_list}) IN (SELECT ({key_list}) FROM {table} WHERE {not_null}
                       GROUP BY {key_list} HAVING count(*) > 1)""" if len(keys) > 1 else
                 f"""SELECT '{table}', id, 'unique' FROM {table}
WHERE {keys[0]} IN (SELECT {keys[0]} FROM {table} WHERE {not_null}
                    GROUP BY {keys[0]} HAVING count(*) > 1)""")
    return "\nUNION\n".join(parts)


_TABLE_COLUMNS = {"abr_store": S.REGISTRY_STORE_COLUMNS, "site_store": S.WEB_STORE_COLUMNS,
                  "link_store": S.MATCH_STORE_COLUMNS}
_ABN_DIGITS = ("abn_digits", "NOT regexp_full_match(abn, '[0-9]{11}')")
_FLAG = ("flag", "match_flag NOT IN (0, 1)")

CHECK_CONSTRAINTS_SQL = "\nUNION\n".join([
    _checks_sql("abr_store", ["abn", "entity_name"], [_ABN_DIGITS, _FLAG], ["abn"]),
    _checks_sql("site_store", ["base_url", "domain", "web_key"], [_FLAG], ["domain", "web_key"]),
    _checks_sql("link_store", ["abn", "entity_name"],
                [_ABN_DIGITS, ("match_type", "match_type NOT IN ('exact', 'hybrid')"),
                 ("score", "match_score < 0 OR match_score > 1")], ["abn", "web_key"]),
])

STORE_SUMMARY_SQL = """
SELECT 'registry' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE match_flag = 1) AS matched,
       count(*) FILTER (WHERE match_flag IS DISTINCT FROM 1) AS unmatched FROM abr_store
UNION ALL
SELECT 'web', count(*), count(*) FILTER (WHERE match_flag = 1),
       count(*) FILTER (WHERE match_flag IS DISTINCT FROM 1) FROM site_store
UNION ALL
SELECT 'matches', count(*), NULL, NULL FROM link_store"""

MATCH_TYPE_DISTRIBUTION_SQL = "SELECT match_type, count(*) AS rows FROM link_store GROUP BY match_type"
