"""Ingest jobs: register archives into flat records, and landing extracts as files.

Jobs that land files write them under a fresh folder of the cluster's shared
storage (``spark.checkpoint.dir``) and return what reading that folder back
gives, so the result shows exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink import config
from bizlink.operators import reports
from bizlink.operators.cleaning import choose_shards, clean_registry, extract_web
from bizlink.operators.frames import attach_single_row
from bizlink.plans.crawl_jobs import crawl_extract
from bizlink.plans.sql_common import REGISTRY_CHECKED_CTE, REGISTRY_CLEAN_CTE
from bizlink.session import new_output_dir
from bizlink.sinks import files
from bizlink.sources import register_xml as X
from bizlink.sources.tables import read_table

SAMPLE_COLUMNS = ["abn", "entity_name", "entity_type", "entity_status", "state", "postcode",
                  "registry_key"]
REPORT_COLUMNS = ["total_rows", "distinct_abns", "active", "cancelled", "earliest", "latest"]


# ---- register archives ----------------------------------------------------------------------

def land_register(members: DataFrame, path: str, rows_per_file: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Records and malformed members (archive, member) of the register archives, as landed under ``path``.

    Every member is parsed once: records and failures go into folders of
    their own in the same write, and whoever counts or lists them later reads
    only those files.
    """
    rows = X.records_and_failures(members)
    files.write_batched(rows, path, rows_per_file, partition_by=["malformed"])
    stored = members.sparkSession.read.schema(rows.schema).parquet(path)
    return (stored.where(~F.col("malformed")).select(*X.RECORD_COLUMNS),
            stored.where("malformed").select("archive", "member"))


def extract_registry(spark: SparkSession, root: str, rows_per_file: int = 100_000) -> DataFrame:
    """Every record of the well-formed XML members as flat text, landed in bounded files.

    Members that are not well-formed are skipped and logged (see
    :func:`read_tolerant` for their list).
    """
    out = new_output_dir(spark, "registry_raw")
    records, failed = land_register(read_table(spark, root, "abr_xml"), out, rows_per_file)
    X.log_failed(failed)
    return records


def read_tolerant(spark: SparkSession, root: str, skip_bad: bool = True) -> DataFrame:
    """Members ending in ``.xml`` whose body is not well-formed XML, each logged.

    Without ``skip_bad`` the read fails on the first such member instead.
    """
    members = read_table(spark, root, "abr_xml")
    if not skip_bad:
        X.extract_records(members, skip_bad=False).count()
    failed = X.failed_members(members)
    X.log_failed(failed)
    return failed


def limit_per_source(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """At most the first ``n`` records of every register member."""
    records = X.extract_records(read_table(spark, root, "abr_xml"), skip_bad=True)
    return X.limit_per_member(records, n).select("archive", "member", "position", "abn",
                                                 "entity_name")


def archive_profile(spark: SparkSession, root: str) -> DataFrame:
    """XML and other members of each archive and the size of its XML."""
    return X.archive_profile(read_table(spark, root, "abr_xml"))


ARCHIVE_PROFILE_SQL = """
SELECT archive,
       count(*) FILTER (WHERE lower(member) LIKE '%.xml') AS xml_members,
       count(*) FILTER (WHERE lower(member) NOT LIKE '%.xml') AS other_members,
       coalesce(list_sort(list(member) FILTER (WHERE lower(member) LIKE '%.xml')), []) AS xml_names,
       round(coalesce(sum(strlen(body)) FILTER (WHERE lower(member) LIKE '%.xml'), 0)
             / 1048576.0, 2) AS total_xml_mib,
       round(avg(strlen(body)) FILTER (WHERE lower(member) LIKE '%.xml') / 1048576.0, 2)
         AS mean_xml_mib
FROM abr_xml GROUP BY archive"""


def registry_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Archives, XML members, members that failed to parse and records read."""
    return X.ingest_summary(read_table(spark, root, "abr_xml"))


# ---- crawl index ----------------------------------------------------------------------------

def run_web_extraction(spark: SparkSession, root: str, crawl: str = config.DEFAULT_CRAWL,
                       tlds=config.DEFAULT_TLDS, max_shards: int = config.DEFAULT_MAX_SHARDS,
                       rows_per_file: int = 100_000, skip_unreadable: bool = False,
                       out_root: str | None = None) -> DataFrame:
    """The crawl's extraction stage: first HTML page per shard and domain, landed and reported.

    Reads the index rows of the shards listed first in the crawl's manifest;
    an unreadable index file fails the run unless ``skip_unreadable`` is set.
    The extract is landed as ``web_raw`` in Parquet files of at most
    ``rows_per_file`` rows, and a JSON report gives the shards tried, the
    shards that gave rows and the rows extracted. Returns ``web_raw`` as
    stored.
    """
    out_root = out_root or new_output_dir(spark, "web_extraction")
    index = read_table(spark, root, "cc_index", skip_unreadable=skip_unreadable)
    manifest = read_table(spark, root, "cc_manifest")
    extract = extract_web(index, manifest, crawl, tlds, max_shards)
    files.write_batched(extract, f"{out_root}/web_raw", rows_per_file)
    stored = spark.read.parquet(f"{out_root}/web_raw").select(*extract.columns)
    tried = choose_shards(manifest, crawl, max_shards).agg(F.count(F.lit(1)).alias("shards_tried"))
    got = stored.agg(F.count_distinct("shard").alias("shards_with_rows"),
                     F.count(F.lit(1)).alias("rows"))
    files.write_report_json(attach_single_row(tried, got), f"{out_root}/reports/shards")
    return stored


# ---- landing files --------------------------------------------------------------------------

def write_batched(spark: SparkSession, root: str, rows_per_file: int = 10_000) -> DataFrame:
    """The crawl extract landed as snappy Parquet files of at most ``rows_per_file`` rows."""
    out = new_output_dir(spark, "crawl_extract")
    files.write_batched(crawl_extract(spark, root), out, rows_per_file)
    return spark.read.parquet(out).select("shard", "url_host_registered_domain", "url", "index")


def write_snapshot(spark: SparkSession, root: str, run_id: str | None = None,
                   out_root: str | None = None) -> DataFrame:
    """Each snapshot of the register cleaned on its own and stored under its date and run id.

    Returns the rows stored per date, read back from the store.
    """
    out_root = out_root or new_output_dir(spark, "registry_snapshots")
    run_id = run_id or config.DEFAULT_RUN_TS.strftime("%Y%m%dT%H%M%S")
    clean = clean_registry(read_table(spark, root, "abr_entries"), per=("run_date",))
    files.write_snapshot(clean, out_root, run_id)
    stored = files.read_snapshots(spark, out_root).where(F.col("run_id") == run_id)
    return stored.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))


WRITE_SNAPSHOT_SQL = f"""
WITH {REGISTRY_CHECKED_CTE}
SELECT run_date, count(DISTINCT abn) AS rows
FROM registry_checked WHERE rejected_by IS NULL GROUP BY run_date"""


def write_sample_csv(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` clean businesses with the smallest abn, as one CSV file with a header."""
    out = new_output_dir(spark, "registry_sample")
    clean = clean_registry(read_table(spark, root, "abr_entries")).select(*SAMPLE_COLUMNS)
    files.write_sample_csv(clean, out, n)
    schema = ", ".join(f"{c} string" for c in SAMPLE_COLUMNS)
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
                 .csv(out))


WRITE_SAMPLE_CSV_SQL = f"""
WITH {REGISTRY_CLEAN_CTE}
SELECT {", ".join(SAMPLE_COLUMNS)} FROM registry_clean ORDER BY abn LIMIT 10"""


def write_report_json(spark: SparkSession, root: str) -> DataFrame:
    """The register summary stored as one JSON object, read back."""
    out = new_output_dir(spark, "registry_report")
    summary = reports.registry_summary(clean_registry(read_table(spark, root, "abr_entries")))
    files.write_report_json(summary, out)
    schema = ("total_rows bigint, distinct_abns bigint, active bigint, cancelled bigint,"
              " public bigint, private bigint, earliest string, latest string")
    return spark.read.schema(schema).json(out).select(*REPORT_COLUMNS)


WRITE_REPORT_JSON_SQL = f"""
WITH {REGISTRY_CLEAN_CTE}
SELECT count(*) AS total_rows, count(DISTINCT abn) AS distinct_abns,
       count(*) FILTER (WHERE entity_status = 'Active') AS active,
       count(*) FILTER (WHERE entity_status = 'Cancelled') AS cancelled,
       strftime(min(start_date), '%Y-%m-%d') AS earliest,
       strftime(max(start_date), '%Y-%m-%d') AS latest
FROM registry_clean"""
