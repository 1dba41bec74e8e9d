"""Reading the register, crawl and store tables.

Tables are Parquet folders or files under one root, named after the table.
Reads go through ``spark.read.parquet`` so that column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CRAWL_INDEX_SCHEMA = ("url string, url_host_registered_domain string, url_host_tld string, content_mime_detected string, "
                      "fetch_status int, fetch_time timestamp_ntz, crawl string, shard int")

# Tables this library reads, with the columns it relies on.
TABLE_COLUMNS = {
    "abr_entries": ["abn", "entity_name", "entity_type", "entity_status", "postcode", "state",
                    "start_date", "source_file", "source_order", "run_date", "extracted_at"],
    "abr_xml": ["archive", "member", "member_order", "body"],
    "cc_index": ["url", "url_host_registered_domain", "url_host_tld", "content_mime_detected",
                 "fetch_status", "fetch_time", "crawl", "shard"],
    "cc_manifest": ["crawl", "line_no", "path"],
    "name_vectors": ["name", "model", "vector"],
    "abr_store": ["id", "abn", "entity_name", "entity_type", "entity_status", "postcode", "state",
                  "start_date", "address", "match_flag", "created_at", "updated_at"],
    "site_store": ["id", "base_url", "domain", "web_key", "extracted_index", "match_flag",
                   "created_at", "updated_at"],
    "link_store": ["id", "abn", "entity_name", "entity_type", "entity_status", "postcode", "state",
                   "start_date", "address", "base_url", "domain", "web_key", "match_type",
                   "match_score", "created_at", "updated_at"],
    "link_truth": ["abn", "domain", "is_match", "labeler", "labeled_at"],
}


def path_exists(path: str) -> bool:
    """Whether a file or folder is there. Spark's own file system looks, so any store that Spark reads will do."""
    context = SparkSession.active().sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(context._jsc.hadoopConfiguration()).exists(found)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    path = f"{root.rstrip('/')}/{name}"
    return f"{path}.parquet" if path_exists(f"{path}.parquet") else path


def read_table(spark: SparkSession, root: str, name: str, skip_unreadable: bool = False) -> DataFrame:
    """Read one table of the root folder, with its columns in their documented order.

    An unreadable or vanished file fails the read, unless ``skip_unreadable``
    is set: then Spark skips such files (and logs each) and reads the rest.
    """
    reader = spark.read
    if skip_unreadable:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    df = reader.parquet(table_path(root, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def read_parquet_set(spark: SparkSession, paths: list[str], schema: str, first_only: bool = False) -> DataFrame:
    """Parquet files whose columns differ in order, type or presence, as one table of the given schema.

    ``paths`` are files or folders. Columns are matched by name and cast to the
    declared type, where a value that doesn't fit stops the job; a column that
    a file lacks is null there, and further columns are left out. Files of the
    same columns are read by one scan, so there are as many scans as kinds of
    file. No files is an error; ``first_only`` reads just the first file.
    """
    files = [f for path in paths for f in sorted(spark.read.schema(schema).parquet(path).inputFiles())]
    if not files:
        raise FileNotFoundError("no input files")
    if first_only:
        files = files[:1]
    # Only footers are read here; most of the time goes into waiting for the store.
    with ThreadPoolExecutor(16) as pool:
        kinds = list(pool.map(lambda f: spark.read.parquet(f).schema, files))
    alike: dict[str, list[str]] = {}
    for file, kind in zip(files, kinds, strict=True):
        alike.setdefault(kind.json(), []).append(file)
    wanted = StructType.fromDDL(schema)
    tables = []
    for some in alike.values():
        table = spark.read.parquet(*some)
        tables.append(table.select(*[
            (F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in wanted]))
    return reduce(DataFrame.unionAll, tables)
