"""Register XML: members of the bulk archives parsed into one text row per record.

Each member body is a ``Transfer`` document holding ``ABR`` records. Spark's
own XML reader (``from_xml``) parses every body on the executors against a
fixed schema in which every field is text, so codes such as postcode
``0800`` keep their leading zero. A body that is not well-formed XML (for
example a member cut off mid-text) lands in the corrupt-record column rather
than failing the task; jobs then either skip and list such members or stop
on the first one.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from bizlink.functions.text import blank_to_null
from bizlink.operators.frames import attach_single_row
from bizlink.session import cut_lineage

_log = logging.getLogger(__name__)

_ADDRESS = "struct<AddressDetails: struct<State: string, Postcode: string>>"

# Fields of one ABR record that the register uses.
RECORD_FIELDS = f"""
  ABN: struct<_VALUE: string, _status: string, _ABNStatusFromDate: string>,
  EntityType: struct<EntityTypeText: string, EntityTypeDescription: string>,
  MainEntity: struct<NonIndividualName: struct<NonIndividualNameText: string>,
                     BusinessAddress: {_ADDRESS}>,
  LegalEntity: struct<IndividualName: struct<GivenName: array<string>, FamilyName: string>,
                      BusinessAddress: {_ADDRESS}>"""

# Parsed shape of one member: the ABR records with the fields the register uses.
TRANSFER_SCHEMA = f"ABR array<struct<{RECORD_FIELDS}>>, _corrupt string"

# Parsed shape of one ABR element read straight from files (one row per record).
RECORD_SCHEMA = f"struct<{RECORD_FIELDS}, _corrupt: string>"

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}

RECORD_COLUMNS = ["archive", "member", "position", "abn", "entity_name", "entity_type",
                  "entity_status", "postcode", "state", "start_date"]


def is_xml_member(member="member") -> Column:
    """Member names ending in ``.xml`` in any case."""
    c = F.col(member) if isinstance(member, str) else member
    return F.lower(c).endswith(".xml")


def _content_after_root(body: str) -> Column:
    """True where more than comments, instructions and white space follows the root element.

    The parser stops at the end of the root and does not see such content.
    """
    plain = F.regexp_replace(body, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>", "")
    rest = F.get(F.split(plain, r"</Transfer\s*>|<Transfer(?:\s[^<>]*)?/>", 2), F.lit(1))
    return F.coalesce(rest.rlike(r"[^ \t\r\n]"), F.lit(False))


def parse_members(members: DataFrame) -> DataFrame:
    """XML members with their parsed records and a ``failed`` flag; other members are dropped.

    Output: ``archive, member, member_order, records (array), failed, xml_bytes``.
    """
    xml = members.where(is_xml_member("member"))
    parsed = F.from_xml("body", TRANSFER_SCHEMA, XML_OPTIONS)
    return (xml.select("archive", "member", "member_order",
                       F.octet_length("body").alias("xml_bytes"),
                       parsed.alias("_doc"), _content_after_root("body").alias("_more"))
               .select("archive", "member", "member_order", "xml_bytes",
                       F.col("_doc.ABR").alias("records"),
                       (F.col("_doc._corrupt").isNotNull() | F.col("_more")).alias("failed")))


def _text(c: Column) -> Column:
    return blank_to_null(c)


def _record_columns(rec: Column) -> list[Column]:
    """Register columns of one parsed ABR record, values trimmed and blanks null."""
    main, legal = rec["MainEntity"], rec["LegalEntity"]
    person = legal["IndividualName"]
    person_name = F.concat_ws(" ", _text(F.get(person["GivenName"], 0)), _text(person["FamilyName"]))
    return [
        _text(rec["ABN"]["_VALUE"]).alias("abn"),
        F.coalesce(_text(main["NonIndividualName"]["NonIndividualNameText"]),
                   _text(person_name)).alias("entity_name"),
        F.coalesce(_text(rec["EntityType"]["EntityTypeText"]),
                   _text(rec["EntityType"]["EntityTypeDescription"])).alias("entity_type"),
        _text(rec["ABN"]["_status"]).alias("entity_status"),
        F.coalesce(_text(main["BusinessAddress"]["AddressDetails"]["Postcode"]),
                   _text(legal["BusinessAddress"]["AddressDetails"]["Postcode"])).alias("postcode"),
        F.coalesce(_text(main["BusinessAddress"]["AddressDetails"]["State"]),
                   _text(legal["BusinessAddress"]["AddressDetails"]["State"])).alias("state"),
        _text(rec["ABN"]["_ABNStatusFromDate"]).alias("start_date"),
    ]


def _flatten(records: DataFrame) -> DataFrame:
    """One row per record of the parsed members, values trimmed and blanks null."""
    return (records.select("archive", "member", F.posexplode("records").alias("position", "rec"))
                   .select("archive", "member", F.col("position").cast("int").alias("position"),
                           *_record_columns(F.col("rec"))))


def extract_records(members: DataFrame, skip_bad: bool = False) -> DataFrame:
    """Flat text records of the XML members.

    By default the job fails on the first member that is not well-formed
    XML; with ``skip_bad`` such members give no rows (list them with
    :func:`failed_members`).
    """
    parsed = parse_members(members)
    if skip_bad:
        good = parsed.where(~F.col("failed"))
    else:
        stop = F.raise_error(F.concat(F.lit("register member is not well-formed XML: "),
                                      F.col("archive"), F.lit("/"), F.col("member")))
        good = parsed.where(F.when(F.col("failed"), stop).otherwise(F.lit(True)))
    return _flatten(good)


def records_and_failures(members: DataFrame) -> DataFrame:
    """Records of the well-formed members and one row for each malformed one, from a single parse.

    ``malformed`` tells them apart; such a row holds only archive and member.
    """
    records = F.when(~F.col("failed"), F.col("records"))
    rows = parse_members(members).select("archive", "member", F.col("failed").alias("malformed"),
                                         F.posexplode_outer(records).alias("position", "rec"))
    return (rows.where("malformed or position is not null")
                .select("archive", "member", F.col("position").cast("int").alias("position"),
                        *_record_columns(F.col("rec")), "malformed"))


def read_register_files(spark: SparkSession, paths: str | list[str], skip_bad: bool = False) -> DataFrame:
    """Flat text records of register XML files read where they are stored.

    Spark's XML source reads ``ABR`` elements as rows, streaming through each
    file, so a document is never held whole as one value (unlike a member
    body read from a table). ``archive`` is the folder holding the file, ``member`` its name and
    ``position`` the record's place in the file from 0, as for archive
    members. A malformed record stops the job, or with ``skip_bad`` gives no
    row.

    Positions come from each split's first row id and a running count over
    the splits of a file (one row per split), so they stay right wherever
    the source cuts a file into several splits, and numbering never gathers
    a file's rows in one task. The parsed rows are checkpointed first, which
    fixes their ids for both uses.
    """
    schema = DataType.fromDDL(RECORD_SCHEMA)
    raw = (spark.read.schema(schema).options(rowTag="ABR", **XML_OPTIONS).xml(paths)
                .select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_name").alias("member"),
                        F.col("_metadata.file_block_start").alias("_split")))
    if skip_bad:
        raw = raw.where(F.col("_corrupt").isNull())
    else:
        stop = F.raise_error(F.concat(F.lit("register file holds a malformed record: "), F.col("_file")))
        raw = raw.where(F.when(F.col("_corrupt").isNotNull(), stop).otherwise(F.lit(True)))
    rec = F.struct(*[F.col(c) for c in ("ABN", "EntityType", "MainEntity", "LegalEntity")])
    rows = cut_lineage(raw.select("_file", "member", "_split",
                                  F.monotonically_increasing_id().alias("_id"),
                                  *_record_columns(rec)))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (rows.groupBy("_file", "_split")
                  .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                  .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    archive = F.element_at(F.split(F.col("_file"), "/"), -2)
    return (rows.join(splits, ["_file", "_split"])
                .select(archive.alias("archive"), "member",
                        (F.col("_offset") + F.col("_id") - F.col("_first")).cast("int").alias("position"),
                        "abn", "entity_name", "entity_type", "entity_status", "postcode", "state",
                        "start_date"))


def failed_members(members: DataFrame) -> DataFrame:
    """``archive, member`` of every XML member whose body is not well-formed."""
    return parse_members(members).where(F.col("failed")).select("archive", "member")


def log_failed(failed: DataFrame, limit: int = 50) -> int:
    """Log the number of skipped members and up to ``limit`` of their names; returns the number."""
    n = failed.count()
    if n:
        names = [f"{r.archive}/{r.member}" for r in failed.limit(limit).collect()]
        _log.warning("skipped %d register members that are not well-formed XML: %s%s",
                     n, ", ".join(names), " ..." if n > limit else "")
    return n


def limit_per_member(records: DataFrame, n: int = 10_000) -> DataFrame:
    """At most the first ``n`` records of every member (by position); each member on its own."""
    return records.where(F.col("position") < int(n))


def archive_profile(members: DataFrame) -> DataFrame:
    """Per archive: XML and other members, sorted XML names, total and mean XML size in MiB."""
    xml = is_xml_member("member")
    size = F.when(xml, F.octet_length("body"))
    mib = 1024.0 * 1024.0
    return (members.groupBy("archive")
                   .agg(F.count_if(xml).alias("xml_members"),
                        F.count_if(~xml).alias("other_members"),
                        F.array_sort(F.collect_list(F.when(xml, F.col("member")))).alias("xml_names"),
                        F.sum(size).alias("_bytes"),
                        F.avg(size).alias("_mean"))
                   .select("archive", "xml_members", "other_members", "xml_names",
                           F.round(F.coalesce(F.col("_bytes"), F.lit(0)) / mib, 2).alias("total_xml_mib"),
                           F.round(F.col("_mean") / mib, 2).alias("mean_xml_mib")))


def ingest_summary(members: DataFrame) -> DataFrame:
    """One row: archives, XML members, members that failed to parse, and records read."""
    parsed = parse_members(members)
    archives = members.agg(F.count_distinct("archive").alias("archives"))
    counts = parsed.agg(
        F.count(F.lit(1)).alias("xml_members"),
        F.count_if(F.col("failed")).alias("failed_members"),
        F.coalesce(F.sum(F.when(~F.col("failed") & F.col("records").isNotNull(),
                                 F.size("records"))), F.lit(0)).cast("bigint")
         .alias("records"))
    return attach_single_row(archives, counts)
