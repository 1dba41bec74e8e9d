"""Register XML extraction against a plain XML parser, tolerant reads and bounded file output."""

from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from bizlink.plans import crawl_jobs as C
from bizlink.plans import ingest_jobs as J
from bizlink.sources import register_xml as X

WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def _t(node, path):
    el = node.find(path) if node is not None else None
    if el is None or el.text is None:
        return None
    v = el.text.strip(WS)
    return v or None


def _attr(node, path, name):
    el = node.find(path)
    if el is None or el.get(name) is None:
        return None
    return el.get(name).strip(WS) or None


def parse_with_elementtree(rows):
    """Expected records: one per ABR element of each well-formed .xml member."""
    out, failed = [], []
    for archive, member, body in rows:
        if not member.lower().endswith(".xml"):
            continue
        try:
            doc = ET.fromstring(body.encode("utf-8"))
        except ET.ParseError:
            failed.append((archive, member))
            continue
        for pos, abr in enumerate(doc.findall("ABR")):
            given = abr.findall("LegalEntity/IndividualName/GivenName")
            g = (given[0].text or "").strip(WS) or None if given else None
            f = _t(abr, "LegalEntity/IndividualName/FamilyName")
            person = " ".join(x for x in (g, f) if x) or None
            name = _t(abr, "MainEntity/NonIndividualName/NonIndividualNameText") or person
            etype = _t(abr, "EntityType/EntityTypeText") or _t(abr, "EntityType/EntityTypeDescription")
            post = (_t(abr, "MainEntity/BusinessAddress/AddressDetails/Postcode")
                    or _t(abr, "LegalEntity/BusinessAddress/AddressDetails/Postcode"))
            state = (_t(abr, "MainEntity/BusinessAddress/AddressDetails/State")
                     or _t(abr, "LegalEntity/BusinessAddress/AddressDetails/State"))
            out.append((archive, member, pos, _t(abr, "ABN"), name, etype,
                        _attr(abr, "ABN", "status"), post, state,
                        _attr(abr, "ABN", "ABNStatusFromDate")))
    return out, failed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extract_registry_matches_plain_parser(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/abr_xml.parquet")
            .select("archive", "member", "body").collect()]
    expected, failed = parse_with_elementtree(rows)
    got = [tuple(r) for r in J.extract_registry(spark, root).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sorted(tuple(r) for r in J.read_tolerant(spark, root).collect()) == sorted(failed)


def _members(spark):
    good = ('<?xml version="1.0"?><Transfer><ABR><ABN status="ACT" ABNStatusFromDate="20200101">'
            ' 12345678901 </ABN><EntityType><EntityTypeDescription>Trust</EntityTypeDescription>'
            '</EntityType><LegalEntity><IndividualName><GivenName>ANN</GivenName>'
            '<GivenName>MAY</GivenName><FamilyName>LEE</FamilyName></IndividualName>'
            '<BusinessAddress><AddressDetails><State>NT</State><Postcode>0800</Postcode>'
            '</AddressDetails></BusinessAddress></LegalEntity></ABR>'
            '<ABR><EntityType><EntityTypeText>Fish &amp; Chips</EntityTypeText></EntityType></ABR>'
            '</Transfer>')
    # Made-up members for the test: a member cut off mid-text and a plain-text note.
    cut = good[:150]
    rows = [("a.zip", "one.XML", 0, good), ("a.zip", "two.xml", 1, cut),
            ("a.zip", "notes.txt", 2, "not xml at all")]
    return spark.createDataFrame(rows, "archive string, member string, member_order int, body string")


def test_tolerant_read_and_default_failure(spark):
    members = _members(spark)
    recs = [tuple(r) for r in X.extract_records(members, skip_bad=True).collect()]
    assert recs == [
        ("a.zip", "one.XML", 0, "12345678901", "ANN LEE", "Trust", "ACT", "0800", "NT", "20200101"),
        ("a.zip", "one.XML", 1, None, None, "Fish & Chips", None, None, None, None)]
    assert [tuple(r) for r in X.failed_members(members).collect()] == [("a.zip", "two.xml")]
    with pytest.raises(Exception, match="not well-formed"):
        X.extract_records(members, skip_bad=False).collect()
    s = X.ingest_summary(members).first()
    assert (s.archives, s.xml_members, s.failed_members, s.records) == (1, 2, 1, 2)


def _root_with_index_folder(spark, data_dir, tmp_path, corrupt: bool) -> str:
    """A tables folder whose crawl index is a folder of files, one of them unreadable if asked."""
    src = os.path.join(data_dir, "sf0.001")
    root = tmp_path / ("corrupt" if corrupt else "clean")
    spark.read.parquet(os.path.join(src, "cc_index.parquet")).write.parquet(str(root / "cc_index"))
    spark.read.parquet(os.path.join(src, "cc_manifest.parquet")).write.parquet(str(root / "cc_manifest"))
    if corrupt:
        # made-up bytes standing in for a damaged index file
        (root / "cc_index" / "part-99999-damaged.snappy.parquet").write_bytes(b"PAR1 not parquet")
    return str(root)


def test_web_extraction_lands_bounded_files_and_reports_shards(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "extract")
    stored = J.run_web_extraction(spark, root, rows_per_file=50, out_root=out)
    expected = C.crawl_extract(spark, root)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))
    for f in glob.glob(os.path.join(out, "web_raw", "*.parquet")):
        assert 0 < pq.ParquetFile(f).metadata.num_rows <= 50
    report = spark.read.json(os.path.join(out, "reports", "shards")).first()
    assert report.rows == expected.count()
    assert report.shards_with_rows == expected.select("shard").distinct().count()
    assert report.shards_tried >= report.shards_with_rows


def test_web_extraction_fails_on_unreadable_shard_unless_told_to_skip(spark, data_dir, tmp_path):
    clean = _root_with_index_folder(spark, data_dir, tmp_path, corrupt=False)
    corrupt = _root_with_index_folder(spark, data_dir, tmp_path, corrupt=True)
    with pytest.raises(Exception):
        J.run_web_extraction(spark, corrupt, out_root=str(tmp_path / "fail")).count()
    skipped = J.run_web_extraction(spark, corrupt, skip_unreadable=True, out_root=str(tmp_path / "skip"))
    full = J.run_web_extraction(spark, clean, out_root=str(tmp_path / "full"))
    assert sorted(map(tuple, skipped.collect())) == sorted(map(tuple, full.collect()))


@pytest.mark.parametrize("split_bytes", [None, 4096])
def test_register_files_read_in_place_match_archive_members(spark, data_dir, tmp_path, split_bytes):
    table = pq.read_table(f"{data_dir}/sf0.01/abr_xml.parquet").to_pylist()
    members = spark.createDataFrame(table, "archive string, member string, member_order int, body string")
    good = {(r.archive, r.member) for r in X.parse_members(members).where("NOT failed").collect()}
    for row in table:
        if (row["archive"], row["member"]) in good:
            folder = tmp_path / row["archive"]
            folder.mkdir(exist_ok=True)
            (folder / row["member"]).write_text(row["body"], encoding="utf-8")
    expected = X.extract_records(members, skip_bad=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split_bytes:
            # Positions must not depend on the split size the session asks for.
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        got = X.read_register_files(spark, [str(tmp_path / a / m) for a, m in sorted(good)])
        rows = sorted(tuple(r) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == sorted(tuple(r) for r in expected.select(*X.RECORD_COLUMNS).collect())
    assert len(rows) > 0


def test_register_files_stop_on_malformed_record_unless_told_to_skip(spark, tmp_path):
    # A made-up register file whose second record is cut off mid-element.
    path = tmp_path / "cut.xml"
    path.write_text(
        "<Transfer><ABR><ABN status=\"ACT\">11111111111</ABN></ABR>"
        "<ABR><ABN status=\"ACT\">22222222222</ABN><EntityType><EntityTypeText>PRV</EntityTypeText>"
        "</ABR><ABR><ABN status=\"CAN\">33333333333</ABN></ABR></Transfer>", encoding="utf-8")
    kept = X.read_register_files(spark, str(path), skip_bad=True).collect()
    assert "11111111111" in {r.abn for r in kept}
    with pytest.raises(Exception, match="malformed record"):
        X.read_register_files(spark, str(path)).collect()
