"""Round trips of the file readers and writers, with quotes, commas, line
breaks, empty strings and nulls."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from issuer_registry import jobs
from issuer_registry.plans import versions
from issuer_registry.plans.profiles import export_rows
from issuer_registry.sources import files, stored


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _odd_profiles(spark):
    """Two made-up profile rows whose text needs quoting, escaping and exact stakes."""
    schema = stored.profile_schema()
    holder = {"name": 'PT "Quoted", Tbk', "type": "More Than 5%", "share_amount": 21170843008.0,
              "share_percentage": 0.00004321, "symbol": None}
    rows = [
        {"symbol": "ODDA.JK", "company_name": 'Name, with "quotes"\nand a line break', "address": "",
         "email": None, "phone": "  padded  ", "listing_date": dt.date(2001, 2, 3), "sub_sector_id": 7,
         "shareholders": [holder, {**holder, "name": "Second", "share_percentage": 0.5, "symbol": "ODDB.JK"}],
         "directors": [{"name": "A, B", "position": "Director", "affiliated": None}], "commissioners": [],
         "audit_committees": None, "nologo": True, "yf_currency": -1, "wsj_format": 3, "current_source": None,
         "updated_on": dt.datetime(2026, 12, 31, 23, 59, 59, 123456), "alias": ["Old, Name"], "subsidiaries": None},
        {"symbol": "ODDB.JK"},
    ]
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return spark.createDataFrame(full, schema)


def test_profile_export_round_trip(spark, tables):
    original = stored.conform(jobs.latest_profiles(spark, tables["sf0.001"])).unionByName(_odd_profiles(spark))
    folder = tempfile.mkdtemp(prefix="registry-export-")
    path = versions.export_csv(export_rows(original), folder, "test")
    back = files.read_profiles_csv(spark, path)
    assert back.schema == stored.profile_schema()
    # The export writes null and empty text alike, as an empty cell.
    text_cols = [f.name for f in original.schema.fields if f.dataType.typeName() == "string"]
    expected = original.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text_cols else F.col(c)
                                 for c in original.columns])
    assert _rows(back) == _rows(expected)


def test_scan_profiles_sources(spark, tables):
    root = tables["sf0.001"]
    assert files.scan_profiles(spark).count() == 0
    table = files.scan_profiles(spark, parquet_path=f"{root}/company_profiles.parquet")
    assert table.columns == list(stored.PROFILE_COLUMNS)
    with pytest.raises(ValueError):
        files.scan_profiles(spark, parquet_path="a", csv_path="b")


def test_profile_csv_needs_every_column(spark):
    folder = tempfile.mkdtemp(prefix="registry-csv-")
    spark.createDataFrame([("ABCD.JK", "x")], "symbol string, company_name string").write.option("header", True).csv(
        f"{folder}/short")
    with pytest.raises(ValueError):
        files.read_profiles_csv(spark, f"{folder}/short")


def test_staging_csv_round_trip(spark, tables):
    staged_rows = jobs.stage_holdings(spark, tables["sf0.001"])
    # A made-up staging row whose cells carry quotes, commas and a line break.
    odd = spark.createDataFrame(
        [("ODDA.JK", '[{"name": "A \\"B\\", C\\nD", "share_amount": 1.0}]', None, "[]", dt.datetime(2027, 1, 1))],
        staged_rows.schema,
    )
    original = staged_rows.unionByName(odd)
    folder = tempfile.mkdtemp(prefix="registry-staging-")
    files.write_staging_csv(original, f"{folder}/staging")
    back = files.read_staging_csv(spark, f"{folder}/staging")
    assert _rows(back.select(*files.STAGING_COLUMNS)) == _rows(original.select(*files.STAGING_COLUMNS))


def test_control_lists(spark):
    folder = tempfile.mkdtemp(prefix="registry-lists-")
    failed = os.path.join(folder, "failed.json")
    exempt = os.path.join(folder, "exempt.json")
    # Made-up codes for the test.
    with open(failed, "w") as f:
        json.dump([{"ticker": "AAAA", "reason": "Failed after maximum attempts"},
                   {"ticker": "BBBB", "reason": "None value detected"}, {"ticker": None, "reason": "x"}], f, indent=2)
    with open(exempt, "w") as f:
        json.dump({"symbols": ["AAAA.JK", "CCCC.JK", "AAAA.JK"]}, f, indent=4)
    got = _rows(files.read_failure_list(spark, failed))
    assert got == [("AAAA", "Failed after maximum attempts"), ("BBBB", "None value detected")]
    assert _rows(files.read_exemption_list(spark, exempt)) == [("AAAA.JK",), ("CCCC.JK",)]
    assert files.read_exemption_list(spark, exempt).where(F.col("symbol").isNull()).count() == 0
