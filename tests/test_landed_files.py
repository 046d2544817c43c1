"""Files as they land: missing columns, odd headers, exact text, replaced tables and half-written output. All rows are made up."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from smallarea.functions.ages import age_label_band
from smallarea.operators.graph import connected_components
from smallarea.operators.raking import rake
from smallarea.plans import census, crosswalk
from smallarea.sources.files import read_csv, write_csv
from smallarea.sources.tables import read_table
from smallarea.sources.workbook import decode_workbook


def test_missing_column_of_a_file_is_named(spark, tmp_out):
    spark.createDataFrame([("A1A 1A1", "1")], "postal_code string, area_id string").write.parquet(f"{tmp_out}/postal_codes.parquet")
    with pytest.raises(ValueError, match="zone_id"):
        crosswalk.run_crosswalk_job(read_table(spark, tmp_out, "postal_codes"), spark.createDataFrame([], "zone_id string"), f"{tmp_out}/out")


def test_missing_census_variable_is_named(spark, tmp_out):
    spark.createDataFrame([("1", 5)], "area_id string, v_100 long").write.parquet(f"{tmp_out}/census_profile.parquet")
    spark.createDataFrame([("1",)], "area_id string").write.parquet(f"{tmp_out}/requested_areas.parquet")
    catalog = "variable string, label string, sex string, age_lo int, age_hi int, unit string, requested boolean"
    spark.createDataFrame([("v_110", "x", None, None, None, "count", True)], catalog).write.parquet(f"{tmp_out}/census_variables.parquet")
    with pytest.raises(ValueError, match="v_110"):
        census.census_pull(spark, tmp_out)


def test_headers_are_cleaned_and_types_applied(spark, tmp_out):
    spark.createDataFrame([(7, "Z")], "`area_id` int, ` zone id ` string").write.parquet(f"{tmp_out}/postal_codes.parquet")
    assert [tuple(r) for r in read_table(spark, tmp_out, "postal_codes").select("area_id", "zone_id").collect()] == [("7", "Z")]


def test_csv_keeps_text_exactly(spark, tmp_out):
    rows = [("a1", 1), (" a1", 2), ("a1 ", 3), ("", 4), (None, 5), ("two\nlines", 6), ("a\rb", 7), ("a\r\nb\n", 8), ('say "x", y\\', 9), ('"', 10), ("\\", 11)]
    df = spark.createDataFrame(rows, "area_id string, n int")
    write_csv(df, f"{tmp_out}/t")
    assert {(r.area_id, r.n) for r in read_csv(spark, f"{tmp_out}/t", df.schema).collect()} == set(rows)


def test_replaced_catchment_is_seen(spark, tmp_out):
    spark.createDataFrame([("1", "A"), ("2", "B")], "area_id string, zone_id string").write.parquet(f"{tmp_out}/postal_codes.parquet")
    for zone in ("A", "B"):
        spark.createDataFrame([(zone,)], "zone_id string").write.mode("overwrite").parquet(f"{tmp_out}/catchment_zones.parquet")
        assert [r.area_id for r in crosswalk.catchment_areas(spark, tmp_out).collect()] == [{"A": "1", "B": "2"}[zone]]


def test_cells_without_references_keep_their_places():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="s" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="r1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main}><sheetData><row><c><v>1</v></c><c><v>2</v></c></row><row><c/><c><v>4</v></c></row></sheetData></worksheet>",
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    cells = [(c[3], c[4], c[5]) for c in decode_workbook("p", content.getvalue(), None)]
    assert cells == [(1, 1, "1"), (1, 2, "2"), (2, 2, "4")]


def test_age_text_is_compared_whole(spark):
    labels = spark.createDataFrame([("17",), ("17\n",)], "label string")
    assert [r[0] for r in labels.select(age_label_band("label")).collect()] == ["0-17", "17\n"]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert found.count() == 1501 and [r[0] for r in found.select("component").distinct().collect()] == [0]


def test_unfinished_raking_is_an_error(spark):
    cells = spark.createDataFrame(
        [("a", "r", "0-17", "F", "g", 1.0, 10.0, 15.0), ("a", "r", "0-17", "M", "h", 9.0, 10.0, 5.0), ("b", "r", "0-17", "F", "g", 1.0, 10.0, 15.0), ("b", "r", "0-17", "M", "h", 1.0, 10.0, 5.0)],
        "area_id string, region string, age_band string, sex string, group_key string, pop double, area_target double, control_pop double",
    )
    with pytest.raises(RuntimeError, match="misses its target"):
        rake(cells, max_rounds=2)
    assert rake(cells).max_error <= 1e-10
