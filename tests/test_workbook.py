"""Workbook ingest over small workbooks built here with zipfile; all cell contents are made up for the test."""

import json
import os
import tempfile
import zipfile

import pytest

from smallarea.__main__ import main
from smallarea.sources.workbook import CELL_SCHEMA, column_number, read_sheets, read_workbook_cells, sheet_table

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _workbook(path: str, sheets: dict[str, str], shared: list[str]) -> None:
    book = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1))
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{book}</sheets></workbook>")
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, body in enumerate(sheets.values(), start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")


PEOPLE = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t> Total Pop </t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><f>SUM(X1:X2)</f><v>40</v></c></row>'
    '<row r="3"><c r="A3" t="inlineStr"><is><t>r2</t></is></c><c r="B3"><v>7</v></c><c r="C3"><v>12.5</v></c></row>'
)
NOTES = '<row r="1"><c r="A1" t="s"><v>3</v></c></row>'


@pytest.fixture
def folder():
    d = tempfile.mkdtemp(prefix="run-books-", dir="/tmp")
    shared = ["area", "band", "r1", "note"]
    _workbook(os.path.join(d, "one.xlsx"), {"notes": NOTES, "people": PEOPLE}, shared)
    os.makedirs(os.path.join(d, "more"))
    _workbook(os.path.join(d, "more", "two.xlsm"), {"people": PEOPLE, "notes": NOTES}, shared)
    with open(os.path.join(d, "ignored.txt"), "w") as f:
        f.write("not a workbook")
    return d


def test_column_numbers():
    assert [column_number(c) for c in ("A", "Z", "AA", "AZ", "XFD")] == [1, 26, 27, 52, 16384]


def test_sheets_by_name_and_position(spark, folder):
    by_name = read_workbook_cells(spark, folder, ["people"]).toPandas()
    assert set(by_name["sheet"]) == {"people"}
    assert sorted(set(by_name["sheet_index"])) == [1, 2]
    by_position = read_workbook_cells(spark, folder, [1]).toPandas()
    assert sorted(set(zip(by_position["path"].map(os.path.basename), by_position["sheet"]))) == [
        ("one.xlsx", "notes"),
        ("two.xlsm", "people"),
    ]
    everything = read_workbook_cells(spark, folder).toPandas()
    assert len(everything) == 2 * (len(by_name) // 2 + 1)


def test_cell_values(spark, folder):
    cells = read_workbook_cells(spark, os.path.join(folder, "one.xlsx"), ["people"]).toPandas()
    got = {(r.row, r.col): r.value for r in cells.itertuples()}
    assert got == {
        (1, 1): "area",
        (1, 2): "band",
        (1, 3): " Total Pop ",
        (2, 1): "r1",
        (2, 3): "40",
        (3, 1): "r2",
        (3, 2): "7",
        (3, 3): "12.5",
    }


def test_sheet_table(spark, folder):
    table = sheet_table(read_workbook_cells(spark, folder, ["people"])).toPandas()
    assert list(table.columns) == ["path", "sheet", "row", "Total_Pop", "area", "band"]
    assert len(table) == 4
    first = table[(table["row"] == 2)].iloc[0]
    assert first["area"] == "r1" and first["band"] is None and first["Total_Pop"] == "40"


def test_repeated_and_missing_headers(spark):
    rows = [("p", "s", 1, 1, 1, " an id "), ("p", "s", 1, 1, 2, "n"), ("p", "s", 1, 1, 3, "n"), ("p", "s", 1, 2, 1, " 01"), ("p", "s", 1, 2, 3, "")]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    assert [tuple(r) for r in sheet_table(cells).select("an_id", "n", "n_2").collect()] == [(" 01", None, "")]
    with pytest.raises(ValueError, match="total"):
        sheet_table(cells, columns=["an_id", "total"])


def _rows(*rows):
    """Sheet rows of texts, from the first row on; an empty tuple is a row without cells."""
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(f'<row r="{i}">' + "".join(cell.format(v) for v in row) + "</row>" for i, row in enumerate(rows, 1))


@pytest.mark.parametrize(
    ("sheets", "problem"),
    [
        ({"links": _rows((), ("2", "B"))}, "links of .*second.xlsx lacks required column.*: id, zone"),
        ({"links": _rows(("id",), ("2",))}, "second.xlsx lacks required column.*: zone"),
        ({"other": _rows(("id", "zone"), ("2", "B"))}, "second.xlsx lacks the sheet"),
        ({"links": ""}, "second.xlsx lacks the sheet, or has nothing on it"),
    ],
    ids=["no header row", "no column", "no sheet", "empty sheet"],
)
def test_a_workbook_that_lacks_something_is_named(spark, tmp_out, sheets, problem):
    good = {"links": _rows(("id", "zone"), ("1", "A"))}
    _workbook(f"{tmp_out}/first.xlsx", good, [])
    assert [tuple(r) for r in read_sheets(spark, tmp_out, "links", ["id", "zone"]).collect()] == [("1", "A")]
    _workbook(f"{tmp_out}/second.xlsx", sheets, [])
    with pytest.raises(ValueError, match=problem):
        read_sheets(spark, tmp_out, "links", ["id", "zone"])


def test_index_job_from_files_on_the_command_line(spark, tmp_out, capsys):
    headers = ("DAUID", "households_dwellings_q_DA21", "material_resources_q_DA21", "age_labourforce_q_DA21", "racialized_NC_pop_q_DA21")
    books = {
        "postal": _rows(("DAuid", "FSA"), ("1", "A"), ("1", "A"), ("1", "B"), ("2", "B")),
        "index": _rows(headers, ("1", "1", "2", "3", "4"), ("2", "5", "5", "5", "5")),
    }
    for name, rows in books.items():
        os.makedirs(f"{tmp_out}/{name}")
        _workbook(f"{tmp_out}/{name}/book.xlsx", {"data": rows}, [])
    with open(f"{tmp_out}/population.csv", "w") as f:
        f.write("DA UID,Sum of Pop\n1,300\n2,50\n")
    folders = [word for name in books for word in (f"--{name}", f"{tmp_out}/{name}")]
    assert main(["index-files", *folders, "--population", f"{tmp_out}/population.csv", "--out", f"{tmp_out}/out"]) == 0
    written = spark.read.option("header", True).csv(json.loads(capsys.readouterr().out)["comparison"])
    allocated = {r.zone_id: r.q1_allocated_pct for r in written.where("dimension = 'instability'").collect()}
    assert {zone: round(float(pct), 6) for zone, pct in allocated.items()} == {"A": 100, "B": round(100 * 100 / 150, 6)}
