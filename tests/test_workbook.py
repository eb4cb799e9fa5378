"""The .xlsx reader on small hand-made workbooks."""

import zipfile

from tessera.operators import salary
from tessera.sources.workbook import read_workbooks
from tests.compare import spark_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
WS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def _book(path, sheet_xml, shared=None):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL_NS}><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {PKG}><Relationship Id="rId7" Type="{WS}" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>")
        if shared is not None:
            items = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")


def test_reads_first_sheet_of_every_file(spark, scratch):
    # Made-up salary sheets: shared and inline strings, numbers, a skipped cell.
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEFG"))
    shared = ["Register Value", "Player Name", "Salary in $", "Season Start", "Season End", "Team", "Full Team Name", "Ann Lee "]
    row2 = ('<c r="A2"><v>1</v></c><c r="B2" t="s"><v>7</v></c><c r="C2"><v>1500000</v></c>'
            '<c r="D2"><v>1990</v></c><c r="E2"><v>1991</v></c><c r="G2" t="inlineStr"><is><t>Kings</t></is></c>')
    row3 = '<c r="A3"><v>2</v></c><c r="B3" t="inlineStr"><is><t>Bo</t></is></c><c r="C3"><v>2.5E6</v></c><c r="E3"><v>1992</v></c>'
    _book(f"{scratch}/a.xlsx", f'<row r="1">{header}</row><row r="2">{row2}</row><row r="3">{row3}</row>', shared)
    _book(f"{scratch}/b.xlsx", f'<row r="1">{header}</row>', shared)
    raw = read_workbooks(spark, scratch, salary.WORKBOOK_HEADERS)
    rows = sorted(spark_rows(raw))
    assert rows == [
        ("a.xlsx", 2, "1", "Ann Lee ", "1500000", "1990", "1991", None, "Kings"),
        ("a.xlsx", 3, "2", "Bo", "2500000", None, "1992", None, None),
    ]
    accepted = spark_rows(salary.conform(raw.drop("sheet_row")))
    assert accepted == [("Ann Lee ", 1500000, 1990, 1991, None, "Kings", "a.xlsx")]
