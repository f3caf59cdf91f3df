"""Sinks and sources: warehouse snapshots, delimited round trips, raw JSON landing, links and workbooks."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from quayside.operators import workbooks
from quayside.plans import export_runs
from quayside.schemas import EVENT_FEED
from quayside.sources import delimited
from quayside.sources.warehouse import Warehouse

UTC = dt.timezone.utc


def test_snapshot_replacement_keeps_other_dates_and_empties_its_own(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    wh.replace_snapshot("t", rows, "2024-10-30T00:00:00Z")
    wh.replace_snapshot("t", rows.limit(1), "2024-10-31T00:00:00Z")
    wh.replace_snapshot("t", rows.limit(0), "2024-10-31T00:00:00Z")
    assert wh.read_snapshot("t", "2024-10-31T00:00:00Z", rows.schema).count() == 0
    assert wh.read_snapshot("t", "2024-10-30T00:00:00Z", rows.schema).count() == 2


def test_versions_are_read_only_when_committed(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    df = spark.createDataFrame([(1,)], "x int")
    wh.commit_version("f", df)
    wh.commit_version("f", df.union(df))
    (tmp_path / "f" / "version=000003").mkdir()  # an unfinished write has no _SUCCESS marker
    assert wh.versions("f") == [1, 2]
    assert wh.read_version("f", df.schema).count() == 2


def test_delimited_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up text values chosen to stress quoting.
    values = ['plain', 'comma, inside', 'quote " inside', 'line\nbreak', ' padded ', '', None, 'Ålesund ÆØÅ', 'back\\slash']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    path = str(tmp_path / "out.csv")
    delimited.write_delimited(df, path)
    back = delimited.read_delimited(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.i) == sorted(df.collect(), key=lambda r: r.i)
    # With every value quoted NULL and '' are written alike, so that copy holds text only.
    text = df.filter("s IS NOT NULL")
    delimited.write_delimited(text, str(tmp_path / "quoted.csv"), quote_all=True)
    assert sorted(delimited.read_delimited(spark, str(tmp_path / "quoted.csv"), df.schema).collect()) == sorted(
        text.collect()
    )


def test_single_file_sink_writes_exactly_one_file(spark, tmp_path):
    df = spark.range(10).repartition(4)
    target = tmp_path / "report.csv"
    delimited.write_single_csv(df, str(target))
    assert target.is_file()
    # The local file system keeps a checksum file beside each file it writes.
    assert [p.name for p in tmp_path.iterdir() if not p.name.endswith(".crc")] == ["report.csv"]


def test_links_are_found_resolved_and_kept_in_order():
    # A made-up index page with the link forms seen on such pages.
    page = """<html><body>
      <a href='/files/ukestat-a-uke-01.xlsx'>one</a>
      <A HREF="https://cdn.example.org/ukestat-b-uke-02.XLS">two</A>
      <a href="ukestat-c-uke-03.xlsx?v=2">query string</a>
      <a href="/files/report.pdf">pdf</a>
      <a href="/files/a&amp;b-uke-04.xlsx">entity</a>
      <a href='/files/ukestat-a-uke-01.xlsx'>again</a>
      <a href="ukestat-d-uke-05.xlsx">bare</a>
    </body></html>"""
    links = workbooks.page_links("https://stats.example.org/eksport/ukestatistikk/x", page)
    assert links == [
        "https://stats.example.org/files/ukestat-a-uke-01.xlsx",
        "https://cdn.example.org/ukestat-b-uke-02.XLS",
        "https://stats.example.org/files/a&b-uke-04.xlsx",
        "https://stats.example.org/files/ukestat-a-uke-01.xlsx",
        "ukestat-d-uke-05.xlsx",
    ]


def _xlsx(sheet_xml: str, shared: list[str]) -> bytes:
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">' + "".join(
            f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{ns}"><sheetData>{sheet_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_decoding_handles_gaps_and_string_kinds(spark):
    sheet = (
        '<row r="2"><c r="C2" t="s"><v>0</v></c><c r="D2"><v>12.5</v></c>'
        '<c r="E2" t="inlineStr"><is><t>x</t></is></c><c r="M2"><v>9</v></c></row>'
        '<row r="5"><c r="A5" t="s"><v>1</v></c></row>'
    )
    files = spark.createDataFrame(
        [("good.xlsx", _xlsx(sheet, ["TOTALT", "Norge"])), ("bad.xls", b"\xd0\xcf\x11\xe0 legacy")],
        "path string, content binary",
    )
    rows = {(r.path, r.row_idx): r for r in workbooks.decode_workbooks(files).collect()}
    assert rows[("good.xlsx", 1)].cells[2:5] == ["TOTALT", "12.5", "x"]
    assert len(rows[("good.xlsx", 1)].cells) == 13 and rows[("good.xlsx", 1)].cells[12] == "9"
    assert rows[("good.xlsx", 4)].cells[0] == "Norge"
    assert rows[("bad.xls", None)].error is not None


def test_every_workbook_file_gets_an_outcome(spark, tmp_path):
    """Made-up files: two good ones with one URL, one without week, a failed, an empty and a cut-off one."""
    market = lambda row, name, now, before: f'<row r="{row}"><c r="C{row}" t="inlineStr"><is><t>{name}</t></is></c><c r="D{row}"><v>{now}</v></c><c r="F{row}"><v>{before}</v></c></row>'
    book = lambda shift: _xlsx("".join(market(row + shift, *values) for row, values in enumerate([("TOTALT", 9, 9), ("Norge", "1.005", 2), ("Sverige", 3, "x")], 1)), [])
    url = "https://example.org/ukestat-sild-og-makrell-uke-7.xlsx"
    rows = [(1, url, book(0)), (2, url, book(5)), (3, "https://example.org/sild-og-makrell.xlsx", book(0)), (4, url, None), (5, url, b""), (6, url, book(0)[:300])]
    files = spark.createDataFrame(rows, "file_id long, url string, content binary")
    files.selectExpr("*", "timestamp'2024-12-01' AS fetched_at").write.parquet(f"{tmp_path}/workbook_files.parquet")
    found = {row.file_id: row for row in export_runs.workbook_import(spark, str(tmp_path)).collect()}
    assert [found[i].outcome for i in range(1, 7)] == ["loaded", "loaded", "skipped", "failed", "unreadable", "unreadable"]
    for i in (1, 2):
        assert (found[i].Week, found[i].Category, found[i].market_rows, str(found[i].Total_Volume), str(found[i].Previous_Year_Volume)) == (7, "sild_og_makrell", 2, "4.01", "2.00")
    assert all(found[i].market_rows == found[i].Total_Volume == 0 for i in range(3, 7)) and found[3].Week is None and found[4].Week == 7
