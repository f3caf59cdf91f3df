"""Workbook discovery, download and decoding, run on the executors.

* ``workbook_links``: every anchor on the downloaded index pages whose href ends
  in ``.xlsx`` or ``.xls``; site-relative links get the page's scheme and host.
* ``fetch_urls``: downloads each URL with a per-file timeout and records the
  bytes or the error; a failure affects only its own URL.
* ``decode_workbooks``: the first sheet of each ``.xlsx`` file as ordered rows of
  cell strings; files that cannot be read are reported, not dropped.

Each step is a ``mapInPandas`` over Arrow batches: pages, URLs and files are
spread over tasks by Spark and every task handles its rows independently, so
the work grows with the number of executors.  Only the per-file parsing is
Python (the standard library's HTML parser, ``zipfile`` and ``xml.etree``).
"""

from __future__ import annotations

import html.parser
import io
import re
import urllib.request
import zipfile
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import shared_dir, ship_package

WORKBOOK_SUFFIXES = (".xlsx", ".xls")

LINKS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("link_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)

FETCHED = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

DECODED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


class _Anchors(html.parser.HTMLParser):
    """Collects the href value of every <a> element, entities decoded."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href" and value is not None:
                    self.hrefs.append(value)


def page_links(page_url: str, page_html: str) -> list[str]:
    """Workbook links of one page, in page order, repeats kept."""
    parser = _Anchors()
    parser.feed(page_html or "")
    parser.close()
    parts = urlsplit(page_url or "")
    origin = f"{parts.scheme}://{parts.netloc}" if parts.scheme else ""
    out = []
    for href in parser.hrefs:
        if href.lower().endswith(WORKBOOK_SUFFIXES):
            out.append(origin + href if href.startswith("/") else href)
    return out


def _links_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, url, text in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            for n, link in enumerate(page_links(url, text), start=1):
                rows.append((page_id, n, link, link.rsplit("/", 1)[-1]))
        yield pd.DataFrame(rows, columns=LINKS.fieldNames())


def workbook_links(pages: DataFrame) -> DataFrame:
    """One row per qualifying anchor: page_id, link_no (1-based), url and file_name."""
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInPandas(_links_batches, LINKS)


# -- download -------------------------------------------------------------------------------

Transport = Callable[[str, float], bytes]


def http_get(url: str, timeout: float) -> bytes:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read()


def fetch_urls(urls: DataFrame, timeout: float = 60.0, transport: Transport = http_get) -> DataFrame:
    """Download every URL of column ``url``; each row records the bytes or the error.

    URLs are dealt over as many tasks as a shuffle has, and a task holds one file at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url in pdf["url"]:
                try:
                    row = (url, transport(url, timeout), None)
                except Exception as exc:  # any failure skips only this file
                    row = (url, None, f"{type(exc).__name__}: {exc}")
                yield pd.DataFrame([row], columns=FETCHED.fieldNames())

    spark = urls.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return urls.select("url").repartition(tasks).mapInPandas(run, FETCHED)


def recorded_downloads(urls: DataFrame, files: DataFrame) -> DataFrame:
    """``fetch_urls`` from a table of downloads (file_id, url, fetched_at, content): the newest of each URL."""
    newest = files.groupBy("url").agg(F.max_by("file_id", F.struct("fetched_at", "file_id")).alias("file_id"))
    found = urls.select("url").join(newest, "url", "left").join(files.select("file_id", "content"), "file_id", "left")
    error = F.when(F.col("file_id").isNull(), "no download of this URL").when(F.col("content").isNull(), "download failed")
    return found.select("url", "content", error.alias("error"))


# -- decoding ---------------------------------------------------------------------------------

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def first_sheet_rows(content: bytes, width: int = 11) -> list[tuple[int, list[str | None]]]:
    """Rows of the first worksheet of an .xlsx file as (0-based row index, cells).

    Shared strings, inline strings and numbers are returned as text; missing
    cells are None.  Rows have ``width`` cells at least, and more if the sheet does.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        first = workbook.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        sheet = ElementTree.fromstring(book.read(sheet_path))
    out = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        index = int(row.get("r")) - 1
        cells: list[str | None] = [None] * width
        for c in row.findall("m:c", _NS):
            match = _CELL_REF.match(c.get("r", ""))
            if not match:
                continue
            col = _column_index(match.group(1))
            if col >= len(cells):
                cells.extend([None] * (col + 1 - len(cells)))
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c)
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[col] = value
        out.append((index, cells))
    return out


def decode_workbooks(files: DataFrame, width: int = 11) -> DataFrame:
    """Decode ``(path, content)`` rows; an unreadable file gives one row with ``error`` set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    if content is None:
                        raise ValueError("no content")
                    for index, cells in first_sheet_rows(bytes(content), width):
                        rows.append((path, index, cells, None))
                except Exception as exc:  # report the file, keep going
                    rows.append((path, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=DECODED.fieldNames())

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(run, DECODED)


def read_workbook_files(spark, folder: str) -> DataFrame:
    """Workbook files under ``folder`` as (path, content), one row per file."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .filter(F.lower(F.col("path")).rlike(r"\.xlsx?$"))
        .select("path", "content")
    )


def sheets_from_pages(
    pages: DataFrame, timeout: float = 60.0, transport: Transport = http_get, files: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Index pages to decoded sheets: discover links, download each workbook once, decode it.

    With ``files`` the workbooks come from this table of earlier downloads.

    Returns ``(sheets, failures)``: sheets as ``(path, row_idx, cells, fetched_at)``
    with the workbook URL as path, and one row per URL that could not be
    downloaded or decoded, with the error.
    """
    links = workbook_links(pages.select("page_id", "url", "html"))
    fetched_at = pages.agg(F.max("fetched_at").alias("fetched_at"))
    shared_dir(pages.sparkSession)  # the downloads are kept there, so each URL is requested once
    urls = links.select("url").distinct()
    fetched = (fetch_urls(urls, timeout, transport) if files is None else recorded_downloads(urls, files)).checkpoint(eager=True)
    decoded = decode_workbooks(fetched.filter(F.col("error").isNull()).select(F.col("url").alias("path"), "content")).checkpoint(eager=True)
    failures = fetched.filter(F.col("error").isNotNull()).select("url", "error").unionByName(
        decoded.filter(F.col("error").isNotNull()).select(F.col("path").alias("url"), "error")
    )
    sheets = decoded.filter(F.col("error").isNull()).crossJoin(F.broadcast(fetched_at)).select(
        "path", "row_idx", "cells", "fetched_at"
    )
    return sheets, failures
