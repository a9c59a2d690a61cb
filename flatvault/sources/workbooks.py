"""Landing downloaded spreadsheets (XLSX) into the raw offer table.

Spark has no spreadsheet source, so files are listed with ``binaryFile`` and
each file's first sheet is decoded inside an executor task (``mapInPandas``),
which reads it from the shared folder piece by piece: cell values only, from shared strings, inline strings,
plain numbers and booleans; skipped cells are NULL. Files are spread over
tasks, so many downloads land in parallel. The first row is the header and is
dropped; columns are then named by position, and a wrong column count fails
the landing. The run id defaults to the file name and the load time to the
file's modification time; a caller may pass both.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote
from xml.etree import ElementTree as ET

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatvault.schema import OFFER_PAYLOAD

# The decoder runs in executor Python workers; ship this module's code with the
# task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
BATCH_ROWS = 2000  # decoded rows that a task holds at a time
READ_BYTES = 1 << 20  # bytes of a workbook that a task reads at a time
_REF = re.compile(r"([A-Z]+)([0-9]+)")

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("n_cells", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    with z.open("xl/sharedStrings.xml") as f:
        return [_text(node) for node in _elements(f, "si")]


def _elements(f: BinaryIO, name: str) -> Iterator[ET.Element]:
    """Each ``name`` element of a stream of markup; the tree built so far is dropped after each one."""
    parser = ET.iterparse(f, events=("start", "end"))
    open_nodes: list[ET.Element] = []
    for event, node in parser:
        if event == "start":
            open_nodes.append(node)
            continue
        open_nodes.pop()
        if node.tag == f"{{{_NS['m']}}}{name}":
            yield node
            if open_nodes:
                open_nodes[-1].clear()


def sheet_rows(workbook: bytes | BinaryIO) -> Iterator[list[str | None]]:
    """Cell values of the first sheet, row by row as the sheet is read, as text (NULL for empty cells)."""
    z = zipfile.ZipFile(io.BytesIO(workbook) if isinstance(workbook, bytes) else workbook)
    shared = _shared_strings(z)
    with z.open(_first_sheet(z)) as sheet:
        for row in _elements(sheet, "row"):
            values: dict[int, str | None] = {}
            for pos, c in enumerate(row.findall("m:c", _NS)):
                ref = c.get("r")
                col = _column_index(_REF.match(ref).group(1)) if ref else pos
                kind = c.get("t", "n")
                v = c.find("m:v", _NS)
                if kind == "s":
                    value = shared[int(v.text)] if v is not None else None
                elif kind == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    value = _text(is_) if is_ is not None else None
                elif kind == "b":
                    value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
                else:
                    value = None if v is None else v.text
                values[col] = value
            width = max(values) + 1 if values else 0
            yield [values.get(i) for i in range(width)]


def _decode(batches):
    columns = [f.name for f in CELLS_SCHEMA.fields]
    for pdf in batches:
        for path, mtime in zip(pdf["path"], pdf["modificationTime"]):
            # Spark lists plain paths, in which a percent sign stands for itself.
            system, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
            with io.BufferedReader(system.open_input_file(name), READ_BYTES) as workbook:
                numbered = enumerate(sheet_rows(workbook))
                while part := list(islice(numbered, BATCH_ROWS)):
                    yield pd.DataFrame([(path, mtime, i, len(cells), cells) for i, cells in part], columns=columns)


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the first sheet of each ``*.xlsx`` in ``folder`` (header row included, ``row_no`` 0)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select("path", "modificationTime").mapInPandas(_decode, CELLS_SCHEMA)


def land_workbooks(
    spark: SparkSession, folder: str, run_id: str | None = None, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Raw offer rows from the workbooks: 22 payload columns by position, stamped with run id and load time.

    A workbook whose header has more or fewer columns fails the landing, since every
    column after the difference would land under a wrong name. Rows may end early.
    """
    cells = read_workbook_cells(spark, folder)
    width, due = F.size("cells"), len(OFFER_PAYLOAD)
    fits = F.when(F.col("row_no") == 0, width == due).otherwise(width <= due)
    problem = F.concat(F.lit(f"workbook does not have {due} columns: "), F.col("path"))
    checked = cells.withColumn("cells", F.when(fits, F.col("cells")).otherwise(F.raise_error(problem)))
    # The header's cells are looked at as well, so that its check is never optimised away.
    checked = checked.where((F.col("row_no") > 0) & F.col("cells").isNotNull() | F.col("cells").isNull())
    stem = F.regexp_extract(F.col("path"), r"([^/]+)\.xlsx$", 1)
    run = F.lit(run_id) if run_id is not None else F.url_decode(stem)
    ts = F.lit(load_ts).cast("timestamp_ntz") if load_ts is not None else F.col("modificationTime").cast("timestamp_ntz")
    payload = [
        (F.get(F.col("cells"), i).try_cast("int") if c == "id_offer" else F.get(F.col("cells"), i)).alias(c)
        for i, c in enumerate(OFFER_PAYLOAD)
    ]
    return checked.select(run.alias("dataflow_id"), ts.alias("dataflow_dttm"), *payload)
