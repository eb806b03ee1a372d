"""Landed HTML company pages: the profile field table and the section tables.

A page is read once by the standard library's HTML parser inside a vectorised
UDF, so nested elements, several classes and unclosed cells do not matter.  Its
cells come back as arrays of text, and everything after that is Spark columns.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from issuer_registry.functions.text import squeeze_ws, strip_ws

# Field labels of the profile table -> profile column.
FIELD_LABELS = {
    "Name": "company_name",
    "Office Address": "address",
    "Email Address": "email",
    "Phone": "phone",
    "Fax": "fax",
    "NPWP": "NPWP",
    "Website": "website",
    "Register": "register",
    "Listing Board": "listing_board",
    "Subsector": "subsector",
    "Listing Date": "listing_date",
    "Industry": "industry",
    "Sub-industry": "sub_industry",
}

# Section titles of the page, as the exchange spells them -> collection they fill.
SECTION_TITLES = {
    "Shareholders": "shareholders",
    "Director": "directors",
    "Comissioners": "commissioners",
    "Audit Committee": "audit_committees",
}

# Header of a section column -> output column.
SECTION_HEADERS = {
    "Name": "name",
    "Position": "position",
    "Summary": "amount",
    "Type": "type",
    "Percentage": "percentage",
    "Affiliated": "affiliated",
    "Independent": "independent",
}


class _Page(HTMLParser):
    """Cells of one company page.

    ``fields`` holds label and value of every ``td-name`` cell of the profile
    table; the value is null when another label follows first.  ``sections``
    maps a title to the header and body rows of the first table after it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.fields: list[list[str | None]] = []
        self.sections: dict[str, list[list[str]]] = {}
        self._divs: list[bool] = []
        self._text: list[str] | None = None
        self._kind = ""
        self._titles: list[str] = []
        self._tables: list[list[list[str]] | None] = []
        self._in_head = self._in_row = False
        self.feed(html)
        self.close()
        self._end_cell()

    def _end_cell(self) -> None:
        if self._text is None:
            return
        text, kind, self._text = "".join(self._text), self._kind, None
        if kind == "title":
            if text.strip() in SECTION_TITLES:
                self._titles.append(text.strip())
        elif kind == "label":
            self.fields.append([text, None])
        elif kind == "value":
            if self.fields and self.fields[-1][1] is None:
                self.fields[-1][1] = text
        elif kind == "th":
            self._tables[-1][0].append(text)
        elif kind == "td" and len(self._tables[-1]) > 1:
            self._tables[-1][-1].append(text)

    def _begin(self, kind: str) -> None:
        self._end_cell()
        self._kind, self._text = kind, []

    def handle_starttag(self, tag, attrs):
        classes = (dict(attrs).get("class") or "").split()
        if tag == "div":
            self._divs.append("bzg" in classes)
        elif tag == "h4":
            self._begin("title")
        elif tag == "table":
            wanted = [t for t in self._titles if t not in self.sections]
            rows = [[]] if wanted else None
            self.sections.update(dict.fromkeys(wanted, rows))
            self._titles = []
            self._tables.append(rows)
            self._in_head = False
        elif tag in ("thead", "tbody"):
            self._in_head = tag == "thead"
        elif tag == "tr" and self._tables and self._tables[-1] is not None:
            self._end_cell()
            if not self._in_head:
                self._tables[-1].append([])
        elif tag in ("td", "th"):
            if any(self._divs) and tag == "td" and ("td-name" in classes or "td-content" in classes):
                self._begin("label" if "td-name" in classes else "value")
            elif self._tables and self._tables[-1] is not None:
                self._begin(tag)
                # A header row outside a head element is no body row.
                if tag == "th" and len(self._tables[-1]) > 1 and not self._tables[-1][-1]:
                    self._tables[-1].pop()

    def handle_endtag(self, tag):
        if tag in ("td", "th", "h4", "tr", "table"):
            self._end_cell()
        if tag == "div" and self._divs:
            self._divs.pop()
        elif tag == "thead":
            self._in_head = False
        elif tag == "table" and self._tables:
            self._tables.pop()

    def handle_data(self, data):
        if self._text is not None:
            self._text.append(data)


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _page_fields(pages: pd.Series) -> pd.Series:
    """Label and value of each profile field of a page."""
    return pd.Series([_Page(p or "").fields for p in pages], dtype=object)


@F.pandas_udf(ArrayType(ArrayType(ArrayType(StringType()))))
def _page_sections(pages: pd.Series) -> pd.Series:
    """Each section of a page as its title, its header cells and its body rows."""
    return pd.Series([[[[title], *rows] for title, rows in _Page(p or "").sections.items()] for p in pages], dtype=object)


class _Listing(HTMLParser):
    """``codes``: first cell of every body row of the table with the id ``vgt-table``.

    Closing tags of rows and cells may be missing.  Rows of tables within its cells do not count.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.codes: list[str] = []
        self._depth = 0
        self._in_body = False
        self._cells = 0
        self._text: list[str] | None = None
        self.feed(html)
        self.close()
        self._end_cell()

    def _end_cell(self) -> None:
        if self._text is not None:
            self.codes.append("".join(self._text).strip())
            self._text = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self._depth or dict(attrs).get("id") == "vgt-table":
                self._depth += 1
        elif self._depth == 1 and tag in ("tbody", "thead", "tfoot", "tr", "td", "th"):
            self._end_cell()
            if tag == "tr":
                self._cells = 0
            elif tag in ("td", "th"):
                self._cells += tag == "td"
                if tag == "td" and self._cells == 1 and self._in_body:
                    self._text = []
            else:
                self._in_body = tag == "tbody"

    def handle_endtag(self, tag):
        if self._depth == 1 and tag in ("td", "tr", "tbody", "table"):
            self._end_cell()
            self._in_body = self._in_body and tag not in ("tbody", "table")
        if tag == "table" and self._depth:
            self._depth -= 1

    def handle_data(self, data):
        if self._text is not None:
            self._text.append(data)


@F.pandas_udf(ArrayType(StringType()))
def _listed_codes(pages: pd.Series) -> pd.Series:
    """Codes in the listed-company table of each page."""
    return pd.Series([_Listing(p or "").codes for p in pages], dtype=object)


def latest_pages(pages: DataFrame) -> DataFrame:
    """One page per symbol: the latest ``fetched_at``, then the highest ``page_id``."""
    best = pages.groupBy("symbol").agg(
        F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id")).alias("b")
    )
    return best.select("symbol", "b.page_id", "b.fetched_at", "b.html")


def profile_fields(pages: DataFrame, squeeze: bool = True) -> DataFrame:
    """Profile fields of each page: ``td-name`` labels paired with the next ``td-content``.

    Adds one column per entry of :data:`FIELD_LABELS`; a missing label gives
    null and a repeated label keeps its last value.  Values have their white
    space squeezed, or with ``squeeze=False`` only trimmed.
    """
    tidy = squeeze_ws if squeeze else strip_ws
    with_pairs = pages.select(*[c for c in pages.columns if c != "html"], _page_fields("html").alias("_cells"))
    with_pairs = with_pairs.withColumn("_pairs", F.transform(
        "_cells", lambda p: F.struct(squeeze_ws(p[0]).alias("l"), tidy(p[1]).alias("v"))))
    cols = [_last_value("_pairs", label).alias(col) for label, col in FIELD_LABELS.items()]
    has_name = F.exists("_pairs", lambda p: p["l"] == "Name")
    return with_pairs.select(*[c for c in pages.columns if c != "html"], *cols, has_name.alias("has_name"))


def _last_value(pairs: str, label: str) -> Column:
    """Value of the last pair whose label is ``label``; null when none."""
    return F.try_element_at(F.filter(pairs, lambda p: (p["l"] == F.lit(label)) & p["v"].isNotNull()), F.lit(-1))["v"]


def section_rows(pages: DataFrame) -> DataFrame:
    """One row per body row of each section table, keyed by its header cells.

    A missing section, or a section with a row shorter than its header, gives
    no rows.  Cell texts are decoded and trimmed, their inner white space kept
    as written.  ``section`` is the section title.  Columns: ``symbol``, ``section``, ``pos``, ``name``,
    ``position``, ``amount``, ``type``, ``percentage``, ``affiliated``, ``independent``.
    """
    found = pages.select("symbol", F.explode(_page_sections("html")).alias("s")).select(
        "symbol", F.col("s")[0][0].alias("section"), F.transform(F.col("s")[1], lambda h: strip_ws(h)).alias("headers"),
        F.slice("s", 3, F.size("s")).alias("rows"))
    complete = F.forall("rows", lambda cells: F.size(cells) >= F.size("headers"))
    rows = found.where(complete).select("symbol", "section", "headers", F.posexplode("rows").alias("pos", "cells"))

    def cell(header: str) -> Column:
        at = F.array_position("headers", F.lit(header)).cast("int")
        return F.when(at > 0, strip_ws(F.get("cells", at - 1)))

    return rows.select("symbol", "section", F.col("pos").cast("int").alias("pos"),
                       *[cell(header).alias(col) for header, col in SECTION_HEADERS.items()])


def listing_symbols(pages: DataFrame, suffix: str = ".JK") -> DataFrame:
    """Listed symbols of each snapshot: ``snapshot_date`` and ``symbol``, each once.

    A symbol is the first cell of a body row of the table with the id ``vgt-table``;
    other tables, rows without a cell and empty cells give nothing.
    """
    codes = pages.select("snapshot_date", F.explode(_listed_codes("html")).alias("code"))
    return codes.where("code <> ''").select("snapshot_date", F.concat("code", F.lit(suffix)).alias("symbol")).distinct()


# Ship this module's UDF bodies by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
