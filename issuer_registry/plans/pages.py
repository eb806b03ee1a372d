"""Refresh companies from their landed page where no payload is usable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.functions import vocab
from issuer_registry.functions.text import null_sentinels
from issuer_registry.operators import boards, linking, profiles
from issuer_registry.plans import holdings
from issuer_registry.plans.profiles import nest_board
from issuer_registry.runtime import cut_lineage
from issuer_registry.sources import html, stored

# Section of a page -> payload list of the same content, with the columns of its fields.
SECTION_LISTS = {
    "Shareholders": ("PemegangSaham", {"Nama": "name", "Kategori": "type", "Jumlah": "amount", "Persentase": "percentage"}),
    "Director": ("Direktur", {"Nama": "name", "Jabatan": "position", "Afiliasi": "affiliated"}),
    "Comissioners": ("Komisaris", {"Nama": "name", "Jabatan": "position", "Independen": "independent"}),
    "Audit Committee": ("KomiteAudit", {"Nama": "name", "Jabatan": "position"}),
}

PAGE_COLUMNS = ("company_name", "address", "email", "phone", "fax", "NPWP", "website", "register", "listing_board",
                "listing_date", "industry", "sub_industry", "sub_sector_id")


def page_fields(pages: DataFrame) -> DataFrame:
    """Typed profile columns of each page; null where the page has no readable value."""
    found = html.profile_fields(pages)
    day = F.try_to_timestamp("listing_date", F.lit("d MMM yyyy")).cast("date")
    typed = {c: null_sentinels(c, ("-", "0", "")) for c in profiles.CONTACT_FIELDS}
    typed |= {"listing_date": day, "sub_sector_id": vocab.sub_sector_id("subsector")}
    return found.select("symbol", *[typed.get(c, F.nullif(c, F.lit(""))).alias(c) for c in PAGE_COLUMNS])


def section_documents(pages: DataFrame) -> DataFrame:
    """The section tables of each page in the shape of a payload, so that they are cleaned alike."""
    rows = html.section_rows(pages)
    lists = []
    for title, (key, fields) in SECTION_LISTS.items():
        entry = F.when(F.col("section") == title, F.struct("pos", F.struct(*[F.col(c).alias(f) for f, c in fields.items()]).alias("e")))
        items = F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["e"])
        lists.append(F.when(F.size(items) > 0, items).alias(key))
    documents = rows.groupBy("symbol").agg(*lists)
    body = F.to_json(F.struct(*[key for key, _ in SECTION_LISTS.values()]))
    return documents.select("symbol", F.parse_json(body).alias("doc"))


def refresh_from_pages(pages: DataFrame, usable: DataFrame, latest_st: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """The next profile table and the symbols refreshed from their latest page.

    ``usable`` names the companies with a usable payload; their pages are left alone.  A
    page value replaces the stored one unless it is missing; companies that are not
    stored yet get a row.
    """
    scope = html.latest_pages(pages.join(usable.select("symbol"), "symbol", "left_anti").where("symbol is not null"))
    # Spark takes the stored symbols for much smaller than they are, and would gather them in the driver.
    scope, latest_st = cut_lineage(scope, "pages"), cut_lineage(latest_st, "pages-stored").hint("merge")
    docs, index = cut_lineage(section_documents(scope), "pages-sections"), linking.name_index(latest_st)
    best = holdings.name_matches(docs, index, linking.company_choices(latest_st))
    bad = holdings.quarantine(docs)
    patch = page_fields(scope)
    for part in (
        holdings.nest_holders(holdings.clean_holders_profile(docs, index, best)).join(bad.select("symbol"), "symbol", "left_anti"),
        nest_board(boards.clean_board(docs, "director"), "directors", "affiliated"),
        nest_board(boards.clean_board(docs, "commissioner"), "commissioners", "independent"),
        nest_board(boards.clean_board(docs, "audit"), "audit_committees", None),
    ):
        patch = patch.join(part, "symbol", "left")
    patch = patch.withColumn("updated_on", F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)).cast("timestamp"))
    missing = scope.select("symbol").join(latest_st, "symbol", "left_anti")
    table = profiles.patch_non_null(stored.conform(latest_st).unionByName(stored.conform(missing)), patch)
    return stored.conform(table), scope.select("symbol")
