"""Landed company-profile payloads: parsing, status and the latest usable fetch.

Each body is parsed once into a ``VARIANT``.  Key presence, the JSON-object test
and typed extraction of the nested lists all read that one parse.  The latest
usable payload per company is chosen with a ``max_by`` aggregate, which is
partially aggregated before the shuffle, so a company fetched very often costs
one row per task rather than one oversized group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuer_registry.functions.text import strip_ws, with_suffix

BOARD_KEYS = ("Direktur", "Komisaris", "KomiteAudit")

# Typed shapes of the nested lists.  Every scalar is read as text so that JSON
# numbers, booleans and strings are accepted alike and parsed by column rules.
HOLDER_TYPE = "array<struct<Nama string, Kategori string, Jumlah string, Persentase string, Pengendali string>>"
DIRECTOR_TYPE = "array<struct<Nama string, Jabatan string, Afiliasi string>>"
COMMISSIONER_TYPE = "array<struct<Nama string, Jabatan string, Independen string>>"
AUDIT_TYPE = "array<struct<Nama string, Jabatan string>>"
SUBSIDIARY_TYPE = (
    "array<struct<Nama string, BidangUsaha string, JumlahAset string, Lokasi string, MataUang string, "
    "Persentase string, Satuan string, StatusOperasi string, TahunKomersil string>>"
)
PROFILES_TYPE = "array<map<string,string>>"

LIST_TYPES = {
    "PemegangSaham": HOLDER_TYPE,
    "Direktur": DIRECTOR_TYPE,
    "Komisaris": COMMISSIONER_TYPE,
    "KomiteAudit": AUDIT_TYPE,
    "AnakPerusahaan": SUBSIDIARY_TYPE,
    "Profiles": PROFILES_TYPE,
}


def has_key(doc: Column, key: str) -> Column:
    """True when the JSON object has ``key``, even with a null value."""
    return F.try_variant_get(doc, f"$.{key}", "variant").isNotNull()


def get_list(doc: Column, key: str) -> Column:
    """The list under ``key`` with its typed shape; null when absent or not a list."""
    return F.try_variant_get(doc, f"$.{key}", LIST_TYPES[key])


def result_count(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.ResultCount", "double")


def is_object(doc: Column) -> Column:
    return F.schema_of_variant(doc).startswith("OBJECT")


# A variant drops the trailing zeros of a number, but 1500.000 can mean one and a half
# million here.  So asset values are quoted, and read as the text they were written as.
_BARE_ASSETS = r'"JumlahAset"(\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def parse(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``is_object``, ``result_count`` and ``has_boards``.

    An object may repeat a key; its last value counts.  The session setting for that is
    turned on here, as Spark rejects such objects by default.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.regexp_replace("body", _BARE_ASSETS, r'"JumlahAset"$1"$2"')
    out = payloads.withColumn("doc", F.try_parse_json(body))
    return (
        out.withColumn("is_object", F.coalesce(is_object(F.col("doc")), F.lit(False)))
        .withColumn("result_count", F.when(F.col("is_object"), result_count(F.col("doc"))))
        .withColumn("has_boards", F.col("is_object") & _all([has_key(F.col("doc"), k) for k in BOARD_KEYS]))
    )


def _all(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def usable() -> Column:
    """A fetch usable for a refresh: status 200, JSON object, ResultCount > 0, board keys present."""
    return (F.col("http_status") == 200) & (F.col("result_count") > 0) & F.col("has_boards")


def _status_columns(payloads: DataFrame) -> DataFrame:
    """Per landed row: ``payload_id``, ``symbol`` (with suffix), ``status`` and ``has_profile``."""
    p = parse(payloads)
    n_profiles = F.array_size(F.when(F.col("is_object"), get_list(F.col("doc"), "Profiles")))
    status = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("body").isNull() | (strip_ws("body") == ""), F.lit("empty"))
        .when(~F.col("is_object"), F.lit("malformed"))
        .when(F.coalesce(F.col("result_count") <= 0, F.lit(True)), F.lit("no_result"))
        .when(~F.col("has_boards"), F.lit("missing_board"))
        .otherwise(F.lit("ok"))
    )
    return p.select(
        "payload_id",
        with_suffix("symbol").alias("symbol"),
        status.alias("status"),
        F.coalesce(n_profiles > 0, F.lit(False)).alias("has_profile"),
        "body",
    )


def parse_status(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id`` with the first failure that applies, or ``ok``.

    Columns: ``payload_id``, ``symbol`` (with suffix), ``status`` and
    ``has_profile``.  Each landed row is classified where it is read; rows
    landed twice under one ``payload_id`` are copies, so only the small status
    columns are shuffled to drop the repeats, never the bodies.
    """
    rows = _status_columns(payloads).drop("body")
    return rows.groupBy("payload_id").agg(
        F.first("symbol").alias("symbol"),
        F.first("status").alias("status"),
        F.first("has_profile").alias("has_profile"),
    )


def failed_payloads(payloads: DataFrame) -> DataFrame:
    """Landed payloads that are not usable, one row per ``payload_id``, with
    the raw ``body`` kept for inspection.  Only failed rows are shuffled."""
    rows = _status_columns(payloads).where(F.col("status") != "ok")
    return rows.groupBy("payload_id").agg(
        F.first("symbol").alias("symbol"),
        F.first("status").alias("status"),
        F.first("body").alias("body"),
    )


def latest_usable(payloads: DataFrame, scope: DataFrame | None = None, with_profile: bool = False,
                  spellings: bool = False) -> DataFrame:
    """One row per symbol (code plus ``.JK``): its usable payload with the latest
    ``fetched_at``, ties to the highest ``payload_id``.

    With ``scope`` (a frame of ``symbol``), landed rows of other companies are
    dropped by a semi join before any body is parsed.  ``with_profile`` takes only
    payloads whose ``Profiles`` list has an element.  The grouping key is the
    suffixed symbol itself, so every per-company step downstream finds the
    rows already hash-partitioned by ``symbol``.

    Columns: ``symbol``, ``payload_id``, ``fetched_at``, ``doc``; with ``spellings`` also
    ``sub_sector_key``, see :func:`_first_spelling`.
    """
    landed = payloads.where(F.col("http_status") == 200).select(
        with_suffix("symbol").alias("symbol"), "payload_id", "fetched_at", "http_status", "body"
    )
    if scope is not None:
        landed = landed.join(scope.select("symbol").distinct(), "symbol", "left_semi")
    # Usability is part of the ordering rather than a filter: a filter on the
    # parsed body would be pushed below a spreading exchange and parse every
    # body twice.  max_by ignores rows whose ordering is null.
    parsed = parse(landed)
    kept = ["payload_id", "fetched_at", "doc"]
    if spellings:
        parsed, kept = parsed.withColumn("sub_sector_key", _first_spelling("body", "SubSektor")), [*kept, "sub_sector_key"]
    wanted = usable() & (F.size(get_list(F.col("doc"), "Profiles")) > 0) if with_profile else usable()
    order = F.when(wanted, F.struct(F.col("fetched_at"), F.col("payload_id")))
    best = parsed.groupBy("symbol").agg(F.max_by(F.struct(*kept), order).alias("b"))
    return best.where(F.col("b").isNotNull()).select("symbol", *[f"b.{c}" for c in kept])


def _first_spelling(body: str, key: str) -> Column:
    """Of several spellings of a key in the first profile of a body, the one written first; null if there is only one.

    The parsed body keeps its keys in alphabetical order, so the text is read again where that matters.
    """
    several = F.regexp_count(body, F.lit(f'(?i)"{key}"')) > 1
    keys = F.json_object_keys(F.get_json_object(body, "$.Profiles[0]"))
    return F.when(several, F.get(F.filter(keys, lambda k: F.lower(k) == key.lower()), 0))


def list_elements(latest: DataFrame, key: str, keep_null: bool = False) -> DataFrame:
    """One row per element of list ``key``: ``symbol``, ``pos`` (from 0) and ``e``.

    Null elements are skipped unless ``keep_null``; they keep their position.
    """
    rows = latest.select("symbol", F.posexplode(get_list(F.col("doc"), key)).alias("pos", "e"))
    if not keep_null:
        rows = rows.where(F.col("e").isNotNull())
    return rows.withColumn("pos", F.col("pos").cast("int"))


def first_profile(latest: DataFrame) -> DataFrame:
    """``p``, the first element of ``Profiles`` as a map, null when empty, instead of the body."""
    return latest.withColumn("p", F.get(get_list(F.col("doc"), "Profiles"), 0)).drop("doc")


def profile_field(p: Column, key: Column | str) -> Column:
    """Value of ``key`` in a profile map; null when absent."""
    return F.try_element_at(p, F.lit(key))


def profile_field_any_case(p: Column, key: str) -> Column:
    """Value of the first key, in alphabetical order, equal to ``key`` when both are lower-cased."""
    wanted = key.lower()
    keys = F.filter(F.map_keys(p), lambda k: F.lower(k) == wanted)
    return F.try_element_at(p, F.get(keys, 0))
