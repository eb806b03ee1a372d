"""Directors, commissioners and audit committees of the latest payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuer_registry.functions import vocab
from issuer_registry.functions.text import strip_ws, title_case
from issuer_registry.sources.payloads import list_elements

# Per board: payload key, canonical-position function and flag field.
BOARDS = {
    "director": ("Direktur", vocab.director_position, "Afiliasi", "affiliated"),
    "commissioner": ("Komisaris", vocab.commissioner_position, "Independen", "independent"),
    "audit": ("KomiteAudit", vocab.audit_position, None, None),
}


def _first_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy("symbol", *keys).orderBy("pos")
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def clean_board(latest: DataFrame, board: str) -> DataFrame:
    """Profile-refresh cleaning of one board.

    Elements with a null name or position are dropped; names are trimmed and
    title-cased; positions are trimmed, title-cased and mapped to the board's
    canonical English positions; the flag becomes ``Yes``/``No``; a repeated
    ``(name, position)`` keeps its first row.
    """
    key, position_map, flag_in, flag_out = BOARDS[board]
    e = list_elements(latest, key).where(F.col("e.Nama").isNotNull() & F.col("e.Jabatan").isNotNull())
    cols = [
        "symbol",
        "pos",
        title_case(strip_ws("e.Nama")).alias("name"),
        position_map(title_case(strip_ws("e.Jabatan"))).alias("position"),
    ]
    if flag_in:
        cols.append(vocab.yes_no(F.col(f"e.{flag_in}")).alias(flag_out))
    return _first_per_key(e.select(*cols), ["name", "position"])


def repair_position_typos(col: Column, board: str) -> Column:
    """Staging repair: ``Vice Presiden`` at a word end becomes ``Vice President``;
    on the commissioner board the word ``Commisioner`` becomes ``Commissioner``."""
    c = F.regexp_replace(col, r"(?U)Vice Presiden\b", "Vice President")
    if board == "commissioner":
        c = F.regexp_replace(c, r"(?U)\bCommisioner\b", "Commissioner")
    return c


def clean_boards_staging(latest: DataFrame) -> DataFrame:
    """Staging variant: title-cased names and repaired positions, nothing dropped.

    Columns: ``symbol``, ``board``, ``pos``, ``name``, ``position``, ``flag``.
    """
    parts = []
    for board in ("director", "commissioner"):
        key, _, flag_in, _ = BOARDS[board]
        e = list_elements(latest, key)
        parts.append(
            e.select(
                "symbol",
                F.lit(board).alias("board"),
                "pos",
                title_case("e.Nama").alias("name"),
                repair_position_typos(title_case("e.Jabatan"), board).alias("position"),
                vocab.as_bool(F.col(f"e.{flag_in}")).alias("flag"),
            )
        )
    return parts[0].unionByName(parts[1])


def board_names(latest: DataFrame, keys=("Direktur", "Komisaris")) -> DataFrame:
    """Trimmed raw names of board members: ``symbol``, ``key``, ``pos``, ``name``."""
    parts = [
        list_elements(latest, k).select("symbol", F.lit(k).alias("key"), "pos", strip_ws("e.Nama").alias("name"))
        for k in keys
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("name").isNotNull())


def title_case_names(latest: DataFrame) -> DataFrame:
    """Every distinct trimmed person or holder name with its title-cased form."""
    names = board_names(latest, ("Direktur", "Komisaris", "KomiteAudit", "PemegangSaham"))
    raw = names.select(F.col("name").alias("raw")).distinct()
    return raw.select("raw", title_case("raw").alias("titled"))


def board_interlocks(latest: DataFrame) -> DataFrame:
    """People on the boards of two or more companies, by title-cased name."""
    names = board_names(latest).select("symbol", title_case("name").alias("name"))
    per = names.groupBy("name").agg(F.array_sort(F.collect_set("symbol")).alias("symbols"))
    per = per.withColumn("companies", F.size("symbols").cast("bigint"))
    return per.where(F.col("companies") >= 2).select("name", "companies", "symbols")


def board_changes(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Board members added or removed between the stored row and the latest payload.

    Both boards of a company are compared in its one row, so that names are not shuffled again.
    """
    fresh = board_names(latest).groupBy("symbol").agg(F.collect_set(title_case("name")).alias("fresh"))
    people = F.concat(
        F.transform(F.coalesce(F.col("directors"), F.array()), lambda e: e["name"]),
        F.transform(F.coalesce(F.col("commissioners"), F.array()), lambda e: e["name"]),
    )
    old = stored.select("symbol", F.transform(F.array_compact(people), lambda name: title_case(strip_ws(name))).alias("old"))
    # Spark takes lists for much smaller than they are, and would gather those of all companies in the driver.
    both = old.hint("merge").join(latest.select("symbol"), "symbol").join(fresh.hint("merge"), "symbol", "left").select(
        "symbol", "old", F.coalesce("fresh", F.array().cast("array<string>")).alias("fresh"))
    changes = F.create_map(F.lit("added"), F.array_except("fresh", "old"), F.lit("removed"), F.array_except("old", "fresh"))
    return both.select("symbol", F.explode(changes).alias("change", "names")).select("symbol", F.explode("names").alias("name"), "change")
