"""Linking holder and subsidiary names to listed companies.

Exact linking looks up a name's match key in the name index with an equi-join.
Fuzzy linking scores a name against listed company names and keeps the best at or
above a threshold.  Besides spelling it accepts other word orders and names within
longer ones; :func:`name_score` says how much each counts.

Spellings are searched in blocks: every block of names meets every block of company names in a
task of its own, which compares letter counts first and letters only where these are close
(:mod:`issuer_registry.functions.spelling_search`).  So memory depends on the size of a block alone, and
what is written is one company for each name and block.  Names that share most of their words are found by
the two rarest of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuer_registry.functions.similarity import name_scores, similarity
from issuer_registry.functions.spelling_search import name_search
from issuer_registry.functions.text import match_key
from issuer_registry.rules import FUZZY_THRESHOLD, PROFILE_LEGAL_FORMS
from issuer_registry.runtime import cut_lineage

# Share of the similarity that counts when words had to be sorted or left out first.
SORTED_WEIGHT = 0.95
# Into how many shares the rows of one name are dealt when names are looked up.
NAME_SHARES = 16
# Most names and companies that one task of the spelling search holds.
NAME_BLOCK = 50_000
COMPANY_BLOCK = 100_000
# Fewer names than this are not dealt to further tasks.
LEAST_BLOCK = 5_000


def name_index(latest_stored: DataFrame, legal_forms=PROFILE_LEGAL_FORMS) -> DataFrame:
    """Match key → listed symbol.  The highest symbol wins a key collision.

    Columns: ``key``, ``symbol``, ``companies``.
    """
    named = latest_stored.where(F.col("company_name").isNotNull())
    keyed = named.select(match_key("company_name", legal_forms).alias("key"), "symbol")
    return keyed.where(F.col("key") != "").groupBy("key").agg(
        F.max("symbol").alias("symbol"), F.count(F.lit(1)).alias("companies")
    )


def link_exact(mentions: DataFrame, index: DataFrame, name_col: str = "name",
               legal_forms=PROFILE_LEGAL_FORMS, shares: int = NAME_SHARES) -> DataFrame:
    """Add ``linked_symbol``: the index symbol of the mention's match key, else null.

    Names such as that of the public stand in most lists, so the rows of one name are
    dealt over ``shares`` copies of its index row; distinct names need only one.  Spark's size estimate leaves the copies
    out, so both sides are shuffled: a broadcast would hold them all in the driver.
    """
    idx = index.select(F.col("key").alias("_key"), F.col("symbol").alias("linked_symbol"), F.explode(F.lit(list(range(shares)))).alias("_share")).hint("merge")
    plain = [c for c, kind in mentions.dtypes if not kind.startswith(("array", "map", "struct", "variant"))]
    keyed = mentions.withColumn("_key", match_key(name_col, legal_forms)).withColumn(
        "_share", F.pmod(F.xxhash64(*plain), F.lit(shares)).cast("int"))
    return keyed.join(idx, ["_key", "_share"], "left").drop("_key", "_share")


def processed(col: Column | str) -> Column:
    """Name form that is scored: lower-cased ASCII words, one space between them."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(c), r"[^\x00-\x7f]+", ""), r"\W+", " "))


def _sharing_pairs(names: DataFrame, companies: DataFrame, threshold: float) -> DataFrame:
    """For each name, the best company of those that share so many words that these alone reach ``threshold``.

    A company whose name is within the other, or the other way round, counts as well.

    The words that a name does not share may then take only a small part of its length.  Each longer
    word is shared, so names are joined on the two rarest of these.  A name with fewer such words is
    joined on its rarest words: as many as take more than that part, of which one is shared.
    """
    # Words shared of length s and a name of length n score 95 % of 2s / (s + n).
    least = threshold / (200 * SORTED_WEIGHT - threshold)
    both = names.select("proc", F.lit(True).alias("mentioned"), F.lit(None).cast("string").alias("symbol")).union(
        companies.select("proc", F.lit(False), "symbol"))
    words = both.select("*", F.explode(F.array_distinct(F.split("proc", " "))).alias("word"))
    # There are about as many words as companies, more than Spark expects, so it must not gather them in the driver.
    freq = words.groupBy("word").agg(F.count("*").alias("times")).hint("merge")
    ranked = words.join(freq, "word").groupBy("proc", "mentioned", "symbol").agg(F.array_sort(F.collect_list(F.struct("times", "word"))).alias("ranked"))
    ranked = cut_lineage(ranked.select("proc", "mentioned", "symbol", F.col("ranked.word").alias("ranked")), "name-words")
    size = lambda some: F.aggregate(some, F.lit(0), lambda total, w: total + F.length(w) + 1)
    unshared = (1 - least) * (size(F.col("ranked")) - 1) + 1e-6
    long_words = F.filter("ranked", lambda w: F.length(w) + 1 > unshared)
    needed = F.filter("ranked", lambda w, i: size(F.slice("ranked", F.lit(1), i)) <= unshared)
    two = lambda v, w: F.xxhash64(v, w)
    inner_keys = F.when(F.size(long_words) > 1, F.array(two(F.get(long_words, 0), F.get(long_words, 1)))).otherwise(F.transform(needed, lambda w: F.xxhash64(w)))
    each_two = F.flatten(F.transform("ranked", lambda v, i: F.transform(F.slice("ranked", i + 2, F.size("ranked")), lambda w: two(v, w))))
    outer_keys = F.concat(each_two, F.transform("ranked", lambda w: F.xxhash64(w)))
    inner = ranked.select("proc", "mentioned", "symbol", F.explode(inner_keys).alias("key")).alias("i")
    # Size estimates leave out how many keys a name has, so the larger side must not be sent to every task.
    outer = ranked.select("proc", "mentioned", "symbol", F.explode(outer_keys).alias("key")).hint("merge").alias("o")
    pairs = inner.join(outer, (F.col("i.key") == F.col("o.key")) & (F.col("i.mentioned") != F.col("o.mentioned")))
    short, long = F.col("i.proc"), F.col("o.proc")
    own, others = F.array_distinct(F.split(short, " ")), F.array_distinct(F.split(long, " "))
    length = lambda some: F.length(F.array_join(some, " "))
    near = F.greatest(F.length(short), F.length(long)) < 1.5 * F.least(F.length(short), F.length(long))
    shared = length(F.array_intersect(own, others))
    within = F.concat(F.lit(" "), long, F.lit(" ")).contains(F.concat(F.lit(" "), short, F.lit(" ")))
    found = pairs.where(F.when(near, shared >= least * length(own) - 1e-6).otherwise(within & (F.length(long) <= 8 * F.length(short))))
    score = F.when(near, F.lit(200 * SORTED_WEIGHT) * shared / (shared + F.least(length(own), length(others)))).otherwise(90.0)
    found = found.select(F.when(F.col("i.mentioned"), short).otherwise(long).alias("proc"), F.when(F.col("i.mentioned"), long).otherwise(short).alias("choice_proc"),
                         score.alias("score"), F.coalesce("i.symbol", "o.symbol").alias("symbol"))
    return found.groupBy("proc").agg(F.min_by("choice_proc", F.struct(-F.col("score"), F.col("symbol"))).alias("choice_proc"))


def _spelling_pairs(names: DataFrame, companies: DataFrame, threshold: float, rare_trigrams: bool) -> DataFrame:
    """For each name, the company name of each block that is spelt most like it, if similar enough."""
    parallel = names.sparkSession.sparkContext.defaultParallelism
    n = names.count()
    name_blocks = max(math.ceil(n / NAME_BLOCK), min(parallel, math.ceil(n / LEAST_BLOCK)), 1)
    company_blocks = max(math.ceil(companies.count() / COMPANY_BLOCK), 1)
    block = lambda count: F.pmod(F.xxhash64("proc"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    n_task, c_task = F.col("block") * company_blocks + F.col("other"), F.col("other") * company_blocks + F.col("block")
    # A number of partitions of our own, or Spark would put small blocks into one task.
    tasks = 2 * max(parallel, name_blocks * company_blocks)
    n_side = names.select("proc", block(name_blocks).alias("block"), every(company_blocks).alias("other"))
    c_side = companies.select("proc", "symbol", block(company_blocks).alias("block"), every(name_blocks).alias("other"))
    n_side = n_side.select("proc", n_task.alias("task")).repartition(tasks, "task")
    c_side = c_side.select("proc", "symbol", c_task.alias("task")).repartition(tasks, "task")
    return n_side.groupBy("task").cogroup(c_side.groupBy("task")).applyInPandas(
        name_search(threshold, SORTED_WEIGHT, rare_trigrams), "proc string, choice_proc string")


def fuzzy_candidates(mentions: DataFrame, choices: DataFrame, threshold: int,
                     exact_search: bool = True) -> DataFrame:
    """Scored pairs of mention names and company names, each mention's best one among them.

    ``mentions`` has ``mention``; ``choices`` has ``choice`` and ``symbol``.  Without
    ``exact_search``, spellings are scored only where names share a rare trigram.  Names that are
    empty once processed are never linked.
    """
    # Many spellings are the same once processed, and each is searched once.
    spelt = cut_lineage(mentions.select("mention").distinct().withColumn("proc", processed("mention")).where("proc <> ''"), "names")
    names = spelt.select("proc").distinct()
    companies = choices.withColumn("proc", processed("choice")).where("proc <> ''").groupBy("proc").agg(F.min(F.struct("symbol", "choice")).alias("c"))
    companies = cut_lineage(companies.select("proc", "c.symbol", "c.choice"), "companies")
    pairs = _sharing_pairs(names, companies, threshold).union(_spelling_pairs(names, companies, threshold, not exact_search))
    # Scoring is CPU work in Python: spread the pairs over tasks explicitly so
    # that adaptive coalescing of the small shuffle does not leave it to one.
    parallel = pairs.sparkSession.sparkContext.defaultParallelism
    pairs = pairs.distinct().repartition(max(parallel, 1) * 2, "proc")
    scored = pairs.withColumn("score", name_scores("proc", "choice_proc"))
    # Spark judges written names by their size on disk, far less than in memory, and would gather them in the driver.
    return scored.join(companies.withColumnRenamed("proc", "choice_proc"), "choice_proc").join(spelt.hint("merge"), "proc").select("choice", "mention", "score", "symbol")


def best_matches(mentions: DataFrame, choices: DataFrame, threshold: int = FUZZY_THRESHOLD,
                 exact_search: bool = True) -> DataFrame:
    """Best company per distinct mention scoring at least ``threshold``.

    Columns: ``mention``, ``fuzzy_symbol``, ``fuzzy_choice``, ``score``.  Ties go
    to the lowest symbol.
    """
    cand = fuzzy_candidates(mentions, choices, threshold, exact_search)
    # The threshold is applied inside the aggregate rather than as a filter:
    # a filter on the Python score would be pushed below the pair
    # deduplication and score every raw candidate row.
    qualifies = F.col("score") >= threshold
    best = cand.groupBy("mention").agg(
        F.min_by(F.struct("symbol", "choice", "score"),
                 F.when(qualifies, F.struct(-F.col("score"), F.col("symbol")))).alias("b")
    ).where(F.col("b").isNotNull())
    return best.select(
        "mention", F.col("b.symbol").alias("fuzzy_symbol"), F.col("b.choice").alias("fuzzy_choice"), F.col("b.score").alias("score")
    )


def company_choices(latest_stored: DataFrame) -> DataFrame:
    """Listed company names to score against: ``choice`` (the stored name) and
    ``symbol``; the highest symbol wins a repeated name."""
    named = latest_stored.where(F.col("company_name").isNotNull())
    return named.groupBy(F.col("company_name").alias("choice")).agg(F.max("symbol").alias("symbol"))


def link_fuzzy(linked: DataFrame, best: DataFrame, name_col: str = "name", gate_tbk: bool = True) -> DataFrame:
    """After an exact miss, link a name to its best match.

    ``linked`` already carries ``linked_symbol`` from :func:`link_exact`; ``best`` comes
    from :func:`best_matches` over these names.  With ``gate_tbk`` only names containing
    ``tbk`` (any case) are linked.  Adds ``link_method`` (``exact``, ``fuzzy`` or null)
    and ``score``.
    """
    miss = F.col("linked_symbol").isNull() & F.col(name_col).isNotNull()
    if gate_tbk:
        miss = miss & F.lower(F.col(name_col)).contains("tbk")
    # Rows that cannot link get keys of their own, so that no common name fills one task.
    key = F.when(miss, F.concat(F.lit("="), F.col(name_col))).otherwise(F.xxhash64(*linked.columns[:2]).cast("string"))
    matches = best.select(F.concat(F.lit("="), F.col("mention")).alias("_name"), "fuzzy_symbol", "score").hint("merge")
    out = linked.withColumn("_name", key).join(matches, "_name", "left")
    return out.select(
        *[F.col(c) for c in linked.columns if c != "linked_symbol"],
        F.coalesce(F.col("linked_symbol"), F.col("fuzzy_symbol")).alias("linked_symbol"),
        F.when(F.col("linked_symbol").isNotNull(), F.lit("exact"))
        .when(F.col("fuzzy_symbol").isNotNull(), F.lit("fuzzy")).alias("link_method"),
        F.col("score"),
    )


def detect_renames(latest_stored: DataFrame, entries: DataFrame, exempt: DataFrame,
                   threshold: int = 70) -> DataFrame:
    """Stored companies whose listing name differs strongly from the stored name.

    Compares the first 30 characters of the stored name with the whole listing
    name, both lower-cased.  Columns: ``symbol``, ``score``, ``renamed``.
    """
    stored = latest_stored.where(F.col("company_name").isNotNull() & (F.col("company_name") != "")).select(
        "symbol", "company_name"
    )
    feed = entries.where(F.col("raw_name").isNotNull() & (F.col("raw_name") != "")).select("symbol", "raw_name")
    pairs = stored.join(feed, "symbol").join(exempt.select("symbol"), "symbol", "left_anti")
    a = F.lower(F.substring("company_name", 1, 30))
    b = F.lower(F.col("raw_name"))
    scored = pairs.select("symbol", similarity(a, b).alias("score"))
    return scored.withColumn("renamed", F.col("score") <= F.lit(float(threshold)))

