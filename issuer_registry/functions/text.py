"""Column expressions for names and free text.

All of them are native Spark expressions, so they stay inside the JVM and
whole-stage code generation.  Regular expressions use Java syntax with the
``(?U)`` flag so that ``\\w``, ``\\s`` and ``\\b`` follow Unicode rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuer_registry.rules import EXCHANGE_SUFFIX, PROFILE_LEGAL_FORMS

# White space as Python's str.isspace sees it: Unicode white space plus the
# four information separators.
_WS = r"[\s\x{1c}-\x{1f}]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, line breaks included."""
    return F.regexp_replace(_c(col), rf"(?U)^{_WS}+|{_WS}+$", "")


def squeeze_ws(col: Column | str) -> Column:
    """Collapse every white-space run (no-break spaces included) to one space and strip."""
    return strip_ws(F.regexp_replace(_c(col), rf"(?U){_WS}+", " "))


def title_case(col: Column | str) -> Column:
    """Upper-case each letter that follows a non-letter or starts the text; lower-case the rest.

    The text is split before every letter that follows a non-letter, so each
    piece starts with the letter to capitalise.  Spark's ``initcap`` capitalises
    after spaces only and is therefore not used.
    """
    pieces = F.split(_c(col), r"(?<=\P{L})(?=\p{L})")
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def needs_company_case(col: Column | str) -> Column:
    """True for a name that looks badly cased.

    That is: more upper- than lower-case letters, a white-space separated word
    that does not start with an upper-case letter, digit, ``(`` or ``&``, or an
    upper-case last character.
    """
    c = _c(col)
    upper = F.regexp_count(c, F.lit(r"\p{Lu}"))
    lower = F.regexp_count(c, F.lit(r"\p{Ll}"))
    bad_word = c.rlike(rf"(?U)(^|{_WS})[^\p{{Lu}}\d(&\s\x{{1c}}-\x{{1f}}]")
    return (upper > lower) | bad_word | c.rlike(r"\p{Lu}$")


def company_case(col: Column | str) -> Column:
    """Title-case a badly cased company name and restore the legal form ``PT``."""
    c = _c(col)
    fixed = strip_ws(F.regexp_replace(title_case(c), r"(?U)\bPt\.?\b", "PT"))
    return F.when(needs_company_case(c), fixed).otherwise(c)


def company_suffix(col: Column | str) -> Column:
    """Drop dots after ``Tbk``, keep only the last ``Tbk`` and squeeze white space."""
    c = F.regexp_replace(_c(col), r"(?i)Tbk\.+", "Tbk")
    c = F.regexp_replace(c, r"(?iU)\bTbk\b(?=.*\bTbk\b)", "")
    return squeeze_ws(c)


def strip_former_names(col: Column | str) -> Column:
    """Remove bracketed notes on former names such as ``(d/h PT Lama)``."""
    c = F.regexp_replace(_c(col), r"(?iU)\([^)]*(?:sebelumnya|dahulu|\bd/h\b|\bdh\b)[^)]*\)", "")
    return squeeze_ws(c)


def match_key(col: Column | str, legal_forms: Iterable[str] = PROFILE_LEGAL_FORMS) -> Column:
    """Key under which company names are compared.

    Lower-cases, deletes the legal forms as whole words, turns every other
    non-word character into a space and sorts the remaining tokens by code
    point, joined by one space.  A null name gives the empty string.
    """
    forms = "|".join(legal_forms)
    c = F.lower(_c(col))
    c = F.regexp_replace(c, rf"(?U)\b(?:{forms})\b", "")
    c = F.regexp_replace(c, r"(?U)[^\w\s]", " ")
    tokens = F.filter(F.split(squeeze_ws(c), " "), lambda t: t != "")
    return F.coalesce(F.array_join(F.array_sort(tokens), " "), F.lit(""))


def staging_match_key(col: Column | str) -> Column:
    """Key of the staging variant: legal forms deleted, only ``,`` and ``.`` removed."""
    c = F.lower(_c(col))
    c = F.regexp_replace(c, r"(?U)\b(?:pt|tbk|persero)\b", "")
    c = F.regexp_replace(c, r"[,.]", "")
    tokens = F.filter(F.split(squeeze_ws(c), " "), lambda t: t != "")
    return F.coalesce(F.array_join(F.array_sort(tokens), " "), F.lit(""))


def with_suffix(col: Column | str, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Exchange code to registry symbol: ``ABCD`` becomes ``ABCD.JK``."""
    return F.concat(_c(col), F.lit(suffix))


def null_sentinels(col: Column | str, sentinels: Iterable[str] = ("-", "0", "", "None")) -> Column:
    """Strip the text and turn placeholder values into null."""
    c = strip_ws(col)
    return F.when(~c.isin(*sentinels), c)
