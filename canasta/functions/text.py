"""Parsers for captured page text, as native Spark column expressions.

Java regexes run inside the JVM and stay in whole-stage code generation; no
Python runs per row. White space is the Unicode White_Space set spelled out as
a class, because Spark's ``\\s`` misses non-breaking spaces and ``trim`` only
removes ASCII blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canasta import config

# Unicode white space (tab, newline, vertical tab, form feed, return, NEL and
# the space, line and paragraph separators).
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# First number of a fee text: optional '$', optional white space, digits and
# commas, optional decimal tail.
FEE_NUMBER = r"\$?" + WS + r"*([0-9,]+(?:\.[0-9]+)?)"
# A menu price needs the '$'.
MENU_PRICE = r"\$" + WS + r"*([0-9,]+(?:\.[0-9]+)?)"
# ETA as a range 'a-b' or 'a–b' (en dash), else 'n min' in lower case.
ETA_RANGE = r"([0-9]+)" + WS + r"*[-–]" + WS + r"*([0-9]+)"
ETA_MINUTES = r"([0-9]+)" + WS + r"*min"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spacing is kept."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def _amount(text: Column, pattern: str) -> Column:
    """First match of ``pattern``'s group 1, commas dropped, as decimal(12,2) or NULL."""
    digits = F.regexp_replace(F.regexp_extract(text, pattern, 1), ",", "")
    value = F.when(text.rlike(pattern) & (digits != ""), digits).try_cast("decimal(38,10)")
    return F.round(value, 2).try_cast("decimal(12,2)")


def fee_number(text: Column | str) -> Column:
    """The first number of a fee text, '$' optional, or NULL."""
    return _amount(_col(text), FEE_NUMBER)


def menu_price(text: Column | str) -> Column:
    """The first '$' amount of a menu item text, or NULL."""
    return _amount(_col(text), MENU_PRICE)


def fee_by_profile(text: Column | str, profile: Column | str) -> Column:
    """Delivery fee of a fee text under the page rule of the platform's profile.

    A: 'gratis' anywhere means free, else the first number.
    B: the first number when there is one, else 'gratis' or 'free' mean free.
    C: 'gratis' or a literal '$0' mean free, else the first number.
    NULL text or an unknown profile give NULL.
    """
    text, profile = _col(text), _col(profile)
    low = F.lower(text)
    number = fee_number(text)
    zero = F.lit(0).cast("decimal(12,2)")
    free_word = low.contains("gratis")
    return (
        F.when(text.isNull(), F.lit(None).cast("decimal(12,2)"))
        .when(profile == "A", F.when(free_word, zero).otherwise(number))
        .when(
            profile == "B",
            F.when(text.rlike(FEE_NUMBER), number).when(free_word | low.contains("free"), zero),
        )
        .when(profile == "C", F.when(free_word | text.contains("$0"), zero).otherwise(number))
    )


def eta_bounds(text: Column | str) -> tuple[Column, Column]:
    """(eta_min, eta_max) minutes of an ETA text; a lone 'n min' spans n to n + 10."""
    text = _col(text)
    is_range = text.rlike(ETA_RANGE)
    is_minutes = text.rlike(ETA_MINUTES)
    lo = F.regexp_extract(text, ETA_RANGE, 1).try_cast("int")
    hi = F.regexp_extract(text, ETA_RANGE, 2).try_cast("int")
    n = F.regexp_extract(text, ETA_MINUTES, 1).try_cast("int")
    eta_min = F.when(is_range, lo).when(is_minutes, n)
    eta_max = F.when(is_range, hi).when(is_minutes, F.try_add(n, F.lit(10)))
    return eta_min, eta_max


def _term_test(low: Column, term: str, whole_words: bool) -> Column:
    if not whole_words or term in config.SYMBOL_TERMS:
        return low.contains(term)
    body = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in term)
    tail = "" if term in config.PREFIX_TERMS else r"(?![\p{L}\p{N}])"
    return low.rlike(r"(?<![\p{L}\p{N}])" + body + tail)


def promo_category(text: Column | str, whole_words: bool = False, rules=config.PROMO_RULES) -> Column:
    """Category of a promotion text: the first rule whose term groups all hold.

    Matching is on the Unicode lower-cased text. By default terms are plain
    substrings, so 'prime' also matches inside 'primer'. With ``whole_words``
    a term must not touch a letter or digit on either side (prefix terms only
    need a word start; '%' and '$' match anywhere).
    """
    low = F.lower(_col(text))
    expr = None
    for category, groups in rules:
        cond = None
        for group in groups:
            any_term = None
            for term in group:
                t = _term_test(low, term, whole_words)
                any_term = t if any_term is None else (any_term | t)
            cond = any_term if cond is None else (cond & any_term)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(config.PROMO_OTHER)
