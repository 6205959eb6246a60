"""Text-cleaning column expressions.

All rules are native Spark expressions (regexp_replace, translate, upper, ...), so they
run inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lavoura import config

# White space as Python's str.isspace() sees it (ASCII controls, the U+001C-U+001F
# separators, NEL, no-break space and the Unicode space separators), as one explicit class:
# cheaper to match than Java's Unicode-aware \s and equal to it plus the separators.
WHITESPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1c-\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
_WHITESPACE_RUN = WHITESPACE_CLASS + "+"
_CONTROL_CHARS = "[\\x00-\\x1f\\x7f-\\x9f]"


def _lit_list(values) -> list[Column]:
    return [F.lit(v) for v in values]


def null_read_tokens(c: Column, tokens=config.READ_NULL_TOKENS) -> Column:
    """Null a raw field that is exactly one of the read-time null tokens."""
    return F.when(~c.isin(*_lit_list(tokens)), c)


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(c, f"^{_WHITESPACE_RUN}|{_WHITESPACE_RUN}$", "")


def collapse_whitespace(c: Column) -> Column:
    """Replace every run of Unicode white space by one space."""
    return F.regexp_replace(c, _WHITESPACE_RUN, " ")


def null_clean_tokens(c: Column, tokens=config.CLEAN_NULL_TOKENS) -> Column:
    """Null a cleaned text that is one of the tokens; the cleaning is worked out once per text."""
    return F.get(F.filter(F.array(c), lambda text: ~text.isin(*_lit_list(tokens))), F.lit(0))


def clean_text(c: Column) -> Column:
    """Rule T: collapse white space, trim, upper-case (accents kept); null tokens give null."""
    t = F.upper(F.trim(collapse_whitespace(c)))
    return null_clean_tokens(t)


def clean_text_diagnostic(c: Column) -> Column:
    """Rule D2: delete U+FFFD and control characters, trim, collapse, upper-case; no null tokens."""
    t = F.regexp_replace(c, "\ufffd", "")
    t = F.regexp_replace(t, _CONTROL_CHARS, "")
    return F.upper(F.trim(collapse_whitespace(t)))


def clean_text_strict(c: Column) -> Column:
    """Rule S: D2 with no-break spaces as spaces, then the null tokens of rule T."""
    t = F.replace(c, F.lit("\ufffd"), F.lit(""))
    t = F.replace(t, F.lit("\u00a0"), F.lit(" "))
    t = F.regexp_replace(t, _CONTROL_CHARS, "")
    t = F.upper(F.trim(collapse_whitespace(t)))
    return null_clean_tokens(t)


def extract_state(cleaned: Column) -> Column:
    """First two adjacent letters A-Z of an already cleaned state field, else null."""
    return F.nullif(F.regexp_extract(cleaned, "[A-Z]{2}", 0), F.lit(""))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Single-character compatibility decompositions with combining marks dropped.

    Built from unicodedata for the Latin ranges (U+00A0-U+02FF, U+1E00-U+1EFF), which
    cover Portuguese and other Latin-script names; characters whose decomposition is
    more than one character (ligatures, fractions) are in _long_decompositions.
    """
    src, dst = [], []
    for cp in list(range(0x00A0, 0x0300)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


@lru_cache(maxsize=1)
def _long_decompositions() -> dict[str, str]:
    """Latin characters that decompose into several, such as one half into 1, fraction slash, 2."""
    parts = {chr(cp): "".join(x for x in unicodedata.normalize("NFKD", chr(cp)) if not unicodedata.combining(x))
             for cp in range(0x00A0, 0x0300)}
    return {ch: base for ch, base in parts.items() if len(base) > 1}


def strip_accents(c: Column) -> Column:
    """NFKD folding of Latin text: decompose characters (ª to a, ç to c, ...) and drop combining marks."""
    src, dst = _accent_table()
    several = _long_decompositions()
    spelled = reduce(lambda text, item: F.replace(text, F.lit(item[0]), F.lit(item[1])), several.items(), c)
    whole = F.when(c.rlike(f"[{''.join(several)}]"), spelled).otherwise(c)
    return F.regexp_replace(F.translate(whole, src, dst), r"\p{M}+", "")


def slug(c: Column) -> Column:
    """Column-name slug: lower-case, fold accents, non [a-z0-9] runs to '_', strip '_'."""
    t = strip_accents(F.lower(c))
    t = F.regexp_replace(t, "[^a-z0-9]+", "_")
    return F.regexp_replace(t, "^_+|_+$", "")


def name_match_key(c: Column) -> Column:
    """City-name key: upper-case, fold accents, non [A-Z0-9] runs to one space, trim; null to ''."""
    t = strip_accents(F.upper(F.coalesce(c, F.lit(""))))
    t = F.regexp_replace(t, "[^A-Z0-9]+", " ")
    return F.trim(t)


def crop_match_key(c: Column) -> Column:
    """Crop key K: fold accents, upper-case, trim, collapse spaces (punctuation kept)."""
    return F.trim(collapse_whitespace(F.upper(strip_accents(c))))


def _has_word(key: Column, word: str) -> Column:
    return key.rlike(f"(^|[^A-Za-z0-9]){word}([^A-Za-z0-9]|$)")


def canonical_crop(cultura: Column) -> Column:
    """Canonical analysis crop of a cleaned crop name; the first matching rule wins.

    CAFE* -> CAFÉ, UVA* -> UVA, MACA* -> MAÇÃ; MILHO with CONSORCI, or with SAFRA and the
    word 2 or SEGUNDA -> MILHO 2ª SAFRA; MILHO with SAFRA and the word 1 or PRIMEIRA ->
    MILHO 1ª SAFRA; SOJA* -> SOJA; otherwise the name itself. Null stays null.
    """
    k = crop_match_key(cultura)
    milho = k.contains("MILHO")
    safra = k.contains("SAFRA")
    second = milho & (k.contains("CONSORCI") | (safra & (_has_word(k, "2") | _has_word(k, "SEGUNDA"))))
    first = milho & safra & (_has_word(k, "1") | _has_word(k, "PRIMEIRA"))
    return (
        F.when(cultura.isNull(), F.lit(None).cast("string"))
        .when(k.startswith("CAFE"), F.lit("CAFÉ"))
        .when(k.startswith("UVA"), F.lit("UVA"))
        .when(k.startswith("MACA"), F.lit("MAÇÃ"))
        .when(second, F.lit("MILHO 2ª SAFRA"))
        .when(first, F.lit("MILHO 1ª SAFRA"))
        .when(k.startswith("SOJA"), F.lit("SOJA"))
        .otherwise(cultura)
    )


def insurer_match_key(c: Column) -> Column:
    """Insurer comparison key: no-break space to space, trim, collapse white space, upper-case."""
    t = F.regexp_replace(c, "\u00a0", " ")
    return F.upper(F.trim(collapse_whitespace(t)))
