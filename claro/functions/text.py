"""Text column functions: white-space trimming, accent folding, slugs and small text parsers.

Every function here takes and returns a ``Column`` built from Spark's built-in functions, so it runs in the JVM.
Unicode compatibility decomposition (NFKD), which Spark has no function for, is taken from ICU4J (bundled with
Spark) through ``reflect``.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: the C0 separators, space, NEL, NBSP, the Unicode space separators,
# line and paragraph separators and the ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _column(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(quote(c))


def quote(name: str) -> str:
    """Back-tick quote a column name so dots, spaces and quotes are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference by exact name (dots are part of the name)."""
    return F.col(quote(name))


def trim_ws(c: Column | str) -> Column:
    """Strip every Unicode white-space character (as Python's str.strip does) from both ends."""
    return F.btrim(_column(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or white space only; null stays null."""
    return F.length(trim_ws(c)) == 0


def _accent_map(first: int, last: int) -> tuple[str, str]:
    """Pairs (letter, base letter) for letters whose canonical decomposition is a base plus combining marks."""
    src, dst = [], []
    for cp in range(first, last + 1):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch or len(decomposed) < 2:
            continue
        if all(0x300 <= ord(m) <= 0x36F for m in decomposed[1:]):
            src.append(ch)
            dst.append(decomposed[0])
    return "".join(src), "".join(dst)


# Latin-1 Supplement to Latin Extended-B: the range the accent fold promises to cover.
_LATIN_SRC, _LATIN_DST = _accent_map(0x00C0, 0x024F)
# Every BMP letter that decomposes canonically into a base and combining marks (Latin Extended Additional, Greek ...).
_BMP_SRC, _BMP_DST = _accent_map(0x00C0, 0xFFFF)
_COMBINING = "[\\x{300}-\\x{36f}]"


def fold(c: Column | str) -> Column:
    """Lower case, letters U+00C0..U+024F replaced by their base letter, combining marks removed.

    Other characters (ø, ł, đ, ß, digits, punctuation, spaces) are kept and nothing is trimmed, so the fold is
    idempotent and case-insensitive for Latin letters.
    """
    return F.regexp_replace(F.translate(F.lower(_column(c)), _LATIN_SRC, _LATIN_DST), _COMBINING, "")


def fold_search(c: Column | str) -> Column:
    """Fold for substring search: lower case and drop the accents of any canonically decomposable letter."""
    return F.regexp_replace(F.translate(F.lower(_column(c)), _BMP_SRC, _BMP_DST), _COMBINING, "")


def fold_text(value: str) -> str:
    """Driver-side twin of :func:`fold_search` for literal search terms."""
    lowered = value.lower()
    table = str.maketrans(_BMP_SRC, _BMP_DST)
    return "".join(ch for ch in lowered.translate(table) if not 0x300 <= ord(ch) <= 0x36F)


def nfkd(c: Column | str) -> Column:
    """Unicode compatibility decomposition (NFKD) through ICU4J, which ships with Spark; null stays null."""
    value = _column(c)
    decomposed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"),
                                 F.coalesce(value, F.lit("")), F.lit(True))
    return F.when(value.isNotNull(), decomposed)


def ascii_fold(c: Column | str) -> Column:
    """Compatibility decomposition (NFKD), characters outside ASCII dropped, lower case."""
    return F.lower(F.regexp_replace(nfkd(c), "[^\\x00-\\x7f]", ""))


def ascii_fold_text(value: str) -> str:
    """Driver-side twin of :func:`ascii_fold` for literal parameters."""
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode().lower()


def slug(c: Column | str) -> Column:
    """File-name slug: ASCII fold, runs outside [a-z0-9_-] become '-', then '-' and '_' stripped from both ends."""
    s = F.regexp_replace(ascii_fold(c), "[^a-z0-9_-]+", "-")
    return F.btrim(s, F.lit("-_"))


def path_slug(c: Column | str) -> Column:
    """Path slug: ASCII fold, braces removed, runs outside [a-z0-9_] become '-', '-' stripped, 'raiz' when empty."""
    s = F.regexp_replace(F.regexp_replace(ascii_fold(c), "[{}]", ""), "[^a-z0-9_]+", "-")
    s = F.btrim(s, F.lit("-"))
    return F.when(_column(c).isNull(), F.lit(None)).when(s == "", F.lit("raiz")).otherwise(s)


def cut_slug(c: Column, width: int) -> Column:
    """First ``width`` characters of a slug with trailing '-' and '_' removed."""
    return F.rtrim(F.substring(c, 1, width), F.lit("-_"))


# Prose that states a page-size ceiling: "menor ou igual (a)", "máximo:" or "até", then digits.
PAGE_LIMIT_PATTERN = r"(?iu)(?:menor ou igual(?: a)?|m[áa]ximo:?|at[ée])\s*([0-9]+)"


def max_from_text(c: Column | str) -> Column:
    """The page-size limit a description states in prose, as an integer; null when absent."""
    digits = F.regexp_extract(_column(c), PAGE_LIMIT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def split_list(c: Column | str) -> Column:
    """Comma list → array of trimmed, non-empty items in order; null text gives an empty array."""
    items = F.transform(F.split(F.coalesce(_column(c), F.lit("")), ","), lambda x: trim_ws(x))
    return F.filter(items, lambda x: x != "")


def pair_items(c: Column | str) -> Column:
    """Items of ``a=1; b=2`` text (newlines count as ';'), trimmed, empty ones skipped."""
    text = F.regexp_replace(F.coalesce(_column(c), F.lit("")), "\r\n|\r|\n", ";")
    items = F.transform(F.split(text, ";"), lambda x: trim_ws(x))
    return F.filter(items, lambda x: x != "")


def parse_pairs(c: Column | str) -> tuple[Column, Column]:
    """``(map, error)`` for ``a=1; b=2`` text: the first '=' splits, key and value are trimmed, a later key wins.

    An item without '=' makes the whole text invalid: the map is null and the error flag true. Null text gives an
    empty map.
    """
    items = pair_items(c)
    bad = F.exists(items, lambda x: ~x.contains("="))
    entries = F.transform(
        items,
        lambda x, i: F.struct(
            trim_ws(F.substring_index(x, "=", 1)).alias("key"),
            trim_ws(F.regexp_extract(x, "^[^=]*=([\\s\\S]*)$", 1)).alias("value"),
            i.alias("i"),
        ),
    )
    last = F.filter(
        entries, lambda e: ~F.exists(entries, lambda o: (o["key"] == e["key"]) & (o["i"] > e["i"]))
    )
    as_map = F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))
    return F.when(bad, F.lit(None)).otherwise(as_map), bad


# Characters a spreadsheet cell cannot hold: C0 controls except tab, line feed and carriage return.
CONTROL_CHARS = "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f]"
CELL_LIMIT = 32767


def strip_controls(c: Column | str) -> Column:
    return F.regexp_replace(_column(c), CONTROL_CHARS, "")


def sanitize_cell(c: Column | str, limit: int = CELL_LIMIT) -> tuple[Column, Column]:
    """``(clean value, cut flag)``: forbidden controls removed, then at most ``limit`` characters kept."""
    clean = strip_controls(c)
    return F.substring(clean, 1, limit), F.length(clean) > limit


_ISO = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?)?"
    r"(Z|z|[+-]\d{2}(?::?\d{2})?)?$"
)


def parse_moment(c: Column | str) -> Column:
    """ISO 8601 date or date-time text as an instant; no offset means UTC; null or unreadable text gives the epoch.

    The text is rewritten to ``yyyy-MM-dd HH:mm:ss.ffffff+hh:mm`` and parsed with that pattern, so the result
    does not depend on the session time zone.
    """
    t = trim_ws(c)
    date = F.regexp_extract(t, _ISO, 1)
    hm = F.regexp_extract(t, _ISO, 2)
    sec = F.regexp_extract(t, _ISO, 3)
    frac = F.substring(F.regexp_extract(t, _ISO, 4), 1, 7)
    zone = F.upper(F.regexp_extract(t, _ISO, 5))
    clock = F.concat(
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(frac == "", F.lit("")).otherwise(frac),
    )
    offset = (
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .otherwise(F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(F.regexp_replace(zone, ":", ""), 4, 2)))
    )
    text = F.concat(date, F.lit(" "), clock, offset)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    return F.when((date != "") & parsed.isNotNull(), parsed).otherwise(F.timestamp_seconds(F.lit(0)))
