"""Text normalisation as Spark column expressions (JVM-side, no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# four ASCII separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ptrim(c) -> Column:
    """Trim leading and trailing white space, newlines included."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def is_blank(c) -> Column:
    """True when null or only white space."""
    return col_(c).isNull() | (ptrim(c) == "")


def squeeze_spaces(c) -> Column:
    """Trim and collapse inner white-space runs to one space."""
    return F.regexp_replace(ptrim(c), rf"(?U){WS}+", " ")


def no_space_upper(c) -> Column:
    """Upper-case (Unicode case mapping) with every white-space character removed."""
    return F.translate(F.upper(col_(c)), WS_CHARS, "")


def strip_fences(c) -> Column:
    """Body of a model answer with Markdown code fences removed.

    Trim; drop one leading triple backtick and a directly following lower-case
    ``json``; drop every trailing backtick; trim again. Null becomes empty text.
    """
    b = ptrim(F.coalesce(col_(c), F.lit("")))
    b = F.regexp_replace(b, r"\A```(?:json)?", "")
    b = F.regexp_replace(b, r"`+\z", "")
    return ptrim(b)


def before_dash(c) -> Column:
    """Text before the first ' - ' (employer names may carry ' - Town')."""
    return F.substring_index(col_(c), " - ", 1)
