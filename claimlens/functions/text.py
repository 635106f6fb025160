"""Text cleaning shared by intake, edits and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (plain trim() only removes spaces): tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space, ogham space
# mark, the en quad to hair space range, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_edges(col) -> Column:
    """Remove leading and trailing white space of any kind; inner text stays."""
    return F.trim(_c(col), F.lit(WHITE_SPACE))


def blank_to_null(col) -> Column:
    """Trimmed text, or null when nothing is left."""
    s = strip_edges(col)
    return F.when(F.length(s) > 0, s)


def is_blank(col) -> Column:
    """True when the value is null or only white space."""
    c = _c(col)
    return c.isNull() | (F.length(strip_edges(c)) == 0)
