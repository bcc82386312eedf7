"""String rules of the cleaning jobs, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case accented letters folded to plain ASCII by the geolocation clean-up,
# in matching order: ã â à á ä -> a, í î ì -> i, ú û ù ü -> u, é ê è ë -> e,
# ó õ ô ò ö -> o, ç -> c.  Upper case, ñ and other marks are left alone.
ACCENTED = "ãâàáäíîìúûùüéêèëóõôòöç"
FOLDED = "aaaaaiiiuuuueeeeoooooc"

# A city spelling is invalid when it holds any character other than an ASCII
# letter or digit, Unicode white space, hyphen, apostrophe or plus.  (?U) makes
# \s match Unicode white space.
INVALID_CITY_PATTERN = r"(?U)[^a-zA-Z0-9\s'+\-]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str) -> Column:
    """Replace the 22 lower-case accented letters by their plain letter."""
    return F.translate(_col(c), ACCENTED, FOLDED)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter and every letter after a non-letter; lower-case the rest.

    ``d'oeste`` -> ``D'Oeste``, ``mogi-guacu`` -> ``Mogi-Guacu``, ``4o`` -> ``4O``.
    ``initcap`` capitalises only after a space, so a space is inserted after
    every non-letter, the value is capitalised, and exactly those inserted
    spaces are removed again (each is the second character of a non-letter
    pair, and matching from the left always starts on an original character).
    All three steps are code-generated expressions, cheap on every row.
    """
    spaced = F.regexp_replace(_col(c), r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def is_invalid_city(c: Column | str) -> Column:
    """True when the spelling holds a character outside the allowed set; null stays null."""
    return _col(c).rlike(INVALID_CITY_PATTERN)
