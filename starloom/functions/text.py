"""Text cleaning expressions. All functions propagate nulls."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    contains,
    initcap,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    substr,
    substring,
    upper,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Degree replacements for the advisor dimension, as (old, new) pairs applied in order.
COMPACT_DEGREE_RULES = (("S.T", "ST"), ("M.T", "MT"), ("Ph.D", "PhD"))

# Honorific and degree replacements for the advisor name on student records, applied in order.
PUNCTUATED_DEGREE_RULES = (
    (".", ". "),
    ("  ", " "),
    ("St ", "St. "),
    ("Dr ", "Dr. "),
    ("Phd", "Ph.D"),
    ("Ph.D.", "Ph.D"),
    ("Mkom", "M.Kom"),
    ("Skom", "S.Kom"),
    ("Spt", "S.Pt"),
)

_CASED_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def is_padded(text: Column | str) -> Column:
    """Return whether the text has leading or trailing whitespace."""
    return regexp_like(text, lit(r"(?U)\A\s|\s\z"))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def title_case(text: Column | str) -> Column:
    """Capitalise each run of cased letters, so that ``o'neil`` becomes ``O'Neil``.

    ``initcap`` only treats spaces as word boundaries, so each run gets a temporary leading space.
    """
    spaced = regexp_replace(text, f"{_CASED_PATTERN}+", " $0")
    return regexp_replace(initcap(spaced), f" (?={_CASED_PATTERN})", "")


def capitalise(text: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def proper_case(text: Column | str) -> Column:
    """Strip and title-case text, preserving internal whitespace."""
    return title_case(strip(text))


def clean_text(text: Column | str) -> Column:
    """Strip and title-case text, collapsing internal whitespace."""
    return collapse_whitespace(proper_case(text))


def fold_lower(text: Column | str) -> Column:
    """Strip and lower-case text. Used to normalise emails for storage and comparison."""
    return lower(strip(text))


def normalise_upper(text: Column | str, usual: Sequence[str] = ()) -> Column:
    """Strip and upper-case text. Used to normalise labels for comparison.

    ``usual`` lists common, already normalised values; matching rows skip normalisation.
    """
    text = col(text) if isinstance(text, str) else text
    normalised = upper(strip(text))
    return when(text.isin(*usual), text).otherwise(normalised) if usual else normalised


def is_email(text: Column | str) -> Column:
    """Return whether the text contains ``@``. Supports predicate pushdown."""
    return contains(text, lit("@"))


def replace_in_order(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply literal replacements in order, with one pass per rule."""
    for old, new in rules:
        text = replace(text, lit(old), lit(new))
    return text


def compact_degrees(name: Column | str) -> Column:
    """Clean a name and remove dots within its degrees: ``ani, s.t.`` -> ``Ani, ST.``."""
    return replace_in_order(proper_case(name), COMPACT_DEGREE_RULES)


def punctuate_degrees(name: Column | str) -> Column:
    """Clean a name and punctuate honorifics and degrees: ``dr budi skom`` -> ``Dr. Budi S.Kom``."""
    return strip(replace_in_order(proper_case(name), PUNCTUATED_DEGREE_RULES))
