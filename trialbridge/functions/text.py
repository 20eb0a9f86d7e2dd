"""String column functions (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts: the characters the
# source data treats as white space when it strips a value. Spark's trim()
# removes only the ASCII space, so btrim() is given this set explicitly.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean(c: Column | str) -> Column:
    """Strip white space and turn null into ''."""
    return F.coalesce(strip_ws(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null, '' and white space only."""
    return clean(c) == F.lit("")


def email_key(c: Column | str) -> Column:
    """Stripped, lower-cased address; null when blank."""
    k = F.lower(strip_ws(c))
    return F.when(k != F.lit(""), k)


def blank_sentinels(c: Column | str, sentinels: tuple[str, ...] = ("[]", "null")) -> Column:
    """Whole-cell '[]', 'null' and null become ''."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*sentinels), F.lit("")).otherwise(c)


def quoted_list(arr: Column) -> Column:
    """An array of strings written like a printed list: ['a', 'b']."""
    return F.concat(
        F.lit("["),
        F.array_join(F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", "),
        F.lit("]"),
    )


def split_tokens(c: Column | str) -> Column:
    """Comma-separated cell -> its raw tokens, in order; a blank cell gives []."""
    s = clean(c)
    return F.when(s == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(s, ",", -1))


def nonblank_tokens(tokens: Column) -> Column:
    """Tokens whose stripped value is not ''."""
    return F.filter(tokens, lambda t: strip_ws(t) != F.lit(""))


def csv_field(c: Column | str) -> Column:
    """A value written as one CSV field: quoted when it holds a comma, quote,
    carriage return or line feed (inner quotes doubled); null is empty."""
    c = _col(c)
    needs_quotes = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(c), F.lit(""))
