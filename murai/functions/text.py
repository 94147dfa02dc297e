"""Text clean-up and entity formatting shared by features, facts and documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_ascii(col) -> Column:
    """Delete every character above U+007F; no transliteration."""
    return F.regexp_replace(_col(col), r"[^\x00-\x7F]", "")


def strip_html(col) -> Column:
    """Delete HTML tags, keeping link text and entities as written."""
    return F.regexp_replace(_col(col), r"</?[^>]*>", "")


def default_count(col) -> Column:
    """A missing count becomes zero."""
    return F.coalesce(_col(col).cast("bigint"), F.lit(0).cast("bigint"))


def join_entities(array_col, field: str) -> Column:
    """One field of an array of structs, comma-joined in order; NULL gives ''."""
    return F.concat_ws(",", _col(array_col).getField(field))


def document_key(id_col, date_col) -> Column:
    """``<id>-<yyyyMMdd>``; NULL when either part is NULL."""
    return F.concat(_col(id_col).cast("string"), F.lit("-"), _col(date_col).cast("string"))


def clean_text(col) -> Column:
    """The seven ordered rewrites that prepare text for word features.

    1 backtick to apostrophe; 2 delete all but ASCII letters, digits, underscore,
    apostrophe and space; 3 underscore to space; 4 apostrophe to space unless
    s, t, d, m, ve or re follows; 5 leading digits, or digits after a space,
    to one space; 6 collapse spaces; 7 trim.
    """
    c = F.regexp_replace(_col(col), "`", "'")
    c = F.regexp_replace(c, r"[^A-Za-z0-9_' ]", "")
    c = F.regexp_replace(c, "_", " ")
    c = F.regexp_replace(c, r"'(?!(s|t|d|m|ve|re))", " ")
    c = F.regexp_replace(c, r"(^| )[0-9]+", " ")
    c = F.regexp_replace(c, " +", " ")
    return F.trim(c)


def tokens(col) -> Column:
    """Tokens of the cleaned lower-case ASCII text; an empty text gives ['']."""
    return F.split(clean_text(F.lower(fold_ascii(col))), " ")
