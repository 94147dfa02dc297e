"""Decoding and clean-up of raw messages and topic payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# One well-formed UTF-8 sequence, with each byte as the Latin-1 character of the same number.
_UTF8_SEQUENCE = "|".join([
    r"[\x00-\x7F]", r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]", r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}", r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}", r"[\xF1-\xF3][\x80-\xBF]{3}", r"\xF4[\x80-\x8F][\x80-\xBF]{2}"])


def decode_payload(col) -> Column:
    """Bytes to text, deleting bytes that are not valid UTF-8; NULL stays NULL."""
    text = _col(col).cast("string")
    letters = F.decode(_col(col).cast("binary"), "ISO-8859-1")
    kept = F.regexp_replace(letters, f"(?s)({_UTF8_SEQUENCE})|.", "$1")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(kept, "ISO-8859-1").cast("string"))


def extract_json(col) -> Column:
    """From the first '{' through the last '}' of the same line; NULL without one."""
    return F.nullif(F.regexp_extract(_col(col), r"(?d)\{.+\}", 0), F.lit(""))


def _java_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def scrub_newlines(col, replacement: str = " ") -> Column:
    """Replace each JSON escape \\n or \\r by ``replacement``; escaped backslashes stay."""
    return F.regexp_replace(_col(col), r"(?<!\\)((?:\\\\)*)\\[nr]", "$1" + _java_replacement(replacement))


_STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "bad", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false"}


def is_one_json_value(col) -> Column:
    """True when the text is one valid JSON value and nothing else. Keys may repeat, and numbers have any size."""
    as_item = F.json_array_length(F.concat(F.lit("["), _col(col), F.lit("]")))
    field = F.concat(F.lit('{"v":'), _col(col), F.lit("}"))
    # The lengths tell whether the text ends with its first value; the parser tells whether that value is valid.
    alone = (as_item == 1) & (F.json_array_length(F.concat(F.lit("["), field, F.lit("]"))) == 1)
    return F.coalesce(alone & F.from_json(field, "v string, bad string", _STRICT_JSON)["bad"].isNull(), F.lit(False))


def normalize_json(col) -> Column:
    """The JSON value on one line without white space between its parts, which stay as written; NULL for invalid text."""
    compact = F.regexp_replace(_col(col), r'''("(?:[^"\\]++|\\.)*+")|[ \t\r\n]++''', "$1")
    return F.when(is_one_json_value(col), compact)
