"""Shared pieces of the DuckDB statements that state what the jobs return.

Each job module composes these into a complete statement over the tables,
registered as views under their own names; the tests run both and compare.
"""

from __future__ import annotations


def fold(e: str) -> str:
    return f"regexp_replace({e}, '[^\\x00-\\x7F]', '', 'g')"


def clean(e: str) -> str:
    s = f"replace({e}, '`', '''')"
    s = f"regexp_replace({s}, '[^A-Za-z0-9_'' ]', '', 'g')"
    s = f"replace({s}, '_', ' ')"
    s = f"replace(replace(regexp_replace({s}, '''(s|t|d|m|ve|re)', '~\\1', 'g'), '''', ' '), '~', '''')"
    s = f"regexp_replace({s}, '(^| )[0-9]+', ' ', 'g')"
    s = f"regexp_replace({s}, ' +', ' ', 'g')"
    return f"trim({s})"


def tokens(e: str) -> str:
    return f"string_split({clean('lower(' + fold(e) + ')')}, ' ')"


def created_utc(e: str) -> str:
    return (f"CASE WHEN regexp_matches({e}, '^[A-Za-z]{{3}} ') "
            f"THEN try_strptime(substr({e}, 5), '%b %d %H:%M:%S %z %Y') END")


def local_time(e: str) -> str:
    return f"(({created_utc(e)}) AT TIME ZONE 'UTC') + INTERVAL 8 HOUR"


def count_matches(e: str, pattern: str) -> str:
    return f"CAST(len(regexp_extract_all({e}, '{pattern}')) AS DOUBLE)"


def strip_class(e: str, cls: str) -> str:
    return f"CAST(length(regexp_replace({e}, '{cls}', '', 'g')) AS DOUBLE)"


LEXICON_CTE = """
lex_parts AS (
  SELECT lexicon, line_no,
         string_split(regexp_replace(line, '^[ \\t\\n\\r\\x0B\\f]+|[ \\t\\n\\r\\x0B\\f]+$', '', 'g'), ',') AS parts
  FROM lexicon_lines),
lexicon AS (
  SELECT lexicon, parts[1] AS word, arg_max(CAST(parts[2] AS INTEGER), line_no) AS score,
         max(line_no) AS line_no
  FROM lex_parts
  WHERE len(parts) >= 2 AND parts[1] <> '' AND regexp_full_match(parts[2], '[+-]?[0-9]+')
  GROUP BY lexicon, parts[1])
"""
