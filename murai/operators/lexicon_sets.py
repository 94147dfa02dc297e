"""Lexicon lookups as hash-set membership tests.

A word list is small and bounded, so it is collected once (after a size
check) and turned into one ``IN`` set per score value. Catalyst turns each
large ``IN`` list into a hash set, so scoring a token costs a few hash probes,
needs no shuffle and works unchanged on a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest word list collected for set lookups; word lists are far smaller.
MAX_LEXICON_WORDS = 1_000_000


@dataclass(frozen=True)
class LexiconSets:
    """Per lexicon, the words of every non-zero score."""

    sets: dict[str, dict[int, tuple[str, ...]]]

    @classmethod
    def from_table(cls, table: DataFrame, max_words: int = MAX_LEXICON_WORDS) -> "LexiconSets":
        nonzero = table.filter(F.col("score") != 0).select("lexicon", "word", "score")
        rows = nonzero.limit(max_words + 1).collect()
        if len(rows) > max_words:
            raise ValueError(f"lexicon has more than the {max_words} scored words that set lookups allow; "
                             "murai.operators.large_lexicons.joined_scores has no limit")
        sets: dict[str, dict[int, list[str]]] = {}
        for row in rows:
            sets.setdefault(row["lexicon"], {}).setdefault(int(row["score"]), []).append(row["word"])
        return cls({lex: {s: tuple(sorted(ws)) for s, ws in by.items()} for lex, by in sets.items()})

    @property
    def names(self) -> list[str]:
        return sorted(self.sets)

    def score_sql(self, var: str, lexicon: str, sign: int = 0) -> str:
        """SQL for the score of ``var`` in ``lexicon`` (0 when absent); sign>0 keeps positives, sign<0 negatives."""
        arms = []
        for score, words in sorted(self.sets.get(lexicon, {}).items()):
            if (sign > 0 and score < 0) or (sign < 0 and score > 0):
                continue
            arms.append(f"WHEN {var} IN ({', '.join(_sql_string(w) for w in words)}) THEN {score}")
        return f"(CASE {' '.join(arms)} ELSE 0 END)" if arms else "0"

    def total(self, array_col: str, lexicons: list[str] | None, sign: int) -> Column:
        """Sum over the array column ``array_col`` of its scores of one sign, over the given lexicons.

        The expression is handed to Spark as SQL text, so even a large word
        list costs one parse rather than one call per word.
        """
        lexs = lexicons if lexicons is not None else self.names
        body = " + ".join(self.score_sql("w", lex, sign) for lex in lexs) or "0"
        return F.expr(f"aggregate(`{array_col}`, CAST(0 AS BIGINT), (acc, w) -> acc + {body})")

    def matches(self, array_col: str, lexicon: str) -> Column:
        """How many elements of ``array_col`` have a non-zero score in ``lexicon``."""
        return F.expr(f"size(filter(`{array_col}`, w -> {self.score_sql('w', lexicon)} <> 0))")


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
