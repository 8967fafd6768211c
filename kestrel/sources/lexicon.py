"""Word lists used by text cleaning and features.

The ``word_lists`` table holds small named lists (stop words, polarity
lexicons, contraction and abbreviation mappings, a segmentation
dictionary).  They become literal arrays and maps inside column
expressions, so every executor evaluates them in the JVM without a join.
A list is a parameter, not data: reading one larger than ``MAX_TERMS``
is refused rather than pulled onto the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

MAX_TERMS = 100_000


@dataclass(frozen=True)
class Lexicon:
    """Named term lists and term → replacement mappings."""

    terms: dict = field(default_factory=dict)
    mappings: dict = field(default_factory=dict)

    def list(self, name: str) -> list[str]:
        return list(self.terms.get(name, []))

    def mapping(self, name: str) -> list[tuple[str, str]]:
        return list(self.mappings.get(name, []))


def lexicon_from_frame(df: DataFrame) -> Lexicon:
    """Collect a ``(list_name, term, replacement)`` frame into a Lexicon."""
    rows = (df.select("list_name", "term", "replacement")
            .where(F.col("list_name").isNotNull() & F.col("term").isNotNull())
            .dropDuplicates(["list_name", "term"])
            .limit(MAX_TERMS + 1).collect())
    if len(rows) > MAX_TERMS:
        raise ValueError(f"word lists exceed {MAX_TERMS} terms; pass them as a table join instead")
    terms: dict[str, list[str]] = {}
    mappings: dict[str, list[tuple[str, str]]] = {}
    for r in sorted(rows, key=lambda r: (r.list_name, r.term)):
        terms.setdefault(r.list_name, []).append(r.term)
        if r.replacement is not None:
            mappings.setdefault(r.list_name, []).append((r.term, r.replacement))
    return Lexicon(terms=terms, mappings=mappings)


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return lexicon_from_frame(read_table(spark, data_dir, "word_lists"))
