"""Document fingerprints as Merkle trees, in column expressions.

A text falls into sections at blank lines, sections into paragraphs at line
breaks, and paragraphs into pieces of about 32 characters that end with a word.  Pieces are
hashed, and every level above hashes its children's hashes.  The fingerprint
begins with the root, which tells whether two texts are equal; the piece
hashes follow in the tree's shape, so that two fingerprints also show where
and how much their texts differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.llm.columns import computed_once

PIECE = r"[^\n]{32}\S{0,32}\s?|[^\n]+"
SECTION, PARAGRAPH, LEAF = "|", "/", "."


def tree(text: Column) -> Column:
    """Hashes of a text's pieces by section and paragraph; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    pieces = lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), lambda x: F.xxhash64(x))
    return F.transform(F.split(text, r"\n\s*\n"), lambda section: F.transform(F.split(section, "\n"), pieces))


def from_tree(nodes: Column) -> Column:
    """The fingerprint of a `tree`: 16 digits for the root, then 6 for each piece."""
    root = F.xxhash64(F.transform(nodes, lambda section: F.xxhash64(F.transform(section, lambda p: F.xxhash64(p)))))
    short = lambda leaf: F.substring(F.lpad(F.hex(leaf), 16, "0"), 11, 6)
    body = F.array_join(F.transform(nodes, lambda section: F.array_join(F.transform(
        section, lambda p: F.array_join(F.transform(p, short), LEAF)), PARAGRAPH)), SECTION)
    return F.lower(F.concat(F.lpad(F.hex(root), 16, "0"), F.lit(":"), body))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; equal texts, and null and empty ones, have the same."""
    return computed_once(tree(text), from_tree)


def _leaves(print_: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.substring_index(print_, ":", -1), r"[|/.]"), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of the larger fingerprint's distinct pieces that the other has too: 1 for equal texts, 0 for none in common."""
    own, other = _leaves(a), _leaves(b)
    shared = F.size(F.array_intersect(own, other)) / F.greatest(F.size(own), F.size(other), F.lit(1))
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), 1.0).otherwise(shared.cast("double"))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Places, from 0 and over all sections, of the paragraphs of ``a`` whose branch differs in ``b``."""
    own, other = (F.split(F.substring_index(x, ":", -1), r"[|/]") for x in (a, b))
    return F.filter(F.sequence(F.lit(0), F.size(own) - 1),
                    lambda i: ~F.coalesce(F.get(own, i) == F.get(other, i), F.lit(False)))
