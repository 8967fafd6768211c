"""Text normalisation as Spark column expressions.

Everything here builds a ``Column`` from built-in functions, so cleaning
runs inside the JVM (most of it inside whole-stage code generation) and a
corpus is cleaned in one narrow projection, partition by partition, with no
shuffle.  Word lists arrive as Python lists and become literals.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions: (?U) makes \s, \w and \b follow Unicode.
_WS = r"(?U)\s+"
NUMBER = r"\d+(?:\.\d+)?"
_MARK = "\ue000"  # private-use character that delimits rewritten spans


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c) -> Column:
    """A title as text, with null read as the empty string."""
    return F.coalesce(as_col(c), F.lit(""))


def lowered(c) -> Column:
    return F.lower(text_or_empty(c))


def str_array(values) -> Column:
    values = list(values)
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def str_map(pairs) -> Column:
    pairs = list(pairs)
    if not pairs:
        return F.create_map().cast("map<string,string>")
    flat = []
    for k, v in pairs:
        flat += [F.lit(k), F.lit(v)]
    return F.create_map(*flat)


def ws_tokens(c) -> Column:
    """Pieces between runs of Unicode white space; never an empty piece."""
    return F.filter(F.split(as_col(c), _WS), lambda t: t != F.lit(""))


def drop_terms(tokens: Column, terms) -> Column:
    terms = list(terms)
    if not terms:
        return tokens
    arr = str_array(terms)
    return F.filter(tokens, lambda t: ~F.array_contains(arr, t))


def map_terms(tokens: Column, pairs) -> Column:
    """Replace each token found in ``pairs`` by its replacement (one pass)."""
    pairs = list(pairs)
    if not pairs:
        return tokens
    m = str_map(pairs)
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(m, t), t))


# ---------------------------------------------------------------- cleaning recipes

def basic_tokens(title, stopwords) -> Column:
    """Lowercase, delete all but ASCII letters and white space, drop stop words."""
    kept = F.regexp_replace(lowered(title), r"(?U)[^a-z\s]", "")
    return drop_terms(ws_tokens(kept), stopwords)


def profile_tokens(title, stopwords, lemmas) -> Column:
    """Profiling clean: keep letters and ``$ + % .``, drop short and stop words, lemmatise."""
    kept = F.regexp_replace(lowered(title), r"(?U)[^a-z\s$+%.]", " ")
    toks = F.filter(ws_tokens(kept), lambda t: F.length(t) > 2)
    return map_terms(drop_terms(toks, stopwords), lemmas)


def is_negator(tok: Column, negators: Column) -> Column:
    return F.array_contains(negators, tok) | tok.endswith("n't")


def negation_marked(tokens: Column, negators) -> Column:
    """Fuse each negator with the next token into ``next_negated``.

    A left-to-right fold keeps the pending negator in the accumulator, so a
    fused token is never itself treated as a negator.  Returns a struct of
    the new tokens and the number of fusions.
    """
    neg = str_array(negators)
    init = F.struct(F.array().cast("array<string>").alias("out"),
                    F.lit(None).cast("string").alias("held"),
                    F.lit(0).alias("n"))

    def step(acc, t):
        return F.when(acc["held"].isNotNull(),
                      F.struct(F.concat(acc["out"], F.array(F.concat(t, F.lit("_negated")))).alias("out"),
                               F.lit(None).cast("string").alias("held"),
                               (acc["n"] + 1).alias("n"))) \
            .when(is_negator(t, neg),
                  F.struct(acc["out"].alias("out"), t.alias("held"), acc["n"].alias("n"))) \
            .otherwise(F.struct(F.concat(acc["out"], F.array(t)).alias("out"),
                                F.lit(None).cast("string").alias("held"), acc["n"].alias("n")))

    def finish(acc):
        return F.struct(
            F.when(acc["held"].isNotNull(), F.concat(acc["out"], F.array(acc["held"])))
             .otherwise(acc["out"]).alias("tokens"),
            acc["n"].alias("n_negations"))

    return F.aggregate(tokens, init, step, finish)


def _scaled_number(num: Column, zeros: int) -> Column:
    """``num`` × 10**zeros written in plain digits (no exponent, no trailing ``.0``)."""
    scaled = F.try_multiply(num.try_cast("decimal(38,10)"), F.lit(10 ** zeros).cast("decimal(38,0)"))
    text = scaled.cast("string")
    text = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return text


def amounts_normalized(text: Column) -> Column:
    """``$5`` → ``5 dollars``; ``5%`` → ``5 percent``; ``2.5 billion`` → ``2500000000``."""
    t = F.regexp_replace(text, r"\$(" + NUMBER + ")", "$1 dollars")
    t = F.regexp_replace(t, "(" + NUMBER + ")%", "$1 percent")
    # Wrap each "<number> million|billion" span in marks, split on them and
    # rewrite every odd piece arithmetically.
    t = F.regexp_replace(t, r"(" + NUMBER + r")(?U)(\s+)(million|billion)", _MARK + "$1 $3" + _MARK)
    pieces = F.split(t, _MARK)

    def rewrite(piece, i):
        num = F.regexp_extract(piece, "^(" + NUMBER + ")", 1)
        unit = F.regexp_extract(piece, "(million|billion)$", 1)
        value = F.when(unit == "million", _scaled_number(num, 6)).otherwise(_scaled_number(num, 9))
        return F.when(i % 2 == 1, F.coalesce(value, piece)).otherwise(piece)

    return F.array_join(F.transform(pieces, rewrite), "")


def _java_literal(s: str) -> str:
    return re.sub(r"([\\$])", r"\\\1", s)


def longest_first(pairs):
    return sorted(pairs, key=lambda kv: (-len(kv[0]), kv[0]))


def substring_replaced(text: Column, pairs) -> Column:
    """Replace each term as a plain substring, longest term first, in sequence."""
    for term, rep in longest_first(pairs):
        text = F.replace(text, F.lit(term), F.lit(rep))
    return text


def whole_word_replaced(text: Column, pairs) -> Column:
    """Replace terms not touching an ASCII letter or digit, longest first."""
    for term, rep in longest_first(pairs):
        text = F.regexp_replace(text, _java_pattern(term), _java_literal(rep))
    return text


def _java_pattern(term: str) -> str:
    return r"(?<![A-Za-z0-9])\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E(?![A-Za-z0-9])"


def phrases_joined(text: Column, pairs) -> Column:
    """Join phrases by substring, longest first; returns struct(joined, n_phrases)."""
    n = F.lit(0)
    for term, rep in longest_first(pairs):
        hits = F.floor((F.length(text) - F.length(F.replace(text, F.lit(term), F.lit("")))) / len(term))
        n = n + hits.cast("int")
        text = F.replace(text, F.lit(term), F.lit(rep))
    return F.struct(text.alias("joined"), n.alias("n_phrases"))


def word_tokens(title) -> Column:
    """Lowercased runs of two or more Unicode word characters."""
    return F.regexp_extract_all(lowered(title), F.lit(r"(?U)\w\w+"), 0)


def ngrams(tokens: Column, lo: int, hi: int) -> Column:
    """All n-grams with lo <= n <= hi, joined by one space, in order of n then position."""
    parts = []
    for n in range(lo, hi + 1):
        if n == 1:
            parts.append(tokens)
            continue
        k = n - 1
        parts.append(F.transform(
            F.filter(F.transform(tokens, lambda t, i: F.struct(t.alias("t"), i.alias("i"))),
                     lambda s: s["i"] + k < F.size(tokens)),
            lambda s: F.array_join(F.slice(tokens, s["i"] + 1, n), " ")))
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, p)
    return out


CJK_KEEP = r"[^\x{4E00}-\x{9FA5}A-Za-z0-9]"


def cjk_segments(title, dictionary) -> Column:
    """Segment Chinese text by the longest dictionary term at each position.

    Characters outside U+4E00–U+9FA5, ASCII letters and digits are removed
    first.  One regular expression does the scan: dictionary terms longest
    first (Java alternation takes the first alternative that matches, hence
    the longest term), then a run of ASCII letters and digits, then a single
    Chinese character.  Tokens of one character are dropped.
    """
    kept = F.regexp_replace(F.coalesce(as_col(title), F.lit("")), CJK_KEEP, "")
    terms = sorted({t for t in dictionary if t}, key=lambda t: (-len(t), t))
    alts = [r"\Q" + t + r"\E" for t in terms] + [r"[A-Za-z0-9]+", r"[\x{4E00}-\x{9FA5}]"]
    pattern = "(" + "|".join(alts) + ")"
    toks = F.regexp_extract_all(kept, F.lit(pattern), 1)
    return F.filter(toks, lambda t: F.length(t) > 1)
