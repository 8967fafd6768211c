"""Headline text: cleaning recipes, handcrafted features, n-grams, vocabulary and TF-IDF.

All cleaning and features are column expressions over one narrow projection
of ``headlines``; only the corpus statistics (vocabulary, document counts,
top terms) shuffle, and they shuffle small, pre-aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import text as tx
from kestrel.operators.features import term_frequencies, tfidf_long, vocabulary
from kestrel.operators.split import stratified_folds as assign_folds
from kestrel.sources.lexicon import Lexicon, load_lexicon
from kestrel.sources.tables import read_table

EPS = 1e-10
# Words kept although the English stop list holds them: they carry sentiment strength.
INTENSIFIERS = ["very", "most", "more", "too", "only", "against", "few", "over", "under", "up", "down", "off"]
# Finance words that behave like stop words in headlines.
DOMAIN_STOPWORDS = ["company", "companies", "inc", "corp", "ltd", "plc", "said", "says", "co"]


def _headlines(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "headlines")


def _context(spark, data_dir) -> tuple[DataFrame, Lexicon]:
    return _headlines(spark, data_dir), load_lexicon(spark, data_dir)


# Unicode white space for DuckDB, whose \s is ASCII only.
WS_SQL = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_tokens(expr: str) -> str:
    return f"list_filter(regexp_split_to_array({expr}, '{WS_SQL}+'), lambda t: t <> '')"


def _sql_terms(lex_list: str) -> str:
    return f"(select list(distinct term) from word_lists where list_name = '{lex_list}')"


# ------------------------------------------------------------------ cleaning recipes

def clean_basic_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase, delete all but ASCII letters and white space, drop basic stop words."""
    h, lex = _context(spark, data_dir)
    toks = tx.basic_tokens("news_title", lex.list("stop_basic"))
    return h.select("doc_id", toks.alias("_t")).select(
        "doc_id", F.array_join("_t", " ").alias("cleaned"), F.size("_t").alias("n_tokens"))


_BASIC_TOKENS_SQL = f"""
list_filter({_sql_tokens("regexp_replace(lower(coalesce(news_title, '')), '[^a-z" + WS_SQL[1:-1] + "]', '', 'g')")},
            lambda t: not list_contains(lx.stop, t))
"""

# One-row table of the word lists the SQL checks need.
_LX_SQL = """lx as (select list(distinct term) filter (where list_name = 'stop_basic') as stop,
                      map_from_entries(list(distinct {'k': term, 'v': replacement}) filter (where list_name = 'lemma')) as lemma
               from word_lists)"""

CLEAN_BASIC_TITLES_SQL = f"""
with {_LX_SQL}
select doc_id, array_to_string(toks, ' ') as cleaned, len(toks)::int as n_tokens
from (select doc_id, {_BASIC_TOKENS_SQL} as toks from headlines, lx)
"""


def clean_profile_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiling clean: keep letters and ``$ + % .``, drop short and stop words, map lemmas."""
    h, lex = _context(spark, data_dir)
    toks = tx.profile_tokens("news_title", lex.list("stop_basic"), lex.mapping("lemma"))
    return h.where(F.col("news_title").isNotNull()).select("doc_id", toks.alias("tokens"))


_PROFILE_TOKENS_SQL = f"""
list_transform(list_filter({_sql_tokens("regexp_replace(lower(news_title), '[^a-z$+%." + WS_SQL[1:-1] + "]', ' ', 'g')")},
                           lambda t: length(t) > 2 and not list_contains(lx.stop, t)),
               lambda t: coalesce(lx.lemma[t], t))
"""

CLEAN_PROFILE_TITLES_SQL = f"""
with {_LX_SQL}
select doc_id, {_PROFILE_TOKENS_SQL} as tokens from headlines, lx where news_title is not null
"""


def english_stopwords(lex: Lexicon) -> list[str]:
    """Stop list for finance: English defaults minus negators and intensifiers, plus domain filler."""
    base = set(StopWordsRemover.loadDefaultStopWords("english"))
    keep = set(lex.list("negator")) | set(INTENSIFIERS) | {"not", "no", "nor"}
    return sorted((base - keep) | set(DOMAIN_STOPWORDS))


def token_filter(tokens: Column, stopwords: list[str], max_words: int = 100) -> Column:
    """First ``max_words`` tokens; keep alphabetic non-stop words, underscore words, numbers, '$' and '%'."""
    first = F.slice(tokens, 1, max_words)
    stop = tx.str_array(stopwords)

    def keep(t):
        return ((t.rlike(r"^\p{L}+(_\p{L}+)*$") & ~F.array_contains(stop, t))
                | t.rlike(r"^\d+(\.\d+)?$") | t.rlike(r"^[$%]$"))

    return F.filter(first, keep)


def _symbol_split(text: Column) -> Column:
    """Tokens of words, numbers and the symbols $ and %, as a word tokenizer would split them."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[\w]+(?:\.\d+)?|[$%]"), 0)


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first hundred tokens that are alphabetic non-stop words, numbers, '$' or '%'."""
    h, lex = _context(spark, data_dir)
    toks = _symbol_split(F.lower(F.col("news_title")))
    return h.where(F.col("news_title").isNotNull()).select(
        "doc_id", token_filter(toks, english_stopwords(lex)).alias("tokens"))


def financial_clean(title: Column, lex: Lexicon, max_words: int = 100) -> Column:
    """Full financial clean, in order: negation marking, amounts, contractions, symbol stripping,
    abbreviations, phrases, token filtering, lemmas.  Underscore tokens survive the filter."""
    low = F.lower(tx.text_or_empty(title))
    marked = tx.negation_marked(tx.ws_tokens(low), lex.list("negator"))["tokens"]
    # A mark after a negated word stays behind the fused word, so that it can be stripped from it.
    t = F.regexp_replace(F.array_join(marked, " "), r"([.,;:!?]+)_negated", "_negated$1")
    t = tx.amounts_normalized(t)
    # Abbreviations containing symbols (p/e, m&a) expand before symbols are stripped.
    symbolic = [(k, v) for k, v in lex.mapping("abbreviation") if not k.isalnum()]
    plain = [(k, v) for k, v in lex.mapping("abbreviation") if k.isalnum()]
    t = tx.whole_word_replaced(t, symbolic)
    t = tx.substring_replaced(t, lex.mapping("contraction"))
    t = F.regexp_replace(t, r"(?U)[^\w\s.,!?\-+%$&]", " ")
    t = F.trim(F.regexp_replace(t, r"(?U)\s+", " "))
    t = tx.whole_word_replaced(t, plain)
    t = tx.phrases_joined(t, lex.mapping("phrase"))["joined"]
    toks = token_filter(_symbol_split(t), english_stopwords(lex), max_words)
    return tx.map_terms(toks, lex.mapping("lemma"))


def clean_financial_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full financial headline clean in one projection."""
    h, lex = _context(spark, data_dir)
    toks = financial_clean(F.col("news_title"), lex)
    return h.where(F.col("news_title").isNotNull()).select(
        "doc_id", F.array_join(toks, " ").alias("cleaned"), F.size(toks).alias("n_tokens"))


def stem(tokens: Column) -> Column:
    """Light suffix stripping (-ing, -ed, -es, -s, -ly) for words longer than four letters."""
    def one(t):
        s = F.when(F.length(t) > 4, F.regexp_replace(t, r"(ingly|edly|ing|ed|ly|es|s)$", "")).otherwise(t)
        return F.when(F.length(s) >= 3, s).otherwise(t)
    return F.transform(tokens, one)


def conservative_clean(title: Column, lex: Lexicon, max_words: int = 100, stemming: bool = False) -> Column:
    """Conservative clean: amounts rewritten ('5 pct' → '5percent', '$2 million' → 'dollar2m'),
    symbol keeping, truncation, short and stop word removal, lemmas, optional stemming."""
    t = F.lower(tx.text_or_empty(title))
    t = F.regexp_replace(t, r"(\d+(?:\.\d+)?)\s*(?:pct|percent|%)", "$1percent")
    t = F.regexp_replace(t, r"\$\s*(\d+(?:\.\d+)?)\s*(?:million|mln|m)\b", "dollar$1m")
    t = F.regexp_replace(t, r"\$\s*(\d+(?:\.\d+)?)\s*(?:billion|bn|b)\b", "dollar$1b")
    t = F.regexp_replace(t, r"(?U)[^\w\s.,!?\-+%$&]", " ")
    toks = F.slice(tx.ws_tokens(t), 1, max_words)
    toks = F.transform(toks, lambda w: F.regexp_replace(w, r"^[.,!?]+|[.,!?]+$", ""))
    toks = F.filter(toks, lambda w: F.length(w) > 1)
    toks = tx.drop_terms(toks, english_stopwords(lex))
    toks = tx.map_terms(toks, lex.mapping("lemma"))
    return stem(toks) if stemming else toks


def clean_conservative_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    h, lex = _context(spark, data_dir)
    toks = conservative_clean(F.col("news_title"), lex)
    return h.where(F.col("news_title").isNotNull()).select(
        "doc_id", F.array_join(toks, " ").alias("cleaned"), F.size(toks).alias("n_tokens"))


def mark_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse each negator with the following word into ``word_negated``."""
    h, lex = _context(spark, data_dir)
    m = tx.negation_marked(tx.ws_tokens(F.lower(F.col("news_title"))), lex.list("negator"))
    return h.where(F.col("news_title").isNotNull()).select("doc_id", m.alias("m")).select(
        "doc_id", F.array_join("m.tokens", " ").alias("marked"), F.col("m.n_negations").alias("n_negations"))


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money, percentages and million/billion amounts rewritten as words and plain digits."""
    h = _headlines(spark, data_dir)
    return h.where(F.col("news_title").isNotNull()).select(
        "doc_id", tx.amounts_normalized(F.lower("news_title")).alias("normalized"))


def expand_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contractions by substring, then whole-word abbreviations, each longest first."""
    h, lex = _context(spark, data_dir)
    t = tx.substring_replaced(F.lower("news_title"), lex.mapping("contraction"))
    t = tx.whole_word_replaced(t, lex.mapping("abbreviation"))
    return h.where(F.col("news_title").isNotNull()).select("doc_id", t.alias("expanded"))


def join_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known multi-word phrases joined with underscores, with the number of replacements."""
    h, lex = _context(spark, data_dir)
    j = tx.phrases_joined(F.lower("news_title"), lex.mapping("phrase"))
    return h.where(F.col("news_title").isNotNull()).select("doc_id", j.alias("j")).select(
        "doc_id", "j.joined", "j.n_phrases")


def normalize_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lemma-mapped terms of the basic clean: documents, occurrences and source forms."""
    h, lex = _context(spark, data_dir)
    toks = tx.basic_tokens("news_title", lex.list("stop_basic"))
    lemma = tx.str_map(lex.mapping("lemma")) if lex.mapping("lemma") else None
    occ = h.select("doc_id", F.explode(toks).alias("form"))
    term = F.coalesce(F.try_element_at(lemma, F.col("form")), F.col("form")) if lemma is not None else F.col("form")
    occ = occ.withColumn("term", term)
    return occ.groupBy("term").agg(F.count_distinct("doc_id").alias("n_docs"),
                                   F.count(F.lit(1)).alias("n_occurrences"),
                                   F.count_distinct("form").cast("int").alias("n_forms"))


NORMALIZE_VOCABULARY_SQL = f"""
with {_LX_SQL}, o as (select doc_id, unnest({_BASIC_TOKENS_SQL}) as form from headlines, lx),
m as (select o.doc_id, o.form, coalesce(w.replacement, o.form) as term from o
      left join (select term, max(replacement) as replacement from word_lists where list_name = 'lemma' group by 1) w on w.term = o.form)
select term, count(distinct doc_id) as n_docs, count(*) as n_occurrences, count(distinct form)::int as n_forms from m group by term
"""


# ------------------------------------------------------------------ handcrafted features

def _contains_count(text: Column, terms) -> Column:
    terms = sorted(set(terms))
    if not terms:
        return F.lit(0)
    return reduce(lambda a, b: a + b, [F.when(text.contains(t), 1).otherwise(0) for t in terms])


def _any_contains(text: Column, terms) -> Column:
    terms = sorted(set(terms))
    if not terms:
        return F.lit(0)
    return F.when(reduce(lambda a, b: a | b, [text.contains(t) for t in terms]), 1).otherwise(0)


def polarity_columns(title: Column, lex: Lexicon) -> list[Column]:
    text = F.lower(tx.text_or_empty(title))
    pos = _contains_count(text, lex.list("positive"))
    neg = _contains_count(text, lex.list("negative"))
    return [pos.alias("pos_count"), neg.alias("neg_count"),
            (pos / (pos + neg + F.lit(EPS))).alias("pos_ratio"),
            (neg / (pos + neg + F.lit(EPS))).alias("neg_ratio"),
            (pos - neg).alias("polarity"),
            _any_contains(text, lex.list("strong_positive")).alias("strong_pos"),
            _any_contains(text, lex.list("strong_negative")).alias("strong_neg")]


def domain_columns(title: Column, lex: Lexicon) -> list[Column]:
    text = F.lower(tx.text_or_empty(title))
    n_words = F.size(tx.ws_tokens(tx.text_or_empty(title)))
    dom = _contains_count(text, lex.list("domain"))

    def flag(w):
        return F.when(text.contains(w), 1).otherwise(0)

    return [dom.alias("domain_count"), (dom / (n_words + F.lit(EPS))).alias("domain_density"),
            flag("earning").alias("has_earnings"), flag("dividend").alias("has_dividend"),
            flag("forecast").alias("has_forecast"), flag("rating").alias("has_rating")]


def length_columns(title: Column) -> list[Column]:
    raw = tx.text_or_empty(title)
    n_words = F.size(tx.ws_tokens(raw))
    n_chars = F.length(raw)
    return [n_words.alias("n_words"), n_chars.alias("n_chars"),
            F.when(n_words == 0, F.lit(0.0)).otherwise(n_chars / (n_words + F.lit(EPS))).alias("chars_per_word"),
            F.when(n_words < 10, 1).otherwise(0).alias("is_short"),
            F.when(n_words > 20, 1).otherwise(0).alias("is_long")]


def amount_columns(title: Column) -> list[Column]:
    text = F.lower(tx.text_or_empty(title))

    def flag(p):
        return F.when(text.rlike(p), 1).otherwise(0)

    return [flag("[0-9]").alias("has_number"),
            flag(r"[0-9](?U)\s*(%|percent|pct)").alias("has_percent"),
            flag(r"\$[0-9]|[0-9] (million|billion|mln|bn)").alias("has_money")]


def position_columns(title: Column, lex: Lexicon) -> list[Column]:
    toks = tx.ws_tokens(F.lower(tx.text_or_empty(title)))
    first3 = F.slice(toks, 1, 3)
    last3 = F.when(F.size(toks) < 3, toks).otherwise(F.slice(toks, -3, 3))
    pos = tx.str_array(sorted(set(lex.list("positive"))))
    neg = tx.str_array(sorted(set(lex.list("negative"))))

    def hits(part, arr):
        return F.size(F.array_intersect(arr, part))

    return [hits(first3, pos).alias("pos_first"), hits(first3, neg).alias("neg_first"),
            hits(last3, pos).alias("pos_last"), hits(last3, neg).alias("neg_last")]


def negation_columns(title: Column, lex: Lexicon) -> list[Column]:
    toks = tx.ws_tokens(F.lower(tx.text_or_empty(title)))
    negs = tx.str_array(lex.list("negator"))
    pos = tx.str_array(lex.list("positive"))
    neg = tx.str_array(lex.list("negative"))

    def followed_by(arr):
        flags = F.transform(toks, lambda t, i: tx.is_negator(t, negs)
                            & F.array_contains(arr, F.try_element_at(toks, i + 2)))
        return F.size(F.filter(flags, lambda b: F.coalesce(b, F.lit(False))))

    return [F.when(F.exists(toks, lambda t: tx.is_negator(t, negs)), 1).otherwise(0).alias("has_negator"),
            followed_by(pos).alias("neg_pos"), followed_by(neg).alias("neg_neg")]


def headline_feature_columns(title: Column, lex: Lexicon) -> list[Column]:
    """The 28 handcrafted features, as doubles, in published order."""
    cols = (polarity_columns(title, lex) + domain_columns(title, lex) + length_columns(title)
            + amount_columns(title) + position_columns(title, lex) + negation_columns(title, lex))
    return [c.cast("double") for c in cols]


FEATURE_NAMES = ["pos_count", "neg_count", "pos_ratio", "neg_ratio", "polarity", "strong_pos", "strong_neg",
                 "domain_count", "domain_density", "has_earnings", "has_dividend", "has_forecast", "has_rating",
                 "n_words", "n_chars", "chars_per_word", "is_short", "is_long", "has_number", "has_percent",
                 "has_money", "pos_first", "neg_first", "pos_last", "neg_last", "has_negator", "neg_pos", "neg_neg"]


def _feature_query(builder, needs_lex=True):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        h, lex = _context(spark, data_dir)
        cols = builder(F.col("news_title"), lex) if needs_lex else builder(F.col("news_title"))
        return h.select("doc_id", *cols)
    return run


def polarity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative lexicon entries present as substrings, ratios, difference, strong flags."""
    return _feature_query(polarity_columns)(spark, data_dir)


def domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain entries present, density per word, and four topic flags."""
    return _feature_query(domain_columns)(spark, data_dir)


def length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, characters, characters per word, short and long flags."""
    return _feature_query(length_columns, needs_lex=False)(spark, data_dir)


def amount_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of a number, a percentage and a money amount."""
    return _feature_query(amount_columns, needs_lex=False)(spark, data_dir)


def position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon entries equal to one of the first or last three tokens."""
    return _feature_query(position_columns)(spark, data_dir)


def negation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any negator, and negators followed by a positive or a negative word."""
    return _feature_query(negation_columns)(spark, data_dir)


def headline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 28 handcrafted features per headline, as doubles."""
    return _feature_query(headline_feature_columns)(spark, data_dir)


_LOW = "lower(coalesce(news_title, ''))"


def _sql_contains_count(lst):
    return f"len(list_filter({_sql_terms(lst)}, lambda w: contains({_LOW}, w)))"


POLARITY_FEATURES_SQL = f"""
select doc_id, pos::int as pos_count, neg::int as neg_count, pos / (pos + neg + 1e-10) as pos_ratio,
       neg / (pos + neg + 1e-10) as neg_ratio, (pos - neg)::int as polarity,
       (sp > 0)::int as strong_pos, (sn > 0)::int as strong_neg
from (select doc_id, {_sql_contains_count('positive')} as pos, {_sql_contains_count('negative')} as neg,
             {_sql_contains_count('strong_positive')} as sp, {_sql_contains_count('strong_negative')} as sn from headlines)
"""

DOMAIN_FEATURES_SQL = f"""
select doc_id, d::int as domain_count, d / (nw + 1e-10) as domain_density,
  contains({_LOW}, 'earning')::int as has_earnings, contains({_LOW}, 'dividend')::int as has_dividend,
  contains({_LOW}, 'forecast')::int as has_forecast, contains({_LOW}, 'rating')::int as has_rating
from (select *, {_sql_contains_count('domain')} as d, len({_sql_tokens("coalesce(news_title, '')")}) as nw from headlines)
"""

LENGTH_FEATURES_SQL = f"""
select doc_id, nw::int as n_words, nc::int as n_chars, case when nw = 0 then 0.0 else nc / (nw + 1e-10) end as chars_per_word,
       (nw < 10)::int as is_short, (nw > 20)::int as is_long
from (select doc_id, len({_sql_tokens("coalesce(news_title, '')")}) as nw, length(coalesce(news_title, '')) as nc from headlines)
"""

AMOUNT_FLAGS_SQL = f"""
select doc_id, regexp_matches({_LOW}, '[0-9]')::int as has_number,
       regexp_matches({_LOW}, '[0-9]{WS_SQL}*(%|percent|pct)')::int as has_percent,
       regexp_matches({_LOW}, '\\$[0-9]|[0-9] (million|billion|mln|bn)')::int as has_money from headlines
"""

POSITION_FEATURES_SQL = f"""
with t as (select doc_id, {_sql_tokens(_LOW)} as toks from headlines),
p as (select doc_id, toks[1:3] as f3, case when len(toks) < 3 then toks else toks[-3:] end as l3 from t)
select doc_id,
  len(list_filter({_sql_terms('positive')}, lambda w: list_contains(f3, w)))::int as pos_first,
  len(list_filter({_sql_terms('negative')}, lambda w: list_contains(f3, w)))::int as neg_first,
  len(list_filter({_sql_terms('positive')}, lambda w: list_contains(l3, w)))::int as pos_last,
  len(list_filter({_sql_terms('negative')}, lambda w: list_contains(l3, w)))::int as neg_last
from p
"""


# ------------------------------------------------------------------ n-grams, vocabulary, TF-IDF

def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram counts per headline over word tokens of two or more characters."""
    h = _headlines(spark, data_dir)
    grams = tx.ngrams(tx.word_tokens("news_title"), 1, 2)
    return (h.select("doc_id", F.explode(grams).alias("ngram"))
            .groupBy("doc_id", "ngram").agg(F.count(F.lit(1)).cast("int").alias("count")))


_WORD_TOKENS_SQL = "regexp_extract_all(lower(coalesce(news_title, '')), '[\\p{L}\\p{N}\\p{Mn}\\p{Mc}_]{2,}')"

WORD_NGRAMS_SQL = f"""
with t as (select doc_id, {_WORD_TOKENS_SQL} as toks from headlines),
g as (select doc_id, unnest(toks) as ngram from t
      union all
      select doc_id, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) from t)
select doc_id, ngram, count(*)::int as count from g group by 1, 2
"""


def unigram_frequencies(h: DataFrame) -> DataFrame:
    return term_frequencies(h.select("doc_id", tx.word_tokens("news_title").alias("tokens")), "doc_id", "tokens")


def headline_vocabulary(h: DataFrame) -> tuple[DataFrame, int]:
    n_docs = h.count()
    vocab = vocabulary(unigram_frequencies(h), n_docs, min_df=2, max_df=0.95, max_features=5000)
    return vocab, n_docs


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigrams with document frequency at least 2 and at most 95%, top 5,000 by count, ties by term."""
    vocab, _ = headline_vocabulary(_headlines(spark, data_dir))
    return vocab.select("term", "doc_freq", "corpus_count", "index")


_TF_SQL = f"""
tf as (select doc_id, term, count(*) as tf from (select doc_id, unnest({_WORD_TOKENS_SQL}) as term from headlines) group by 1, 2)
"""
_VOCAB_SQL = f"""
{_TF_SQL},
st as (select term, count(*) as doc_freq, sum(tf) as corpus_count from tf group by 1),
vocab as (select term, doc_freq, corpus_count, (row_number() over (order by corpus_count desc, term collate "C") - 1)::int as index
          from st where doc_freq >= 2 and doc_freq <= 0.95 * (select count(*) from headlines) qualify index < 5000)
"""

FIT_VOCABULARY_SQL = f"with {_VOCAB_SQL} select term, doc_freq, corpus_count, index from vocab"


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed TF-IDF (+1) over the fitted vocabulary, L2-normalised per headline, in long form."""
    h = _headlines(spark, data_dir)
    vocab, n_docs = headline_vocabulary(h)
    return tfidf_long(unigram_frequencies(h), vocab, n_docs, "doc_id")


TFIDF_WEIGHTS_SQL = f"""
with {_VOCAB_SQL},
raw as (select tf.doc_id, tf.term, tf.tf * (ln((1.0 + (select count(*) from headlines)) / (1.0 + v.doc_freq)) + 1) as r
        from tf join vocab v using (term))
select doc_id, term, r / sqrt(sum(r * r) over (partition by doc_id)) as weight from raw
"""


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and non-zero share of the headline TF-IDF matrix."""
    h = _headlines(spark, data_dir)
    vocab, n_docs = headline_vocabulary(h)
    nnz = unigram_frequencies(h).join(vocab.select("term"), "term", "left_semi")
    kinds = vocab.select(F.lit("term").alias("k")).unionByName(nnz.select(F.lit("cell").alias("k")))
    counts = kinds.agg(F.count_if(F.col("k") == "term").alias("n_terms"),
                       F.count_if(F.col("k") == "cell").alias("n_nonzero"))
    return counts.select(F.lit(n_docs).cast("long").alias("n_docs"), "n_terms", "n_nonzero",
                         (F.col("n_nonzero") / (F.lit(n_docs) * F.col("n_terms"))).alias("density"))


MATRIX_DENSITY_SQL = f"""
with {_VOCAB_SQL}
select (select count(*) from headlines) as n_docs, (select count(*) from vocab) as n_terms,
       (select count(*) from tf join vocab using (term)) as n_nonzero,
       (select count(*) from tf join vocab using (term)) / ((select count(*) from headlines) * (select count(*) from vocab)) as density
"""


# ------------------------------------------------------------------ corpus profiles

def length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character and word length statistics, overall and per sentiment class."""
    h = _headlines(spark, data_dir).where(F.col("news_title").isNotNull())
    lens = h.select(F.col("sentiment").cast("string").alias("s"),
                    F.length("news_title").cast("double").alias("chars"),
                    F.size(tx.ws_tokens(F.col("news_title"))).cast("double").alias("words"))
    long = lens.unpivot(["s"], ["chars", "words"], "measure", "v")
    v = F.col("v")
    aggs = [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.median(v).alias("median"), F.max(v).alias("max")]
    rolled = long.rollup("measure", "s").agg(F.grouping("s").alias("_g"), *aggs)
    rolled = rolled.where(F.col("measure").isNotNull() & ((F.col("_g") == 1) | F.col("s").isin("-1", "1")))
    return rolled.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("s")).alias("group"),
                         "measure", "count", "mean", "std", "min", "median", "max")


LENGTH_PROFILE_SQL = f"""
with t as (select sentiment::varchar as s, length(news_title)::double as chars,
                  len({_sql_tokens('news_title')})::double as words from headlines where news_title is not null),
l as (select s, 'chars' as measure, chars as v from t union all select s, 'words', words from t),
g as (select 'all' as "group", measure, v from l union all select s, measure, v from l where s in ('-1', '1'))
select "group", measure, count(v) as count, avg(v) as mean, stddev_samp(v) as std, min(v) as min,
       quantile_cont(v, 0.5) as median, max(v) as max from g group by 1, 2
"""


def top_terms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent profiling-clean tokens per sentiment class."""
    h, lex = _context(spark, data_dir)
    toks = tx.profile_tokens("news_title", lex.list("stop_basic"), lex.mapping("lemma"))
    occ = (h.where(F.col("news_title").isNotNull() & F.col("sentiment").isNotNull())
           .select("sentiment", F.explode(toks).alias("token")))
    counts = occ.groupBy("sentiment", "token").agg(F.count(F.lit(1)).alias("count"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("sentiment").orderBy(F.desc("count"), F.asc("token"))).cast("int"))
    return ranked.where(F.col("rank") <= 20).select("sentiment", "rank", "token", "count")


TOP_TERMS_BY_CLASS_SQL = f"""
with {_LX_SQL}, o as (select sentiment, unnest({_PROFILE_TOKENS_SQL}) as token from headlines, lx
           where news_title is not null and sentiment is not null),
c as (select sentiment, token, count(*) as count from o group by 1, 2),
r as (select *, row_number() over (partition by sentiment order by count desc, token collate "C") as rank from c)
select sentiment, rank::int as rank, token, count from r where rank <= 20
"""


def headline_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of repeated-title groups, with group size and whether their labels conflict."""
    h = _headlines(spark, data_dir).where(F.col("news_title").isNotNull())
    groups = h.groupBy("news_title").agg(
        F.count(F.lit(1)).alias("group_size"),
        (F.max(F.when(F.col("sentiment") == 1, 1)).isNotNull() &
         F.max(F.when(F.col("sentiment") == -1, 1)).isNotNull()).alias("conflicting"))
    dup = groups.where(F.col("group_size") >= 2)
    return h.join(dup, "news_title", "inner").select("doc_id", "news_title", "group_size", "conflicting")


HEADLINE_DUPLICATE_REPORT_SQL = """
with g as (select news_title, count(*) as group_size,
                  (count(*) filter (where sentiment = 1) > 0 and count(*) filter (where sentiment = -1) > 0) as conflicting
           from headlines where news_title is not null group by 1 having count(*) >= 2)
select h.doc_id, h.news_title, g.group_size, g.conflicting from headlines h join g using (news_title)
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded stratified folds over labelled headlines."""
    h = _headlines(spark, data_dir).where(F.col("sentiment").isNotNull()).select("doc_id", "sentiment")
    return assign_folds(h, "sentiment", "doc_id", 5, 42).select("doc_id", "fold")


__all__ = [n for n in dir() if not n.startswith("_")]
