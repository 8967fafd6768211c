"""Text expressions on small hand-built rows, including odd ones."""

from pyspark.sql import functions as F

from kestrel.functions import text as tx
from kestrel.plans.campaign_profile import natural_sort_key
from kestrel.plans.headline_text import amount_columns, length_columns

STOP = ["a", "an", "and", "by", "the", "of", "on"]


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "t string").select(expr.alias("o")).first()["o"]


def test_basic_clean_known_answer(spark):
    title = "ag 's press meet disrupted by commotion caused by najib 's supporters"
    toks = one(spark, title, tx.basic_tokens(F.col("t"), STOP))
    assert " ".join(toks) == "ag s press meet disrupted commotion caused najib s supporters"
    lens = spark.createDataFrame([(title,)], "t string").select(*length_columns(F.col("t"))).first()
    assert lens["n_chars"] == 69 and lens["n_words"] == 12


def test_basic_clean_odd_rows(spark):
    assert one(spark, None, tx.basic_tokens(F.col("t"), STOP)) == []
    assert one(spark, "   ", tx.basic_tokens(F.col("t"), STOP)) == []
    # No-break space separates words; accented letters are deleted, joining what surrounds them.
    assert one(spark, "R&D Société", tx.basic_tokens(F.col("t"), STOP)) == ["rd", "socit"]


def test_amounts(spark):
    f = tx.amounts_normalized(F.col("t"))
    assert one(spark, "$40 million", f) == "40 dollars million"
    assert one(spark, "up 2.5 billion and 5%", f) == "up 2500000000 and 5 percent"
    assert one(spark, "0.05 million", f) == "50000"
    assert one(spark, "no amounts", f) == "no amounts"


def test_negation_marking(spark):
    m = tx.negation_marked(tx.ws_tokens(F.col("t")), ["not", "no"])
    r = one(spark, "profits not rise no", m)
    assert r["tokens"] == ["profits", "rise_negated", "no"] and r["n_negations"] == 1
    r = one(spark, "doesn't not fall", m)
    assert r["tokens"] == ["not_negated", "fall"] and r["n_negations"] == 1


def test_phrases_and_whole_words(spark):
    j = one(spark, "rate cut and rate cut", tx.phrases_joined(F.col("t"), [("rate cut", "rate_cut")]))
    assert j["joined"] == "rate_cut and rate_cut" and j["n_phrases"] == 2
    w = tx.whole_word_replaced(F.col("t"), [("q3", "third quarter"), ("p/e", "price earnings")])
    assert one(spark, "q3 p/e q30", w) == "third quarter price earnings q30"


def test_amount_flags(spark):
    row = spark.createDataFrame([("up 30% on $5 and 3 bn",)], "t string").select(*amount_columns(F.col("t"))).first()
    assert (row["has_number"], row["has_percent"], row["has_money"]) == (1, 1, 1)


def test_cjk_longest_match(spark):
    dictionary = ["股东", "股东大会", "大会", "公告"]
    toks = one(spark, "600255 股东大会决议（公告）IPO", tx.cjk_segments(F.col("t"), dictionary))
    # Brackets and spaces are removed; 决 and 议 are single characters and are dropped.
    assert toks == ["600255", "股东大会", "公告", "IPO"]


def test_ngrams(spark):
    grams = one(spark, "acme's new plan", tx.ngrams(tx.word_tokens(F.col("t")), 1, 2))
    assert grams == ["acme", "new", "plan", "acme new", "new plan"]


def test_natural_sort_key(spark):
    assert one(spark, "vg2", natural_sort_key(F.col("t"))) == "vg002"
    assert one(spark, "vh17x1234", natural_sort_key(F.col("t"))) == "vh017x1234"


def test_accented_words_pass_the_token_filter(spark):
    from kestrel.plans.headline_text import token_filter
    df = spark.createDataFrame([(["société", "the", "up_over", "12.5", "a1", "$"],)], "t array<string>")
    assert df.select(token_filter(df["t"], ["the"]).alias("x")).first()["x"] == ["société", "up_over", "12.5", "$"]


def test_vocabulary_without_a_limit_keeps_every_term(spark):
    from kestrel.operators.features import vocabulary
    tf = spark.createDataFrame([(1, "a", 3), (1, "b", 2), (2, "c", 1)], "doc_id int, term string, tf int")
    assert {r["term"] for r in vocabulary(tf, 2).collect()} == {"a", "b", "c"}
    assert {r["term"] for r in vocabulary(tf, 2, max_features=2).collect()} == {"a", "b"}


def test_model_folder_is_stable_and_follows_the_tables(spark, tmp_path):
    from kestrel.session import model_path
    (tmp_path / "a.parquet").write_text("x")
    first = model_path(spark, str(tmp_path), "m")
    assert first == model_path(spark, str(tmp_path), "m") and first.startswith(spark.conf.get("spark.checkpoint.dir"))
    (tmp_path / "a.parquet").write_text("changed")
    assert first != model_path(spark, str(tmp_path), "m")
