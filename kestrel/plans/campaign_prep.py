"""Campaign table preparation: labels, cleaning, imputation, scaling and encodings.

Every job fits its statistics on ``campaign_train`` only and applies them to
``campaign_test``; results for many columns come back in the long form
``(row_id, column, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import clean, encode
from kestrel.operators.clean import finite_or_null, is_missing
from kestrel.operators.split import stratified_holdout
from kestrel.session import run_dir
from kestrel.sources.sinks import write_json
from kestrel.sources.tables import (
    ANONYMOUS_CATEGORICAL, CAMPAIGN_CATEGORICAL, CAMPAIGN_DOUBLE, CAMPAIGN_NUMERIC, read_table,
)


def _train(spark, data_dir):
    return read_table(spark, data_dir, "campaign_train")


def _test(spark, data_dir):
    return read_table(spark, data_dir, "campaign_test")


def response_label(y="y"):
    """1 for exactly 'yes', 0 for exactly 'no', otherwise null."""
    c = F.col(y)
    return F.when(c == "yes", 1).when(c == "no", 0).cast("int")


def labelled_campaign(spark, data_dir) -> DataFrame:
    """Training rows whose response maps to 0/1, with ``label``."""
    return _train(spark, data_dir).withColumn("label", response_label()).where(F.col("label").isNotNull())


def campaign_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the response to 1 ('yes'), 0 ('no') or null (anything else, exactly compared)."""
    return _train(spark, data_dir).select("row_id", response_label().alias("label"))


CAMPAIGN_LABEL_MAP_SQL = """
select row_id, case when y = 'yes' then 1 when y = 'no' then 0 end::int as label from campaign_train
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with no null (and no NaN in double columns) in any column."""
    df = _train(spark, data_dir)
    cond = None
    for c in df.columns:
        m = is_missing(df, c)
        cond = m if cond is None else (cond | m)
    return df.where(~cond).select("row_id")


def _any_missing_sql(cols_double, cols_other):
    parts = [f'"{c}" is null' for c in cols_other] + [f'("{c}" is null or isnan("{c}"))' for c in cols_double]
    return " or ".join(parts)


_OTHER_COLS = ["row_id"] + [c for c in CAMPAIGN_NUMERIC if c not in CAMPAIGN_DOUBLE] + CAMPAIGN_CATEGORICAL + ["y"]
DROP_INCOMPLETE_ROWS_SQL = f"""
select row_id from campaign_train where not ({_any_missing_sql(CAMPAIGN_DOUBLE, _OTHER_COLS)})
"""


def campaign_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole-row duplicates (all columns but row_id): the first copy's row_id and its group size.

    The number of rows removed (sum of copies minus kept rows) is written as a
    one-row JSON report.
    """
    kept = clean.dedup_groups(_train(spark, data_dir), "row_id")
    report = kept.agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("kept"),
                      (F.sum("copies") - F.count(F.lit(1))).alias("removed"))
    write_json(report, (out_dir or run_dir(spark, "campaign_dedup")) + "/dedup_report")
    return kept


_ALL_FEATURES = [c for c in _OTHER_COLS if c != "row_id"] + CAMPAIGN_DOUBLE
CAMPAIGN_DEDUP_SQL = f"""
select min(row_id) as row_id, count(*) as copies from campaign_train
group by {", ".join('"' + c + '"' for c in _ALL_FEATURES)}
"""


def nullify_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN and ±inf in feature_1/feature_2 become null; count such values over the seven doubles."""
    df = _train(spark, data_dir)
    cleared = sum((F.col(c).isNotNull() & finite_or_null(c).isNull()).cast("int") for c in CAMPAIGN_DOUBLE)
    return df.select("row_id", finite_or_null("feature_1").alias("feature_1"),
                     finite_or_null("feature_2").alias("feature_2"), cleared.cast("int").alias("n_cleared"))


def _finite_sql(c):
    return f"case when isnan({c}) or isinf({c}) then null else {c} end"


NULLIFY_INFINITE_SQL = f"""
select row_id, {_finite_sql('feature_1')} as feature_1, {_finite_sql('feature_2')} as feature_2,
  ({" + ".join(f"(case when {c} is not null and (isnan({c}) or isinf({c})) then 1 else 0 end)" for c in CAMPAIGN_DOUBLE)})::int as n_cleared
from campaign_train
"""


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill non-finite test numerics with the exact median of finite training values."""
    return clean.impute_median(_train(spark, data_dir), _test(spark, data_dir), CAMPAIGN_NUMERIC)


def _numeric_long_sql(table, value_expr="v"):
    return " union all ".join(
        f"select row_id, '{c}' as \"column\", {c}::double as v from {table}" for c in CAMPAIGN_NUMERIC)


_TRAIN_STATS_SQL = f"""
stats as (select "column", median(v) as med, avg(v) as mean, stddev_pop(v) as std, min(v) as mn, max(v) as mx
          from ({_numeric_long_sql('campaign_train')}) where not isnan(v) and not isinf(v) group by "column")
"""

IMPUTE_MEDIAN_SQL = f"""
with {_TRAIN_STATS_SQL}, t as ({_numeric_long_sql('campaign_test')})
select t.row_id, t."column", case when t.v is null or isnan(t.v) or isinf(t.v) then s.med else t.v end as value
from t left join stats s using ("column")
"""


def impute_mean_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing → finite training mean, +inf → finite max, -inf → finite min."""
    return clean.impute_mean_clamp(_train(spark, data_dir), _test(spark, data_dir), CAMPAIGN_NUMERIC)


IMPUTE_MEAN_CLAMP_SQL = f"""
with {_TRAIN_STATS_SQL}, t as ({_numeric_long_sql('campaign_test')})
select t.row_id, t."column",
  case when t.v = 'inf'::double then s.mx when t.v = '-inf'::double then s.mn
       when t.v is null or isnan(t.v) then s.mean else t.v end as value
from t left join stats s using ("column")
"""


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null categorical test values become the level 'missing'."""
    return clean.fill_categories(_test(spark, data_dir), CAMPAIGN_CATEGORICAL)


def _cat_long_sql(table, cols=CAMPAIGN_CATEGORICAL):
    return " union all ".join(f"select row_id, '{c}' as \"column\", \"{c}\" as v from {table}" for c in cols)


FILL_MISSING_CATEGORIES_SQL = f"""
select row_id, "column", coalesce(v, 'missing') as value from ({_cat_long_sql('campaign_test')})
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight per response label: total / (2 * label rows)."""
    df = labelled_campaign(spark, data_dir)
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("label", "n_rows", (F.col("n_rows") / total).alias("share"),
                         (total / (2 * F.col("n_rows"))).alias("weight"))


CLASS_WEIGHTS_SQL = """
with c as (select case when y = 'yes' then 1 when y = 'no' then 0 end::int as label, count(*) as n_rows
           from campaign_train where y in ('yes', 'no') group by 1)
select label, n_rows, n_rows / sum(n_rows) over () as share, sum(n_rows) over () / (2.0 * n_rows) as weight from c
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - training mean) / training population std (1 when constant); non-finite x → null."""
    return clean.standard_scale(_train(spark, data_dir), _test(spark, data_dir), CAMPAIGN_NUMERIC)


STANDARD_SCALE_SQL = f"""
with {_TRAIN_STATS_SQL}, t as ({_numeric_long_sql('campaign_test')})
select t.row_id, t."column",
  case when t.v is null or isnan(t.v) or isinf(t.v) then null
       else (t.v - s.mean) / case when s.std = 0 then 1 else s.std end end as value
from t left join stats s using ("column")
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale finite test numerics to the training range; a constant column gives 0."""
    return clean.minmax_scale(_train(spark, data_dir), _test(spark, data_dir), CAMPAIGN_NUMERIC)


MINMAX_SCALE_SQL = f"""
with {_TRAIN_STATS_SQL}, t as ({_numeric_long_sql('campaign_test')})
select t.row_id, t."column",
  case when t.v is null or isnan(t.v) or isinf(t.v) then null when s.mx = s.mn then 0.0
       else (t.v - s.mn) / (s.mx - s.mn) end as value
from t left join stats s using ("column")
"""


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code = position among sorted training levels (null read as 'nan'); unseen → -1."""
    return encode.ordinal_encode(_train(spark, data_dir), _test(spark, data_dir), CAMPAIGN_CATEGORICAL)


ORDINAL_ENCODE_SQL = f"""
with tr as (select distinct "column", coalesce(v, 'nan') as level from ({_cat_long_sql('campaign_train')})),
codes as (select "column", level, (row_number() over (partition by "column" order by level collate "C") - 1)::int as code from tr),
t as (select row_id, "column", coalesce(v, 'nan') as level from ({_cat_long_sql('campaign_test')}))
select t.row_id, t."column", coalesce(c.code, -1)::int as code from t left join codes c using ("column", level)
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators equal to 1, frozen training levels, alphabetically first level dropped."""
    return encode.one_hot_long(_train(spark, data_dir), _test(spark, data_dir), CAMPAIGN_CATEGORICAL)


ONE_HOT_ENCODE_SQL = f"""
with tr as (select distinct "column", v as level from ({_cat_long_sql('campaign_train')}) where v is not null),
codes as (select "column", level, row_number() over (partition by "column" order by level collate "C") as r from tr),
t as ({_cat_long_sql('campaign_test')})
select t.row_id, t."column" || '_' || t.v as indicator from t join codes c on c."column" = t."column" and c.level = t.v
where c.r > 1
"""


def replace_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen test levels and their replacement: the level of the earliest training row."""
    return encode.replace_unseen(_train(spark, data_dir), _test(spark, data_dir), CAMPAIGN_CATEGORICAL)


REPLACE_UNSEEN_LEVELS_SQL = f"""
with tr as ({_cat_long_sql('campaign_train')}),
firsts as (select "column", arg_min(v, row_id) as replacement from tr where v is not null group by "column"),
t as ({_cat_long_sql('campaign_test')})
select t.row_id, t."column", t.v as original, f.replacement from t join firsts f using ("column")
where t.v is not null and not exists (select 1 from tr where tr."column" = t."column" and tr.v = t.v)
"""


def collapse_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymous feature levels under 5% of training rows become 'other'; unseen levels pass."""
    return encode.collapse_rare(_train(spark, data_dir), _test(spark, data_dir), ANONYMOUS_CATEGORICAL, 0.05)


_RARE_SQL = f"""
rare as (select "column", coalesce(v, 'missing') as level from ({_cat_long_sql('campaign_train', ANONYMOUS_CATEGORICAL)})
         group by 1, 2 having count(*) < 0.05 * (select count(*) from campaign_train))
"""

COLLAPSE_RARE_LEVELS_SQL = f"""
with {_RARE_SQL}, t as (select row_id, "column", coalesce(v, 'missing') as level
                        from ({_cat_long_sql('campaign_test', ANONYMOUS_CATEGORICAL)}))
select t.row_id, t."column", case when r.level is not null then 'other' else t.level end as value
from t left join rare r using ("column", level)
"""


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training frequency of the folded level of each anonymous test feature."""
    return encode.count_encode(_train(spark, data_dir), _test(spark, data_dir), ANONYMOUS_CATEGORICAL, 0.05)


COUNT_ENCODE_SQL = f"""
with {_RARE_SQL},
fold_train as (select t."column", case when r.level is not null then 'other' else t.level end as level
   from (select "column", coalesce(v, 'missing') as level from ({_cat_long_sql('campaign_train', ANONYMOUS_CATEGORICAL)})) t
   left join rare r using ("column", level)),
counts as (select "column", level, count(*) as cnt from fold_train group by 1, 2),
fold_test as (select t.row_id, t."column", case when r.level is not null then 'other' else t.level end as level
   from (select row_id, "column", coalesce(v, 'missing') as level from ({_cat_long_sql('campaign_test', ANONYMOUS_CATEGORICAL)})) t
   left join rare r using ("column", level))
select f.row_id, f."column", f.level, coalesce(c.cnt, 0)::bigint as count from fold_test f left join counts c using ("column", level)
"""


def keep_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose feature_4 level is among the 20 most frequent (ties by level)."""
    df = _train(spark, data_dir)
    return encode.keep_top(df, "feature_4", 20).select("row_id", "feature_4")


KEEP_TOP_CATEGORIES_SQL = """
with top as (select feature_4 from campaign_train where feature_4 is not null group by 1
             order by count(*) desc, feature_4 collate "C" limit 20)
select row_id, feature_4 from campaign_train where feature_4 in (select feature_4 from top)
"""


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 20% test part with exact per-class quotas (largest remainder)."""
    df = labelled_campaign(spark, data_dir).select("row_id", "label")
    return stratified_holdout(df, "label", "row_id", 0.2, 42).select("row_id", "split")


__all__ = [n for n in dir() if not n.startswith("_")]
