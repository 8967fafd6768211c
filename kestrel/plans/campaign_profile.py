"""Profiling the campaign table: missing values, distributions, rates and tests.

Each profile is one aggregation over the long form of the table (or one
wide aggregation with an expression per column), never a job per column.
Where a chart would be drawn, the table behind it is returned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.stats import chi2_upper_tail
from kestrel.operators import clean
from kestrel.operators.clean import finite_or_null, is_missing, long_form
from kestrel.operators.quantiles import exact_quantiles
from kestrel.plans.campaign_prep import _cat_long_sql, labelled_campaign
from kestrel.session import run_dir
from kestrel.sources.sinks import write_json, write_parquet
from kestrel.sources.tables import (
    ANONYMOUS_CATEGORICAL, CAMPAIGN_CATEGORICAL, CAMPAIGN_DOUBLE, CAMPAIGN_NUMERIC, read_table,
)

SENTINELS = ["unknown", "NA", "N/A", "missing", ""]  # placeholder strings that stand for "no answer"
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri"]


def _train(spark, data_dir):
    return read_table(spark, data_dir, "campaign_train")


def _stack(pairs, key_name="column", value_name="value"):
    """An explode of (name, expression) structs: a fixed-width unpivot of aggregates."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias(key_name), e.alias(value_name)) for n, e in pairs]))


# ------------------------------------------------------------------ missing values

def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count (NaN too in double columns) and percentage for every column."""
    df = _train(spark, data_dir)
    aggs = [F.count_if(is_missing(df, c)).alias(c) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    cells = wide.select("_rows", _stack([(c, F.col(f"`{c}`")) for c in df.columns]).alias("s"))
    return cells.select(F.col("s.column").alias("column"), F.col("s.value").alias("n_missing"),
                        (100.0 * F.col("s.value") / F.col("_rows")).alias("pct_missing"))


def _missing_sql_expr(c):
    return f'("{c}" is null or isnan("{c}"))' if c in CAMPAIGN_DOUBLE else f'"{c}" is null'


_TRAIN_COLUMNS = ["row_id", "age", "job", "marital", "education", "default", "housing", "loan", "contact",
                  "month", "day_of_week", "campaign", "pdays", "previous", "poutcome", "emp_var_rate",
                  "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed", "feature_1", "feature_2",
                  "feature_3", "feature_4", "feature_5", "y"]

MISSING_PROFILE_SQL = " union all ".join(
    f"""select '{c}' as "column", count(*) filter (where {_missing_sql_expr(c)}) as n_missing,
        100.0 * count(*) filter (where {_missing_sql_expr(c)}) / count(*) as pct_missing from campaign_train"""
    for c in _TRAIN_COLUMNS)


def incomplete_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with missing values and the names of those columns, in table order."""
    df = _train(spark, data_dir)
    names = F.array_compact(F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in df.columns]))
    return (df.select("row_id", names.alias("missing_columns"))
            .where(F.size("missing_columns") > 0)
            .withColumn("n_missing", F.size("missing_columns")))


INCOMPLETE_ROWS_REPORT_SQL = f"""
select row_id, m as missing_columns, len(m)::int as n_missing from (
  select row_id, list_filter([{", ".join(f"case when {_missing_sql_expr(c)} then '{c}' end" for c in _TRAIN_COLUMNS)}],
                             lambda x: x is not null) as m from campaign_train) where len(m) > 0
"""


# ------------------------------------------------------------------ numeric summaries

def _numeric_values(df: DataFrame) -> DataFrame:
    """``(row_id, y, column, value)`` with non-finite values as null."""
    return (df.select("row_id", "y", *CAMPAIGN_NUMERIC)
            .unpivot(["row_id", "y"], CAMPAIGN_NUMERIC, "column", "value")
            .withColumn("value", finite_or_null("value")))


QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles (interpolated) and max per column, overall and per y."""
    v, keys = F.col("value"), ["column", "y_group"]
    vals = _numeric_values(_train(spark, data_dir)).select(
        "column", "value", F.explode(F.array_compact(F.array(F.lit("all"), "y"))).alias("y_group"))
    sums = vals.groupBy(*keys).agg(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                                   F.min(v).alias("min"), F.max(v).alias("max"))
    # One row per column and response.
    return sums.join(F.broadcast(exact_quantiles(vals, keys, "value", QUARTILES)), keys, "left").select(
        *keys, "count", "mean", "std", "min", "q25", "median", "q75", "max")


_NUM_Y_LONG_SQL = " union all ".join(
    f"""select y, '{c}' as "column", case when isnan({c}::double) or isinf({c}::double) then null else {c}::double end as v
        from campaign_train""" for c in CAMPAIGN_NUMERIC)
_SUMMARY_SQL_AGGS = """count(v) as count, avg(v) as mean, stddev_samp(v) as std, min(v) as min,
  quantile_cont(v, 0.25) as q25, quantile_cont(v, 0.5) as median, quantile_cont(v, 0.75) as q75, max(v) as max"""
NUMERIC_SUMMARY_SQL = f"""
with t as ({_NUM_Y_LONG_SQL})
select "column", 'all' as y_group, {_SUMMARY_SQL_AGGS} from t group by "column"
union all
select "column", y as y_group, {_SUMMARY_SQL_AGGS} from t where y is not null group by "column", y
"""


def approx_quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per numeric column (rank error below 0.01 * n) for very large tables."""
    vals = _numeric_values(_train(spark, data_dir)).where(F.col("value").isNotNull())
    q = vals.groupBy("column").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("q"))
    return q.select("column", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"))


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins per numeric column and response, over finite values; last bin closed."""
    vals = _numeric_values(_train(spark, data_dir)).where(F.col("y").isNotNull() & F.col("value").isNotNull())
    bounds = vals.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / 30.0
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(29))).cast("int")
    binned = vals.join(F.broadcast(bounds), "column").withColumn("bin", b)
    return (binned.groupBy("column", "y", "bin", "lo", "hi")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("column", "y", "bin", (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / 30.0)
                    .alias("bin_start"), "count"))


NUMERIC_HISTOGRAM_SQL = f"""
with t as (select * from ({_NUM_Y_LONG_SQL}) where y is not null and v is not null),
b as (select "column", min(v) as lo, max(v) as hi from t group by 1),
x as (select t."column", t.y, case when hi = lo then 0 else least(floor((v - lo) / ((hi - lo) / 30.0)), 29) end::int as bin, lo, hi
      from t join b using ("column"))
select "column", y, bin, lo + bin * (hi - lo) / 30.0 as bin_start, count(*) as count from x group by "column", y, bin, lo, hi
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per numeric column and response."""
    vals = _numeric_values(_train(spark, data_dir)).where(F.col("y").isNotNull() & F.col("value").isNotNull())
    keys = ["column", "y"]
    q = exact_quantiles(vals, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn("iqr", F.col("q3") - F.col("q1"))
    # Both joins are with one row per column and response.
    v = F.col("value")
    whiskers = vals.join(F.broadcast(q), keys).groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("q1") - 1.5 * F.col("iqr"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("q3") + 1.5 * F.col("iqr"), v)).alias("upper_whisker"))
    return vals.join(F.broadcast(whiskers), keys).groupBy(*keys, "q1", "median", "q3", "lower_whisker", "upper_whisker").agg(
        F.count_if((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).alias("n_outliers"))


BOX_STATS_SQL = f"""
with t as (select * from ({_NUM_Y_LONG_SQL}) where y is not null and v is not null),
q as (select "column", y, quantile_cont(v, 0.25) as q1, quantile_cont(v, 0.5) as median, quantile_cont(v, 0.75) as q3
      from t group by 1, 2),
w as (select q."column", q.y, q1, median, q3,
             min(v) filter (where v >= q1 - 1.5 * (q3 - q1)) as lower_whisker,
             max(v) filter (where v <= q3 + 1.5 * (q3 - q1)) as upper_whisker
      from t join q using ("column", y) group by 1, 2, 3, 4, 5)
select w."column", w.y, q1, median, q3, lower_whisker, upper_whisker,
       count(*) filter (where v < lower_whisker or v > upper_whisker) as n_outliers
from t join w using ("column", y) group by 1, 2, 3, 4, 5, 6, 7
"""


# ------------------------------------------------------------------ categorical profiles

def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares of the three labels; a source is imbalanced below a 0.3 share."""
    parts = [
        read_table(spark, data_dir, "campaign_train").select(F.lit("campaign_train").alias("source"),
                                                             F.col("y").alias("class")),
        read_table(spark, data_dir, "headlines").select(F.lit("headlines").alias("source"),
                                                        F.col("sentiment").cast("string").alias("class")),
        read_table(spark, data_dir, "announcements").select(F.lit("announcements").alias("source"),
                                                            F.col("topic").alias("class")),
    ]
    labels = reduce(DataFrame.unionByName, parts).where(F.col("class").isNotNull())
    counts = labels.groupBy("source", "class").agg(F.count(F.lit(1)).alias("count"))
    src = Window.partitionBy("source")
    shares = counts.withColumn("share", F.col("count") / F.sum("count").over(src))
    return shares.withColumn("imbalanced", F.min("share").over(src) < 0.3)


CLASS_BALANCE_SQL = """
with l as (select 'campaign_train' as source, y as class from campaign_train
           union all select 'headlines', sentiment::varchar from headlines
           union all select 'announcements', topic from announcements),
c as (select source, class, count(*) as count from l where class is not null group by 1, 2),
s as (select *, count / sum(count) over (partition by source) as share from c)
select source, class, count, share, min(share) over (partition by source) < 0.3 as imbalanced from s
"""


def _levels(df: DataFrame) -> DataFrame:
    return long_form(df, "row_id", CAMPAIGN_CATEGORICAL, "string", value_name="level")


def value_counts_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent levels per categorical column, with their percentage of all rows."""
    df = _train(spark, data_dir)
    rows = df.count()
    counts = _levels(df).where(F.col("level").isNotNull()).groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("count"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("column").orderBy(F.desc("count"), F.asc("level"))).cast("int"))
    return ranked.where(F.col("rank") <= 10).select(
        "column", "rank", "level", "count", (100.0 * F.col("count") / F.lit(rows)).alias("pct"))


VALUE_COUNTS_TOP_SQL = f"""
with c as (select "column", v as level, count(*) as count from ({_cat_long_sql('campaign_train')}) where v is not null group by 1, 2),
r as (select *, row_number() over (partition by "column" order by count desc, level collate "C") as rank from c)
select "column", rank::int as rank, level, count, 100.0 * count / (select count(*) from campaign_train) as pct from r where rank <= 10
"""


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null levels per categorical column and how many fall below 1% of rows."""
    df = _train(spark, data_dir)
    rows = df.count()
    counts = _levels(df).where(F.col("level").isNotNull()).groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct_levels"),
        F.count_if(F.col("count") / F.lit(rows) < 0.01).alias("rare_levels"))


CARDINALITY_PROFILE_SQL = f"""
with c as (select "column", v as level, count(*) as count from ({_cat_long_sql('campaign_train')}) where v is not null group by 1, 2)
select "column", count(*) as distinct_levels,
       count(*) filter (where count / (select count(*) from campaign_train) < 0.01) as rare_levels from c group by 1
"""


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder values per categorical column, and pdays = 999 (never contacted)."""
    df = _train(spark, data_dir)
    rows = df.count()
    levels = _levels(df).where(F.col("level").isin(SENTINELS)).select("column", F.col("level").alias("sentinel"))
    pdays = df.where(F.col("pdays") == 999).select(F.lit("pdays").alias("column"), F.lit("999").alias("sentinel"))
    counts = levels.unionByName(pdays).groupBy("column", "sentinel").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.lit(rows))


SENTINEL_PROFILE_SQL = f"""
with s as (select "column", v as sentinel from ({_cat_long_sql('campaign_train')})
           where v in ('unknown', 'NA', 'N/A', 'missing', '')
           union all select 'pdays', '999' from campaign_train where pdays = 999)
select "column", sentinel, count(*) as count, count(*) / (select count(*) from campaign_train) as share from s group by 1, 2
"""


def _label_levels(spark, data_dir, cols) -> DataFrame:
    df = labelled_campaign(spark, data_dir)
    return (df.select("row_id", "label", *cols).unpivot(["row_id", "label"], cols, "column", "level"))


def target_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate per level; the ten highest rates per column (ties by count, then level)."""
    t = _label_levels(spark, data_dir, CAMPAIGN_CATEGORICAL).where(F.col("level").isNotNull())
    rates = t.groupBy("column", "level").agg(F.count(F.lit(1)).alias("count"), F.avg("label").alias("rate"))
    ranked = rates.withColumn("rank", F.row_number().over(
        Window.partitionBy("column").orderBy(F.desc("rate"), F.desc("count"), F.asc("level"))).cast("int"))
    return ranked.where(F.col("rank") <= 10).select("column", "rank", "level", "count", "rate")


def _label_long_sql(cols):
    return " union all ".join(
        f"""select row_id, case when y = 'yes' then 1 else 0 end as label, '{c}' as "column", "{c}" as level
            from campaign_train where y in ('yes', 'no')""" for c in cols)


TARGET_RATE_BY_LEVEL_SQL = f"""
with r as (select "column", level, count(*) as count, avg(label) as rate from ({_label_long_sql(CAMPAIGN_CATEGORICAL)})
           where level is not null group by 1, 2),
k as (select *, row_number() over (partition by "column" order by rate desc, count desc, level collate "C") as rank from r)
select "column", rank::int as rank, level, count, rate from k where rank <= 10
"""


def natural_sort_key(c):
    """Left-pad every run of one or two digits to three digits ('vg2' → 'vg002')."""
    one = F.regexp_replace(c, r"(?<![0-9])([0-9])(?![0-9])", "00$1")
    return F.regexp_replace(one, r"(?<![0-9])([0-9]{2})(?![0-9])", "0$1")


def natural_order_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and count per anonymous-feature level, listed in natural order."""
    t = _label_levels(spark, data_dir, ANONYMOUS_CATEGORICAL).where(F.col("level").isNotNull())
    rates = t.groupBy("column", "level").agg(F.count(F.lit(1)).alias("count"), F.avg("label").alias("rate"))
    keyed = rates.withColumn("sort_key", natural_sort_key(F.col("level")))
    pos = F.row_number().over(Window.partitionBy("column").orderBy("sort_key", "level")).cast("int")
    return keyed.select("column", "level", "sort_key", pos.alias("position"), "count", "rate")


NATURAL_ORDER_RATES_SQL = f"""
with r as (select "column", level, count(*) as count, avg(label) as rate from ({_label_long_sql(ANONYMOUS_CATEGORICAL)})
           where level is not null group by 1, 2),
k as (select *, regexp_replace(regexp_replace(level, '(^|[^0-9])([0-9])([^0-9]|$)', '\\100\\2\\3', 'g'),
                               '(^|[^0-9])([0-9]{{2}})([^0-9]|$)', '\\10\\2\\3', 'g') as sort_key from r)
select "column", level, sort_key, row_number() over (partition by "column" order by sort_key collate "C", level collate "C")::int as position,
       count, rate from k
"""


def calendar_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate by month and weekday in calendar order, with peak, trough and the spread's strength."""
    t = _label_levels(spark, data_dir, ["month", "day_of_week"])
    position = F.when(F.col("column") == "month", F.array_position(F.array(*map(F.lit, MONTHS)), F.col("level"))) \
        .otherwise(F.array_position(F.array(*map(F.lit, WEEKDAYS)), F.col("level"))).cast("int")
    t = t.withColumn("position", position).where(F.col("position") > 0)
    rates = t.groupBy("column", "level", "position").agg(F.count(F.lit(1)).alias("count"),
                                                         F.avg("label").alias("rate"))
    col_w = Window.partitionBy("column")
    peak_rank = F.row_number().over(Window.partitionBy("column").orderBy(F.desc("rate"), "position"))
    trough_rank = F.row_number().over(Window.partitionBy("column").orderBy(F.asc("rate"), "position"))
    spread = F.max("rate").over(col_w) - F.min("rate").over(col_w)
    out = (rates.withColumn("is_peak", peak_rank == 1).withColumn("is_trough", trough_rank == 1)
           .withColumn("spread", spread))
    strength = F.when(F.col("spread") > 0.1, "strong").when(F.col("spread") > 0.05, "moderate").otherwise("weak")
    return out.withColumn("strength", strength).select(
        "column", "level", "position", "count", "rate", "is_peak", "is_trough", "spread", "strength")


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled job × response counts, via a pivot over the observed responses."""
    df = _train(spark, data_dir).where(F.col("job").isNotNull() & F.col("y").isNotNull())
    wide = df.groupBy("job").pivot("y").count().na.fill(0)
    ys = [c for c in wide.columns if c != "job"]
    return wide.unpivot(["job"], ys, "y", "count").select("job", "y", F.col("count").cast("long"))


CROSSTAB_COUNTS_SQL = """
with t as (select job, y from campaign_train where job is not null and y is not null),
j as (select distinct job from t), v as (select distinct y from t)
select j.job, v.y, (select count(*) from t where t.job = j.job and t.y = v.y) as count from j, v
"""


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence of each categorical column and the response (Yates at one dof)."""
    t = _label_levels(spark, data_dir, CAMPAIGN_CATEGORICAL).where(F.col("level").isNotNull())
    cells = t.groupBy("column", "level").agg(F.count_if(F.col("label") == 1).alias("o1"),
                                             F.count_if(F.col("label") == 0).alias("o0"))
    w = Window.partitionBy("column")
    cells = (cells.withColumn("n1", F.sum("o1").over(w)).withColumn("n0", F.sum("o0").over(w))
             .withColumn("levels", F.count(F.lit(1)).over(w)))
    cells = (cells.withColumn("n", F.col("n1") + F.col("n0"))
             .withColumn("classes", (F.col("n1") > 0).cast("int") + (F.col("n0") > 0).cast("int"))
             .withColumn("dof", ((F.col("levels") - 1) * (F.col("classes") - 1)).cast("int")))
    row_total = F.col("o1") + F.col("o0")

    def term(o, col_total):
        e = row_total * col_total / F.col("n")
        diff = F.abs(F.col(o) - e)
        c = F.when(F.col("dof") == 1, F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
        return F.when(e > 0, (diff - c) * (diff - c) / e).otherwise(F.lit(0.0))

    cells = cells.withColumn("_t", term("o1", F.col("n1")) + term("o0", F.col("n0")))
    stats = cells.groupBy("column").agg(F.sum("_t").alias("statistic"), F.first("dof").alias("dof"))
    stat = F.when(F.col("dof") > 0, F.col("statistic"))
    stats = stats.withColumn("statistic", stat)
    p = F.when(F.col("dof") > 0, chi2_upper_tail(F.col("statistic"), F.col("dof").cast("double")))
    return stats.select("column", "statistic", F.col("dof").cast("int"), p.alias("p_value"),
                        (p < 0.05).alias("significant"))


def mutual_information_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mutual information (nats) of each drop-first indicator with the response; top 20."""
    t = _label_levels(spark, data_dir, CAMPAIGN_CATEGORICAL)
    n_all = t.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("ny1"))
    levels = t.where(F.col("level").isNotNull()).groupBy("column", "level").agg(
        F.count_if(F.col("label") == 1).alias("n11"), F.count_if(F.col("label") == 0).alias("n10"))
    first = Window.partitionBy("column").orderBy("level")
    kept = levels.withColumn("_r", F.row_number().over(first)).where(F.col("_r") > 1).drop("_r")
    x = kept.join(F.broadcast(n_all), "column")
    n = F.col("n").cast("double")
    ny1 = F.col("ny1").cast("double")
    ny0 = n - ny1
    nx1 = F.col("n11") + F.col("n10")
    nx0 = n - nx1
    cells = [(F.col("n11"), nx1, ny1), (F.col("n10"), nx1, ny0),
             (ny1 - F.col("n11"), nx0, ny1), (ny0 - F.col("n10"), nx0, ny0)]

    def part(nxy, nx, ny):
        return F.when(nxy > 0, (nxy / n) * F.log(nxy * n / (nx * ny))).otherwise(F.lit(0.0))

    mi = reduce(lambda a, b: a + b, [part(*c) for c in cells])
    scored = x.select(F.concat_ws("_", "column", "level").alias("indicator"), mi.alias("mutual_information"))
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("mutual_information"), F.asc("indicator"))).cast("int"))
    return ranked.where(F.col("rank") <= 20).select("rank", "indicator", "mutual_information")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns over fully finite rows."""
    df = _train(spark, data_dir)
    finite = reduce(lambda a, b: a & b, [finite_or_null(c).isNotNull() for c in CAMPAIGN_NUMERIC])
    rows = df.where(finite).select(*[F.col(c).cast("double").alias(c) for c in CAMPAIGN_NUMERIC])
    pairs = [(a, b) for i, a in enumerate(CAMPAIGN_NUMERIC) for b in CAMPAIGN_NUMERIC[i:]]
    wide = rows.agg(*[F.corr(a, b).alias(f"{a}|{b}") for a, b in pairs])
    structs = []
    for a, b in pairs:
        v = F.col(f"`{a}|{b}`")
        v = F.when(~F.isnan(v), v)
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), v.alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), v.alias("corr")))
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def top_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns ranked by absolute correlation with the 0/1 response; top 10."""
    df = labelled_campaign(spark, data_dir)
    vals = (df.select("row_id", "label", *CAMPAIGN_NUMERIC)
            .unpivot(["row_id", "label"], CAMPAIGN_NUMERIC, "column", "value")
            .withColumn("value", finite_or_null("value")).where(F.col("value").isNotNull()))
    c = vals.groupBy("column").agg(F.corr("value", F.col("label").cast("double")).alias("corr"))
    c = c.where(F.col("corr").isNotNull() & ~F.isnan("corr"))
    ranked = c.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(F.abs("corr")), "column")).cast("int"))
    return ranked.where(F.col("rank") <= 10).select("rank", "column", "corr")


TOP_CORRELATES_SQL = f"""
with t as (select * from (select case when y = 'yes' then 1.0 else 0.0 end as label, "column", v
                          from ({_NUM_Y_LONG_SQL.replace('select y,', 'select y, ')}) where y in ('yes', 'no')) where v is not null),
c as (select "column", corr(v, label) as corr from t group by 1),
r as (select *, row_number() over (order by abs(corr) desc, "column") as rank from c where corr is not null and not isnan(corr))
select rank::int as rank, "column", corr from r where rank <= 10
"""


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shape and totals of missing, duplicate, infinite, 'unknown' and never-contacted values."""
    df = _train(spark, data_dir)
    missing = [is_missing(df, c) for c in df.columns]
    any_missing = reduce(lambda a, b: a | b, missing)
    inf = sum(F.count_if(F.abs(F.col(c)) == F.lit(float("inf"))) for c in CAMPAIGN_DOUBLE)
    unknown = sum(F.count_if(F.col(f"`{c}`") == "unknown") for c in CAMPAIGN_CATEGORICAL + ["y"])
    wide = df.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.lit(float(len(df.columns))).alias("columns"),
        sum(F.count_if(m) for m in missing).cast("double").alias("missing_cells"),
        F.count_if(any_missing).cast("double").alias("incomplete_rows"),
        inf.cast("double").alias("infinite_values"),
        unknown.cast("double").alias("unknown_values"),
        F.count_if(F.col("pdays") == 999).cast("double").alias("never_contacted"))
    checks = ["rows", "columns", "missing_cells", "incomplete_rows", "infinite_values",
              "unknown_values", "never_contacted"]
    report = wide.select(_stack([(c, F.col(c)) for c in checks], "check", "value").alias("s")).select("s.*")
    dups = clean.dedup_groups(df, "row_id").agg(
        (F.sum("copies") - F.count(F.lit(1))).cast("double").alias("value"))
    report = report.unionByName(dups.select(F.lit("duplicate_rows").alias("check"), "value"))
    report = report.withColumn("flagged", (F.col("value") > 0) & ~F.col("check").isin("rows", "columns"))
    path = (out_dir or run_dir(spark, "data_quality_report")) + "/quality_report"
    write_json(report, path)
    return spark.read.schema(report.schema).json(path)


def campaign_eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole exploratory job: every profile, rate table and test written as one report set.

    Returns an index of the written reports with their row counts.
    """
    base = out_dir or run_dir(spark, "campaign_eda_report")
    jobs = {
        "missing_profile": missing_profile, "incomplete_rows": incomplete_rows_report,
        "numeric_summary": numeric_summary, "class_balance": class_balance,
        "value_counts_top": value_counts_top, "cardinality_profile": cardinality_profile,
        "sentinel_profile": sentinel_profile, "numeric_histogram": numeric_histogram,
        "box_stats": box_stats, "target_rate_by_level": target_rate_by_level,
        "natural_order_rates": natural_order_rates, "calendar_rates": calendar_rates,
        "crosstab_counts": crosstab_counts, "chi_square_tests": chi_square_tests,
        "mutual_information_rank": mutual_information_rank, "correlation_matrix": correlation_matrix,
        "top_correlates": top_correlates,
    }
    parts = []
    for name, job in jobs.items():
        path = f"{base}/{name}"
        write_parquet(job(spark, data_dir), path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"))
    quality = data_quality_report(spark, data_dir, base)
    parts.append(quality.agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("data_quality_report").alias("report"), F.lit(base + "/quality_report").alias("path"),
                         "rows"))
    return reduce(DataFrame.unionByName, parts)


__all__ = [n for n in dir() if not n.startswith("_")]
