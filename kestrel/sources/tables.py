"""Reading the input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Tables with
a fixed layout are read with an explicit schema so that a changed upstream
export fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Campaign contact features, in table order.
CAMPAIGN_NUMERIC = [
    "age", "campaign", "pdays", "previous",
    "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
    "feature_1", "feature_2",
]
CAMPAIGN_DOUBLE = [
    "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
    "feature_1", "feature_2",
]
CAMPAIGN_CATEGORICAL = [
    "job", "marital", "education", "default", "housing", "loan", "contact",
    "month", "day_of_week", "poutcome", "feature_3", "feature_4", "feature_5",
]
ANONYMOUS_CATEGORICAL = ["feature_3", "feature_4", "feature_5"]

_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()

_CAMPAIGN_LAYOUT = [
    ("row_id", _LONG), ("age", _LONG), ("job", _STRING), ("marital", _STRING),
    ("education", _STRING), ("default", _STRING), ("housing", _STRING),
    ("loan", _STRING), ("contact", _STRING), ("month", _STRING),
    ("day_of_week", _STRING), ("campaign", _LONG), ("pdays", _LONG),
    ("previous", _LONG), ("poutcome", _STRING), ("emp_var_rate", _DOUBLE),
    ("cons_price_idx", _DOUBLE), ("cons_conf_idx", _DOUBLE), ("euribor3m", _DOUBLE),
    ("nr_employed", _DOUBLE), ("feature_1", _DOUBLE), ("feature_2", _DOUBLE),
    ("feature_3", _STRING), ("feature_4", _STRING), ("feature_5", _STRING),
]

CAMPAIGN_TEST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _CAMPAIGN_LAYOUT])
CAMPAIGN_TRAIN_SCHEMA = T.StructType(
    CAMPAIGN_TEST_SCHEMA.fields + [T.StructField("y", _STRING, True)])

SCHEMAS = {
    "campaign_train": CAMPAIGN_TRAIN_SCHEMA,
    "campaign_test": CAMPAIGN_TEST_SCHEMA,
    "headlines": T.StructType([
        T.StructField("doc_id", _LONG), T.StructField("news_title", _STRING),
        T.StructField("sentiment", _LONG)]),
    "announcements": T.StructType([
        T.StructField("doc_id", _LONG), T.StructField("news_title", _STRING),
        T.StructField("topic", _STRING)]),
    "score_requests": T.StructType([
        T.StructField("request_id", _LONG), T.StructField("client_id", _LONG),
        T.StructField("endpoint", _STRING), T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()), T.StructField("body", _STRING)]),
    "prediction_log": T.StructType([
        T.StructField("model", _STRING), T.StructField("fold", T.IntegerType()),
        T.StructField("doc_id", _LONG), T.StructField("actual", T.IntegerType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("prob_positive", _DOUBLE), T.StructField("latency_ms", _DOUBLE)]),
    "trial_results": T.StructType([
        T.StructField("trial_id", _LONG), T.StructField("task", _STRING),
        T.StructField("model", _STRING), T.StructField("search", _STRING),
        T.StructField("feature_set", _STRING), T.StructField("params", _STRING),
        T.StructField("status", _STRING), T.StructField("scores", T.ArrayType(_DOUBLE)),
        T.StructField("error", _STRING), T.StructField("finished_at", T.TimestampType())]),
    "topic_codes": T.StructType([
        T.StructField("topic", _STRING), T.StructField("code", _STRING)]),
    "word_lists": T.StructType([
        T.StructField("list_name", _STRING), T.StructField("term", _STRING),
        T.StructField("replacement", _STRING)]),
    "embeddings": T.StructType([
        T.StructField("vec_id", _LONG), T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType())]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
