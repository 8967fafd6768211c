"""Term statistics, vocabularies and TF-IDF.

Two forms of the same weights:

* the long form ``(doc, term, weight)`` -- plain joins and aggregates, used
  for reporting and checked against SQL;
* the vector form -- a ``PipelineModel`` of ``CountVectorizerModel``,
  an optional log scaling, ``ElementwiseProduct`` with the IDF vector and an
  L2 ``Normalizer``.  It is stateless per row, so the same fitted model
  serves batch jobs and streams.

Vocabulary fitting is ours rather than ``CountVectorizer``/``IDF``: MLlib
reads ``maxDF=1.0`` as one document, its IDF lacks the ``+ 1`` and it breaks
count ties arbitrarily.  Only the kept vocabulary (at most
``max_features`` terms) reaches the driver, to build the vectoriser.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import DenseVector, SparseVector, VectorUDT, Vectors
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def term_frequencies(df: DataFrame, key: str, tokens: str, extra: list[str] | None = None) -> DataFrame:
    """``(key, *extra, term, tf)``: occurrences of each term per document."""
    extra = extra or []
    return (df.select(key, *extra, F.explode(tokens).alias("term"))
            .groupBy(key, *extra, "term").agg(F.count(F.lit(1)).alias("tf")))


def vocabulary(tf: DataFrame, n_docs: int, min_df: int = 1, max_df: float = 1.0,
               max_features: int | None = None) -> DataFrame:
    """Document frequency and corpus count per term, pruned and ranked.

    Keeps terms with ``doc_freq >= min_df`` and ``doc_freq / n_docs <= max_df``,
    then the ``max_features`` highest corpus counts, ties by term; None keeps every term.
    """
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"),
                                   F.sum("tf").alias("corpus_count"))
    stats = stats.where((F.col("doc_freq") >= min_df) & (F.col("doc_freq") <= F.lit(max_df) * F.lit(n_docs)))
    order = Window.orderBy(F.desc("corpus_count"), F.asc("term"))
    if max_features:
        # A distributed top-k: each partition keeps its best terms before the merge.
        stats = stats.orderBy(F.desc("corpus_count"), F.asc("term")).limit(max_features)
    return stats.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


def fold_vocabularies(tf: DataFrame, fold_docs: DataFrame, k: int, min_df: int = 1,
                      max_df: float = 1.0, max_features: int | None = None) -> DataFrame:
    """Vocabularies of all k training sets in one pass.

    ``tf`` carries a ``fold`` column.  The training set of fold f is every
    other fold, so each per-(term, fold) count is sent to the k-1 training
    sets it belongs to with an ``explode`` -- no join -- and summed there.
    ``fold_docs`` holds ``(fold, n)``: documents per fold, empty ones included.
    """
    per_fold = tf.groupBy("term", "fold").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cnt"))
    targets = F.explode(F.array(*[F.lit(f) for f in range(k)])).alias("train_of")
    spread = per_fold.select("term", "fold", "df", "cnt", targets).where(F.col("train_of") != F.col("fold"))
    stats = spread.groupBy("train_of", "term").agg(F.sum("df").alias("doc_freq"),
                                                   F.sum("cnt").alias("corpus_count"))
    sizes = (fold_docs.select(F.explode(F.array(*[F.lit(f) for f in range(k)])).alias("train_of"),
                              "fold", "n")
             .where(F.col("train_of") != F.col("fold"))
             .groupBy("train_of").agg(F.sum("n").alias("n_docs")))
    stats = stats.join(F.broadcast(sizes), "train_of")
    stats = stats.where((F.col("doc_freq") >= min_df) &
                        (F.col("doc_freq") <= F.lit(max_df) * F.col("n_docs")))
    order = Window.partitionBy("train_of").orderBy(F.desc("corpus_count"), F.asc("term"))
    ranked = stats.withColumn("_rn", F.row_number().over(order))
    if max_features:
        # Filtering on the row number itself lets the optimizer cut each fold's top-k before the shuffle.
        ranked = ranked.where(F.col("_rn") <= max_features)
    return (ranked.withColumn("index", (F.col("_rn") - 1).cast("int")).drop("_rn")
            .withColumnRenamed("train_of", "fold"))


def smoothed_idf(doc_freq, n_docs):
    """ln((1 + N) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + doc_freq)) + F.lit(1.0)


def tfidf_long(tf: DataFrame, vocab: DataFrame, n_docs: int, key: str) -> DataFrame:
    """Long-form L2-normalised TF-IDF over a fitted vocabulary; unknown terms are ignored."""
    raw = (tf.join(vocab.select("term", "doc_freq"), "term", "inner")
           .withColumn("raw", F.col("tf") * smoothed_idf(F.col("doc_freq"), F.lit(float(n_docs)))))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))


class LogScaledTF(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Sublinear term frequency: each non-zero count c becomes 1 + ln(c)."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        @F.udf(VectorUDT())
        def log_scale(v):
            if v is None:
                return None
            if isinstance(v, SparseVector):
                return SparseVector(v.size, v.indices, [1.0 + math.log(x) if x > 0 else x for x in v.values])
            return DenseVector([1.0 + math.log(x) if x > 0 else x for x in v.toArray()])

        return dataset.withColumn(self.getOutputCol(), log_scale(F.col(self.getInputCol())))


def tfidf_model(vocab_rows, n_docs: int, input_col: str, output_col: str = "features",
                sublinear: bool = False) -> PipelineModel:
    """Vector-form TF-IDF from collected ``(term, doc_freq, index)`` rows."""
    rows = sorted(vocab_rows, key=lambda r: r["index"])
    terms = [r["term"] for r in rows]
    idf = [math.log((1.0 + n_docs) / (1.0 + r["doc_freq"])) + 1.0 for r in rows]
    stages = [CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol="_tf")]
    tf_col = "_tf"
    if sublinear:
        stages.append(LogScaledTF(inputCol="_tf", outputCol="_ltf"))
        tf_col = "_ltf"
    stages.append(ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol=tf_col, outputCol="_tfidf"))
    stages.append(Normalizer(p=2.0, inputCol="_tfidf", outputCol=output_col))
    return PipelineModel(stages)
