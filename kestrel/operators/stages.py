"""Pipeline stages that wrap the text expressions, so fitted models carry their cleaning.

Every stage is a column projection (no aggregation), which keeps a saved
``PipelineModel`` usable on batch tables and on streams alike.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F

from kestrel.functions.text import basic_tokens, cjk_segments, ngrams


class BasicClean(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Basic headline tokens: lowercase, ASCII letters only, stop words removed."""

    stopwords = Param(Params._dummy(), "stopwords", "terms to drop", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, stopwords=None):
        super().__init__()
        self._setDefault(stopwords=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        toks = basic_tokens(F.col(self.getInputCol()), self.getOrDefault(self.stopwords))
        return dataset.withColumn(self.getOutputCol(), toks)


class CjkTerms(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Dictionary segmentation followed by 1..n-grams of the segments."""

    dictionary = Param(Params._dummy(), "dictionary", "segmentation terms", typeConverter=TypeConverters.toListString)
    maxN = Param(Params._dummy(), "maxN", "longest n-gram", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, dictionary=None, maxN=None):
        super().__init__()
        self._setDefault(dictionary=[], maxN=2)
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        segs = cjk_segments(F.col(self.getInputCol()), self.getOrDefault(self.dictionary))
        return dataset.withColumn(self.getOutputCol(), ngrams(segs, 1, self.getOrDefault(self.maxN)))


class IndexToName(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Map a 0-based class index to its name."""

    names = Param(Params._dummy(), "names", "class names in index order", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, names=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        arr = F.array(*[F.lit(n) for n in self.getOrDefault(self.names)])
        idx = F.col(self.getInputCol()).cast("int") + 1
        return dataset.withColumn(self.getOutputCol(), F.try_element_at(arr, idx))


def two_decimals(x) -> F.Column:
    """A probability as text with exactly two decimals, halves rounded up."""
    return F.format_string("%.2f", F.round(x, 2))


class ToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """array<double> → dense ML vector, evaluated in the JVM."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        from pyspark.ml.functions import array_to_vector
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))
