"""Feature packing stages."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ArrayAssembler(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable,
                     DefaultParamsWritable):
    """Pack numeric columns into one dense vector, optionally followed by a constant 1.

    A row with a NULL input gets a NULL vector, so it drops out of fits and scores NULL.
    """

    appendConstant = Param(Params._dummy(), "appendConstant",
                           "append a constant 1.0 after the features",
                           typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCol: str = "features",
                 appendConstant: bool = False) -> None:
        super().__init__()
        self._setDefault(appendConstant=False)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = [F.col(c).cast("double") for c in self.getInputCols()]
        if self.getOrDefault(self.appendConstant):
            cols.append(F.lit(1.0))
        present = F.lit(True)
        for c in self.getInputCols():
            present = present & F.col(c).isNotNull()
        vec = F.when(present, array_to_vector(F.array(*cols)))
        return dataset.withColumn(self.getOutputCol(), vec)
