"""Text feature stages for the comment classifiers.

Text is lower-cased with full Unicode case mapping and split at every single white-space
character (leading and repeated white space give empty tokens, trailing white space does
not; punctuation stays attached), then the default English stop words are removed ignoring
case.  Hashed term counts use MurmurHash3 (x86, 32-bit, seed 42) of the UTF-8 bytes modulo
the bucket count, weighted by ``ln((N + 1) / (df + 1))``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import (IDF, HashingTF, StopWordsRemover, Tokenizer, VarianceThresholdSelector,
                                Word2Vec)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT = "comment_text"

#: Least number of partitions that word vectors are trained over, and the words that each takes on
#: average at most.  Spark trains several in parallel and averages their vectors, which differ
#: slightly from run to run; a text that fits one partition gives the same vectors every time.
TRAINING_PARTITIONS = 1
TRAINING_WORDS = 4_000_000
#: Driver memory that the word-vector matrices may take.
VOCABULARY_BYTES = 1 << 30


def clean_comments(df: DataFrame) -> DataFrame:
    """Lower-cased text; rows with a NULL in any column dropped (the classification input)."""
    lowered = df.withColumn(TEXT, F.lower(F.col(TEXT)))
    return lowered.na.drop(how="any")


def tokenizer(input_col: str = TEXT, output_col: str = "tokens") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_word_remover(input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    """Default English stop list (181 words), case-insensitive."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col)


def tokenize(df: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Adds ``tokens`` and stop-word-free ``filtered`` token arrays."""
    return stop_word_remover().transform(tokenizer(text_col).transform(df))


def tfidf_stages(num_features: int, input_col: str = "filtered",
                 output_col: str = "features") -> list:
    """Hashed term counts then inverse document frequency (fitted on the data it sees)."""
    return [HashingTF(inputCol=input_col, outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol=output_col, minDocFreq=0)]


def used_bucket_stages(num_features: int) -> list:
    """The TF-IDF stages, followed by one that keeps only buckets whose value varies.

    The others can't tell documents apart and get no weight in a classifier, but would be
    carried through every step of its fit.
    """
    return [*tfidf_stages(num_features, output_col="tfidf"),
            VarianceThresholdSelector(featuresCol="tfidf", outputCol="features", varianceThreshold=0.0)]


class OrderedWord2Vec(Word2Vec):
    """Word vectors trained on the text in order of ``id``; the documents themselves stay spread."""

    def _fit(self, dataset: DataFrame):
        tokens = self.getInputCol()
        words = dataset.agg(F.sum(F.size(tokens))).first()[0] or 0
        partitions = max(self.getNumPartitions(), math.ceil(words / TRAINING_WORDS))
        ordered = in_training_order(dataset.select("id", tokens), partitions, input_col=tokens)
        return Word2Vec._fit(self.copy({self.numPartitions: partitions}), ordered)


def word2vec(vector_size: int = 100, window_size: int = 5, min_count: int = 5,
             seed: int = 42, num_partitions: int = TRAINING_PARTITIONS, input_col: str = "filtered",
             output_col: str = "features") -> OrderedWord2Vec:
    """Skip-gram word vectors averaged per document (divided by all tokens), one pass.

    ``min_count`` bounds the vocabulary (see :func:`check_vocabulary`).  Large texts are trained over more
    than ``num_partitions`` (see :data:`TRAINING_WORDS`).
    """
    return OrderedWord2Vec(vectorSize=vector_size, windowSize=window_size, minCount=min_count,
                           maxIter=1, seed=seed, numPartitions=num_partitions,
                           inputCol=input_col, outputCol=output_col)


def in_training_order(docs: DataFrame, num_partitions: int, key: str = "id",
                      input_col: str = "filtered") -> DataFrame:
    """``docs`` dealt into partitions and sorted by key and tokens.

    Word vectors depend on the order of the text; this makes it the same for any file layout
    and any number of cores.
    """
    return docs.repartition(num_partitions, key, input_col).sortWithinPartitions(key, input_col)


def check_vocabulary(docs: DataFrame, vector_size: int, min_count: int = 5,
                     budget_bytes: int = VOCABULARY_BYTES, input_col: str = "filtered") -> int:
    """Number of words with a vector; an error if their matrix exceeds ``budget_bytes``.

    Spark keeps two vocabulary x ``vector_size`` matrices of 4-byte numbers on its driver.
    """
    words = (docs.select(F.explode(input_col).alias("word")).groupBy("word").count()
             .filter(F.col("count") >= min_count).count())
    needed = 2 * 4 * words * vector_size
    if needed > budget_bytes:
        raise ValueError(f"{words} words with vectors of {vector_size} need {needed} bytes of driver memory; "
                         f"the budget is {budget_bytes}. Raise min_count or the budget.")
    return words
