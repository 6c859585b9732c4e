"""Which comments to flag for moderators, decided by classifiers that never saw the comment's text."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.ml import text, tuning
from kestrel.ml.logistic import probabilities
from kestrel.operators.ordered import prefix_aggregates
from kestrel.plans.classification import NUM_FOLDS, PARALLELISM, TFIDF_CLASSIFIER, tfidf_features
from kestrel.plans.comments import comments
from kestrel.session import new_work_dir
from kestrel.sources.schemas import COMMENT_LABELS

#: A point of the TF-IDF tuning grid.
SETTINGS = {"regParam": 0.1, "elasticNetParam": 0.0, "numFeatures": 30000}


def _grid_point(settings: dict) -> tuning.GridPoint:
    features = {"numFeatures": settings["numFeatures"]}
    model = {name: value for name, value in settings.items() if name not in features}
    return tuning.GridPoint(0, tuple(features.items()), tuple(model.items()))


def held_out_scores(docs: DataFrame, settings: dict = SETTINGS) -> DataFrame:
    """``id``, ``label``, ``actual`` and ``probability`` of every row and label.

    ``docs`` has tokenized texts, their ``fold``, and the labels.  A fold is scored by models that
    were trained on the rows of the other folds that have all labels.
    """
    point = _grid_point(settings)

    def score(fold: int) -> DataFrame:
        train = docs.filter(F.col("fold") != fold).na.drop(subset=COMMENT_LABELS)
        features = Pipeline(stages=tfidf_features(dict(point.features))).fit(train)
        coefficients = tuning.fit_classifiers(features.transform(train), COMMENT_LABELS,
                                              [(label, dict(point.model)) for label in COMMENT_LABELS], TFIDF_CLASSIFIER)
        held_out = features.transform(docs.filter(F.col("fold") == fold))
        return held_out.withColumn("_p", probabilities(F.col("features"), coefficients)).select("id", F.explode(F.array(*[
            F.struct(F.lit(label).alias("label"), F.col(label).alias("actual"), F.col("_p")[i].alias("probability"))
            for i, label in enumerate(COMMENT_LABELS)])).alias("score")).select("id", "score.*")

    with ThreadPoolExecutor(NUM_FOLDS) as pool:
        parts = list(pool.map(score, range(NUM_FOLDS)))
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionByName(part)
    return scores


def best_thresholds(scores: DataFrame) -> DataFrame:
    """For each ``label`` the ``threshold`` with the highest F1, and ``precision`` and ``recall`` there.

    A row is flagged if its ``probability`` reaches the threshold; rows without an ``actual`` label
    don't count.  Of equally good thresholds the largest is taken.  Labels without positives are absent.
    The counts above each threshold are running sums over slices, so no task sorts a whole label.
    """
    counts = (scores.groupBy("label", "probability")
              .agg(F.count_if(F.col("actual") == 1).alias("positive"), F.count_if(F.col("actual") == 0).alias("negative"))
              .withColumn("_place", -F.col("probability")))
    above = prefix_aggregates(counts, ["label"], ["_place"], [("positive", "hits", "sum"), ("negative", "misses", "sum")])
    totals = counts.groupBy("label").agg(F.sum("positive").alias("positives")).filter("positives > 0")
    flagged = F.col("hits") + F.col("misses")
    return (above.join(totals, "label").filter("hits > 0")
            .withColumn("best", F.struct((2 * F.col("hits") / (flagged + F.col("positives"))).alias("f1"),
                                         F.col("probability").alias("threshold"),
                                         (F.col("hits") / flagged).alias("precision"),
                                         (F.col("hits") / F.col("positives")).alias("recall")))
            .groupBy("label").agg(F.max("best").alias("best"))
            .select("label", "best.threshold", "best.precision", "best.recall", "best.f1"))


def _judged(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = comments(spark, table_dir).filter("comment_text is not null").withColumn("comment_text", F.lower("comment_text"))
    return tuning._reusable(text.tokenize(rows).select(
        "id", "filtered", *COMMENT_LABELS, tuning.text_folds("comment_text", NUM_FOLDS).alias("fold")))


def _flag(spark: SparkSession, table_dir: str, settings: dict) -> tuple[DataFrame, DataFrame, str]:
    """Flags, the report on them, and the folder that holds both, with a model per label for new comments."""
    docs = _judged(spark, table_dir)
    base = new_work_dir(spark, "comment-moderation")
    held_out_scores(docs, settings).write.parquet(f"{base}/scores")
    scores = spark.read.parquet(f"{base}/scores")
    best_thresholds(scores).write.parquet(f"{base}/thresholds")
    thresholds = spark.read.parquet(f"{base}/thresholds")

    complete, point = docs.na.drop(subset=COMMENT_LABELS), _grid_point(settings)
    features = Pipeline(stages=tfidf_features(dict(point.features))).fit(complete)
    rows = tuning._reusable(features.transform(complete).select(
        "features", *[F.col(label).cast("double").alias(f"_y_{label}") for label in COMMENT_LABELS]))

    def save(label: str) -> None:
        model = tuning._classifier(dict(point.model), f"_y_{label}", TFIDF_CLASSIFIER).fit(rows)
        PipelineModel(stages=[*features.stages, model]).save(f"{base}/models/{label}")

    with ThreadPoolExecutor(PARALLELISM) as pool:
        list(pool.map(save, COMMENT_LABELS))
    rows.unpersist()
    docs.unpersist()
    flags = (scores.join(F.broadcast(thresholds), "label", "left")  # a row per label
             .select("id", "label", "actual", "probability", "threshold",
                     F.coalesce(F.col("probability") >= F.col("threshold"), F.lit(False)).alias("flagged")))
    return flags, thresholds, base


def comment_moderation_flags(spark: SparkSession, table_dir: str, settings: dict = SETTINGS) -> DataFrame:
    """For every comment and label, whether to flag it, and the probability and threshold behind that.

    Comments without labels are judged too.  A work folder keeps a model per label, fitted to all
    labelled comments, and the thresholds, so that new comments can be judged.
    """
    return _flag(spark, table_dir, settings)[0]


def comment_moderation_report(spark: SparkSession, table_dir: str, settings: dict = SETTINGS) -> DataFrame:
    """Precision, recall and F1 of the flags of each label at its threshold."""
    return _flag(spark, table_dir, settings)[1]
