"""Profiling, validation, ingest and text features of the labelled comments.

A *complete* comment has no NULL in any of its eight columns; the text features and
classifiers use the complete comments with the text lower-cased.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.vectors import vector_entries
from kestrel.ml import text
from kestrel.operators.auc import rank_sum_auc
from kestrel.operators.ranking import numbered_top_k, top_per_group
from kestrel.session import new_work_dir
from kestrel.sources.csv_io import read_typed_csv, write_quoted_csv
from kestrel.sources.schemas import COMMENT_LABELS, COMMENTS_SCHEMA
from kestrel.sources.tables import read_table, spread

log = logging.getLogger(__name__)
TEXT = text.TEXT


def comments(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "comments", COMMENTS_SCHEMA)


def _complete(df: DataFrame) -> DataFrame:
    return df.na.drop(how="any")


def comments_clean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lower-cased text, rows with any NULL dropped; nothing else changes."""
    return text.clean_comments(comments(spark, table_dir))


def comments_preview(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered; the schema is logged."""
    df = comments(spark, table_dir)
    log.info("comments schema: %s", ", ".join(f"{c} {t}" for c, t in df.dtypes))
    order = [F.col("id").asc(), F.col(TEXT).asc_nulls_first()] + \
            [F.col(c).asc_nulls_first() for c in COMMENT_LABELS]
    ranked = numbered_top_k(df, order, n, "position")
    return ranked.select(F.col("position").cast("int"), *df.columns)


def comment_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows, complete rows and distinct ids."""
    df = comments(spark, table_dir)
    complete = F.lit(True)
    for c in df.columns:
        complete = complete & F.col(c).isNotNull()
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count(F.when(complete, 1)).alias("n_complete"),
                  F.countDistinct("id").alias("n_distinct_ids"))


def _label_rows(df: DataFrame) -> DataFrame:
    """One row per (comment, label): ``label`` name and its ``value``."""
    return df.unpivot([], COMMENT_LABELS, "label", "value")


def label_counts(df: DataFrame) -> DataFrame:
    """Positive, negative and NULL counts and the positive rate per label column."""
    v = F.col("value")
    counts = _label_rows(df).groupBy("label").agg(
        F.count(F.when(v == 1, 1)).alias("positives"),
        F.count(F.when(v == 0, 1)).alias("negatives"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"))
    total = F.col("positives") + F.col("negatives")
    return counts.withColumn("rate", F.when(total > 0, F.col("positives") / total))


def label_prevalence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Positive, negative and missing counts and the positive rate of each label."""
    return label_counts(comments(spark, table_dir))


def comment_duplicate_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids on two or more rows, with distinct-row counts and label or text conflicts."""
    df = comments(spark, table_dir)
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    labels = F.struct(*[F.coalesce(F.col(c).cast("int"), F.lit(-1)).alias(c) for c in COMMENT_LABELS])
    per_id = rows.groupBy("id").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
        F.countDistinct(labels).alias("_labels"),
        F.countDistinct(F.struct(F.col(TEXT))).alias("_texts"))
    return per_id.where(F.col("n_rows") >= 2).select(
        "id", "n_rows", "n_distinct_rows", (F.col("_labels") > 1).alias("labels_conflict"),
        (F.col("_texts") > 1).alias("text_conflict"))


def comment_repeated_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Texts carried by two or more distinct ids (they must share a validation fold)."""
    df = comments(spark, table_dir).where(F.col(TEXT).isNotNull())
    per_pair = df.groupBy(TEXT, "id").agg(F.count(F.lit(1)).alias("_n"))
    per_text = per_pair.groupBy(TEXT).agg(F.count(F.lit(1)).alias("n_ids"),
                                          F.sum("_n").alias("n_rows"))
    return per_text.where(F.col("n_ids") >= 2)


def comments_csv_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Comments written as quoted multi-line CSV, read back whole and stored as Parquet."""
    df = comments(spark, table_dir)
    base = new_work_dir(spark, "comments-csv")
    write_quoted_csv(df, f"{base}/csv")
    back = read_typed_csv(spark, f"{base}/csv", COMMENTS_SCHEMA)
    written, read = df.count(), back.count()
    if written != read:
        raise ValueError(f"CSV round trip read {read} rows but wrote {written}")
    back.write.parquet(f"{base}/parquet")
    return spark.read.parquet(f"{base}/parquet")


def complete_tokens(spark: SparkSession, table_dir: str, spread_out: bool = True) -> DataFrame:
    """Complete comments with ``tokens`` and stop-word-free ``filtered`` arrays.

    Tokenizing is CPU-heavy per row, so by default a scan with fewer partitions than cores
    is spread first.  Iterative model fits, bound by per-step latency on small inputs, pass
    ``spread_out=False``.
    """
    clean = comments_clean(spark, table_dir)
    return text.tokenize(spread(clean) if spread_out else clean)


def comment_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of every complete comment."""
    return complete_tokens(spark, table_dir).select("id", "tokens")


def comment_tokens_filtered(spark: SparkSession, table_dir: str) -> DataFrame:
    """Comment tokens without the default English stop words."""
    return complete_tokens(spark, table_dir).select("id", F.col("filtered").alias("tokens"))


def _entries(df: DataFrame, vec: str, value_name: str) -> DataFrame:
    e = df.select("id", F.explode(vector_entries(vec)).alias("e"))
    return e.select("id", F.col("e.index").alias("bucket"), F.col("e.value").alias(value_name))


def comment_hashed_tf(spark: SparkSession, table_dir: str, num_features: int = 1000) -> DataFrame:
    """Hashed term counts per complete comment and non-empty bucket."""
    docs = complete_tokens(spark, table_dir)
    tf = HashingTF(inputCol="filtered", outputCol="tf", numFeatures=num_features).transform(docs)
    return _entries(tf, "tf", "tf")


def comment_term_idf(spark: SparkSession, table_dir: str) -> DataFrame:
    """Document frequency and ``ln((N + 1) / (df + 1))`` of every term (no hashing)."""
    docs = complete_tokens(spark, table_dir).select("filtered")
    n_docs = docs.count()
    terms = docs.select(F.explode(F.array_distinct("filtered")).alias("term"))
    df_counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0))
    return df_counts.withColumn("idf", idf)


def tfidf_features(docs: DataFrame, num_features: int = 1000) -> DataFrame:
    """``docs`` with ``tf`` and unnormalized ``features`` = tf x idf, idf fitted on ``docs``."""
    tf = HashingTF(inputCol="filtered", outputCol="tf", numFeatures=num_features).transform(docs)
    return IDF(inputCol="tf", outputCol="features", minDocFreq=0).fit(tf).transform(tf)


def comment_tfidf_vectors(spark: SparkSession, table_dir: str, num_features: int = 1000) -> DataFrame:
    """TF-IDF weight per complete comment and bucket holding one of its terms."""
    return _entries(tfidf_features(complete_tokens(spark, table_dir), num_features),
                    "features", "weight")


def comment_word2vec_vocabulary(spark: SparkSession, table_dir: str, min_count: int = 5) -> DataFrame:
    """Tokens occurring at least ``min_count`` times: the word-vector vocabulary."""
    docs = complete_tokens(spark, table_dir)
    counts = docs.select(F.explode("filtered").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= min_count)


def comment_word2vec_vectors(spark: SparkSession, table_dir: str, vector_size: int = 100,
                             window_size: int = 5, seed: int = 42) -> DataFrame:
    """Skip-gram vectors trained on the complete comments, averaged per comment."""
    docs = complete_tokens(spark, table_dir)
    text.check_vocabulary(docs, vector_size)
    model = text.word2vec(vector_size, window_size, seed=seed).fit(docs)
    return model.transform(docs).select("id", vector_to_array("features").alias("vector"))


def toxic_logistic_fit(spark: SparkSession, table_dir: str, num_features: int = 1000,
                       reg_param: float = 0.01) -> DataFrame:
    """Ridge logistic regression of ``toxic`` on TF-IDF buckets; coefficient per bucket.

    The penalty applies to standardized coefficients (none on the intercept); coefficients
    are reported in original feature units, bucket -1 being the intercept.
    """
    feats = tfidf_features(complete_tokens(spark, table_dir, spread_out=False), num_features)
    data = feats.select("features", F.col("toxic").cast("double").alias("label"))
    lr = LogisticRegression(regParam=reg_param, elasticNetParam=0.0, maxIter=100,
                            tol=1e-12, standardization=True, fitIntercept=True)
    model = lr.fit(data)
    rows = [(i, float(w)) for i, w in enumerate(model.coefficients.toArray())]
    rows.append((-1, float(model.intercept)))
    return spark.createDataFrame(rows, "bucket int, coefficient double")


def comment_length_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank-sum ROC AUC of text length (code points) for each label."""
    df = _complete(comments(spark, table_dir)).withColumn("score", F.length(TEXT))
    rows = df.select("score", *COMMENT_LABELS).unpivot("score", COMMENT_LABELS, "label", "value")
    return rank_sum_auc(rows, "score", "value", by=["label"])


def label_signature_terms(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words that most set the comments of each label apart from all others.

    Words are ranked by the log-likelihood ratio of holding the word and having the label,
    among those that a larger share of the label's comments holds.  A label without positives
    or without negatives has no such words.
    """
    docs = complete_tokens(spark, table_dir)
    counts = lambda suffix: [F.count_if(F.col(c) == v).alias(f"{c}_{v}{suffix}") for c in COMMENT_LABELS for v in (1, 0)]
    words = F.filter(F.array_distinct("filtered"), lambda t: t != "")
    held = docs.select(F.explode(words).alias("term"), *COMMENT_LABELS).groupBy("term").agg(*counts(""))
    per_label = F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(f"{c}_1").alias("n_with"), F.col(f"{c}_0").alias("n_without"),
                 F.col(f"{c}_1_all").alias("with_all"), F.col(f"{c}_0_all").alias("without_all"))
        for c in COMMENT_LABELS])).alias("x")
    # The totals are a single row.
    table = held.crossJoin(F.broadcast(docs.agg(*counts("_all")))).select("term", per_label).select("term", "x.*")

    n, holding = F.col("with_all") + F.col("without_all"), F.col("n_with") + F.col("n_without")

    def cell(observed, row, column):
        return F.when(observed > 0, observed * F.log(observed * n / (row * column))).otherwise(0.0)

    ratio = 2 * (cell(F.col("n_with"), holding, F.col("with_all"))
                 + cell(F.col("n_without"), holding, F.col("without_all"))
                 + cell(F.col("with_all") - F.col("n_with"), n - holding, F.col("with_all"))
                 + cell(F.col("without_all") - F.col("n_without"), n - holding, F.col("without_all")))
    typical = (table.filter((F.col("with_all") > 0) & (F.col("without_all") > 0))
               .filter(F.col("n_with") * F.col("without_all") > F.col("n_without") * F.col("with_all"))
               .select("label", "term", "n_with", "n_without", ratio.alias("score")))
    order = [F.col("score").desc(), F.col("term")]
    return top_per_group(typical, ["label"], order, k).select(
        "label", F.row_number().over(Window.partitionBy("label").orderBy(*order)).alias("rank"),
        "term", "n_with", "n_without", "score")


_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS label, {c} AS value FROM comments" for c in COMMENT_LABELS)
_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in ["id", TEXT] + COMMENT_LABELS)

COMMENTS_CLEAN_SQL = (f"SELECT id, lower(comment_text) AS comment_text, "
                      f"{', '.join(COMMENT_LABELS)} FROM comments WHERE {_COMPLETE_SQL}")

COMMENTS_PREVIEW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY id, comment_text NULLS FIRST, "
    + ", ".join(f"{c} NULLS FIRST" for c in COMMENT_LABELS)
    + ") AS INTEGER) AS position, * FROM comments ORDER BY position LIMIT 10")

COMMENT_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {_COMPLETE_SQL}) AS BIGINT) AS n_complete,
       CAST(count(DISTINCT id) AS BIGINT) AS n_distinct_ids FROM comments"""

LABEL_PREVALENCE_SQL = f"""
WITH v AS ({_LABELS_SQL})
SELECT label, CAST(count(*) FILTER (WHERE value = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE value = 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       count(*) FILTER (WHERE value = 1) / nullif(count(*) FILTER (WHERE value IN (0, 1)), 0) AS rate
FROM v GROUP BY label"""

COMMENT_DUPLICATE_IDS_SQL = f"""
SELECT id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (comment_text, {', '.join(COMMENT_LABELS)})) AS BIGINT) AS n_distinct_rows,
       count(DISTINCT ({', '.join(f'coalesce({c}, -1)' for c in COMMENT_LABELS)})) > 1 AS labels_conflict,
       count(DISTINCT coalesce(comment_text, chr(0) || 'null')) > 1 AS text_conflict
FROM comments GROUP BY id HAVING count(*) >= 2"""

COMMENT_REPEATED_TEXTS_SQL = """
SELECT comment_text, CAST(count(DISTINCT id) AS BIGINT) AS n_ids, CAST(count(*) AS BIGINT) AS n_rows
FROM comments WHERE comment_text IS NOT NULL GROUP BY comment_text HAVING count(DISTINCT id) >= 2"""

COMMENTS_CSV_INGEST_SQL = "SELECT * FROM comments"

COMMENT_LENGTH_AUC_SQL = f"""
WITH c AS (SELECT length(comment_text) AS score, * FROM comments WHERE {_COMPLETE_SQL}),
v AS ({' UNION ALL '.join(f"SELECT '{c}' AS label, score, {c} AS y FROM c" for c in COMMENT_LABELS)}),
r AS (SELECT label, y, rank() OVER (PARTITION BY label ORDER BY score) AS lo,
             count(*) OVER (PARTITION BY label, score) AS ties FROM v)
SELECT label, CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE y = 0) AS BIGINT) AS negatives,
       CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0 THEN
         (sum(lo + (ties - 1) / 2.0) FILTER (WHERE y = 1)
          - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
         / (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0)) END AS auc
FROM r GROUP BY label"""


COMMENT_TOKENS_SQL = rf"""
WITH c AS (SELECT id, lower(comment_text) AS t FROM comments WHERE {_COMPLETE_SQL})
SELECT id, CASE WHEN t = '' THEN [''] WHEN regexp_full_match(t, '[ \t\n\v\f\r]+') THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(t, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]')
           END AS tokens
FROM c"""
