"""From raw documents to encoded training text, one stage after another.

``STAGES`` lists each stage's name and function.  A function takes the session, the documents
that the stage before kept, and the folder of tables; all but the last return the columns of
the documents.  Extra columns are passed on.  An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bpe import encode_and_decode, word_tokenizer_path
from kestrel.llm.mixing import mix_sources
from kestrel.llm.near_duplicates import near_duplicates
from kestrel.llm.quality import drawn, good_documents
from kestrel.llm.secrets import find_secrets, redacted
from kestrel.llm.store import saved
from kestrel.sources.tables import read_table


#: Verdicts that are sent to every task; with more of them, the texts are shuffled to theirs.
BROADCAST_VERDICTS = 4_000_000


def _joined(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``rows``, which have an id and the hash of a text."""
    if rows.count() <= BROADCAST_VERDICTS:
        # One number for both takes half the memory of two.
        key = lambda text_hash: F.xxhash64("doc_id", text_hash)
        verdicts = rows.select(key(F.col("text_hash")).alias("verdict"))
        return docs.join(F.broadcast(verdicts), key(F.xxhash64("text")) == verdicts["verdict"], how)
    return docs.join(rows, (docs["doc_id"] == rows["doc_id"])
                     & (F.xxhash64(docs["text"]) == rows["text_hash"]), how)


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents but those judged not to be kept; rows without an id stay.

    A verdict holds for an id with its text, so other texts that bear the same id are not touched.
    """
    verdicts = judged.filter("doc_id is not null").groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"))
    return _joined(docs, saved(verdicts.filter(~F.col("kept")).drop("kept"), "rejected"), "left_anti")


def _once(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` with one row for each id and text; only rows that are repeated are shuffled."""
    repeated = saved(judged.filter("doc_id is not null").groupBy("doc_id", "text_hash").count()
                     .filter("count > 1").drop("count"), "repeated")
    if repeated.isEmpty():
        return docs
    return _joined(docs, repeated, "left_anti").union(
        _joined(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def select_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good."""
    return drawn(docs, good_documents(spark, table_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that is alike in 80% of its shingles.

    Of rows that repeat both id and text, one is kept.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    judged = saved(near_duplicates(docs.select(row.alias("row"), "text"), similarity="0.8", id_col="row")
                   .select("row.*", "kept"), "verdicts")
    return _once(_without(docs, judged), judged)


def redact_secrets(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; ``n_chars`` follows the new text."""
    text = redacted(F.col("row.text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    found = find_secrets(docs)
    return found.select(*[F.when(F.size("spans") > 0, changed[c]).otherwise(F.col(f"row.`{c}`")).alias(c)
                          if c in changed else F.col(f"row.`{c}`") for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share, in shuffled order."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    return encode_and_decode(docs, word_tokenizer_path())


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents of ``table_dir``; each result is written before the next."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, table_dir), name)
    return STAGES[-1][1](spark, docs, table_dir)
