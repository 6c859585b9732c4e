"""Popularity rankings over the tagged music catalogue (``artists``).

Tag lists are strings joined with ``'; '``.  A tag occurrence is a non-empty piece of the
split, as exact text (case-sensitive, untrimmed); a tag repeated in a row counts twice and
repeated rows count each time.  Ties are broken by the smaller name or tag in code-point
order with NULLs last, so every ranking is deterministic.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.strings import split_literal
from kestrel.operators import ranking
from kestrel.sources.schemas import ARTISTS_SCHEMA
from kestrel.sources.tables import read_table, save_named_table

log = logging.getLogger(__name__)

NAME, SCORE, TAGS, COUNTRY = "artist_mb", "scrobbles_lastfm", "tags_mb", "country_mb"


def artists(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw catalogue with its declared ten-column schema."""
    return read_table(spark, table_dir, "artists", ARTISTS_SCHEMA)


def _tag_counts(df: DataFrame) -> DataFrame:
    return ranking.count_by(ranking.tag_occurrences(df, TAGS), ["tag"])


def _by_count():
    return [F.col("cnt").desc(), F.col("tag").asc()]


def most_scrobbled_artists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every catalogue row tied at the single highest play count (all ties, per row)."""
    df = artists(spark, table_dir).select(NAME, SCORE)
    return ranking.rows_at_max(df, SCORE).select(NAME, SCORE)


def most_common_tag(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most frequent non-empty tag and its occurrence count."""
    return ranking.top_k(_tag_counts(artists(spark, table_dir)), _by_count(), 1)


def top_tags(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty tags with their counts (at most ``k`` rows)."""
    return ranking.top_k(_tag_counts(df), _by_count(), k)


def top_tag_leaders(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """For each of the ``k`` most frequent tags, the name with the highest mean play count.

    The top tags (at most ``k`` rows, so a broadcast of bounded size) filter the
    occurrences before the mean is taken, so only their occurrences are aggregated.
    """
    df = artists(spark, table_dir)
    occ = ranking.tag_occurrences(df, TAGS, keep=[NAME, SCORE])
    best_tags = top_tags(df, k).select("tag")
    means = (occ.join(F.broadcast(best_tags), "tag", "left_semi")
                .groupBy("tag", NAME).agg(F.avg(SCORE).alias("mean_scrobbles")))
    order = [F.col("mean_scrobbles").desc_nulls_last(), F.col(NAME).asc_nulls_last()]
    return ranking.top_per_group(means, ["tag"], order).select("tag", NAME, "mean_scrobbles")


def country_leaders(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each country (NULL and '' distinct), the name with the highest total play count."""
    totals = (artists(spark, table_dir).groupBy(COUNTRY, NAME)
              .agg(F.sum(SCORE).alias("total_scrobbles")))
    order = [F.col("total_scrobbles").desc_nulls_last(), F.col(NAME).asc_nulls_last()]
    return ranking.top_per_group(totals, [COUNTRY], order).select(COUNTRY, NAME, "total_scrobbles")


def artists_table_load(spark: SparkSession, table_dir: str, name: str = "artists") -> DataFrame:
    """Load the raw catalogue into the named table ``name`` (replacing it) and scan it back."""
    return save_named_table(artists(spark, table_dir), name)


def artists_deduplicated(spark: SparkSession, table_dir: str) -> DataFrame:
    """The catalogue with exact repeated rows removed: one row per catalogue id.

    Rows with the same id are copies of each other, so the id alone tells them apart, and how
    many were removed is counted from that one column.
    """
    df = artists(spark, table_dir)
    rows, ids = df.agg(F.count("*"), F.countDistinct("mbid")).first()
    log.info("artists_deduplicated: removed %d repeated rows", rows - ids)
    return df.dropDuplicates(["mbid"])


def tag_frequencies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrence count of every non-empty tag."""
    return _tag_counts(artists(spark, table_dir))


def top10_tags_ranked(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most frequent non-empty tags, numbered from 1."""
    ranked = ranking.numbered_top_k(_tag_counts(artists(spark, table_dir)), _by_count(), 10)
    return ranked.select(F.col("rank").cast("int"), "tag", "cnt")


def country_top_tag(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each country, its most frequent non-empty tag and that tag's count there."""
    occ = ranking.tag_occurrences(artists(spark, table_dir), TAGS, keep=[COUNTRY])
    counts = ranking.count_by(occ, [COUNTRY, "tag"])
    return ranking.top_per_group(counts, [COUNTRY], _by_count()).select(COUNTRY, "tag", "cnt")


def artist_tag_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each row's tag string as a list of tags, empty pieces kept, NULL kept as NULL."""
    df = artists(spark, table_dir)
    return df.select("mbid", split_literal(TAGS, ranking.TAG_SEPARATOR).alias("tags"))


def artist_tag_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per tag piece (empty ones included), beside the row's id, name and count."""
    return ranking.explode_tags(artists(spark, table_dir), TAGS, keep=["mbid", NAME, SCORE])


def max_scrobbles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The highest play count and the number of rows carrying it."""
    df = artists(spark, table_dir).select(SCORE)
    top = df.agg(F.max(SCORE)).first()[0]
    at_max = F.lit(top).cast("bigint")
    return df.agg(at_max.alias("max_scrobbles"),
                  F.count(F.when(F.col(SCORE) == at_max, 1)).alias("n_rows_at_max"))


def tag_artist_mean_scrobbles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences and mean play count per (tag, name) over tag occurrences."""
    occ = ranking.tag_occurrences(artists(spark, table_dir), TAGS, keep=[NAME, SCORE])
    return occ.groupBy("tag", NAME).agg(F.count(F.lit(1)).alias("occurrences"),
                                        F.avg(SCORE).alias("mean_scrobbles"))


def country_artist_scrobble_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and total play count per (country, name)."""
    return (artists(spark, table_dir).groupBy(COUNTRY, NAME)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(SCORE).alias("total_scrobbles")))


def _by_score():
    return [F.col(SCORE).desc_nulls_last(), F.col(NAME).asc_nulls_last(), F.col("mbid").asc()]


def top_scrobbled_artists(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten rows with the highest non-NULL play counts, numbered from 1."""
    df = artists(spark, table_dir).select("mbid", NAME, SCORE).where(F.col(SCORE).isNotNull())
    ranked = ranking.numbered_top_k(df, _by_score(), 10)
    return ranked.select(F.col("rank").cast("int"), "mbid", NAME, SCORE)


def artists_by_scrobbles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole catalogue numbered by descending play count (NULL last)."""
    df = artists(spark, table_dir).select("mbid", NAME, SCORE)
    return ranking.number_rows(df, _by_score(), "position").select("position", "mbid", NAME, SCORE)


def approx_distinct_tags(spark: SparkSession, table_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the distinct non-empty tags and distinct non-NULL names.

    One pass: each row expands to its tags (or one NULL tag), and both sketches are merged
    map-side.
    """
    df = artists(spark, table_dir)
    pieces = df.select(NAME, F.explode_outer(split_literal(TAGS, ranking.TAG_SEPARATOR)).alias("tag"))
    return pieces.agg(
        F.approx_count_distinct(F.when(F.col("tag") != "", F.col("tag")), rsd).alias("distinct_tags"),
        F.approx_count_distinct(NAME, rsd).alias("distinct_names"))


def approx_top_tags(spark: SparkSession, table_dir: str, k: int = 10,
                    counters: int = 10_000) -> DataFrame:
    """Estimated ``k`` most frequent tags from one pass with bounded memory.

    Each task counts at most ``counters`` tags at a time.  The counts are exact as long as
    there are fewer distinct tags than that.
    """
    occ = ranking.tag_occurrences(artists(spark, table_dir), TAGS)
    top = occ.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(counters)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("tag"), F.col("count").alias("est_cnt"))


def lastfm_tag_frequencies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrence count of every non-empty tag in the listening service's tag lists
    (``tags_lastfm``), counted like the catalogue's tags, to compare the two vocabularies."""
    occ = ranking.tag_occurrences(artists(spark, table_dir), "tags_lastfm")
    return ranking.count_by(occ, ["tag"])


def artist_country_disagreement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Data-quality report: how often the catalogue and listening-service countries differ.

    One row per (country_mb, country_lastfm) pair, as exact text, whose values differ
    (NULL differs from any text, '' is text): the number of rows and of distinct catalogue
    ids carrying it.
    """
    df = artists(spark, table_dir)
    differ = ~F.col(COUNTRY).eqNullSafe(F.col("country_lastfm"))
    pairs = df.where(differ).groupBy(COUNTRY, "country_lastfm", "mbid").agg(
        F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(COUNTRY, "country_lastfm").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_ids"))


# DuckDB statements over the raw tables, stating the same results (test oracles).
_TAG_OCC_SQL = """tag_occ AS (
    SELECT mbid, artist_mb, scrobbles_lastfm, country_mb, tag
    FROM (SELECT *, unnest(string_split(tags_mb, '; ')) AS tag FROM artists)
    WHERE tag <> '')"""

MOST_SCROBBLED_ARTISTS_SQL = """
SELECT artist_mb, scrobbles_lastfm FROM artists
WHERE scrobbles_lastfm = (SELECT max(scrobbles_lastfm) FROM artists)
"""

MOST_COMMON_TAG_SQL = f"""
WITH {_TAG_OCC_SQL}
SELECT tag, CAST(count(*) AS BIGINT) AS cnt FROM tag_occ GROUP BY tag
ORDER BY cnt DESC, tag LIMIT 1
"""

TOP_TAG_LEADERS_SQL = f"""
WITH {_TAG_OCC_SQL},
top_tags AS (SELECT tag FROM tag_occ GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 10),
means AS (SELECT tag, artist_mb, avg(scrobbles_lastfm) AS mean_scrobbles
          FROM tag_occ WHERE tag IN (SELECT tag FROM top_tags) GROUP BY tag, artist_mb)
SELECT tag, artist_mb, mean_scrobbles FROM means
QUALIFY row_number() OVER (PARTITION BY tag
    ORDER BY mean_scrobbles DESC NULLS LAST, artist_mb ASC NULLS LAST) = 1
"""

COUNTRY_LEADERS_SQL = """
WITH totals AS (SELECT country_mb, artist_mb, CAST(sum(scrobbles_lastfm) AS BIGINT) AS total_scrobbles
                FROM artists GROUP BY country_mb, artist_mb)
SELECT country_mb, artist_mb, total_scrobbles FROM totals
QUALIFY row_number() OVER (PARTITION BY country_mb
    ORDER BY total_scrobbles DESC NULLS LAST, artist_mb ASC NULLS LAST) = 1
"""

ARTISTS_TABLE_LOAD_SQL = "SELECT * FROM artists"

ARTISTS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM artists"

TAG_FREQUENCIES_SQL = f"""
WITH {_TAG_OCC_SQL}
SELECT tag, CAST(count(*) AS BIGINT) AS cnt FROM tag_occ GROUP BY tag
"""

TOP10_TAGS_RANKED_SQL = f"""
WITH {_TAG_OCC_SQL},
counts AS (SELECT tag, CAST(count(*) AS BIGINT) AS cnt FROM tag_occ GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, tag) AS INTEGER) AS rank, tag, cnt
FROM counts ORDER BY cnt DESC, tag LIMIT 10
"""

COUNTRY_TOP_TAG_SQL = f"""
WITH {_TAG_OCC_SQL},
counts AS (SELECT country_mb, tag, CAST(count(*) AS BIGINT) AS cnt FROM tag_occ GROUP BY country_mb, tag)
SELECT country_mb, tag, cnt FROM counts
QUALIFY row_number() OVER (PARTITION BY country_mb ORDER BY cnt DESC, tag) = 1
"""

ARTIST_TAG_LISTS_SQL = "SELECT mbid, string_split(tags_mb, '; ') AS tags FROM artists"

ARTIST_TAG_ROWS_SQL = """
SELECT mbid, artist_mb, scrobbles_lastfm, unnest(string_split(tags_mb, '; ')) AS tag FROM artists
"""

MAX_SCROBBLES_SQL = """
SELECT max(scrobbles_lastfm) AS max_scrobbles,
       CAST(count(*) FILTER (WHERE scrobbles_lastfm = (SELECT max(scrobbles_lastfm) FROM artists))
            AS BIGINT) AS n_rows_at_max
FROM artists
"""

TAG_ARTIST_MEAN_SCROBBLES_SQL = f"""
WITH {_TAG_OCC_SQL}
SELECT tag, artist_mb, CAST(count(*) AS BIGINT) AS occurrences, avg(scrobbles_lastfm) AS mean_scrobbles
FROM tag_occ GROUP BY tag, artist_mb
"""

COUNTRY_ARTIST_SCROBBLE_TOTALS_SQL = """
SELECT country_mb, artist_mb, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(scrobbles_lastfm) AS BIGINT) AS total_scrobbles
FROM artists GROUP BY country_mb, artist_mb
"""

TOP_SCROBBLED_ARTISTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY scrobbles_lastfm DESC, artist_mb ASC NULLS LAST, mbid)
            AS INTEGER) AS rank, mbid, artist_mb, scrobbles_lastfm
FROM artists WHERE scrobbles_lastfm IS NOT NULL
ORDER BY scrobbles_lastfm DESC, artist_mb ASC NULLS LAST, mbid LIMIT 10
"""

ARTISTS_BY_SCROBBLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY scrobbles_lastfm DESC NULLS LAST, artist_mb ASC NULLS LAST, mbid)
            AS BIGINT) AS position, mbid, artist_mb, scrobbles_lastfm
FROM artists
"""

ARTIST_COUNTRY_DISAGREEMENT_SQL = """
SELECT country_mb, country_lastfm, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT mbid) AS BIGINT) AS n_ids
FROM artists WHERE country_mb IS DISTINCT FROM country_lastfm
GROUP BY country_mb, country_lastfm
"""

LASTFM_TAG_FREQUENCIES_SQL = """
SELECT tag, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(string_split(tags_lastfm, '; ')) AS tag FROM artists)
WHERE tag <> '' GROUP BY tag
"""
