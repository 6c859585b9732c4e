"""Tolerant price statistics and record repair over a raw rental-listing CSV export.

``listing_lines`` holds one row per physical line of the export files.  A line is trimmed
of surrounding white space and split at the commas outside double quotes; zero-based field 9
is the nightly price and counts only when, trimmed, it is a finite decimal number.  Header,
blank and short lines and text such as 'N/A', '$85', 'nan', 'inf' or '1_000' are skipped,
as a tolerant mapper would skip them, and every physical line stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.strings import (
    CSV_FIELD_PATTERN, csv_fields, csv_raw_fields, csv_unquote, parse_finite_double,
    plain_field_at, strip_ws, strip_ws_left)
from kestrel.operators import moments
from kestrel.operators.csv_lines import (PRICE_FIELD, ROOM_TYPE_FIELD, prices, with_fields,
                                         with_price)
from kestrel.operators.ordered import prefix_aggregate, prefix_aggregates
from kestrel.session import new_work_dir
from kestrel.sources.schemas import LISTING_FIELDS, LISTING_LINES_SCHEMA
from kestrel.sources.tables import read_table

HEADER_PREFIX = "id,title,"


def listing_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw export, one row per physical line."""
    return read_table(spark, table_dir, "listing_lines", LISTING_LINES_SCHEMA)


def listing_price_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """The parsed price of every line that yields one, keyed by line."""
    p = prices(listing_lines(spark, table_dir), keep=("line_id",))
    return p.where(F.col("price").isNotNull())


def listing_field_nine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw text of zero-based field 9 of every line with at least ten fields."""
    df = listing_lines(spark, table_dir).select("line_id", "value")
    fields = with_fields(df, {"field": PRICE_FIELD})
    return fields.select("line_id", "field").where(F.col("field").isNotNull())


def listing_price_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count and mean of the parseable prices."""
    p = prices(listing_lines(spark, table_dir))
    return p.agg(F.count("price").alias("n"), F.avg("price").alias("mean"))


def listing_price_variance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, sample and population variance of the parseable prices."""
    p = prices(listing_lines(spark, table_dir))
    return p.agg(F.count("price").alias("n"), F.avg("price").alias("mean"),
                 F.var_samp("price").alias("var_samp"), F.var_pop("price").alias("var_pop"))


def listing_price_mean_plain_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """The price statistics as a plain comma split (quotes ignored) reads them.

    A quoted comma in a title shifts the fields, so piece 9 is then the minimum-nights
    value; comparing with :func:`listing_price_mean` measures that shift.
    """
    df = listing_lines(spark, table_dir)
    pieces = df.select(plain_field_at(strip_ws("value"), PRICE_FIELD).alias("piece"))
    p = pieces.select(parse_finite_double("piece").alias("price"))
    return p.agg(F.count("price").alias("n"), F.avg("price").alias("mean"),
                 F.var_samp("price").alias("var_samp"))


def file_moments(df: DataFrame) -> DataFrame:
    """``(file_name, n, mean, m2)`` per export file, files without a price included."""
    per_line = with_price(df.select("file_name", "value")).select("file_name", "price")
    return moments.partial_moments(per_line, "price", ["file_name"])


def listing_price_file_moments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-file partial price summaries (n, mean, m2) and the file's sample variance."""
    parts = file_moments(listing_lines(spark, table_dir))
    return parts.select("file_name", "n", "mean", "m2",
                        moments.sample_variance(F.col("n"), F.col("m2")).alias("var_samp"))


def listing_price_merged_moments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Global count, mean and variances merged from written per-file summaries only."""
    path = new_work_dir(spark, "listing-file-moments")
    file_moments(listing_lines(spark, table_dir)).write.parquet(path)
    merged = moments.merge_moments(spark.read.parquet(path))
    n, m2 = F.col("n"), F.col("m2")
    return merged.select("n", "mean", moments.sample_variance(n, m2).alias("var_samp"),
                         moments.population_variance(n, m2).alias("var_pop"))


def listing_price_moments_by_room_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean and sample variance of the price per room type (field 8, trimmed)."""
    df = listing_lines(spark, table_dir).select("value")
    fields = with_fields(df, {"_room": ROOM_TYPE_FIELD, "_price_text": PRICE_FIELD})
    p = fields.select(strip_ws("_room").alias("room_type"),
                      parse_finite_double("_price_text").alias("price"))
    stats = p.groupBy("room_type").agg(F.count("price").alias("n"), F.avg("price").alias("mean"),
                                       F.var_samp("price").alias("var_samp"))
    return stats.where(F.col("n") > 0)


def approx_listing_price_quantiles(spark: SparkSession, table_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of the price, rank error at most n / ``accuracy``.

    ``percentile_approx`` merges bounded quantile summaries map-side; the values returned
    are prices that occur in the data.
    """
    p = prices(listing_lines(spark, table_dir))
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (p.agg(F.count("price").alias("n"), q.alias("q"))
              .select("n", *[F.col("q")[i].alias(name) for i, name in
                             enumerate(["p50", "p90", "p99"])]))


def listing_price_outliers(spark: SparkSession, table_dir: str, low: float = 0.01,
                           high: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Lines whose price lies outside the ``low``-``high`` quantile band of their room type.

    The band comes from per-room-type quantile summaries merged map-side (rank error at
    most the group's count / ``accuracy``), so a room type holding most lines is never
    sorted in one task.  One row per flagged line: line_id, room_type, price and
    the band ``p_low``, ``p_high``.
    """
    df = listing_lines(spark, table_dir).select("line_id", "value")
    fields = with_fields(df, {"_room": ROOM_TYPE_FIELD, "_price_text": PRICE_FIELD})
    p = fields.select("line_id", strip_ws("_room").alias("room_type"),
                      parse_finite_double("_price_text").alias("price")).checkpoint(eager=True)
    q = F.percentile_approx("price", [low, high], accuracy)
    bands = (p.where(F.col("price").isNotNull()).groupBy("room_type").agg(q.alias("_q"))
              .select("room_type", F.col("_q")[0].alias("p_low"), F.col("_q")[1].alias("p_high")))
    flagged = p.join(bands, "room_type").where(
        (F.col("price") < F.col("p_low")) | (F.col("price") > F.col("p_high")))
    return flagged.select("line_id", "room_type", "price", "p_low", "p_high")


def listing_line_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Physical, blank and header line counts per export file."""
    df = listing_lines(spark, table_dir)
    t = strip_ws("value")
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(t == "", 1)).alias("n_blank"),
        F.count(F.when(t.startswith(HEADER_PREFIX), 1)).alias("n_header"))


def listing_duplicate_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trimmed non-blank line texts that occur on two or more lines, with their counts."""
    df = listing_lines(spark, table_dir).select(strip_ws("value").alias("value"))
    counts = df.where(F.col("value") != "").groupBy("value").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") >= 2)


# ---------------------------------------------------------------------------------------
# Record repair: rejoin quoted line breaks, parse, quarantine.

_INT_FIELDS = {"min_nights", "reviews", "host_listings", "available_days"}
_LONG_FIELDS = {"id", "host_id"}
_DOUBLE_FIELDS = {"latitude", "longitude", "reviews_per_month"}


def record_lines(df: DataFrame) -> DataFrame:
    """Tag every export line with the first line of its CSV record: ``(file_name, line_no,
    value, record_line, is_head)``; see :func:`tagged_lines`."""
    return tagged_lines(df).select("file_name", "line_no", "value", "record_line", "is_head")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Join each record's lines with line breaks: ``(file_name, line_no, record)``."""
    grouped = lines.groupBy("file_name", "record_line").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "value"))).alias("_parts"))
    return grouped.select(
        "file_name", F.col("record_line").cast("int").alias("line_no"),
        F.array_join(F.transform("_parts", lambda p: p["value"]), "\n").alias("record"))


def rejoin_records(df: DataFrame) -> DataFrame:
    """Rejoin export lines into CSV records: ``(file_name, line_no, record)``."""
    return assemble_records(record_lines(df))


# Field counting without assembling records.  At a line break the CSV reader is either
# inside a quoted field (Q) or inside an unquoted field or the tail after a closing quote
# (U); a record starts at a field start.  For each line and each entering state the line
# adds a known number of field separators and leaves a known state, all read with regular
# expressions on that line alone.
_BODY = r'[^"]*+(?:""[^"]*+)*+'
_OPEN_FIELD = rf'^"{_BODY}$'


def line_transitions(df: DataFrame) -> DataFrame:
    """Adds, for entering a line in Q, in U, or at a record start (trimmed on the left), the
    separators the line adds (``_sep_q``, ``_sep_u``, ``_sep_s``) and whether it ends inside
    a quoted field (``_end_q``, ``_end_u``, ``_end_s``).

    Each regular expression is evaluated once per line, in its own projection.
    """
    v = F.col("value")
    closed = F.regexp_extract(v, rf'^({_BODY}"[^,]*+)', 1)
    unquoted = F.regexp_extract(v, r"^([^,]*+)", 1)
    staged = df.select("*", closed.alias("_closed"), unquoted.alias("_unq"))
    rests = staged.select(
        "*",
        F.when(F.col("_closed") != "",
               F.substring(v, F.length("_closed") + 1, F.lit(1 << 30))).alias("_rest_q"),
        F.substring(v, F.length("_unq") + 1, F.lit(1 << 30)).alias("_rest_u"),
        F.concat(F.lit(","), strip_ws_left(v)).alias("_rest_s"))
    fields = rests.select("*", *[
        F.when(F.col(f"_rest_{k}") != "",
               F.regexp_extract_all(F.col(f"_rest_{k}"), F.lit(CSV_FIELD_PATTERN), 1)).alias(f"_f_{k}")
        for k in "qus"])
    out = fields
    for k in "qus":
        f = F.col(f"_f_{k}")
        out = out.withColumn(f"_sep_{k}", F.coalesce(F.size(f), F.lit(0)).cast("int")) \
                 .withColumn(f"_end_{k}", F.coalesce(F.element_at(f, -1).rlike(_OPEN_FIELD),
                                                     F.lit(False)))
    # Entering inside quotes with no closing quote on the line: no separator, still inside.
    no_close = F.col("_closed") == ""
    out = out.withColumn("_sep_q", F.when(no_close, F.lit(0)).otherwise(F.col("_sep_q"))) \
             .withColumn("_end_q", F.when(no_close, F.lit(True)).otherwise(F.col("_end_q"))) \
             .withColumn("_sep_s", F.col("_sep_s") - 1)
    return out.drop("_closed", "_unq", "_rest_q", "_rest_u", "_rest_s", "_f_q", "_f_u", "_f_s")


def tagged_lines(df: DataFrame) -> DataFrame:
    """Every export line with its record and the CSV field separators it adds:
    ``(file_name, line_no, value, record_line, is_head, sep)``.  No record is assembled.

    Records: within a file, in line order, a line whose record so far holds an odd number
    of double quotes continues on the next line.  With ``c`` the number of odd-quote lines
    before a line, a line with even ``c`` starts a record, and a line with odd ``c``
    continues the record opened by the odd-quote line whose running count (inclusive)
    equals its ``c``, found by an equi-join on ``(file_name, c)``.

    Separators: the state entering a continuation line is the one left by the line before
    it.  A record's first line, and any line whose end state does not depend on its
    entering state, resets the state; the other lines keep or swap it.  So the state
    entering a line is the end state of the last reset before it, flipped once per swapping
    line since.  One distributed pass computes the quote count, the swap count and the last
    reset line; a join fetches that reset's end state.
    """
    quotes = F.length("value") - F.length(F.regexp_replace("value", '"', ""))
    t = line_transitions(df.select("file_name", "line_no", "value"))
    t = t.select("*", (quotes % 2).alias("_odd"),
                 F.when(F.col("_end_q") == F.col("_end_u"), F.col("line_no")).alias("_reset"),
                 (~F.col("_end_q") & F.col("_end_u")).cast("int").alias("_swap"))
    t = prefix_aggregates(t, ["file_name"], ["line_no"],
                          [("_odd", "_upto", "sum"), ("_swap", "_swaps", "sum"),
                           ("_reset", "_last_reset", "max", True)])
    t = t.withColumn("_c", F.col("_upto") - F.col("_odd")).checkpoint(eager=True)
    starts = t.where(F.col("_c") % 2 == 0)
    heads = starts.select("file_name", "line_no", "value",
                          F.col("line_no").alias("record_line"), F.lit(True).alias("is_head"),
                          F.col("_sep_s").alias("sep"))
    openers = starts.where(F.col("_odd") == 1).select(
        "file_name", F.col("_upto").alias("_c"), F.col("line_no").alias("record_line"))
    continued = t.where(F.col("_c") % 2 == 1).join(openers, ["file_name", "_c"])
    reset_at = F.greatest(F.col("record_line"), F.col("_last_reset"))
    continued = continued.withColumn("_at", reset_at)
    fetch = t.select("file_name", F.col("line_no").alias("_at"), F.col("_end_s").alias("_at_end_s"),
                     F.col("_end_q").alias("_at_end_q"), F.col("_swaps").alias("_at_swaps"))
    continued = continued.join(fetch, ["file_name", "_at"], "left")
    reset_end = F.when(F.col("_at") == F.col("record_line"), F.col("_at_end_s")).otherwise(
        F.col("_at_end_q"))
    flips = (F.col("_swaps") - F.col("_swap") - F.col("_at_swaps")) % 2 == 1
    enters_q = reset_end != flips
    tail = continued.select("file_name", "line_no", "value", "record_line",
                            F.lit(False).alias("is_head"),
                            F.when(enters_q, F.col("_sep_q")).otherwise(F.col("_sep_u")).alias("sep"))
    return heads.unionByName(tail)


def record_field_counts(lines: DataFrame) -> DataFrame:
    """Fields of every record from :func:`tagged_lines` output: ``(file_name, record_line,
    n_fields, n_lines, blank, header)``."""
    head = F.col("is_head")
    blank = head & (strip_ws("value") == "")
    first = strip_ws(csv_unquote(F.get(csv_raw_fields(strip_ws("value")), F.lit(0))))
    header = head & (first == "id")
    return lines.groupBy("file_name", "record_line").agg(
        (F.sum("sep") + 1).alias("n_fields"), F.count(F.lit(1)).alias("n_lines"),
        F.max(blank).alias("blank"), F.max(header).alias("header"))


def _typed(name: str, text: Column) -> Column:
    v = F.when(text != "", text)
    if name == "price":
        return parse_finite_double(v)
    if name in _LONG_FIELDS:
        return v.try_cast("bigint")
    if name in _INT_FIELDS:
        return v.try_cast("int")
    if name in _DOUBLE_FIELDS:
        return v.try_cast("double")
    if name == "last_review":
        return F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}$"), v.try_cast("date"))
    return v


def parse_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into typed listings and a quarantine ``(file_name, line_no, record)``.

    Header and blank records are dropped; a record with exactly 16 fields and an integer id
    becomes a listing, anything else is quarantined.  Exact repeated records are kept once,
    at their first (file_name, line_no) position.
    """
    text = strip_ws("record")
    fields = csv_fields(text)
    staged = records.select("file_name", "line_no", "record", text.alias("_text"),
                            fields.alias("_f"))
    staged = staged.where((F.col("_text") != "") & (strip_ws(F.col("_f")[0]) != "id"))
    good_id = strip_ws(F.col("_f")[0]).try_cast("bigint").isNotNull()
    ok = (F.size("_f") == len(LISTING_FIELDS)) & good_id
    quarantine = staged.where(~ok).select("file_name", "line_no", "record")
    good = staged.where(ok)
    first = good.groupBy("_text").agg(F.min(F.struct("file_name", "line_no", "_f")).alias("_r"))
    cols = [F.col("_r.file_name").alias("file_name"), F.col("_r.line_no").alias("line_no")]
    for i, name in enumerate(LISTING_FIELDS):
        cols.append(_typed(name, strip_ws(F.col("_r._f")[i])).alias(name))
    return first.select(*cols), quarantine


def repair_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed listings and the quarantine from raw export lines.

    Fields are counted per record without assembling it; only records with exactly 16
    fields (the header's width) are assembled and parsed, so a record that an unclosed
    quote runs to the end of its file is never built in one task.  The quarantine holds
    every line of every malformed record: ``(file_name, line_no, part_line_no, text)``,
    ``line_no`` being the record's first line.
    """
    lines = tagged_lines(df).checkpoint(eager=True)
    counts = record_field_counts(lines).checkpoint(eager=True)
    keys = ["file_name", "record_line"]
    candidates = counts.where(F.col("n_fields") == len(LISTING_FIELDS)).select(*keys)
    listings, rejected = parse_records(assemble_records(lines.join(candidates, keys, "left_semi")))
    malformed = (counts.where((F.col("n_fields") != len(LISTING_FIELDS))
                              & ~F.col("blank") & ~F.col("header"))
                 .select(*keys)
                 .unionByName(rejected.select("file_name", F.col("line_no").alias("record_line"))))
    quarantine = lines.join(malformed, keys, "left_semi").select(
        "file_name", F.col("record_line").cast("int").alias("line_no"),
        F.col("line_no").alias("part_line_no"), F.col("value").alias("text"))
    return listings, quarantine


def listing_record_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed listing records rebuilt from the raw lines; malformed records are quarantined.

    The listings and the quarantine are written as Parquet tables into a new work folder;
    the listings are returned as read back.
    """
    listings, quarantine = repair_records(listing_lines(spark, table_dir))
    base = new_work_dir(spark, "listing-records")
    listings.write.parquet(f"{base}/listings")
    quarantine.write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/listings")


def listing_host_price_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per host of the repaired listing records: listings, priced listings, mean and sample
    variance of the nightly price.

    Records are rejoined, parsed and deduplicated as in :func:`listing_record_parse`;
    listings without a host id are grouped under NULL.
    """
    parsed, _ = repair_records(listing_lines(spark, table_dir))
    return parsed.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count("price").alias("n_priced"),
        F.avg("price").alias("mean_price"), F.var_samp("price").alias("var_samp"))


# DuckDB statements stating the same results (test oracles).
_PRICE_SQL = r"""
fields AS (
    SELECT *, regexp_extract_all(',' || regexp_replace(value, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'),
                                 ',("(?:[^"]|"")*(?:"|$)[^,]*|[^,]*)', 1) AS raw
    FROM listing_lines),
field9 AS (
    SELECT *, CASE WHEN len(raw) < 10 THEN NULL
                   WHEN raw[10] LIKE '"%'
                   THEN replace(regexp_extract(raw[10], '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                        || regexp_extract(raw[10], '^"((?:[^"]|"")*)"?(.*)$', 2)
                   ELSE raw[10] END AS field
    FROM fields),
trimmed AS (
    SELECT *, regexp_replace(field, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS t FROM field9),
priced AS (
    SELECT *, CASE WHEN regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END AS price
    FROM trimmed)"""

LISTING_PRICE_VALUES_SQL = f"WITH {_PRICE_SQL} SELECT line_id, price FROM priced WHERE price IS NOT NULL"

LISTING_FIELD_NINE_SQL = f"WITH {_PRICE_SQL} SELECT line_id, field FROM priced WHERE field IS NOT NULL"

LISTING_PRICE_MEAN_SQL = f"""WITH {_PRICE_SQL}
SELECT CAST(count(price) AS BIGINT) AS n, avg(price) AS mean FROM priced"""

LISTING_PRICE_VARIANCE_SQL = f"""WITH {_PRICE_SQL}
SELECT CAST(count(price) AS BIGINT) AS n, avg(price) AS mean, var_samp(price) AS var_samp,
       var_pop(price) AS var_pop FROM priced"""

LISTING_PRICE_MERGED_MOMENTS_SQL = LISTING_PRICE_VARIANCE_SQL

LISTING_PRICE_FILE_MOMENTS_SQL = f"""WITH {_PRICE_SQL}
SELECT file_name, CAST(count(price) AS BIGINT) AS n, avg(price) AS mean,
       var_pop(price) * count(price) AS m2, var_samp(price) AS var_samp
FROM priced GROUP BY file_name"""

LISTING_PRICE_MEAN_PLAIN_SPLIT_SQL = r"""
WITH pieces AS (
    SELECT string_split(regexp_replace(value, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), ',') AS p
    FROM listing_lines),
t AS (SELECT regexp_replace(p[10], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS t
      FROM pieces WHERE len(p) >= 10),
priced AS (SELECT CASE WHEN regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                        AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END AS price
           FROM t)
SELECT CAST(count(price) AS BIGINT) AS n, avg(price) AS mean, var_samp(price) AS var_samp FROM priced
"""

LISTING_PRICE_MOMENTS_BY_ROOM_TYPE_SQL = f"""WITH {_PRICE_SQL},
rooms AS (
    SELECT price, CASE WHEN raw[9] LIKE '"%'
                       THEN replace(regexp_extract(raw[9], '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                            || regexp_extract(raw[9], '^"((?:[^"]|"")*)"?(.*)$', 2)
                       ELSE raw[9] END AS room
    FROM priced WHERE price IS NOT NULL)
SELECT regexp_replace(room, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g') AS room_type,
       CAST(count(*) AS BIGINT) AS n, avg(price) AS mean, var_samp(price) AS var_samp
FROM rooms GROUP BY 1"""

LISTING_LINE_COUNTS_SQL = r"""
WITH t AS (SELECT file_name, regexp_replace(value, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS t
           FROM listing_lines)
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE t = '') AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE starts_with(t, 'id,title,')) AS BIGINT) AS n_header
FROM t GROUP BY file_name"""

LISTING_DUPLICATE_LINES_SQL = r"""
WITH t AS (SELECT regexp_replace(value, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS value
           FROM listing_lines)
SELECT value, CAST(count(*) AS BIGINT) AS occurrences FROM t WHERE value <> ''
GROUP BY value HAVING count(*) >= 2"""

STREAMING_LISTING_PRICE_MOMENTS_SQL = f"""WITH {_PRICE_SQL}
SELECT CAST(count(price) AS BIGINT) AS n, avg(price) AS mean, var_samp(price) AS var_samp FROM priced"""
