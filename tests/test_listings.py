import math
import re

import pytest
from pyspark.sql import functions as F

from kestrel.functions.strings import csv_fields
from kestrel.operators import moments
from kestrel.plans import listings
from tests.oracle import assert_same, duck

ORACLES = [
    ("listing_price_values", listings.LISTING_PRICE_VALUES_SQL),
    ("listing_field_nine", listings.LISTING_FIELD_NINE_SQL),
    ("listing_price_mean", listings.LISTING_PRICE_MEAN_SQL),
    ("listing_price_variance", listings.LISTING_PRICE_VARIANCE_SQL),
    ("listing_price_merged_moments", listings.LISTING_PRICE_MERGED_MOMENTS_SQL),
    ("listing_price_file_moments", listings.LISTING_PRICE_FILE_MOMENTS_SQL),
    ("listing_price_mean_plain_split", listings.LISTING_PRICE_MEAN_PLAIN_SPLIT_SQL),
    ("listing_price_moments_by_room_type", listings.LISTING_PRICE_MOMENTS_BY_ROOM_TYPE_SQL),
    ("listing_line_counts", listings.LISTING_LINE_COUNTS_SQL),
    ("listing_duplicate_lines", listings.LISTING_DUPLICATE_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_duckdb(spark, sf_dir, odd_dir, name, sql, which):
    table_dir = sf_dir if which == "sf" else odd_dir
    assert_same(getattr(listings, name)(spark, table_dir), table_dir, sql, rel=1e-9)


def split_fields(line):
    """Character-by-character CSV split used as an independent check."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            while i < n and line[i] != ",":
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # skip the comma
        if i == n:
            fields.append("")
            return fields


CASES = ["a", "a,", ",a", ",,", 'a,"x, y",b', '"abc,def', '"a""b",c', 'x"y,z', '"abc"def,g',
         "", '"', '""', '"",""', 'a,"b""",c', '  "q",  ']


def test_csv_split_matches_character_scan(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "v string")
    got = [r[0] for r in df.select(csv_fields("v")).collect()]
    assert got == [split_fields(c) for c in CASES]


def test_csv_split_on_every_odd_line(spark, odd_dir):
    df = listings.listing_lines(spark, odd_dir).select(
        "value", csv_fields(F.col("value")).alias("f"))
    for r in df.collect():
        assert r.f == split_fields(r.value), r.value


def test_price_parsing_small_cases(spark):
    from kestrel.functions.strings import parse_finite_double
    df = spark.createDataFrame([(" 12 ",), ("1e3",), ("",), ("price",), ("nan",), ("inf",),
                                ("1_000",), ("$85",), ("1e999",), ("-2.50",), ("1d",)], "v string")
    got = [r[0] for r in df.select(parse_finite_double("v")).collect()]
    assert got == [12.0, 1000.0, None, None, None, None, None, None, None, -2.5, None]


def test_merge_equals_direct_under_any_chunking(spark):
    # Chunks [1, 2, 3] and [10, 20, 30]: n 6, mean 11, m2 688, sample variance 137.6.
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 3.0), (1, 10.0), (1, 20.0), (1, 30.0),
                                (2, None)], "chunk int, x double")
    parts = moments.partial_moments(df, "x", ["chunk"])
    row = moments.merge_moments(parts).first()
    assert row.n == 6 and math.isclose(row.mean, 11.0) and math.isclose(row.m2, 688.0)
    assert math.isclose(row.m2 / (row.n - 1), 137.6)
    values = spark.range(0, 1000).select((F.col("id") * 7 % 101).cast("double").alias("x"))
    direct = values.agg(F.var_samp("x")).first()[0]
    for k in (1, 3, 17):
        chunked = values.withColumn("chunk", F.floor(F.rand(k) * k))
        merged = moments.merge_moments(moments.partial_moments(chunked, "x", ["chunk"])).first()
        assert math.isclose(merged.m2 / (merged.n - 1), direct, rel_tol=1e-12)


def test_merge_of_nothing_is_null(spark):
    empty = spark.createDataFrame([("f", 0, None, None)], "file_name string, n bigint, mean double, m2 double")
    row = moments.merge_moments(empty).first()
    assert row.n == 0 and row.mean is None


def _records_by_scan(rows):
    """Rejoin lines record by record, in plain Python, for comparison."""
    out = []
    by_file = {}
    for file_name, line_no, value in rows:
        by_file.setdefault(file_name, []).append((line_no, value))
    for file_name, lines in by_file.items():
        lines.sort()
        current, start = None, None
        for line_no, value in lines:
            if current is None:
                current, start = value, line_no
            else:
                current = current + "\n" + value
            if current.count('"') % 2 == 0:
                out.append((file_name, start, current))
                current = None
        if current is not None:
            out.append((file_name, start, current))
    return sorted(out)


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_rejoined_records_match_sequential_scan(spark, odd_dir, broadcast_bytes):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        df = listings.listing_lines(spark, odd_dir).repartition(5)
        got = sorted(tuple(r) for r in listings.rejoin_records(df).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    rows = [(r.file_name, r.line_no, r.value) for r in df.collect()]
    assert got == _records_by_scan(rows)


def test_record_parse_types_and_quarantine(spark, tmp_path):
    header = ",".join(listings.LISTING_FIELDS)
    good = '7,"Loft, near park",3,Ann,D,A,40.5,-73.9,Private room,$85,2,4,2019-01-02,0.5,1,30'
    split_a = '8,"Airy'
    split_b = 'room",4,Bo,D,A,40.6,-73.8,Entire home/apt,120,1,0,,,2,365'
    lines = [(1, "f1", 1, header), (2, "f1", 2, good), (3, "f1", 3, split_a), (4, "f1", 4, split_b),
             (5, "f1", 5, "  "), (6, "f1", 6, "9,short,line"), (7, "f1", 7, good)]
    spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, value string") \
        .write.parquet(str(tmp_path / "listing_lines.parquet"))
    out = sorted(listings.listing_record_parse(spark, str(tmp_path)).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.id) for r in out] == [(2, 7), (3, 8)]
    assert out[0].title == "Loft, near park" and out[0].price is None
    assert out[1].title == "Airy\nroom" and out[1].price == 120.0 and out[1].last_review is None
    assert str(out[0].last_review) == "2019-01-02"


def test_lines_read_from_text_files_give_the_same_prices(spark, odd_dir, tmp_path):
    from kestrel.sources.text_lines import read_lines
    df = listings.listing_lines(spark, odd_dir)
    rows = df.orderBy("file_name", "line_no").collect()
    folder = tmp_path / "export"
    folder.mkdir()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r.value)
    for name, values in by_file.items():
        (folder / name).write_text("\n".join(values) + "\n", encoding="utf-8")
    lines = read_lines(spark, str(folder))
    from_text = listings.prices(lines).agg(F.count("price"), F.sum("price")).first()
    direct = listings.prices(df).agg(F.count("price"), F.sum("price")).first()
    assert from_text[0] == direct[0] and math.isclose(from_text[1], direct[1], rel_tol=1e-12)


def test_host_summary_matches_parsed_records(spark, odd_dir):
    parsed = listings.listing_record_parse(spark, odd_dir).collect()
    hosts = {}
    for r in parsed:
        hosts.setdefault(r.host_id, []).append(r.price)
    got = {r.host_id: r for r in listings.listing_host_price_summary(spark, odd_dir).collect()}
    assert set(got) == set(hosts)
    for h, prices_ in hosts.items():
        vals = [p for p in prices_ if p is not None]
        assert got[h].n_listings == len(prices_) and got[h].n_priced == len(vals)
        if vals:
            assert math.isclose(got[h].mean_price, sum(vals) / len(vals), rel_tol=1e-12)


def test_field_counts_match_assembled_records(spark):
    import random
    rng = random.Random(7)
    # Made-up export fragments mixing quoted line breaks, doubled and literal quotes.
    pieces = ['a', '"b,c"', '"d', 'e"', '""', '"f""g"', 'h"i', ',', ',,', '"', ' ', '"x\\ny"', '']
    rows, line_id = [], 0
    for f in range(3):
        for n in range(1, 120):
            line_id += 1
            text = ",".join(rng.choice(pieces) for _ in range(rng.randint(0, 6)))
            rows.append((line_id, f"file{f}", n, text))
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")
    lines = listings.tagged_lines(df.repartition(4))
    counts = {(r.file_name, r.record_line): r.n_fields
              for r in listings.record_field_counts(lines).collect()}
    from kestrel.functions.strings import strip_ws
    truth = {(r.file_name, r.line_no): r.n for r in listings.assemble_records(lines).select(
        "file_name", "line_no", F.size(csv_fields(strip_ws("record"))).alias("n")).collect()}
    assert counts == truth


def test_quarantine_keeps_every_line_of_malformed_records(spark, odd_dir):
    listings_, quarantine = listings.repair_records(listings.listing_lines(spark, odd_dir))
    q = quarantine.collect()
    assert all(r.part_line_no >= r.line_no for r in q)
    parsed = {(r.file_name, r.line_no) for r in listings_.collect()}
    assert not parsed & {(r.file_name, r.line_no) for r in q}


def test_price_outliers_lie_outside_a_band_of_bounded_rank_error(spark, odd_dir):
    out = listings.listing_price_outliers(spark, odd_dir).collect()
    df = listings.listing_lines(spark, odd_dir).select("line_id", "value")
    fields = listings.with_fields(df, {"r": 8, "p": 9})
    from kestrel.functions.strings import parse_finite_double, strip_ws
    rows = fields.select("line_id", strip_ws("r").alias("room_type"),
                         parse_finite_double("p").alias("price")).where(F.col("price").isNotNull()).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.room_type, []).append((r.line_id, r.price))
    bands = {r.room_type: (r.p_low, r.p_high) for r in out}
    flagged = {r.line_id for r in out}
    for room, (lo, hi) in bands.items():
        prices_ = sorted(p for _, p in groups[room])
        n = len(prices_)
        for q, v in ((0.01, lo), (0.99, hi)):
            ranks = [i + 1 for i, p in enumerate(prices_) if p == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.0001 * n + 1
        expected = {i for i, p in groups[room] if p < lo or p > hi}
        assert expected == {i for i in flagged if i in {j for j, _ in groups[room]}}


def test_csv_split_matches_scan_on_random_lines(spark):
    from hypothesis import given, settings, strategies as st

    lines_ = st.lists(st.text(alphabet='a,"  ', max_size=30), min_size=1, max_size=60)

    @settings(max_examples=5, deadline=None)
    @given(lines_)
    def check(batch):
        df = spark.createDataFrame([(v,) for v in batch], "v string")
        got = [r[0] for r in df.select(csv_fields("v")).collect()]
        assert got == [split_fields(v) for v in batch]

    check()
