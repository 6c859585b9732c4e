import pytest
from pyspark.sql import functions as F

from kestrel.plans import catalog
from tests.oracle import assert_same, duck

ORACLES = [
    ("most_scrobbled_artists", catalog.MOST_SCROBBLED_ARTISTS_SQL),
    ("most_common_tag", catalog.MOST_COMMON_TAG_SQL),
    ("top_tag_leaders", catalog.TOP_TAG_LEADERS_SQL),
    ("country_leaders", catalog.COUNTRY_LEADERS_SQL),
    ("artists_table_load", catalog.ARTISTS_TABLE_LOAD_SQL),
    ("artists_deduplicated", catalog.ARTISTS_DEDUPLICATED_SQL),
    ("tag_frequencies", catalog.TAG_FREQUENCIES_SQL),
    ("top10_tags_ranked", catalog.TOP10_TAGS_RANKED_SQL),
    ("country_top_tag", catalog.COUNTRY_TOP_TAG_SQL),
    ("artist_tag_lists", catalog.ARTIST_TAG_LISTS_SQL),
    ("artist_tag_rows", catalog.ARTIST_TAG_ROWS_SQL),
    ("max_scrobbles", catalog.MAX_SCROBBLES_SQL),
    ("tag_artist_mean_scrobbles", catalog.TAG_ARTIST_MEAN_SCROBBLES_SQL),
    ("country_artist_scrobble_totals", catalog.COUNTRY_ARTIST_SCROBBLE_TOTALS_SQL),
    ("top_scrobbled_artists", catalog.TOP_SCROBBLED_ARTISTS_SQL),
    ("artists_by_scrobbles", catalog.ARTISTS_BY_SCROBBLES_SQL),
    ("artist_country_disagreement", catalog.ARTIST_COUNTRY_DISAGREEMENT_SQL),
    ("lastfm_tag_frequencies", catalog.LASTFM_TAG_FREQUENCIES_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_duckdb(spark, sf_dir, odd_dir, name, sql, which):
    table_dir = sf_dir if which == "sf" else odd_dir
    assert_same(getattr(catalog, name)(spark, table_dir), table_dir, sql)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    row = catalog.approx_distinct_tags(spark, odd_dir).first()
    _, exact = duck(odd_dir, """
        SELECT (SELECT count(DISTINCT t) FROM (SELECT unnest(string_split(tags_mb, '; ')) AS t
                FROM artists) WHERE t <> ''),
               (SELECT count(DISTINCT artist_mb) FROM artists)""")
    tags, names = exact[0]
    assert abs(row["distinct_tags"] - tags) <= 0.05 * tags
    assert abs(row["distinct_names"] - names) <= 0.05 * names


def test_approx_top_tags_error_bounds(spark, odd_dir):
    got = catalog.approx_top_tags(spark, odd_dir, counters=1000).collect()
    _, counts = duck(odd_dir, catalog.TAG_FREQUENCIES_SQL)
    exact = dict(counts)
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    listed = {r["tag"]: r["est_cnt"] for r in got}
    assert len(listed) == 10
    for tag, est in listed.items():
        assert abs(est - exact[tag]) <= n / 500
    for tag, c in exact.items():
        if c > tenth + 2 * n / 500:
            assert tag in listed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_tag_leaders_plan(spark, sf_dir):
    plan = _plan(catalog.top_tag_leaders(spark, sf_dir))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # The ten tags are broadcast, and each task keeps only its best row per tag before the
    # shuffle (a partial group limit), so a hot tag never reaches one task whole.
    assert "BroadcastHashJoin" in plan
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_are_pruned(spark, sf_dir):
    plan = _plan(catalog.country_leaders(spark, sf_dir))
    assert "ReadSchema: struct<artist_mb:string,country_mb:string,scrobbles_lastfm:bigint>" in plan or \
        "struct<artist_mb:string,country_mb:string,scrobbles_lastfm:bigint>" in plan


def test_tag_split_keeps_empty_pieces(spark):
    from kestrel.functions.strings import split_literal
    df = spark.createDataFrame([("a; ; b; ",), ("",), (None,), ("x.y; x|y",)], "t string")
    got = [r[0] for r in df.select(split_literal("t", "; ")).collect()]
    assert got == [["a", "", "b", ""], [""], None, ["x.y", "x|y"]]


def test_ties_go_to_the_smaller_name(spark, tmp_path):
    # Q1, Q3 and Q4 on one tag and one country: A scores 6 and 6, B scores 10.
    rows = [("1", "A", None, "NL", None, "t", None, None, 6, False),
            ("2", "A", None, "NL", None, "t", None, None, 6, False),
            ("3", "B", None, "NL", None, "t", None, None, 10, False)]
    from kestrel.sources.schemas import ARTISTS_SCHEMA
    spark.createDataFrame(rows, ARTISTS_SCHEMA).write.parquet(str(tmp_path / "artists.parquet"))
    d = str(tmp_path)
    assert [r.artist_mb for r in catalog.most_scrobbled_artists(spark, d).collect()] == ["B"]
    assert [r.artist_mb for r in catalog.top_tag_leaders(spark, d).collect()] == ["B"]
    assert [r.artist_mb for r in catalog.country_leaders(spark, d).collect()] == ["A"]


def test_numbering_spans_many_partitions(spark):
    from kestrel.operators.ranking import number_rows
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 97).alias("v"), "id")
    got = number_rows(df, [F.col("v").desc(), F.col("id")], "pos").orderBy("pos").collect()
    expected = sorted(((r.v, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [r.pos for r in got] == list(range(1, 5001))
    assert [(r.v, r.id) for r in got] == expected


def test_approx_top_tags_of_an_empty_catalogue(spark, tmp_path):
    spark.createDataFrame([], catalog.ARTISTS_SCHEMA).write.parquet(str(tmp_path / "artists.parquet"))
    assert catalog.approx_top_tags(spark, str(tmp_path)).collect() == []
