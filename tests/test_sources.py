from kestrel.sources.csv_io import read_typed_csv, write_quoted_csv
from kestrel.sources.tables import spread


def test_spread_only_when_short_of_partitions(spark):
    target = spark.sparkContext.defaultParallelism
    few = spark.range(0, 100, numPartitions=1)
    assert spread(few).rdd.getNumPartitions() == target
    many = spark.range(0, 100, numPartitions=target + 3)
    assert spread(many) is many
    assert sorted(r.id for r in spread(few).collect()) == list(range(100))


def test_quoted_csv_keeps_every_text(spark, tmp_path):
    # Made-up texts for the test, each hard to keep in a CSV file.
    texts = [" lead", "trail ", "\u0000", "", None, "a,b", 'q"q', '""', "x\ny", "x\r\ny", "\r", "\t", "\\", "\u2003", "plain"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "t string, n int").repartition(3)
    path = str(tmp_path / "csv")
    write_quoted_csv(df, path)
    back = {r.n: r.t for r in read_typed_csv(spark, path, df.schema).collect()}
    assert back == dict(enumerate(texts))
    written = "".join(f.read_bytes().decode() for f in (tmp_path / "csv").glob("part-*"))
    assert '" lead",0' in written and '"trail ",1' in written and "\nplain,14" in written and "\n,4" in written
    assert written.count("t,n\n") == 3
