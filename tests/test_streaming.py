import os
import shutil

import pytest
from pyspark.sql import functions as F

from kestrel.plans import catalog, comments, listings
from kestrel.streaming import running
from tests.oracle import assert_same


def _split_source(spark, df, folder, parts):
    staging = os.path.join(folder, "staging")
    df.repartition(parts).write.parquet(staging)
    return sorted(f for f in os.listdir(staging) if f.endswith(".parquet")), staging


@pytest.mark.parametrize("job,table,reader,batch", [
    ("tag_counts", "artists", catalog.artists, catalog.TAG_FREQUENCIES_SQL),
    ("label_counts", "comments", comments.comments, comments.LABEL_PREVALENCE_SQL),
    ("price_moments", "listing_lines", listings.listing_lines,
     listings.STREAMING_LISTING_PRICE_MOMENTS_SQL),
])
def test_restart_midway_equals_batch(spark, odd_dir, tmp_path, job, table, reader, batch):
    files, staging = _split_source(spark, reader(spark, odd_dir), str(tmp_path), 5)
    source = tmp_path / "source"
    source.mkdir()
    ckpt, sink = str(tmp_path / "ckpt"), str(tmp_path / "sink")
    # First run sees two files, the restarted run the rest, then one more restart with nothing new.
    for f in files[:2]:
        shutil.copy(os.path.join(staging, f), source / f)
    running.run_job(spark, job, str(source), ckpt, sink)
    for f in files[2:]:
        shutil.copy(os.path.join(staging, f), source / f)
    running.run_job(spark, job, str(source), ckpt, sink)
    out = running.run_job(spark, job, str(source), ckpt, sink)
    if job == "label_counts":
        out = running.finish_label_counts(out)
    if job == "price_moments":
        out = running.finish_price_moments(out)
    assert_same(out, odd_dir, batch, rel=1e-9)
    assert len(os.listdir(sink)) >= 2
