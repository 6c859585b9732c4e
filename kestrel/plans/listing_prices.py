"""What a listing's price should be: by a model of all listings, and by those around it.

Both jobs read the typed records that :func:`kestrel.plans.listings.listing_record_parse`
rebuilds from the raw export lines.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.ml.sparse import fitted, indicator_features, sparse_least_squares
from kestrel.operators.nearest_places import nearest
from kestrel.plans.listings import listing_record_parse
from kestrel.session import new_work_dir

CATEGORIES = ["room_type", "district", "area"]
COUNTS = ["min_nights", "reviews", "host_listings", "available_days"]
COMPARABLES = 10


def expected_prices(listings: DataFrame) -> DataFrame:
    """``listings`` with ``expected_price``, least squares on an intercept, one indicator for each
    value of each category, and the counts.  Rows with a NULL among these or the price are dropped."""
    rows = listings.na.drop(subset=[*CATEGORIES, *COUNTS, "price"])
    columns = listings.columns
    if rows.isEmpty():
        return rows.withColumn("expected_price", F.lit(None).cast("double"))
    encoded = [f"_{c}" for c in CATEGORIES]
    rows = StringIndexer(inputCols=CATEGORIES, outputCols=encoded, stringOrderType="alphabetAsc").fit(rows).transform(rows)
    indices, values, size = indicator_features(rows, CATEGORIES, COUNTS, encoded)
    rows = rows.withColumns({"indices": indices, "values": values})
    weights = sparse_least_squares(rows.withColumn("label", F.col("price")), size)
    return rows.select(*columns, fitted(F.col("indices"), F.col("values"), weights).alias("expected_price"))


def listing_price_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """The price that each listing's room type, location and activity would lead one to expect.

    The prices are written as a Parquet table into a new work folder and returned as read back;
    beside them, ``error`` holds the number of listings and the mean absolute error.
    """
    priced = expected_prices(listing_record_parse(spark, table_dir)).select(
        "file_name", "line_no", "id", "price", "expected_price")
    base = new_work_dir(spark, "listing-price-model")
    priced.write.parquet(f"{base}/prices")
    priced = spark.read.schema(priced.schema).parquet(f"{base}/prices")
    mean_absolute_error(priced).write.parquet(f"{base}/error")
    return priced


def mean_absolute_error(priced: DataFrame) -> DataFrame:
    """Listings and the mean of what their price differs from the expected one by."""
    return priced.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("price") - F.col("expected_price"))).alias("mae"))


def listing_price_model_error(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far the price model is off on the listings that it was fitted to, on average."""
    return mean_absolute_error(listing_price_model(spark, table_dir))


def comparable_prices(listings: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """Each listing with what the ``k`` nearest others of its room type cost.

    Distances are great-circle ones, rounded to a metre; ties go to the smaller file name and line
    number.  Listings without a room type, a price or a place on the globe are left out.
    """
    rows = (listings.filter("room_type is not null and price is not null and latitude between -90 and 90 "
                            "and longitude between -180 and 180")
            # A zero has one sign here, so that equal places are equal keys.
            .withColumns({"lat": F.col("latitude") + 0.0, "lon": F.col("longitude") + 0.0}))
    near = nearest(rows, k + 1, "room_type", ["file_name", "line_no"], "price")
    others = F.slice(F.filter("nearest", lambda other: (other["file_name"] != F.col("file_name"))
                              | (other["line_no"] != F.col("line_no"))), 1, k)
    joined = rows.join(near, ["room_type", "lat", "lon"]).withColumn("others", others)
    prices = F.array_sort(F.transform("others", lambda other: other["price"]))
    middle = lambda i: F.get("prices", F.floor(i).cast("int"))
    return (joined.withColumn("prices", prices).withColumn("n_comparables", F.size("others"))
            .select("file_name", "line_no", "id", "room_type", "price", "n_comparables",
                    ((middle((F.col("n_comparables") - 1) / 2) + middle(F.col("n_comparables") / 2)) / 2)
                    .alias("median_price"),
                    F.array_max(F.transform("others", lambda other: other["distance"])).alias("farthest_m")))


def listing_comparable_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each listing's price beside those of the ten nearest listings of the same room type."""
    return comparable_prices(listing_record_parse(spark, table_dir))
