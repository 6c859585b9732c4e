"""Declared schemas of the project's raw tables."""

from pyspark.sql import types as T

#: The tagged music catalogue, ten columns.
ARTISTS_SCHEMA = T.StructType([
    T.StructField("mbid", T.StringType()),
    T.StructField("artist_mb", T.StringType()),
    T.StructField("artist_lastfm", T.StringType()),
    T.StructField("country_mb", T.StringType()),
    T.StructField("country_lastfm", T.StringType()),
    T.StructField("tags_mb", T.StringType()),
    T.StructField("tags_lastfm", T.StringType()),
    T.StructField("listeners_lastfm", T.LongType()),
    T.StructField("scrobbles_lastfm", T.LongType()),
    T.StructField("ambiguous_artist", T.BooleanType()),
])

#: Six moderation labels of the comments table, in table order.
COMMENT_LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]

#: Labelled comments: an id, the text and six 8-bit labels.
COMMENTS_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("comment_text", T.StringType())]
    + [T.StructField(name, T.ByteType()) for name in COMMENT_LABELS])

#: Wine measurements, label last.
WINE_FEATURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]
WINE_LABEL = "quality"
WINE_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in WINE_FEATURES + [WINE_LABEL]])

#: Header fields of the rental listing export, in file order (field 9 is the price).
LISTING_FIELDS = [
    "id", "title", "host_id", "host_name", "district", "area", "latitude", "longitude",
    "room_type", "price", "min_nights", "reviews", "last_review", "reviews_per_month",
    "host_listings", "available_days",
]

#: Raw export lines: one row per physical line.
LISTING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

#: Labelled regression points.
REG_FEATURES = ["x1", "x2", "x3"]
REG_POINTS_SCHEMA = T.StructType(
    [T.StructField("point_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in REG_FEATURES + ["label"]])
