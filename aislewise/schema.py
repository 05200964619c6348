"""Key columns and schemas shared across the library."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CATEGORY_KEY = ("category",)
PRODUCT = ("category", "asin")
REVIEWER = ("category", "reviewerID")
REVIEW_KEY = ("category", "reviewerID", "asin")

# The fields of a JSON review that the analysis reads. `helpful` is [helpful votes, total votes].
REVIEW_SCHEMA = StructType(
    [
        StructField("reviewerID", StringType()),
        StructField("asin", StringType()),
        StructField("overall", DoubleType()),
        StructField("helpful", ArrayType(LongType())),
        StructField("reviewText", StringType()),
    ]
)

_KEY_FIELDS = [StructField(name, StringType()) for name in REVIEW_KEY]
_STORED_REVIEW_FIELDS = [
    *_KEY_FIELDS,
    StructField("reviewerName", StringType()),
    REVIEW_SCHEMA["helpful"],
    REVIEW_SCHEMA["reviewText"],
    REVIEW_SCHEMA["overall"],
    StructField("summary", StringType()),
    StructField("unixReviewTime", LongType()),
]
STORED_REVIEW_COLUMNS = tuple(field.name for field in _STORED_REVIEW_FIELDS)

TABLE_SCHEMAS = {
    "reviews": StructType(
        [StructField("review_id", LongType()), *_STORED_REVIEW_FIELDS]
    ),
    "review_lines": StructType(
        [StructField("category", StringType()), StructField("line", StringType())]
    ),
    "review_feed": StructType(
        [
            StructField("delivery_id", LongType()),
            *_STORED_REVIEW_FIELDS,
            StructField("received_at", TimestampType()),
        ]
    ),
    "vote_readings": StructType(
        [
            StructField("reading_id", LongType()),
            *_KEY_FIELDS,
            REVIEW_SCHEMA["helpful"],
            StructField("read_at", TimestampType()),
        ]
    ),
}
