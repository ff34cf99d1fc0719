"""Schemas, limits and defaults for the catalogue's six tables and their raw inputs."""

from pyspark.sql.types import StructType

MAX_ASIN_LENGTH = 20
MAX_CUSTOMER_ID_LENGTH = 255
MIN_RATING, MAX_RATING = 1, 5
POSITIVE_RATING = 4

# Sentinel customer id shared by all anonymous reviews. It does not identify an individual customer.
GUEST = "GUEST"

PRODUCT = (
    StructType()
    .add("product_id", "long", nullable=False)
    .add("asin", "string", nullable=False)
    .add("title", "string")
    .add("product_group", "string")
    .add("sales_rank", "integer")
    .add("active", "boolean")
)
REVIEW = (
    StructType()
    .add("review_id", "long", nullable=False)
    .add("product_id", "long", nullable=False)
    .add("review_date", "date", nullable=False)
    .add("customer_id", "string", nullable=False)
    .add("rating", "integer")
    .add("votes", "integer")
    .add("helpful", "integer")
)
CATEGORY = (
    StructType()
    .add("category_id", "long", nullable=False)
    .add("category_name", "string", nullable=False)
)
CATEGORY_PARENT = (
    StructType()
    .add("category_id", "long", nullable=False)
    .add("parent_id", "long", nullable=False)
)
PRODUCT_CATEGORY = (
    StructType()
    .add("product_id", "long", nullable=False)
    .add("category_id", "long", nullable=False)
)
PRODUCT_SIMILAR = (
    StructType()
    .add("product_id", "long", nullable=False)
    .add("similar_asin", "string", nullable=False)
)

# One row per line of a text file. line_no starts at 1 in each file.
LINES = (
    StructType()
    .add("file_no", "long", nullable=False)
    .add("line_no", "long", nullable=False)
    .add("line_text", "string", nullable=False)
)
REVIEW_FEED = (
    StructType()
    .add("event_id", "long", nullable=False)
    .add("arrived_at", "timestamp_ntz", nullable=False)
    .add("posted_at", "timestamp_ntz")
    .add("product_id", "long")
    .add("customer_id", "string")
    .add("rating", "integer")
    .add("votes", "integer")
    .add("helpful", "integer")
)
LOOKUP_REQUEST = (
    StructType()
    .add("request_id", "long", nullable=False)
    .add("product_id", "long")
    .add("asin", "string")
    .add("title", "string")
)
CUSTOMER_LABEL = (
    StructType()
    .add("label_id", "long", nullable=False)
    .add("customer_id", "string", nullable=False)
    .add("is_manipulator", "boolean")
)

CATALOG_TABLES = {
    "product": PRODUCT,
    "review": REVIEW,
    "category": CATEGORY,
    "category_parent": CATEGORY_PARENT,
    "product_category": PRODUCT_CATEGORY,
    "product_similar": PRODUCT_SIMILAR,
}
INPUT_TABLES = {
    "dump_line": LINES,
    "upload_line": LINES,
    "review_feed": REVIEW_FEED,
    "lookup_request": LOOKUP_REQUEST,
    "customer_label": CUSTOMER_LABEL,
}
TABLES = CATALOG_TABLES | INPUT_TABLES

# Default values for columns that are missing from a batch. Explicit nulls are never replaced.
DEFAULTS = {
    "product": {"active": True},
    "review": {"votes": 0, "helpful": 0},
}
