"""Fixed schemas. Nothing in the package infers a schema from data."""

from pyspark.sql import types as T

# The nine fields of a click line, in file order.
CLICK_FIELDS = [
    "access_date",
    "access_time",
    "host_ip",
    "cs_method",
    "customer_ip",
    "url",
    "time_spent",
    "redirected_from",
    "device_type",
]

CLICKS = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name == "time_spent" else T.StringType())
        for name in CLICK_FIELDS
    ]
)

# The click table that is stored by day: origin tells the historical log and the feed's batches apart.
CLICK_LOG = T.StructType(
    [
        *CLICKS.fields,
        T.StructField("topic", T.StringType()),
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("origin", T.StringType()),
    ]
)

# The six text fields of the IP-to-location lookup.
LOOKUP_FIELDS = ["ip", "country", "state", "city", "approx_lat", "approx_lng"]

LOOKUP = T.StructType([T.StructField(name, T.StringType()) for name in LOOKUP_FIELDS])

# Flat clicks: the URL replaced by domain, product and product type; all text.
FLAT_FIELDS = [
    "access_date",
    "access_time",
    "host_ip",
    "cs_method",
    "customer_ip",
    "domain",
    "product",
    "product_type",
    "time_spent",
    "redirected_from",
    "device_type",
]

FLAT_CLICKS = T.StructType([T.StructField(name, T.StringType()) for name in FLAT_FIELDS])

# A broker message as kept by the stream readers.
MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Image geometry of the classifier's input: channels, rows, columns.
IMAGE_SHAPE = (3, 32, 32)
IMAGE_SIZE = IMAGE_SHAPE[0] * IMAGE_SHAPE[1] * IMAGE_SHAPE[2]
