"""Fixed schemas of the seven raw feeds. Readers bind these; nothing is inferred.

Every feed carries ``seq``, the arrival number: unique per feed and ascending in
arrival order. Event times are integer epoch seconds, except the marketing feed,
which uses epoch milliseconds.
"""

from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

AD_CLICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
])

LOGIN_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.LongType()),
])

ORDER_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("pay_id", T.StringType()),
    T.StructField("ts", T.LongType()),
])

RECEIPT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pay_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

CHANNEL_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

FEEDS = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "ad_clicks": AD_CLICKS,
    "login_log": LOGIN_LOG,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "channel_events": CHANNEL_EVENTS,
}

# Schema of rows that a reader sets aside because they cannot be used.
QUARANTINE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])
