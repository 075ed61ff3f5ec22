"""Column names and declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# The eight text columns of a delivered invoice line, in their delivered order.
RAW_TEXT_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

RAW_COLUMNS = ["src_id", *RAW_TEXT_COLUMNS]

# Landed lines: every text column stays text; nothing is inferred.
RETAIL_LINES_SCHEMA = T.StructType(
    [T.StructField("src_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
    ]
)

LINE_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), False),
        T.StructField("src_id", T.LongType(), False),
        T.StructField("op", T.StringType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("changed_at", T.TimestampNTZType(), False)]
)

LANDING_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
    ]
)

QUALITY_METRICS = ["TotalRows", "NullCustomer", "ZeroPrice", "NegativeQty"]

QUALITY_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("ReportDate", T.TimestampNTZType(), False),
        T.StructField("Phase", T.StringType(), False),
    ]
    + [T.StructField(m, T.IntegerType(), False) for m in QUALITY_METRICS]
)

# Typed line: trimmed text, integer quantity, zone-less time, exact money.
TYPED_COLUMNS = [
    "src_id",
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

PRICE_TYPE = T.DecimalType(18, 4)

# Transaction types after return matching.
SALE = "SALE"
RETURN = "RETURN"
STOCK_ADJUSTMENT = "STOCK_ADJUSTMENT"

# Sentinel written where a line has no customer.
UNKNOWN_CUSTOMER = "UNKNOWN"
