"""Schema definitions for the input tables and the star schema."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(*leading_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``leading_fields`` followed by a nullable field per keyword argument."""
    return StructType(
        [*leading_fields, *(StructField(*column) for column in columns.items())]
    )


TRANSACTIONS = struct(
    t_dat=DATE,
    customer_id=STRING,
    article_id=BIGINT,
    price=DOUBLE,
    sales_channel_id=INT,
)
ARTICLES = struct(
    article_id=BIGINT,
    product_code=INT,
    product_type_no=INT,
    product_group_name=STRING,
    graphical_appearance_no=INT,
    colour_group_name=STRING,
    garment_group_name=STRING,
)
CUSTOMERS = struct(customer_id=STRING, age=INT, postal_code=STRING)

FEED = struct(*struct(message_id=BIGINT, sent_at=TIMESTAMP), *TRANSACTIONS)
ARTICLE_UPDATES = struct(*struct(update_id=BIGINT, changed_at=TIMESTAMP), *ARTICLES)
CUSTOMER_UPDATES = struct(*struct(update_id=BIGINT, changed_at=TIMESTAMP), *CUSTOMERS)
CORRECTIONS = struct(
    *struct(correction_id=BIGINT, sent_at=TIMESTAMP, changed_at=TIMESTAMP),
    *struct(message_id=BIGINT, action=STRING),
    *TRANSACTIONS,
)
# A correction either replaces a message's entire record or marks the purchase as returned.
CORRECTION_ACTIONS = ("correct", "return")

INPUT_TABLES = {
    "raw_transactions": TRANSACTIONS,
    "raw_articles": struct(*ARTICLES, article_name=STRING, description=STRING),
    "raw_customers": struct(*CUSTOMERS, member_tier=STRING, newsletter=STRING),
    "csv_exports": struct(file_name=STRING, dataset=STRING, content=STRING),
    "transaction_feed": FEED,
    "article_updates": ARTICLE_UPDATES,
    "customer_updates": CUSTOMER_UPDATES,
    "purchase_corrections": CORRECTIONS,
}

# Sales channel codes and their names. A channel's surrogate key equals its code.
CHANNELS = {1: "Store", 2: "Online"}


@dataclass(frozen=True)
class Dimension:
    """A dimension table: a surrogate ``key`` followed by ``columns``, business key first."""

    table: str
    key: str
    columns: StructType

    @property
    def business_key(self) -> str:
        return self.columns.names[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns.names[1:]

    @property
    def schema(self) -> StructType:
        return struct(StructField(self.key, INT), *self.columns)


# Database schema name for the star tables, in both the Spark catalog and relational databases.
SCHEMA = "ml"

CHANNEL = Dimension(
    "d_channel", "channel_key", struct(sales_channel_id=INT, channel_name=STRING)
)
CALENDAR = Dimension(
    "d_date",
    "date_key",
    struct(full_date=DATE, year=INT, month=INT, month_name=STRING, week=INT, day=INT),
)
ARTICLE = Dimension("d_article", "article_key", ARTICLES)
CUSTOMER = Dimension("d_customer", "customer_key", CUSTOMERS)
DIMENSIONS = (CHANNEL, CALENDAR, ARTICLE, CUSTOMER)

FACT_TABLE = "f_transactions"
FACTS = struct(
    date_key=INT,
    article_key=INT,
    customer_key=INT,
    channel_key=INT,
    price=DOUBLE,
    quantity=INT,
)

# Columns that are never null once the star schema is loaded.
REQUIRED_COLUMNS = {
    CHANNEL.table: CHANNEL.schema.names,
    CALENDAR.table: ["date_key", "full_date", "year", "month", "week", "day"],
    ARTICLE.table: ["article_key", "article_id"],
    CUSTOMER.table: ["customer_key", "customer_id"],
    FACT_TABLE: FACTS.names,
}

# Column name mapping for the calendar file and the relational database, which omit the underscore.
EXPORT_NAMES = {
    "date_key": "datekey",
    "full_date": "fulldate",
    "month_name": "monthname",
    "article_key": "articlekey",
    "customer_key": "customerkey",
    "channel_key": "channelkey",
    "channel_name": "channelname",
}
