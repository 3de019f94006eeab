"""Readers for the raw feeds.

Every feed arrives either as a Parquet table (``<dir>/<name>.parquet``) with the
raw text columns or as the original files: headline and company CSVs, one
``<SYMBOL>_data.csv`` per company, and JSON Lines for reviews and plays. Both
paths give the same raw schema, so the ingest jobs and matching work on either.
Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADLINE_SCHEMA = T.StructType([
    T.StructField("publish_date", T.StringType()),
    T.StructField("headline_category", T.StringType()),
    T.StructField("headline_text", T.StringType()),
])

COMPANY_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
])

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]
PRICE_FILE_SCHEMA = T.StructType(
    [T.StructField("trade_date", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PRICE_FIELDS])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_time", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("useful", T.LongType()),
])

PLAY_SCHEMA = T.StructType(
    [T.StructField("GameID", T.LongType()), T.StructField("GameDate", T.StringType()),
     T.StructField("qtr", T.LongType()), T.StructField("time", T.StringType()),
     T.StructField("down", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in
       ["posteam", "DefensiveTeam", "PlayType", "Passer", "PassOutcome", "Receiver"]]
    + [T.StructField(c, T.LongType()) for c in ["Reception", "Touchdown", "YardsGained"]]
    + [T.StructField(c, T.StringType()) for c in
       ["PenalizedPlayer", "PenalizedTeam", "Description"]])

STOPLIST_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("term", T.StringType()),
])

ALIAS_FILE_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("file_name", T.StringType()),
])


#: Quotes inside fields are doubled, and outer spaces belong to the text.
CSV_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What the reader takes as NULL beside an empty field without quotes: a text that no feed has.
NO_TEXT = "\x01"
#: Timestamps in JSON keep their microseconds.
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class RawTables:
    """The raw tables of one data folder, read lazily with column pruning left to Catalyst."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def headlines(self) -> DataFrame:
        return self.table("headlines")

    def companies(self) -> DataFrame:
        return self.table("companies")

    def prices(self) -> DataFrame:
        return self.table("prices")

    def reviews(self) -> DataFrame:
        return self.table("reviews")

    def plays(self) -> DataFrame:
        return self.table("plays")

    def stoplist(self) -> DataFrame:
        return self.table("match_stoplist")

    def alias_files(self) -> DataFrame:
        return self.table("alias_files")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Comma-separated files whose first line names the columns; every value is text
    unless a schema says otherwise. Quoted fields keep their commas and line breaks; an empty field
    is NULL and a quoted empty one is the empty string. A file is read by one task, because a line
    break may belong to a field, so large feeds should come as many files."""
    reader = spark.read.options(header=True, multiLine=True, **CSV_FORMAT, nullValue=NO_TEXT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_headline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headline feed files: publish_date, headline_category, headline_text as text."""
    return read_csv(spark, path, HEADLINE_SCHEMA)


def read_company_csv(spark: SparkSession, path: str) -> DataFrame:
    """Company register files: the leading serial number, symbol and legal name."""
    return read_csv(spark, path, COMPANY_SCHEMA)


def read_price_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """One scan over many ``<SYMBOL>_data.csv`` files; the file name becomes a column.

    A file holding only its header contributes no rows. Prices stay text here;
    the price ingest job types them.
    """
    df = read_csv(spark, path_glob, PRICE_FILE_SCHEMA)
    # Spark gives the name as in a web address, except that a plus sign stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return df.select(name.alias("file_name"), *PRICE_FILE_SCHEMA.names)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines, with a declared schema when given and inference otherwise."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_review_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json_lines(spark, path, REVIEW_SCHEMA)


def read_play_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json_lines(spark, path, PLAY_SCHEMA)


def parse_json_column(df: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """Expand a column of JSON text into typed columns."""
    return df.select(F.from_json(F.col(column), schema).alias("_j")).select("_j.*")


class FileTables(RawTables):
    """The same raw tables read from the original files instead of Parquet.

    ``paths`` maps a table name to its location: CSV files for ``headlines``,
    ``companies``, ``match_stoplist`` and ``alias_files``, a glob of
    ``<SYMBOL>_data.csv`` files for ``prices``, JSON Lines for ``reviews`` and
    ``plays``. Tables without a path fall back to ``<data_dir>/<name>.parquet``.
    """

    CSV_SCHEMAS = {"headlines": HEADLINE_SCHEMA, "companies": COMPANY_SCHEMA,
                   "match_stoplist": STOPLIST_SCHEMA, "alias_files": ALIAS_FILE_SCHEMA}
    JSON_SCHEMAS = {"reviews": REVIEW_SCHEMA, "plays": PLAY_SCHEMA}

    def __init__(self, spark: SparkSession, paths: dict[str, str], data_dir: str = ""):
        super().__init__(spark, data_dir)
        self.paths = paths

    def table(self, name: str) -> DataFrame:
        path = self.paths.get(name)
        if path is None:
            return super().table(name)
        if name == "prices":
            return read_price_files(self.spark, path)
        if name in self.JSON_SCHEMAS:
            return read_json_lines(self.spark, path, self.JSON_SCHEMAS[name])
        return read_csv(self.spark, path, self.CSV_SCHEMAS[name])
