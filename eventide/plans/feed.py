"""Catalogue feed jobs: typed loading of JSON documents, reloads, defaults and numbering.

Feed lines hold one JSON document each. Lines that are not a single JSON object go to a
quarantine with their line id, file and text; all others become typed catalogue rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ids import assign_ids
from eventide.session import new_work_dir
from eventide.sources.documents import (
    accept_repeated_keys, is_json_text, json_type_of, key_presence, load_json_documents, typed_fields,
)
from eventide.sources.json_arrays import read_json_arrays
from eventide.sources.schemas import CATALOGUE_FIELDS
from eventide.sources.tables import read_table
from eventide.sources.versioned import VersionedTable

CATALOGUE_COLUMNS = [f.name for f in CATALOGUE_FIELDS.fields]

_OBJECT_LINES_SQL = "(SELECT * FROM product_feed WHERE json_valid(doc) AND json_type(doc::JSON) = 'OBJECT')"

# Reference SQL (DuckDB) for the surrogate numbering of parsed documents.
NUMBER_FEED_DOCUMENTS_SQL = f"""
SELECT line_id, feed_file, row_number() OVER (ORDER BY feed_file, line_id)::BIGINT AS product_no
FROM {_OBJECT_LINES_SQL}
"""

# Reference SQL (DuckDB) for the availability default (true when the key is absent).
APPLY_FEED_DEFAULTS_SQL = f"""
SELECT line_id,
       CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
       CASE WHEN json_extract(doc, '$.available') IS NULL THEN true
            WHEN json_type(doc, '$.available') = 'BOOLEAN' THEN (doc ->> '$.available')::BOOLEAN END AS available,
       json_extract(doc, '$.available') IS NULL AS was_absent
FROM {_OBJECT_LINES_SQL}
"""


def load_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed documents with line_id and feed_file, quarantined lines with their text)."""
    return load_json_documents(feed, "doc", keep=["line_id", "feed_file"])


def _replace_contents(spark: SparkSession, documents: DataFrame, quarantine: DataFrame, catalogue_path: str,
                      quarantine_path: str) -> DataFrame:
    """Write both as the next versions of their tables; return the catalogue."""
    VersionedTable(spark, quarantine_path, quarantine.schema).write(quarantine)
    catalogue = VersionedTable(spark, catalogue_path, documents.schema)
    catalogue.write(documents)
    return catalogue.read()


def reload_catalogue(spark: SparkSession, feed: DataFrame, catalogue_path: str,
                     quarantine_path: str) -> DataFrame:
    """Drop the catalogue and load it afresh from the feed; a rerun gives the same table."""
    documents, quarantine = load_feed(feed)
    return _replace_contents(spark, documents.select(*CATALOGUE_COLUMNS), quarantine, catalogue_path, quarantine_path)


def feed_defaults(feed: DataFrame, default_available: bool = True) -> DataFrame:
    """Availability with its default for an omitted key; an explicit null (or a non-boolean)
    stays null. Also whether the key was absent and the document's name."""
    accept_repeated_keys(feed.sparkSession)
    objects = feed.where(is_json_text(F.col("doc")))
    absent = ~key_presence(F.col("doc"), "available")
    available = F.when(absent, F.lit(default_available)).when(
        json_type_of(F.col("doc"), "available") == "BOOLEAN",
        F.from_json("doc", "available BOOLEAN")["available"])
    name = typed_fields(F.col("doc"))[CATALOGUE_COLUMNS.index("name")]
    return objects.select("line_id", name.alias("name"), available.alias("available"),
                          absent.alias("was_absent"))


def number_documents(feed: DataFrame, start: int = 1) -> DataFrame:
    """Gap-free increasing ids for parsed documents, in feed-file then line order."""
    accept_repeated_keys(feed.sparkSession)
    objects = feed.where(is_json_text(F.col("doc"))).select("line_id", "feed_file")
    return assign_ids(objects, ["feed_file", "line_id"], "product_no", start)


def load_catalogue_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Replace the catalogue table ``<root>/products`` with the documents of the files below ``path``.

    Each file holds one JSON array and lies in a folder ``feed_file=<name>``. Elements that are not
    objects, and files that are not a single array, become the contents of the table
    ``<root>/quarantine``. Both get a new version, so a rerun gives the same catalogue.
    """
    documents, quarantine = read_json_arrays(spark, path, ["feed_file"])
    return _replace_contents(spark, documents, quarantine, f"{root}/products", f"{root}/quarantine")


def merge_documents(products: DataFrame, documents: DataFrame) -> DataFrame:
    """The catalogue after merging typed feed documents into it by name.

    Of documents with one name the last counts (by feed_file, then line_id). It replaces all fields
    of the product with that name and the least product_id, or becomes a new product. Names match
    exactly; documents without a name are ignored. Adds ``line_id`` (the document applied, else
    null) and ``is_new``. A new product's id comes from a hash of its name, so a rerun gives it the
    same one.
    """
    last = (documents.where("name is not null").groupBy("name")
            .agg(F.max(F.struct("feed_file", "line_id", F.struct(*CATALOGUE_COLUMNS).alias("fields"))).alias("doc"))
            .select("name", F.col("doc.line_id").alias("line_id"), "doc.fields"))
    target = products.where("name is not null").groupBy("name").agg(F.min("product_id").alias("product_id"))
    new_id = F.substring(F.sha2("name", 256), 1, 24)
    placed = last.join(target, "name", "left").select(
        F.coalesce("product_id", new_id).alias("product_id"), F.col("product_id").isNull().alias("is_new"), "line_id", "fields")
    kept = products.select("product_id", F.struct(*CATALOGUE_COLUMNS).alias("stored"))
    merged = kept.join(placed, "product_id", "full").withColumn("row", F.when(F.col("line_id").isNull(), F.col("stored")).otherwise(F.col("fields")))
    return merged.select("product_id", "line_id", *(F.col(f"row.{c}").alias(c) for c in CATALOGUE_COLUMNS),
                         F.coalesce("is_new", F.lit(False)).alias("is_new"))


# -- queries over the raw tables -------------------------------------------------------------

def load_product_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Typed catalogue documents of the feed; unparseable lines go to ``<root>/quarantine``, or to
    a new folder without a ``root``."""
    documents, quarantine = load_feed(read_table(spark, tables_dir, "product_feed"))
    quarantine.write.mode("errorifexists").parquet(f"{root or new_work_dir(spark, 'feed')}/quarantine")
    return documents


def reload_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the catalogue from the feed into a fresh location; return its contents."""
    root = new_work_dir(spark, "reload")
    return reload_catalogue(spark, read_table(spark, tables_dir, "product_feed"),
                            f"{root}/products", f"{root}/quarantine")


def merge_product_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the feed into the catalogue, written as the snapshot ``<root>/products``.

    Unparseable lines and documents without a name go to ``<root>/quarantine``. In the returned
    rows, new products have no product_id; the snapshot holds their ids.
    """
    root = root or new_work_dir(spark, "merge-feed")
    feed = read_table(spark, tables_dir, "product_feed")
    documents, quarantine = load_feed(feed)
    nameless = documents.where("name is null").select("line_id").join(feed, "line_id").select(
        "line_id", "feed_file", F.col("doc").alias("text"))
    quarantine.unionByName(nameless).write.mode("errorifexists").parquet(f"{root}/quarantine")
    merged = merge_documents(read_table(spark, tables_dir, "products"), documents)
    merged.write.mode("errorifexists").parquet(f"{root}/products")
    return spark.read.schema(merged.schema).parquet(f"{root}/products").select(
        F.when(~F.col("is_new"), F.col("product_id")).alias("product_id"), "line_id", *CATALOGUE_COLUMNS)


def apply_feed_defaults(spark: SparkSession, tables_dir: str, default_available: bool = True) -> DataFrame:
    """Availability of each parsed document, with the default filled for an omitted key."""
    return feed_defaults(read_table(spark, tables_dir, "product_feed"), default_available)


def number_feed_documents(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """Surrogate product numbers for parsed documents in feed order."""
    return number_documents(read_table(spark, tables_dir, "product_feed"), start).select(
        "line_id", "feed_file", "product_no")
