"""Product catalogue jobs: reads, single-row and bulk mutations, category lookup.

The catalogue is a document collection stored as a typed superset table: a field a product
kind lacks is null. Reads follow document rules (a comparison on a missing field does not
match; a negated one does). Mutations return new contents, written as new snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import distinct_values, group_average
from eventide.operators.filters import (
    compare, exists, logical, membership, project_exclude, project_include, regex_match,
)
from eventide.operators.joins import dictionary_lookup, unambiguous
from eventide.operators.mutations import delete_where, update_all
from eventide.session import new_work_dir, shared_dir
from eventide.sources.tables import read_table, write_clustered

NEW_PRICE = 2.99
STOCK = 100
# Countries of the membership example, and the name pattern of the regex example.
COUNTRY_LIST = ["France", "Italy", "Spain"]
NAME_PATTERN = "worth|mont"
CATEGORY_DEFAULTS = {"category_name": "", "parent_id": 0}

# Reference SQL (DuckDB) for the catalogue reads.
TOP_RATED_WINES_SQL = """
SELECT product_id, name, country, price, vintage, rating.sommelier AS sommelier
FROM products WHERE type = 'wine' AND rating.sommelier > 4.5
"""
PRODUCT_NAME_PRICE_SQL = "SELECT name, price FROM products"
DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM products WHERE country IS NOT NULL"
BEER_AVG_PRICE_BY_COUNTRY_SQL = """
SELECT country, avg(price) AS avg_price FROM products WHERE type = 'beer'
GROUP BY country ORDER BY avg_price DESC NULLS LAST
"""
AVERAGE_PRICE_BY_TYPE_SQL = """
SELECT type, count(*)::BIGINT AS products, avg(price) AS avg_price FROM products GROUP BY type
"""
_DEFAULT_NAME_SQL = "(SELECT arg_min(name, product_id) FROM products WHERE type = 'beer')"
FIND_PRODUCT_BY_NAME_SQL = f"""
SELECT product_id, name, type, price FROM products WHERE name = {_DEFAULT_NAME_SQL}
ORDER BY product_id LIMIT 1
"""
REPRICE_PRODUCT_BY_NAME_SQL = f"""
SELECT product_id, name,
       CASE WHEN product_id = (SELECT min(product_id) FROM products WHERE name = {_DEFAULT_NAME_SQL})
            THEN 2.99 ELSE price END AS price
FROM products
"""
ADD_STOCK_FIELD_SQL = "SELECT product_id, 100::BIGINT AS stock FROM products"
DELETE_UNAVAILABLE_SQL = """
SELECT product_id, name, available FROM products WHERE available IS DISTINCT FROM false
"""
CATALOG_PUBLIC_VIEW_SQL = """
SELECT name, type, price, country, available, vintage, region, grape,
       CASE WHEN rating IS NULL THEN NULL ELSE {'sommelier': rating.sommelier} END AS rating,
       volume, abv, tags, age, category_id FROM products
"""
PRODUCTS_IN_PRICE_BAND_SQL = """
SELECT product_id, type, price FROM products
WHERE price >= 10 AND price < 50 AND type IS DISTINCT FROM 'beer'
"""
PRODUCTS_BY_COUNTRY_LIST_SQL = """
SELECT product_id, country, coalesce(country IN ('France', 'Italy', 'Spain'), false) AS in_list FROM products
"""
PRODUCTS_LOGICAL_FILTER_SQL = """
SELECT product_id, type, available, country FROM products
WHERE (type = 'wine' OR type = 'whisky') AND NOT coalesce(available = false, false)
  AND NOT coalesce(country = 'France', false)
"""
PRODUCTS_FIELD_EXISTS_SQL = """
SELECT product_id, len(rating.users)::INTEGER AS n_scores FROM products WHERE rating.users IS NOT NULL
"""
PRODUCTS_NAME_PATTERN_SQL = """
SELECT product_id, name FROM products WHERE regexp_matches(name, '[wW][oO][rR][tT][hH]|[mM][oO][nN][tT]')
"""
_UNIQUE_CATEGORIES_SQL = """
(SELECT category_id, any_value(category_name) AS category_name, any_value(parent_id) AS parent_id
 FROM goods_categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) = 1)
"""
CATEGORY_LOOKUP_SQL = f"""
SELECT p.product_id, p.category_id, coalesce(c.category_name, '') AS category_name,
       coalesce(c.parent_id, 0) AS parent_id, c.category_id IS NOT NULL AS resolved
FROM products p LEFT JOIN {_UNIQUE_CATEGORIES_SQL} c ON p.category_id = c.category_id
"""
CATEGORY_KEY_VIOLATIONS_SQL = """
SELECT category_id, count(*)::BIGINT AS occurrences, count(DISTINCT category_name)::BIGINT AS distinct_names
FROM goods_categories GROUP BY category_id HAVING count(*) > 1 OR category_id IS NULL
"""
CATALOG_PRICE_BY_CATEGORY_SQL = f"""
SELECT CASE WHEN resolved THEN category_id ELSE 0 END AS category_id, any_value(category_name) AS category_name,
       count(*)::BIGINT AS products, avg(price) AS avg_price
FROM (SELECT p.*, coalesce(c.category_name, '') AS category_name, c.category_id IS NOT NULL AS resolved
      FROM products p LEFT JOIN {_UNIQUE_CATEGORIES_SQL} c ON p.category_id = c.category_id
     ) GROUP BY 1
"""
CATEGORY_BRANCH_TOTALS_SQL = f"""
WITH RECURSIVE c AS (SELECT * FROM {_UNIQUE_CATEGORIES_SQL}),
branch(top, category_id) AS (
  SELECT category_id, category_id FROM c
  UNION SELECT b.top, c.category_id FROM branch b JOIN c ON c.parent_id = b.category_id AND c.parent_id <> 0)
SELECT b.top AS category_id, any_value(c.category_name) AS category_name,
       (count(DISTINCT b.category_id) - 1)::BIGINT AS subcategories,
       count(p.product_id) FILTER (WHERE p.category_id = b.top)::BIGINT AS own_products,
       count(p.product_id)::BIGINT AS branch_products, avg(p.price) AS branch_avg_price
FROM branch b JOIN c ON c.category_id = b.top LEFT JOIN products p ON p.category_id = b.category_id GROUP BY b.top
"""
CATALOG_WALKTHROUGH_SQL = f"""
SELECT product_id, name, type,
       CASE WHEN product_id = (SELECT min(product_id) FROM products WHERE name = {_DEFAULT_NAME_SQL})
            THEN 2.99 ELSE price END AS price,
       country, available, 100::BIGINT AS stock
FROM products WHERE available IS DISTINCT FROM false
"""


# -- reads ----------------------------------------------------------------------------------

def top_rated_wines_of(products: DataFrame, threshold: float = 4.5) -> DataFrame:
    wines = products.where(compare("type", "eq", "wine") & compare("rating.sommelier", "gt", threshold))
    return wines.select("product_id", "name", "country", "price", "vintage",
                        F.col("rating.sommelier").alias("sommelier"))


def beer_avg_price_by_country_of(products: DataFrame) -> DataFrame:
    """Match, group, sort: average beer price per country, highest first (nulls last)."""
    beers = products.where(compare("type", "eq", "beer"))
    return group_average(beers, "country", "price").orderBy(F.desc_nulls_last("avg_price"))


def default_target_name(products: DataFrame) -> DataFrame:
    """One row, ``_name``: the name of the beer with the least product id."""
    return (products.where(compare("type", "eq", "beer"))
            .agg(F.min_by("name", "product_id").alias("_name")))


def target_name(spark: SparkSession, products: DataFrame, name: str | None) -> DataFrame:
    if name is None:
        return default_target_name(products)
    return spark.createDataFrame([(name,)], "_name string")


def first_match_by_name(products: DataFrame, target: DataFrame) -> DataFrame:
    """One row, ``_target``: the least product id whose name equals the target (or null)."""
    matches = products.join(F.broadcast(target), F.col("name") == F.col("_name"), "left_semi")
    return matches.agg(F.min("product_id").alias("_target"))


def find_product_by_name_of(products: DataFrame, target: DataFrame) -> DataFrame:
    winner = first_match_by_name(products, target)
    return (products.join(F.broadcast(winner), F.col("product_id") == F.col("_target"), "inner")
            .select("product_id", "name", "type", "price"))


# -- mutations ------------------------------------------------------------------------------

def reprice_first_by_name(products: DataFrame, target: DataFrame, new_price: float = NEW_PRICE) -> DataFrame:
    """Set ``new_price`` on the single least-id product whose name equals the target exactly.

    The winning id is a one-row aggregate joined back by broadcast; no row is added.
    """
    winner = first_match_by_name(products, target)
    marked = products.join(F.broadcast(winner), F.col("product_id") == F.col("_target"), "left")
    return (marked.withColumn("price", F.when(F.col("_target").isNotNull(), F.lit(float(new_price)))
                              .otherwise(F.col("price")))
            .drop("_target"))


def add_stock(products: DataFrame, stock: int = STOCK) -> DataFrame:
    return update_all(products, None, {"stock": F.lit(int(stock)).cast("long")})


def delete_unavailable_of(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, one-row deleted count): rows with ``available`` false are deleted;
    null availability is kept."""
    return delete_where(products, F.col("available") == F.lit(False))


def public_view(products: DataFrame) -> DataFrame:
    """Everything but the identifier and the individual user scores."""
    return project_exclude(products, ["product_id", "rating.users"])


def write_catalogue(df: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as a new snapshot, clustered by kind (an index by type)."""
    write_clustered(df, path, ["type", "product_id"])
    return df.sparkSession.read.parquet(path)


def categorise(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with category name and parent id; unknown or ambiguous ids get defaults."""
    return dictionary_lookup(products, categories, "category_id", ["category_name", "parent_id"],
                             CATEGORY_DEFAULTS, "resolved")


def category_branches(categories: DataFrame) -> DataFrame:
    """Pairs of a category and each member of its branch, itself included: branch, category_id.

    Each round joins the pairs with themselves, which doubles the depth they cover, so a tree of any
    depth (and a circle of parents) takes a logarithmic number of rounds.
    """
    known = categories.select(F.col("category_id").alias("branch"))
    pairs = known.select("branch", F.col("branch").alias("category_id")).union(
        categories.where("parent_id != 0").select(F.col("parent_id").alias("branch"), "category_id").join(known, "branch"))
    pairs, before = pairs.distinct().checkpoint(), -1
    while (size := pairs.count()) != before:
        below = pairs.select(F.col("branch").alias("category_id"), F.col("category_id").alias("member"))
        pairs, before = (pairs.join(below, "category_id").select("branch", F.col("member").alias("category_id"))
                         .distinct().checkpoint()), size
    return pairs


def branch_totals(products: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per category: its subcategories at any depth, its own products, and the number and average
    price of the products in its branch. Products are first reduced to one row per category."""
    shared_dir(products.sparkSession)  # checkpoint() needs the shared folder configured
    categories = unambiguous(dictionary, "category_id", ["category_name", "parent_id"]).checkpoint()
    own = products.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"), F.count("price").alias("priced"))
    totals = category_branches(categories).join(own, "category_id", "left").groupBy("branch").agg(
        (F.count(F.lit(1)) - 1).alias("subcategories"),
        F.coalesce(F.sum(F.when(F.col("branch") == F.col("category_id"), F.col("n"))), F.lit(0)).alias("own_products"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("branch_products"),
        F.try_divide(F.sum("total"), F.sum("priced")).alias("branch_avg_price"))
    return categories.join(totals.withColumnRenamed("branch", "category_id"), "category_id").select(
        "category_id", "category_name", "subcategories", "own_products", "branch_products", "branch_avg_price")


# -- queries over the raw tables -------------------------------------------------------------

def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def top_rated_wines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wines (type exactly 'wine') with a sommelier rating above 4.5."""
    return top_rated_wines_of(_products(spark, tables_dir))


def product_name_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and price of every product."""
    return project_include(_products(spark, tables_dir), ["name", "price"])


def distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null countries, compared exactly."""
    return distinct_values(_products(spark, tables_dir), "country")


def beer_avg_price_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average beer price per country, highest first."""
    return beer_avg_price_by_country_of(_products(spark, tables_dir))


def average_price_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and average price per kind, exactly as stored."""
    return (group_average(_products(spark, tables_dir), "type", "price", count_alias="products")
            .select("type", "products", "avg_price"))


def find_product_by_name(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """At most one product with the given name (default: the least-id beer's name)."""
    products = _products(spark, tables_dir)
    return find_product_by_name_of(products, target_name(spark, products, name))


def reprice_product_by_name(spark: SparkSession, tables_dir: str, name: str | None = None,
                            new_price: float = NEW_PRICE) -> DataFrame:
    """Reprice the first product with a given name; the catalogue is written as a new snapshot."""
    products = _products(spark, tables_dir)
    repriced = reprice_first_by_name(products, target_name(spark, products, name), new_price)
    snapshot = write_catalogue(repriced, f"{new_work_dir(spark, 'reprice')}/products")
    return snapshot.select("product_id", "name", "price")


def add_stock_field(spark: SparkSession, tables_dir: str, stock: int = STOCK) -> DataFrame:
    """Add a stock field to every product; the catalogue is written as a new snapshot."""
    snapshot = write_catalogue(add_stock(_products(spark, tables_dir), stock),
                               f"{new_work_dir(spark, 'stock')}/products")
    return snapshot.select("product_id", "stock")


def delete_unavailable(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Delete unavailable products; the kept rows are written as a new snapshot.

    The snapshot is ``<root>/products`` and the number of deleted rows ``<root>/deleted_count``;
    without a ``root`` they go to a new folder.
    """
    root = root or new_work_dir(spark, "delete-unavailable")
    kept, deleted = delete_unavailable_of(_products(spark, tables_dir))
    deleted.write.mode("errorifexists").parquet(f"{root}/deleted_count")
    return write_catalogue(kept, f"{root}/products").select("product_id", "name", "available")


def catalog_public_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue without its identifier and without individual user scores."""
    return public_view(_products(spark, tables_dir))


def products_in_price_band(spark: SparkSession, tables_dir: str, low: float = 10, high: float = 50,
                           excluded_kind: str = "beer") -> DataFrame:
    """Products with ``low <= price < high`` not of the excluded kind (a null kind matches)."""
    band = compare("price", "gte", low) & compare("price", "lt", high) & compare("type", "ne", excluded_kind)
    return _products(spark, tables_dir).where(band).select("product_id", "type", "price")


def products_by_country_list(spark: SparkSession, tables_dir: str,
                             countries: list[str] | None = None) -> DataFrame:
    """Every product marked in or not in the country list (missing countries are not in)."""
    return _products(spark, tables_dir).select(
        "product_id", "country", membership("country", countries or COUNTRY_LIST).alias("in_list"))


def products_logical_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(wine OR whisky) AND NOT unavailable AND NOT from France, negations matching missing fields."""
    cond = logical("and",
                   logical("or", compare("type", "eq", "wine"), compare("type", "eq", "whisky")),
                   logical("not", F.col("available") == F.lit(False)),
                   logical("not", F.col("country") == F.lit("France")))
    return _products(spark, tables_dir).where(cond).select("product_id", "type", "available", "country")


def products_field_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products carrying individual user scores, with how many there are."""
    return (_products(spark, tables_dir).where(exists("rating.users"))
            .select("product_id", F.size("rating.users").cast("int").alias("n_scores")))


def products_name_pattern(spark: SparkSession, tables_dir: str, pattern: str = NAME_PATTERN) -> DataFrame:
    """Products whose name matches the pattern, ASCII letters in either case."""
    return (_products(spark, tables_dir).where(regex_match("name", pattern, ascii_case_insensitive=True))
            .select("product_id", "name"))


def category_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category name and parent of every product through the category dictionary."""
    return (categorise(_products(spark, tables_dir), read_table(spark, tables_dir, "goods_categories"))
            .select("product_id", "category_id", "category_name", "parent_id", "resolved"))


def category_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary keys that are null or repeated, with their rows and distinct names."""
    categories = read_table(spark, tables_dir, "goods_categories")
    return (categories.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("category_name").alias("distinct_names"))
            .where((F.col("occurrences") > 1) | F.col("category_id").isNull()))


def category_branch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and average price of every category with all its subcategories."""
    return branch_totals(_products(spark, tables_dir), read_table(spark, tables_dir, "goods_categories"))


def catalog_price_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and average price per resolved category; unresolved ones pooled under 0."""
    resolved = categorise(_products(spark, tables_dir), read_table(spark, tables_dir, "goods_categories"))
    keyed = resolved.withColumn("category_id", F.when(F.col("resolved"), F.col("category_id")).otherwise(F.lit(0)))
    return (keyed.groupBy("category_id")
            .agg(F.first("category_name").alias("category_name"), F.count(F.lit(1)).alias("products"),
                 F.avg("price").alias("avg_price")))


def run_catalog_session(spark: SparkSession, products: DataFrame, root: str, name: str | None = None,
                        new_price: float = NEW_PRICE, stock: int = STOCK) -> DataFrame:
    """The whole catalogue session in order.

    The reads (top-rated wines, names and prices, countries, beer averages) are written
    first; then one product is repriced by name, every product gets ``stock``, unavailable
    products are deleted (their number written to ``deleted_count``), and the result is
    written as a new snapshot clustered by kind.
    """
    reads = {
        "top_rated_wines": top_rated_wines_of(products),
        "name_price": project_include(products, ["name", "price"]),
        "countries": distinct_values(products, "country"),
        "beer_avg_price": beer_avg_price_by_country_of(products),
    }
    for read_name, frame in reads.items():
        frame.write.mode("errorifexists").parquet(f"{root}/reads/{read_name}")
    repriced = reprice_first_by_name(products, target_name(spark, products, name), new_price)
    kept, deleted = delete_unavailable_of(add_stock(repriced, stock))
    deleted.write.mode("errorifexists").parquet(f"{root}/deleted_count")
    snapshot = write_catalogue(kept, f"{root}/products")
    return snapshot.select("product_id", "name", "type", "price", "country", "available", "stock")


def catalog_walkthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole catalogue session on the catalogue; return the final catalogue."""
    return run_catalog_session(spark, _products(spark, tables_dir), new_work_dir(spark, "catalogue"))

