from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.filters import compare, membership, regex_match
from eventide.plans import catalog
from eventide.sources.schemas import PRODUCTS


def product(product_id, name, kind, price, country=None, available=None, sommelier=None, users=None):
    rating = None if sommelier is None else (sommelier, users)
    return (product_id, name, kind, price, country, available, None, None, None, rating, None, None, None, None, None)


def catalogue(spark, extra=()):
    """A made-up catalogue: ratings around the limit, missing and false availability, shared countries."""
    rows = [
        product("w1", "Dune White", "wine", 18.0, "Chile", None, 4.9, [3, 5]),
        product("w2", "Slate Rose", "wine", 26.5, "Austria", True, 4.5),
        product("w3", "Plain Red", "wine", 9.0, "Chile", False),
        product("b1", "Fen Porter", "beer", 3.0, "Belgium", True),
        product("b2", "Moss Lager", "beer", 5.0, "Belgium"),
        product("b3", "Kite Wheat", "beer", 6.5, "Japan", False),
        product("c1", "Orchard Dry", "cider", 12.0, "Spain", True),
        *extra,
    ]
    return spark.createDataFrame(rows, PRODUCTS)


def ids(df):
    return sorted(r["product_id"] for r in df.collect())


def test_reads_before_mutations(spark):
    products = catalogue(spark)
    assert ids(catalog.top_rated_wines_of(products)) == ["w1"]
    assert catalog.distinct_values(products, "country").count() == 5
    beers = [(r["country"], r["avg_price"]) for r in catalog.beer_avg_price_by_country_of(products).collect()]
    assert beers == [("Japan", 6.5), ("Belgium", 4.0)]


def test_mutation_sequence(spark, scratch_dir):
    final = catalog.run_catalog_session(spark, catalogue(spark), scratch_dir)
    rows = {r["product_id"]: r for r in final.collect()}
    assert sorted(rows) == ["b1", "b2", "c1", "w1", "w2"]
    assert rows["b1"]["price"] == 2.99 and rows["w1"]["price"] == 18.0
    assert {r["stock"] for r in rows.values()} == {100}
    assert spark.read.parquet(f"{scratch_dir}/deleted_count").first()[0] == 2
    assert spark.read.parquet(f"{scratch_dir}/reads/beer_avg_price").count() == 2


def test_single_row_update_touches_only_the_least_id(spark):
    extra = [product("b0", "Moss Lager", "beer", 9.0)]
    products = catalogue(spark, extra)
    target = spark.createDataFrame([("Moss Lager",)], "_name string")
    prices = {r["product_id"]: r["price"] for r in catalog.reprice_first_by_name(products, target, 1.0).collect()}
    assert prices["b0"] == 1.0 and prices["b2"] == 5.0
    missing = spark.createDataFrame([("No Such Name",)], "_name string")
    assert catalog.reprice_first_by_name(products, missing, 1.0).count() == 8


def test_document_null_rules(spark):
    extra = [product("u1", "Unlabelled", None, 20.0)]
    products = catalogue(spark, extra)
    kept, deleted = catalog.delete_unavailable_of(products)
    assert "u1" in ids(kept) and deleted.first()[0] == 2
    band = products.where(compare("price", "gte", 10) & compare("price", "lt", 50) & compare("type", "ne", "beer"))
    assert ids(band) == ["c1", "u1", "w1", "w2"]
    flags = {r["product_id"]: r["in"] for r in products.select(
        "product_id", membership("country", ["Chile", "Spain"]).alias("in")).collect()}
    assert flags["u1"] is False and flags["w1"] is True
    assert ids(products.where(regex_match("name", "PORTER|dry", ascii_case_insensitive=True))) == ["b1", "c1"]
    view = catalog.public_view(products)
    assert "product_id" not in view.columns
    assert view.schema["rating"].dataType.fieldNames() == ["sommelier"]
    assert view.where(F.col("rating").isNull()).count() == 6


def test_group_without_prices_averages_to_null(spark):
    extra = [product("m1", "Mystery", "mead", None)]
    averages = {r["type"]: r["avg_price"] for r in catalog.group_average(catalogue(spark, extra), "type", "price").collect()}
    assert averages["mead"] is None


def test_conditions_reach_the_scan(spark, tiny, capsys):
    catalog.top_rated_wines(spark, tiny).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "EqualTo(type,wine)" in pushed and "GreaterThan(rating.sommelier,4.5)" in pushed
