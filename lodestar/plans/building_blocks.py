"""Small jobs, one per building block of the larger jobs, over whole tables.

Each function reads the tables it needs from a data folder and applies one
building block: a projection, a filter, a join kind, an aggregate, a sort or a
column function. Where a block is a single Spark call, the job is that call.
They serve as runnable documentation of the semantics the larger jobs rely on,
and each has a DuckDB statement beside it where one can state the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from lodestar.functions.columns import day_of, in_year, int_divide, raw_words, to_fahrenheit
from lodestar.operators import graph as g
from lodestar.operators.joins import materialize
from lodestar.operators.ranking import nth_in_order, top_k
from lodestar.plans.graph import _DUCK_ADJACENCY, _DUCK_NAMES, degrees, load_adjacency, load_edges
from lodestar.plans.sales import MONEY_SUM, product_totals
from lodestar.session import work_dir
from lodestar.sources.sinks import read_csv, write_csv
from lodestar.sources.tables import read_lines_table, read_table
from lodestar.sources.text import ingest_titles, title_lines_to_fields

# ---------------------------------------------------------------- sinks

CATALOGUE_SCHEMA = StructType([StructField("product_id", LongType()), StructField("name", StringType()),
                               StructField("product_type", StringType()), StructField("price", DecimalType(18, 2))])


def export_catalogue_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the product catalogue as a CSV folder with a header and reads it back."""
    out = out_dir or work_dir(spark, "catalogue_csv")
    write_csv(read_table(spark, data_dir, "products").select(*CATALOGUE_SCHEMA.fieldNames()), out)
    return read_csv(spark, out, CATALOGUE_SCHEMA)


EXPORT_CATALOGUE_CSV_SQL = "SELECT product_id, name, product_type, price FROM products"

# ---------------------------------------------------------------- projections and filters


def people_names_and_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people").select("name", "age")


PEOPLE_NAMES_AND_AGES_SQL = "SELECT name, age FROM people"


def catalogue_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products").select("product_id", "name", "price").toDF(
        "id", "title", "list_price")


CATALOGUE_RENAMED_SQL = "SELECT product_id AS id, name AS title, price AS list_price FROM products"


def age_plus_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """A constant added to a column read as a number (null when it is not one)."""
    people = read_table(spark, data_dir, "people")
    return people.select("id", (F.col("age").try_cast("double") + F.lit(10.0)).alias("value"))


AGE_PLUS_TEN_SQL = "SELECT id, TRY_CAST(age AS DOUBLE) + 10 AS value FROM people"


def tmax_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings").where(F.col("element") == "TMAX")


TMAX_READINGS_SQL = "SELECT * FROM readings WHERE element = 'TMAX'"


def people_under_21(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people").where(F.col("age") < 21)


PEOPLE_UNDER_21_SQL = "SELECT * FROM people WHERE age < 21"


def people_aged_15_to_19(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people").where(F.col("age").between(15, 19))


PEOPLE_AGED_15_TO_19_SQL = "SELECT * FROM people WHERE age BETWEEN 15 AND 19"


def readings_dated_1995(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose date text contains ``1995``: the year filter for text dates."""
    return read_table(spark, data_dir, "readings").where(F.col("obs_date").contains("1995"))


READINGS_DATED_1995_SQL = "SELECT * FROM readings WHERE contains(obs_date, '1995')"


def products_without_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products").where(F.col("product_type").isNull())


PRODUCTS_WITHOUT_TYPE_SQL = "SELECT * FROM products WHERE product_type IS NULL"


def frequent_customer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer, product) pairs with at least three sale rows: a filter on a grouped count."""
    return (read_table(spark, data_dir, "purchases").groupBy("customer_id", "product_id").count()
            .where(F.col("count") >= 3))


FREQUENT_CUSTOMER_PRODUCTS_SQL = """
SELECT customer_id, product_id, count(*) AS count FROM purchases GROUP BY 1, 2 HAVING count(*) >= 3
"""


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per neighbour entry of every valid graph line."""
    return load_edges(spark, data_dir)


GRAPH_EDGES_SQL = "WITH " + _DUCK_ADJACENCY + "SELECT src, dst FROM edges"


def title_lines_with_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-list lines split into fields, dropping lines with fewer than two."""
    fields = title_lines_to_fields(read_table(spark, data_dir, "title_lines"))
    return fields.where(F.size("fields") > 1)


# ---------------------------------------------------------------- joins


def known_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time spend per customer joined (inner) to the customer names."""
    totals = read_table(spark, data_dir, "purchases").groupBy("customer_id").agg(
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
    names = read_table(spark, data_dir, "customers").select("customer_id", "first_name", "last_name")
    return totals.join(names, "customer_id", "inner")


KNOWN_CUSTOMER_TOTALS_SQL = """
SELECT t.customer_id, CAST(t.total_amount AS DECIMAL(28,2)) AS total_amount, c.first_name, c.last_name
FROM (SELECT customer_id, SUM(total_amount) AS total_amount FROM purchases GROUP BY 1) t
JOIN customers c ON c.customer_id = t.customer_id
"""


def catalogue_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product (left side kept) with its sales totals, null when unsold."""
    products = read_table(spark, data_dir, "products").select("product_id", "name")
    return products.join(product_totals(read_table(spark, data_dir, "purchases")), "product_id", "left")


CATALOGUE_WITH_TOTALS_SQL = """
SELECT p.product_id, p.name, CAST(t.a AS DECIMAL(28,2)) AS total_amount, CAST(t.q AS BIGINT) AS total_quantity
FROM products p
LEFT JOIN (SELECT product_id, SUM(total_amount) AS a, SUM(total_quantity) AS q FROM purchases GROUP BY 1) t
  ON t.product_id = p.product_id
"""


def unrefunded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows that no refund names, as a ``left_anti`` join."""
    purchases = read_table(spark, data_dir, "purchases")
    refunds = read_table(spark, data_dir, "refunds")
    return purchases.join(refunds, purchases["transaction_id"] == refunds["original_transaction_id"], "left_anti")


UNREFUNDED_SALES_SQL = """
SELECT * FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = p.transaction_id)
"""


def unrefunded_sales_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`unrefunded_sales`, against a written table of refund keys, which the planner broadcasts when small."""
    purchases = read_table(spark, data_dir, "purchases")
    keys = read_table(spark, data_dir, "refunds").select(F.col("original_transaction_id").alias("_k")).distinct()
    keys = materialize(keys)
    return purchases.join(keys, purchases["transaction_id"] == keys["_k"], "left_anti")


def rated_items_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts per film with titles looked up from the film list (broadcast by the planner when small)."""
    counts = read_table(spark, data_dir, "ratings").groupBy("item_id").count()
    titles = materialize(ingest_titles(read_table(spark, data_dir, "title_lines")))
    return counts.join(titles, "item_id", "left")


def unrefunded_known_customer_rows(spark: SparkSession, data_dir: str, year: int = 2013) -> DataFrame:
    """The year's unrefunded sale rows of known customers, with names: an anti join, then an inner join."""
    purchases = read_table(spark, data_dir, "purchases").where(in_year("ts", year))
    refunds = read_table(spark, data_dir, "refunds")
    kept = purchases.join(refunds, purchases["transaction_id"] == refunds["original_transaction_id"], "left_anti")
    names = read_table(spark, data_dir, "customers").select("customer_id", "first_name", "last_name")
    return kept.join(names, "customer_id", "inner")


UNREFUNDED_KNOWN_CUSTOMER_ROWS_SQL = """
SELECT p.customer_id, p.transaction_id, p.product_id, p.ts, p.total_amount, p.total_quantity,
       c.first_name, c.last_name
FROM purchases p JOIN customers c ON c.customer_id = p.customer_id
WHERE year(p.ts) = 2013
  AND NOT EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = p.transaction_id)
"""

# ---------------------------------------------------------------- aggregates


def ratings_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").groupBy("item_id").count()


RATINGS_PER_FILM_SQL = "SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id"


def order_total_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_orders").groupBy("customer_id").agg(
        F.sum("amount").alias("total_amount"))


ORDER_TOTAL_PER_CUSTOMER_SQL = """
SELECT customer_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount FROM customer_orders GROUP BY 1
"""


def product_revenue_and_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_totals(read_table(spark, data_dir, "purchases"))


PRODUCT_REVENUE_AND_UNITS_SQL = """
SELECT product_id, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(SUM(total_quantity) AS BIGINT) AS total_quantity
FROM purchases GROUP BY 1
"""


def rows_per_customer_product_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases").groupBy(
        "customer_id", "product_id", day_of("ts").alias("day")).count()


ROWS_PER_CUSTOMER_PRODUCT_DAY_SQL = """
SELECT customer_id, product_id, CAST(ts AS DATE) AS day, count(*) AS count FROM purchases GROUP BY 1, 2, 3
"""


def station_highest_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "readings").where(F.col("element") == "TMAX")
            .groupBy("station_id").agg(F.max("value").alias("max_value")))


STATION_HIGHEST_TMAX_SQL = """
SELECT station_id, max(value) AS max_value FROM readings WHERE element = 'TMAX' GROUP BY 1
"""


def gross_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases").agg(F.sum("total_amount").alias("total_amount"))


GROSS_SALES_SQL = "SELECT CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_amount FROM purchases"


def sale_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases").agg(F.count(F.lit(1)).alias("n_rows"))


SALE_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM purchases"


def most_rated_film_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film with the most rating rows; the larger id wins a tie."""
    counts = read_table(spark, data_dir, "ratings").groupBy("item_id").count()
    return counts.orderBy(F.col("count").desc(), F.col("item_id").desc()).limit(1)


MOST_RATED_FILM_ID_SQL = """
SELECT item_id, count(*) AS count FROM ratings GROUP BY 1 ORDER BY count DESC, item_id DESC LIMIT 1
"""


def search_start_state(spark: SparkSession, data_dir: str, source: int = 5306) -> DataFrame:
    """What a breadth-first search knows before its first hop, one row per vertex that starts a line.

    The lines of a vertex are merged into one sorted neighbour list. Its distance is 0 for the
    source and null for vertices not reached yet; ``expanded`` says whether its edges were followed.
    """
    merged = load_adjacency(spark, data_dir).groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("neighbors"))).alias("neighbors"))
    return merged.select("id", "neighbors", F.when(F.col("id") == source, F.lit(0)).alias("distance"),
                         F.lit(False).alias("expanded"))


SEARCH_START_STATE_SQL = "WITH " + _DUCK_ADJACENCY + """
SELECT id, list_sort(flatten(list(nb))) AS neighbors, CASE WHEN id = 5306 THEN 0 END AS distance, false AS expanded
FROM adjacency GROUP BY id
"""


def edges_into_vertex_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of edges that land on vertex 14, as a conditional count."""
    return load_edges(spark, data_dir).agg(F.count_if(F.col("dst") == 14).alias("n_edges"))


EDGES_INTO_VERTEX_14_SQL = "WITH " + _DUCK_ADJACENCY + "SELECT count(*) FILTER (WHERE dst = 14) AS n_edges FROM edges"

# ---------------------------------------------------------------- sorts and limits


def people_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people").orderBy("id")


PEOPLE_BY_ID_SQL = "SELECT * FROM people ORDER BY id"


def vertices_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vertices, most connected first (ties by id)."""
    return degrees(load_adjacency(spark, data_dir)).orderBy(F.col("degree").desc(), "id")


VERTICES_BY_DEGREE_SQL = "WITH " + _DUCK_ADJACENCY + """
SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM adjacency GROUP BY id ORDER BY degree DESC, id
"""


def most_connected_vertices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_k(degrees(load_adjacency(spark, data_dir)), [F.col("degree").desc(), F.col("id").asc()], k)


MOST_CONNECTED_VERTICES_SQL = "WITH " + _DUCK_ADJACENCY + """
SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM adjacency GROUP BY id ORDER BY degree DESC, id LIMIT 10
"""


def least_connected_vertices(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return top_k(degrees(load_adjacency(spark, data_dir)), [F.col("degree").asc(), F.col("id").asc()], k)


LEAST_CONNECTED_VERTICES_SQL = "WITH " + _DUCK_ADJACENCY + """
SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM adjacency GROUP BY id ORDER BY degree, id LIMIT 20
"""


def second_most_connected_vertex(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The vertex at position min(n, vertices) by degree, descending (ties by id)."""
    d = degrees(load_adjacency(spark, data_dir))
    return nth_in_order(d, [F.col("degree").desc(), F.col("id").asc()],
                        [F.col("degree").asc(), F.col("id").desc()], n)


SECOND_MOST_CONNECTED_VERTEX_SQL = "WITH " + _DUCK_ADJACENCY + """
SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM adjacency GROUP BY id ORDER BY degree DESC, id
LIMIT 1 OFFSET 1
"""


def first_products(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return read_table(spark, data_dir, "products").orderBy("product_id").limit(n)


FIRST_PRODUCTS_SQL = "SELECT * FROM products ORDER BY product_id LIMIT 20"

# ---------------------------------------------------------------- column functions


def quoted_name_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second double-quote-separated field of each name line (null when there is none)."""
    lines = read_table(spark, data_dir, "hero_name_lines")
    return lines.select("value", F.get(F.split("value", '"'), 1).alias("field"))


QUOTED_NAME_FIELD_SQL = """
SELECT value, CASE WHEN strpos(value, '"') > 0 THEN split_part(value, '"', 2) END AS field FROM hero_name_lines
"""


def observation_date_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings").select("obs_date", F.col("obs_date").try_cast("bigint")
                                                          .alias("date_number"))


OBSERVATION_DATE_NUMBERS_SQL = "SELECT obs_date, TRY_CAST(obs_date AS BIGINT) AS date_number FROM readings"


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each document in their original case, in text order."""
    return read_table(spark, data_dir, "documents").select("doc_id", raw_words("text").alias("words"))


DOCUMENT_TOKENS_SQL = "SELECT doc_id, regexp_extract_all(text, '[A-Za-z0-9_]+') AS words FROM documents"


def trimmed_lower_names(spark: SparkSession, data_dir: str) -> DataFrame:
    people = read_table(spark, data_dir, "people")
    return people.select("id", F.lower("name").alias("lower_name"), F.trim("name").alias("trimmed_name"))


TRIMMED_LOWER_NAMES_SQL = "SELECT id, lower(name) AS lower_name, trim(name, ' ') AS trimmed_name FROM people"


def sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases").select("transaction_id", day_of("ts").alias("day"))


SALE_DAYS_SQL = "SELECT transaction_id, CAST(ts AS DATE) AS day FROM purchases"


def tmax_in_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "readings").where(F.col("element") == "TMAX")
    return readings.select("station_id", "obs_date", "value", to_fahrenheit("value").alias("fahrenheit"))


TMAX_IN_FAHRENHEIT_SQL = """
SELECT station_id, obs_date, value, CAST(value * 0.18 + 32 AS DECIMAL(10,2)) AS fahrenheit
FROM readings WHERE element = 'TMAX'
"""


def friends_per_year_of_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend count divided by age, truncated toward zero; null when either is null or the age is 0."""
    people = read_table(spark, data_dir, "people")
    return people.select("id", int_divide(F.col("num_friends"), F.col("age")).alias("friends_per_year"))


FRIENDS_PER_YEAR_OF_AGE_SQL = """
SELECT id, CASE WHEN age <> 0 THEN CAST(trunc(num_friends / age) AS BIGINT) END AS friends_per_year FROM people
"""


def adjacency_line_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid graph line: its vertex, first neighbour, neighbour count and the line's ids with the vertex last."""
    adjacency = load_adjacency(spark, data_dir)
    return adjacency.select("id", F.get(F.col("neighbors"), 0).alias("first_neighbor"),
                            F.size("neighbors").cast("bigint").alias("n_neighbors"),
                            F.concat("neighbors", F.array("id")).alias("with_vertex"))


ADJACENCY_LINE_PARTS_SQL = "WITH " + _DUCK_ADJACENCY + """
SELECT id, nb[1] AS first_neighbor, CAST(len(nb) AS BIGINT) AS n_neighbors, list_concat(nb, [id]) AS with_vertex
FROM adjacency
"""


def vertex_start_distances(spark: SparkSession, data_dir: str, source: int = 5306) -> DataFrame:
    """Per vertex starting a line: distance 0 for the source, null for those not reached yet."""
    ids = load_adjacency(spark, data_dir).select("id").distinct()
    return ids.select("id", F.when(F.col("id") == source, F.lit(0)).alias("distance"))


VERTEX_START_DISTANCES_SQL = "WITH " + _DUCK_ADJACENCY + """
SELECT DISTINCT id, CASE WHEN id = 5306 THEN 0 END AS distance FROM adjacency
"""


def first_listed_names_of_top_vertices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most connected vertices with the first name each has in the name file."""
    best = top_k(degrees(load_adjacency(spark, data_dir)), [F.col("degree").desc(), F.col("id").asc()], k)
    best = materialize(best)
    lines = read_lines_table(spark, data_dir, "hero_name_lines")
    names = g.first_name_per_id(g.parse_quoted_names(lines).join(F.broadcast(best.select("id")), "id", "left_semi"))
    return best.join(names, "id", "left").select("id", "name", "degree")


FIRST_LISTED_NAMES_OF_TOP_VERTICES_SQL = "WITH " + _DUCK_ADJACENCY + "," + _DUCK_NAMES + """,
best AS (SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM adjacency GROUP BY id ORDER BY degree DESC, id LIMIT 10)
SELECT b.id, n.name, b.degree FROM best b LEFT JOIN names n ON n.id = b.id
"""
