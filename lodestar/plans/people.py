"""People jobs: mean friend counts by name or age, an age range answered as SQL
over a session view, and four answers from one read of the table.

Table: ``people(id, name, age, num_friends)``. Names are compared exactly; null
keys form their own group.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import truncated_mean
from lodestar.operators.joins import materialize
from lodestar.sources.tables import read_table


def avg_friends(people: DataFrame, by: str = "name") -> DataFrame:
    """Truncated mean friend count per ``by`` (``name`` or ``age``), null key first.

    Null friend counts are ignored; a group with none gets null.
    """
    if by not in ("name", "age"):
        raise ValueError("by must be 'name' or 'age'")
    return (people.groupBy(by).agg(truncated_mean(F.sum("num_friends"), F.count("num_friends")).alias("avg_friends"))
            .orderBy(F.col(by).asc_nulls_first()))


AVG_FRIENDS_SQL = """
SELECT name, CASE WHEN count(num_friends) > 0 THEN CAST(trunc(SUM(num_friends) / count(num_friends)) AS BIGINT) END
       AS avg_friends
FROM people GROUP BY name ORDER BY name NULLS FIRST
"""

AVG_FRIENDS_BY_AGE_SQL = """
SELECT age, CASE WHEN count(num_friends) > 0 THEN CAST(trunc(SUM(num_friends) / count(num_friends)) AS BIGINT) END
       AS avg_friends
FROM people GROUP BY age ORDER BY age NULLS FIRST
"""


def run_avg_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_friends(read_table(spark, data_dir, "people"), "name")


def run_avg_friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_friends(read_table(spark, data_dir, "people"), "age")


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

AGE_RANGE_QUERY = "SELECT id, name, age, num_friends FROM IDENTIFIER(:view) WHERE age BETWEEN :lo AND :hi"


def people_in_age_range(people: DataFrame, lo: int = 15, hi: int = 19, view_name: str = "people") -> DataFrame:
    """People aged ``lo`` to ``hi`` inclusive, answered as SQL over a session view.

    ``people`` is registered as the temporary view ``view_name``, which stays
    usable from SQL afterwards. The bounds and the view name are bound
    parameters, never pasted into the statement.
    """
    if not _IDENTIFIER.match(view_name):
        raise ValueError(f"not a plain view name: {view_name!r}")
    people.createOrReplaceTempView(view_name)
    return people.sparkSession.sql(AGE_RANGE_QUERY, args={"view": view_name, "lo": lo, "hi": hi})


PEOPLE_IN_AGE_RANGE_SQL = "SELECT id, name, age, num_friends FROM people WHERE age BETWEEN 15 AND 19"


def run_people_in_age_range(spark: SparkSession, data_dir: str, lo: int = 15, hi: int = 19) -> DataFrame:
    return people_in_age_range(read_table(spark, data_dir, "people"), lo, hi)


PROFILE_COLUMNS = ["result", "id", "name", "age", "num_friends", "n", "value"]


def people_profile(people: DataFrame, below: int = 21) -> DataFrame:
    """Four answers tagged by ``result`` from one read of ``people``.

    ``names`` (id, name of every row), ``young`` (rows with age < ``below``),
    ``age_counts`` (rows per age, null included) and ``name_plus_ten`` (the name
    read as a number plus 10, null when it is not a number). The input is read
    once and written as a table under the checkpoint folder, which the four
    branches then scan; unlike a cache it holds no executor memory after the
    query and survives a lost executor. Columns a result does not use are null.
    """
    kept = materialize(people.select("id", "name", "age", "num_friends"), "people_profile_input")

    def shaped(df: DataFrame, result: str) -> DataFrame:
        cols = {c: F.col(c) if c in df.columns else F.lit(None) for c in PROFILE_COLUMNS[1:]}
        types = {"id": "bigint", "name": "string", "age": "bigint", "num_friends": "bigint", "n": "bigint",
                 "value": "double"}
        return df.select(F.lit(result).alias("result"), *[cols[c].cast(types[c]).alias(c) for c in PROFILE_COLUMNS[1:]])

    names = shaped(kept.select("id", "name"), "names")
    young = shaped(kept.where(F.col("age") < below), "young")
    ages = shaped(kept.groupBy("age").agg(F.count(F.lit(1)).alias("n")), "age_counts")
    plus_ten = shaped(kept.select("id", (F.col("name").try_cast("double") + F.lit(10.0)).alias("value")),
                      "name_plus_ten")
    return names.unionByName(young).unionByName(ages).unionByName(plus_ten)


PEOPLE_PROFILE_SQL = """
SELECT 'names' AS result, id, name, CAST(NULL AS BIGINT) AS age, CAST(NULL AS BIGINT) AS num_friends,
       CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS value FROM people
UNION ALL
SELECT 'young', id, name, age, num_friends, NULL, NULL FROM people WHERE age < 21
UNION ALL
SELECT 'age_counts', NULL, NULL, age, NULL, count(*), NULL FROM people GROUP BY age
UNION ALL
SELECT 'name_plus_ten', id, NULL, NULL, NULL, NULL, TRY_CAST(name AS DOUBLE) + 10 FROM people
"""


def run_people_profile(spark: SparkSession, data_dir: str, below: int = 21) -> DataFrame:
    return people_profile(read_table(spark, data_dir, "people"), below)
