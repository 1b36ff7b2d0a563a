"""Word-frequency jobs over document text.

Table: ``documents(doc_id, text, lang, ...)``. A word is a maximal run of ASCII
letters, digits and underscore, lower-cased; every other character separates
words, so accented letters split words (``café`` gives ``caf``). Whole texts are
tokenised with a built-in regular expression and exploded; counts combine
map-side, so a very common word costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import raw_words
from lodestar.operators.ranking import top_k
from lodestar.sources.tables import read_table


def document_words(documents: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence (lower-cased), with the ``keep`` columns of its document."""
    return (documents.select(*keep, F.explode(raw_words("text")).alias("_w"))
            .select(*keep, F.lower("_w").alias("word")))


SEPARATORS = "[^A-Za-z0-9_]+"


def line_words_keeping_empty(documents: DataFrame) -> DataFrame:
    """Words per text line, split the way a line-by-line ``split`` on separators does.

    Each text is cut into lines (a final line break ends the last line rather
    than starting an empty one). A line is split on runs of separators after
    its trailing separators are dropped, so a line that starts with a separator
    yields an empty first word, an empty line yields one empty word, and a line
    of separators only yields nothing. Words are lower-cased.
    """
    lines = documents.select(F.explode(F.split(F.regexp_replace("text", r"\r?\n\z", ""), r"\r?\n", -1))
                             .alias("_line"))
    stripped = F.regexp_replace("_line", SEPARATORS + r"\z", "")
    parts = (F.when(F.col("_line") == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, SEPARATORS, -1)))
    return lines.select(F.explode(parts).alias("_w")).select(F.lower("_w").alias("word"))


def word_count(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Occurrences per word, rarest first (ties by word).

    With ``keep_empty`` the words come from :func:`line_words_keeping_empty`,
    which also counts the empty word where a line starts with a separator or
    is empty.
    """
    words = line_words_keeping_empty(documents) if keep_empty else document_words(documents)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy("n", "word")


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS word FROM documents)
GROUP BY word ORDER BY n, word
"""


def run_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(read_table(spark, data_dir, "documents"))


def top_words(documents: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words, ranked 1..k (ties by word)."""
    counts = document_words(documents).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k, "rank").select("rank", "word", "n")


TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n
      FROM (SELECT lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS word FROM documents)
      GROUP BY word)
ORDER BY n DESC, word LIMIT 100
"""


def run_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return top_words(read_table(spark, data_dir, "documents"), k)


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_count_by_language(documents: DataFrame) -> DataFrame:
    """Per (language, word): occurrences and the number of documents containing the word.

    Each document gives its words twice: all of them as occurrences, and the distinct ones as
    marks of the document. One grouped count takes both, so common words combine in each task.
    """
    words = raw_words(F.translate("text", _UPPER, _UPPER.lower()))
    both = (documents.select("lang", words.alias("_words"))
            .select("lang", F.explode(F.array(F.struct(F.lit(False).alias("mark"), F.col("_words").alias("words")),
                                              F.struct(F.lit(True).alias("mark"),
                                                       F.array_distinct("_words").alias("words")))).alias("_w"))
            .select("lang", "_w.mark", F.explode("_w.words").alias("word")))
    return both.groupBy("lang", "word").agg(F.count_if(~F.col("mark")).alias("n"),
                                            F.count_if(F.col("mark")).alias("n_docs"))


WORD_COUNT_BY_LANGUAGE_SQL = """
SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM (SELECT lang, doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS word FROM documents)
GROUP BY lang, word
"""


def run_word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_by_language(read_table(spark, data_dir, "documents"))


def distinct_words_estimate(documents: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct words over all documents.

    An Apache DataSketches HLL sketch (``hll_sketch_agg``, 2^``lg_k`` buckets,
    about 0.4% relative standard error at the default) is built in every task and
    merged, so no word list is gathered or shuffled. Spark's older
    ``approx_count_distinct`` keeps its registers as separate aggregate fields,
    which at this precision costs time in proportion to the register count on
    every row; the DataSketches update is constant-time.
    """
    words = document_words(documents)
    return words.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("approx_words"))


def run_approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_words_estimate(read_table(spark, data_dir, "documents"))
