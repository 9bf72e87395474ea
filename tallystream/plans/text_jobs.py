"""Word-count reports over the prose corpus (table ``text_lines``).

``text_lines`` holds one row per line of each prose file: ``doc_path, line_no, line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.text import split_words
from tallystream.operators import words as W
from tallystream.sources.files import read_table

TEXT_TABLE = "text_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEXT_TABLE)


def _words(spark: SparkSession, folder: str, keep=(), drop_empty: bool = False) -> DataFrame:
    return W.tokens(_lines(spark, folder), "line", keep=keep, drop_empty=drop_empty)


def _source(doc_path: str = "doc_path"):
    # The corpus folder right after 'corpus/' ('news' or 'forum').
    return F.regexp_extract(F.col(doc_path), r"^corpus/([^/]+)/", 1)


def text_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line, as is: ``doc_path, line_no, value``."""
    return _lines(spark, folder).select("doc_path", "line_no", F.col("line").alias("value"))


def text_line_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each line split into its words with the JVM rules: ``doc_path, line_no, fields``."""
    return _lines(spark, folder).select("doc_path", "line_no", split_words("line").alias("fields"))


def text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence: ``doc_path, line_no, pos, word``."""
    return W.tokens(_lines(spark, folder), "line", keep=("doc_path", "line_no"), with_pos=True)


def word_count_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with its count, most frequent first, ties by word."""
    return W.sort_by_count(W.word_counts(_words(spark, folder)))


def word_count_drop_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts without the empty words made by doubled or leading spaces."""
    return W.word_counts(_words(spark, folder, drop_empty=True))


def top3_words(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent words: ``rank, word, count``."""
    return W.top_k(W.word_counts(_words(spark, folder)), 3)


def distinct_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct words and of word occurrences: ``words, total``."""
    return W.distinct_word_stats(_words(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the distinct words: ``words_estimate``."""
    return W.approx_distinct(_words(spark, folder), "word", "words_estimate")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter words (at least 1% of occurrences) with estimated counts."""
    return W.heavy_hitters(_words(spark, folder), support=0.01)


def word_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per corpus folder: ``source, word, count``."""
    words = W.tokens(_lines(spark, folder).withColumn("source", _source()), "line", keep=("source",))
    return W.word_counts(words, by=("source",))


def top_words_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent words of each corpus folder: ``source, rank, word, count``."""
    return W.rank_within(word_count_by_source(spark, folder), ("source",), k=3)


def word_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold each word, weighted by how typical it is of them:
    ``word, doc_path, count, docs, weight``."""
    return W.search_index(_lines(spark, folder), "doc_path")


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of neighbouring words and how much more often they occur than by chance:
    ``first_word, second_word, count, lift``."""
    return W.collocations(_lines(spark, folder))


# DuckDB statements over the same tables, stating what the reports return.
_WORDS_CTE = """
WITH words AS (
  SELECT doc_path,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines)
"""

WORD_COUNT_SORTED_SQL = _WORDS_CTE + """
SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word ORDER BY count DESC, word
"""

WORD_COUNT_DROP_EMPTY_SQL = _WORDS_CTE + """
SELECT word, count(*)::BIGINT AS count FROM words WHERE word <> '' GROUP BY word
"""

TOP3_WORDS_SQL = _WORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank,
       word, count(*)::BIGINT AS count
FROM words GROUP BY word ORDER BY rank LIMIT 3
"""

DISTINCT_WORD_COUNT_SQL = _WORDS_CTE + """
SELECT count(DISTINCT word)::BIGINT AS words, count(*)::BIGINT AS total FROM words
"""

WORD_COUNT_BY_SOURCE_SQL = _WORDS_CTE + """
SELECT regexp_extract(doc_path, '^corpus/([^/]+)/', 1) AS source, word, count(*)::BIGINT AS count
FROM words GROUP BY ALL
"""

TOP_WORDS_PER_SOURCE_SQL = _WORDS_CTE + """
SELECT source, rank, word, count FROM (
  SELECT source, word, count,
         CAST(row_number() OVER (PARTITION BY source ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM (SELECT regexp_extract(doc_path, '^corpus/([^/]+)/', 1) AS source, word, count(*)::BIGINT AS count
        FROM words GROUP BY ALL))
WHERE rank <= 3
"""

WORD_SEARCH_INDEX_SQL = _WORDS_CTE + """,
c AS (SELECT word, doc_path, count(*)::BIGINT AS count FROM words WHERE word <> '' GROUP BY ALL),
d AS (SELECT *, count(*) OVER (PARTITION BY word) AS docs FROM c)
SELECT word, doc_path, count, docs, count * ln((SELECT count(DISTINCT doc_path) FROM text_lines) / docs) AS weight FROM d
"""

TEXT_FOLDER_SCAN_SQL = """
SELECT doc_path, line_no, line AS value FROM text_lines
"""

TEXT_LINE_SPLIT_SQL = """
SELECT doc_path, line_no,
       CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS fields
FROM text_lines
"""

TEXT_TOKENS_SQL = """
SELECT doc_path, line_no, CAST(pos AS INTEGER) AS pos, fields[pos] AS word
FROM (SELECT doc_path, line_no, fields, unnest(range(1, len(fields) + 1)) AS pos
      FROM (""" + TEXT_LINE_SPLIT_SQL + """))
"""

WORD_COLLOCATIONS_SQL = """
WITH w AS (SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS w FROM text_lines),
p AS (SELECT w[i] AS first_word, w[i + 1] AS second_word FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w)),
c AS (SELECT first_word, second_word, count(*)::BIGINT AS count FROM p GROUP BY ALL)
SELECT *, count * sum(count) OVER ()::DOUBLE
          / (sum(count) OVER (PARTITION BY first_word)::DOUBLE * sum(count) OVER (PARTITION BY second_word)::DOUBLE) AS lift
FROM c
"""
