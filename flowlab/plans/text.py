"""Word and bigram statistics over free text, and the word-frequency tools built on them.

Tokens are runs of characters between ASCII white space, lower-cased;
punctuation stays attached ("good," and "good" differ).  Bigrams pair
adjacent tokens of one line and never cross a line or a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.functions.text import lines, words
from flowlab.operators.aggregates import exceeds_share
from flowlab.operators.filters import counted_filter, filter_counts
from flowlab.session import new_work_dir
from flowlab.sources.sinks import deliver, write_lines
from flowlab.sources.tables import read_table

WORD_FREQ_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("freq", T.LongType())])


def word_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """(word, n): occurrences of every lower-cased token."""
    tokens = texts.select(column).select(F.explode(words(column)).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("n"))


def bigram_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """(w1, w2, n): occurrences of every ordered pair of adjacent tokens within a line.

    Each line's tokens are computed once; every token but the last is paired
    with the token after it.
    """
    per_line = texts.select(column).select(F.explode(lines(column)).alias("_line"))
    tokens = per_line.select(words("_line").alias("_t"))
    firsts = tokens.select("_t", F.posexplode("_t").alias("_i", "w1")).filter(F.col("_i") + 1 < F.size("_t"))
    pairs = firsts.select("w1", F.element_at("_t", F.col("_i") + 2).alias("w2"))
    return pairs.groupBy("w1", "w2").agg(F.count("*").alias("n"))


def write_word_count(counts: DataFrame, path: str) -> None:
    """``word TAB n`` lines."""
    write_lines(counts, path, ["word", "n"])


def write_bigram_count(counts: DataFrame, path: str) -> None:
    """``w1 w2 TAB n`` lines."""
    write_lines(counts.select(F.concat_ws(" ", "w1", "w2").alias("_b"), "n"), path, ["_b", "n"])


def read_word_freq(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word TAB freq`` lines with a declared schema (no quoting: a word never holds white space)."""
    return (
        spark.read.schema(WORD_FREQ_SCHEMA)
        .option("sep", "\t")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_bigram_freq(spark: SparkSession, path: str) -> DataFrame:
    """Read ``w1 w2 TAB freq`` lines into (w1, w2, freq)."""
    parts = F.split(F.col("value"), "[ \\t]")
    return spark.read.text(path).select(
        parts[0].alias("w1"), parts[1].alias("w2"), parts[2].cast("long").alias("freq")
    )


def prefix_filter(word_freq: DataFrame, prefix: str) -> DataFrame:
    """Rows whose lower-cased word starts with ``prefix`` (the prefix is taken as given)."""
    return word_freq.filter(F.lower("word").startswith(prefix)).select("word", "freq")


def prefix_filter_counts(word_freq: DataFrame, prefix: str) -> DataFrame:
    """One row (selected, discarded): rows kept and dropped by ``prefix_filter``."""
    return filter_counts(word_freq, F.lower("word").startswith(prefix))


def write_prefix_filter(word_freq: DataFrame, prefix: str, path: str) -> dict[str, int]:
    """Write the kept rows as ``word TAB freq`` lines and count kept and dropped rows in the same pass."""
    kept, obs = counted_filter(word_freq, F.lower("word").startswith(prefix), "prefix_filter")
    write_lines(kept.select("word", "freq"), path, ["word", "freq"])
    return dict(obs.get)


def bigram_search(bigram_freq: DataFrame, needle: str) -> DataFrame:
    """(bigram, n): bigrams "w1 w2" containing ``needle`` (case-sensitive), n = matching input rows."""
    text = F.concat(F.col("w1"), F.lit(" "), F.col("w2"))
    return (
        bigram_freq.select(text.alias("bigram"))
        .filter(F.col("bigram").contains(needle))
        .groupBy("bigram")
        .agg(F.count("*").alias("n"))
    )


def prefix_stats(word_freq: DataFrame, prefix: str = "ho") -> DataFrame:
    """One row (n, max_freq) over the words starting with ``prefix`` (case-sensitive)."""
    return word_freq.filter(F.col("word").startswith(prefix)).agg(
        F.count("*").alias("n"), F.max("freq").alias("max_freq")
    )


def near_max_words(word_freq: DataFrame, prefix: str = "ho", ratio: float = 0.8) -> DataFrame:
    """Words starting with ``prefix`` whose freq exceeds ``ratio`` times the highest such freq (exact test)."""
    matching = word_freq.filter(F.col("word").startswith(prefix))
    top = matching.select(F.max("freq")).scalar()
    return matching.filter(exceeds_share(F.col("freq"), top, ratio)).select("word")


def write_words(words_df: DataFrame, path: str) -> None:
    """One selected word per text line."""
    write_lines(words_df, path, ["word"])


def count_words(words_df: DataFrame) -> DataFrame:
    """One row: the number of selected words."""
    return words_df.agg(F.count("*").alias("n"))


# --- jobs over a data folder -----------------------------------------------------------


def word_count_job(spark: SparkSession, base: str) -> DataFrame:
    return deliver(word_count(read_table(spark, base, "reviews")), "word-count", write_word_count)


def bigram_count_job(spark: SparkSession, base: str) -> DataFrame:
    return deliver(bigram_count(read_table(spark, base, "reviews")), "bigram-count", write_bigram_count)


def stored_word_freq(spark: SparkSession, base: str) -> DataFrame:
    """Word counts of the review texts, exchanged as a ``word TAB freq`` file set and read back."""
    path = new_work_dir(spark, "word-freq")
    write_word_count(word_count(read_table(spark, base, "reviews")), path)
    return read_word_freq(spark, path)


def stored_bigram_freq(spark: SparkSession, base: str) -> DataFrame:
    """Bigram counts of the review texts, exchanged as ``w1 w2 TAB freq`` lines and read back."""
    path = new_work_dir(spark, "bigram-freq")
    write_bigram_count(bigram_count(read_table(spark, base, "reviews")), path)
    return read_bigram_freq(spark, path)


def prefix_filter_job(spark: SparkSession, base: str, prefix: str = "ho") -> DataFrame:
    out = new_work_dir(spark, "prefix-filter")
    write_prefix_filter(stored_word_freq(spark, base), prefix, out)
    return read_word_freq(spark, out)


def prefix_filter_counts_job(spark: SparkSession, base: str, prefix: str = "ho") -> DataFrame:
    """Write the kept rows and report the two counts of that same pass."""
    counts = write_prefix_filter(stored_word_freq(spark, base), prefix, new_work_dir(spark, "prefix-filter"))
    return spark.range(1).select(*[F.lit(counts[k]).cast("long").alias(k) for k in ("selected", "discarded")])


def bigram_search_job(spark: SparkSession, base: str, needle: str = "the") -> DataFrame:
    return bigram_search(stored_bigram_freq(spark, base), needle)


def prefix_stats_job(spark: SparkSession, base: str, prefix: str = "ho") -> DataFrame:
    return prefix_stats(stored_word_freq(spark, base), prefix)


def near_max_words_job(spark: SparkSession, base: str, prefix: str = "ho", ratio: float = 0.8) -> DataFrame:
    selected = deliver(near_max_words(stored_word_freq(spark, base), prefix, ratio), "near-max-words", write_words)
    print(f"selected words: {selected.count()}")
    return selected


# --- SQL statements of the same results (DuckDB dialect), used to check the plans ---------

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(text), '[ \t\n\r\f\v]+')) AS word FROM reviews)
WHERE word <> '' GROUP BY word
"""

BIGRAM_COUNT_SQL = r"""
WITH l AS (SELECT unnest(string_split_regex(text, '\r?\n')) AS line FROM reviews),
t AS (SELECT list_filter(regexp_split_to_array(lower(line), '[ \t\n\r\f\v]+'), lambda x: x <> '') AS toks FROM l),
p AS (SELECT toks, unnest(generate_series(1, len(toks) - 1)) AS i FROM t WHERE len(toks) >= 2)
SELECT toks[i] AS w1, toks[i + 1] AS w2, count(*) AS n FROM p GROUP BY 1, 2
"""

PREFIX_FILTER_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL})
SELECT word, n AS freq FROM wc WHERE starts_with(lower(word), 'ho')
"""

PREFIX_FILTER_COUNTS_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL})
SELECT count(*) FILTER (WHERE starts_with(lower(word), 'ho')) AS selected,
       count(*) FILTER (WHERE NOT starts_with(lower(word), 'ho')) AS discarded
FROM wc
"""

BIGRAM_SEARCH_SQL = f"""
WITH b AS ({BIGRAM_COUNT_SQL})
SELECT w1 || ' ' || w2 AS bigram, count(*) AS n FROM b WHERE contains(w1 || ' ' || w2, 'the') GROUP BY 1
"""

PREFIX_STATS_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL})
SELECT count(*) AS n, max(n) AS max_freq FROM wc WHERE starts_with(word, 'ho')
"""

NEAR_MAX_WORDS_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL}),
m AS (SELECT * FROM wc WHERE starts_with(word, 'ho'))
SELECT word FROM m WHERE 10 * n > 8 * (SELECT max(n) FROM m)
"""
