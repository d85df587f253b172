from flowlab.plans import text as t
from tests.conftest import rows
from tests.helpers import duck_rows, spark_rows


def texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "text string")


def test_word_count_tokens(spark):
    df = texts(spark, ["Good, good\tGOOD\n\ngood", "a b  a", None, "", "   "])
    assert rows(t.word_count(df)) == [("a", 1), ("a b", 1), ("good", 3), ("good,", 1)]


def test_bigrams_stay_within_lines(spark):
    df = texts(spark, ["A b c\nd", "x\r\ny z", "solo", None])
    assert rows(t.bigram_count(df)) == [("a", "b", 1), ("b", "c", 1), ("y", "z", 1)]


def test_bigram_search_counts_rows(spark):
    freq = spark.createDataFrame([("x", "y", 7), ("The", "cat", 3), ("other", "x", 2)], "w1 string, w2 string, freq long")
    assert rows(t.bigram_search(freq, "x")) == [("other x", 1), ("x y", 1)]
    assert rows(t.bigram_search(freq, "the")) == [("other x", 1)]
    assert t.bigram_search(freq, "").count() == 3


def test_prefix_tools(spark, tmp_dir):
    freq = spark.createDataFrame([("Home", 10), ("house", 8), ("hot", 2), ("cat", 5)], "word string, freq long")
    assert rows(t.prefix_filter(freq, "ho")) == [("Home", 10), ("hot", 2), ("house", 8)]
    assert t.prefix_filter(freq, "Ho").count() == 0
    assert rows(t.prefix_filter_counts(freq, "ho")) == [(3, 1)]
    assert rows(t.prefix_stats(freq, "ho")) == [(2, 8)]
    assert rows(t.prefix_stats(freq, "zz")) == [(0, None)]
    assert rows(t.near_max_words(freq, "ho", 0.2)) == [("hot",), ("house",)]
    assert rows(t.near_max_words(freq, "ho", 0.25)) == [("house",)]
    assert t.near_max_words(freq, "zz").count() == 0
    counts = t.write_prefix_filter(freq, "ho", tmp_dir + "/kept")
    assert counts == {"selected": 3, "discarded": 1}
    assert rows(t.read_word_freq(spark, tmp_dir + "/kept")) == [("Home", 10), ("hot", 2), ("house", 8)]


def test_word_freq_round_trip_keeps_odd_characters(spark, tmp_dir):
    words = ['"quoted"', "back\\slash", "semi;colon", "comma,", "#tag", "emoji\U0001F600", "'apos"]
    freq = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    t.write_word_count(freq, tmp_dir + "/wf")
    assert rows(t.read_word_freq(spark, tmp_dir + "/wf")) == rows(freq)
    bigrams = spark.createDataFrame([("a,", '"b"', 2)], "w1 string, w2 string, n long")
    t.write_bigram_count(bigrams, tmp_dir + "/bf")
    assert rows(t.read_bigram_freq(spark, tmp_dir + "/bf")) == [("a,", '"b"', 2)]


def test_text_jobs_match_sql(spark, sf001):
    for job, sql in [
        (t.word_count_job, t.WORD_COUNT_SQL),
        (t.bigram_count_job, t.BIGRAM_COUNT_SQL),
        (t.prefix_filter_job, t.PREFIX_FILTER_SQL),
        (t.prefix_filter_counts_job, t.PREFIX_FILTER_COUNTS_SQL),
        (t.bigram_search_job, t.BIGRAM_SEARCH_SQL),
        (t.prefix_stats_job, t.PREFIX_STATS_SQL),
        (t.near_max_words_job, t.NEAR_MAX_WORDS_SQL),
    ]:
        assert spark_rows(job(spark, sf001)) == duck_rows(sf001, sql), job.__name__
