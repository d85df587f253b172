"""Quality filtering by weak supervision.

Several simple rules look at a document; each votes that it is good (1), that it is
bad (-1), or abstains (0).  No rule decides alone.  Expectation-maximisation over the
counts of all vote patterns estimates how often each rule votes each way on good and on
bad documents, and the posterior probability of "good" replaces all-must-pass filtering.

Everything about a document is computed inside its row, so the texts are never shuffled,
and the only aggregate is the count of each vote pattern (3 to the power of the number of
rules at most).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.common import let, split_words, store
from flowlab.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
NOT_OTHER_SCRIPTS = "[\\p{IsLatin}[^\\p{L}\\p{M}]]+"  # Latin letters, and all but letters and vowel signs
WINDOW = 8

# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the of and to in is it that for with de la le les et en un une des que el los las y "
    "se por der die das und den von zu ist ein eine mit"
).split()

FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_echoes", "n_function", "n_other"]


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of a regular-expression set the text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _windows(hashes: Column) -> Column:
    """A hash of each window of 8 words: words pair up, then pairs, then fours."""

    def pair(width: int):
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + width)))

    eights = let(let(let(hashes, pair(1)), pair(2)), pair(4))
    return F.slice(eights, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows of 8 words that occur twice or more in the text."""

    def covered(p: Column) -> Column:
        """p: (hash, start) in order; equal windows are neighbours."""
        again = F.filter(
            p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))
        )
        return F.aggregate(
            F.array_sort(F.transform(again, lambda x: x["i"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct(
                (i + WINDOW).alias("end"), (a["n"] + WINDOW - F.greatest(a["end"] - i, F.lit(0))).alias("n")
            ),
            lambda a: a["n"],
        )

    return let(
        _windows(hashes),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            let(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered)
        ),
    )


def measures(text: Column) -> Column:
    """A struct of counts over a whole text (null: no words): see FEATURES.

    ``word_chars`` are code points inside words, ``n_dup_lines`` lines with a word that equal
    an earlier line, ``n_repeat_words`` words in repeated 8-word windows, ``n_echoes`` words
    that repeat the word before them, ``n_function`` lower-case function words, ``n_other`` letters
    and vowel signs of other scripts than the Latin one.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))

    def of_words(w: Column) -> Column:
        return let(
            F.transform(w, lambda x: F.xxhash64(x)),
            lambda h: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
                let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                _repeat_words(h).cast("long").alias("n_repeat_words"),
                _count_of(text, "A-Z").cast("long").alias("n_upper"),
                F.size(F.filter(h, lambda x, i: F.get(h, i - 1) == x)).cast("long").alias("n_echoes"),
                F.size(F.filter(w, lambda x: x.isin(FUNCTION_WORDS))).cast("long").alias("n_function"),
                F.length(F.regexp_replace(text, NOT_OTHER_SCRIPTS, "")).cast("long").alias("n_other"),
            ),
        )

    return let(split_words(text), of_words)


def rule_votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on a document's measures: 1 good, -1 bad, 0 abstains.

    Function words and capitals say nothing about a text in another script than the Latin one, such as Russian or
    Hindi: there the rule on function words abstains, and prose needs no capitals.
    """
    n = F.greatest(m["n_words"], F.lit(1))
    chars = F.greatest(m["word_chars"], F.lit(1))

    def vote(value: Column, bad: float, good: float | None = None, least_words: int = 0) -> Column:
        """Bad above ``bad``; with a higher ``good``, bad below ``bad`` and good from ``good`` on."""
        votes = F.when(m["n_words"] < least_words, 0)
        if good is None:
            return votes.when(value > bad, -1).otherwise(0)
        return votes.when(value < bad, -1).when(value >= good, 1).otherwise(0)

    other_script = m["n_other"] / chars > 0.5
    capitals = (m["n_upper"] / chars).between(0.002, 0.1) | other_script
    prose = (m["n_symbols"] / n <= 0.01) & capitals & (m["n_echoes"] / n <= 0.03)
    return {
        "prose": F.when(prose, 1).otherwise(0),
        "function_words": F.when(other_script, 0).otherwise(vote(m["n_function"] / n, 0.04, 0.1, 20)),
        "symbols": vote(m["n_symbols"] / n, 0.08),
        "capitals": vote(m["n_upper"] / chars, 0.25),
        "echoes": vote(m["n_echoes"] / n, 0.15, least_words=10),
        "lines": vote(m["n_dup_lines"] / n, 0.02, least_words=10),
        "passages": vote(m["n_repeat_words"] / n, 0.2, least_words=10),
        "word_length": F.when((m["word_chars"] / n).between(2, 14), 0).otherwise(-1),
    }


@dataclass(frozen=True)
class VoteModel:
    """``prior``: the share of good documents; ``accuracy``: how often each rule is right when it votes."""

    prior: float
    accuracy: dict[str, float]

    def log_odds(self, votes, rule_value):
        """Log odds of "good" for votes read with ``rule_value(votes, rule)``: numbers or columns."""
        odds = math.log(self.prior / (1 - self.prior))
        for rule, a in self.accuracy.items():
            odds = odds + rule_value(votes, rule) * math.log(a / (1 - a))
        return odds

    def probability(self, votes: Column) -> Column:
        return 1 / (1 + F.exp(-self.log_odds(votes, lambda v, rule: v[rule])))


def fit_votes(voted: DataFrame, votes: str = "votes", rounds: int = 200) -> VoteModel:
    """Estimate rule accuracies from the votes of all documents by expectation-maximisation.

    Rules are taken to be better than chance: an accuracy stays within 0.6 and 0.99 and starts
    at 0.8, as does one of a rule that never votes.  An empty table gives the start values.
    """
    rules = voted.schema[votes].dataType.fieldNames()
    # Bounded: three votes to the power of the number of rules.
    patterns = [(dict(zip(rules, r[0])), r[1]) for r in voted.groupBy(votes).agg(F.count("*")).collect()]
    total = sum(n for _, n in patterns)
    model = VoteModel(0.5, dict.fromkeys(rules, 0.8))
    for _ in range(rounds):
        good = [1 / (1 + math.exp(-model.log_odds(p, dict.get))) for p, _ in patterns]
        accuracy = {}
        for rule in rules:
            cast = [(n, g if p[rule] > 0 else 1 - g) for g, (p, n) in zip(good, patterns) if p[rule]]
            right = sum(n * share for n, share in cast)
            accuracy[rule] = min(0.99, max(0.6, (right + 4) / (sum(n for n, _ in cast) + 5)))
        prior = (sum(g * n for g, (_, n) in zip(good, patterns)) + 1) / (total + 2)
        before, model = model, VoteModel(prior, accuracy)
        if max(abs(a - before.accuracy[r]) for r, a in accuracy.items()) < 1e-6:
            break
    return model


def base_failed(m: Column) -> Column:
    """Too short, or mostly repeated passages."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def assess(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """All columns of ``docs`` but ``text``, with ``measures``, ``votes``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that the document is good; ``kept`` needs it to
    reach ``threshold`` and the document not to fail the base test.  A null or empty text has
    no words and is not kept.  Equal rows get equal results.  The results replace columns of ``docs``
    that have their names.
    """
    return _assessed(docs, docs.drop(text, "measures", "votes", "quality", "kept"), text, threshold)


def _assessed(docs: DataFrame, kept_columns: DataFrame, text: str, threshold: float) -> DataFrame:
    measured = docs.select(*[docs[c] for c in kept_columns.columns], measures(docs[text]).alias("measures"))
    rules = rule_votes(F.col("measures"))
    voted = store(measured.withColumn("votes", F.struct(*[v.alias(k) for k, v in rules.items()])), "quality")
    quality = fit_votes(voted).probability(F.col("votes"))
    return voted.withColumn("quality", quality).withColumn(
        "kept", ~base_failed(F.col("measures")) & (F.col("quality") >= threshold)
    )


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``assess`` keeps, with their columns as they were; null and empty texts go."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text].alias("text"))
    kept = _assessed(packed, packed.select("row"), "text", threshold).filter("kept")
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    found = assess(read_table(spark, folder, "documents").select("doc_id", "text"))
    m = F.col("measures")
    return found.select(
        "doc_id",
        *[m[c].alias(c) for c in FEATURES[:5]],
        base_failed(m).alias("base_failed"),
        "kept",
        "quality",
    )
