"""Personal data in texts, and the words that give it away.

Mail addresses, network addresses, card numbers and phone numbers are found by their form.  Other words can
still tell whose text it is: a name that the corpus hardly uses except beside one mail address reveals
that address after it is masked.  The corpus measures this.  If t documents hold a word and it stands beside a
value in c of the v documents with that value, then log2(t / c) bits are left to guess the value from the word.
Words that leave less than one bit are removed, and words that leave less than three are replaced by the kind of
word they are.  Both must tell something at all: of n documents, a word tells log2(n c / (t v)) bits, one at least.

Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.common import ascii_lower, broadcast_if_small, free_names, let, store, text_key
from flowlab.sources.tables import read_table

# Each run of characters is read once: a match takes all of a run, and starts at its begin or where the last match ended.
MAIL_NAME, LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": f"(?:(?<!{MAIL_NAME})|\\G){MAIL_NAME}++@{LABEL}++(?:\\.{LABEL}++)++",
    "ip": "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "[0-9](?:[\\x20-]?[0-9])++",
    "phone": "\\+[0-9][\\x20().0-9-]+[0-9]",
}
UP_TO_255 = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = [*PATTERNS, "removed", "generalised"]

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]"
BESIDE = 120  # characters on each side of a value that count as its surroundings
REMOVE, GENERALISE = 1.0, 3.0  # bits left
TELLS = 1.0  # bits told at least


def running(values: Column, zero: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, all elements ahead of it combined.  Blocks keep long arrays fast."""
    size = 256

    def of(v: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(size))
        blocks = F.transform(begins, lambda b: F.aggregate(F.slice(v, b, size), zero, combine))
        ahead = let(blocks, lambda b: F.transform(b, lambda _, j: F.aggregate(F.slice(b, F.lit(1), j), zero, combine)))
        return let(
            ahead,
            lambda a: F.transform(v, lambda _, i: F.aggregate(F.slice(v, i - i % size + 1, i % size), F.get(a, (i / size).cast("int")), combine)),
        )

    return let(values, of)


def matches(text: Column, pattern: str | Column) -> Column:
    """An array of (start, end, value) of all matches, in code points; ``end`` is exclusive."""
    # The text is cut at marks around the matches, so that every second piece is one.
    marked = F.regexp_replace(F.replace(text, F.lit("\0"), F.lit("\1")), pattern, F.lit("\0$0\0"))

    def of_pieces(p: Column) -> Column:
        starts = running(F.transform(p, lambda x: F.length(x)), F.lit(0), lambda a, b: a + b)
        every = F.arrays_zip(starts.alias("start"), p.alias("value"))
        found = F.filter(every, lambda _, i: i % 2 == 1)
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value")))

    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    return let(F.split(marked, "\0"), lambda p: F.when(F.size(p) > 1, of_pieces(p)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _real(found: Column, kind: str) -> Column:
    """The matches that can be what they look like."""

    def real(m: Column) -> Column:
        value, digits = m["value"], F.length(_digits(m["value"]))
        return {
            "email": F.lit(True),
            "ip": value.rlike(f"^(?:{UP_TO_255}\\.){{3}}{UP_TO_255}$"),
            "card": F.when(digits.between(12, 19), F.call_function("luhn_check", _digits(value))).otherwise(False),
            "phone": digits.between(9, 15),
        }[kind]

    return F.filter(found, real)


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("nth"), m["end"].alias("end"), m["value"].alias("value")))


def personal_spans(text: Column) -> Column:
    """An array of (start, nth, end, value) in order; ``nth`` is the kind's place in KINDS.

    Matches of one kind don't overlap.  Those that can't be real are left out: parts of a network address
    over 255, card numbers without 12 to 19 digits or with a wrong check digit, phone numbers without 9 to 15 digits.
    """
    own = [_spans(_real(matches(text, p), kind), kind) for kind, p in PATTERNS.items()]
    return F.array_sort(F.concat(*own))


def _surroundings(text: Column, span: Column) -> Column:
    """The text beside a value, without other values and without words that the edge cuts."""
    left = F.substring(text, F.greatest(span["start"] - BESIDE, F.lit(0)) + 1, F.least(span["start"], F.lit(BESIDE)))
    right = F.substring(text, span["end"] + 1, F.lit(BESIDE))
    left = F.when(span["start"] > BESIDE, F.regexp_replace(left, f"^{WORD}+", "")).otherwise(left)
    right = F.when(F.length(right) == BESIDE, F.regexp_replace(right, f"{WORD}+$", "")).otherwise(right)
    beside = F.concat(left, F.lit("\n"), right)
    for pattern in PATTERNS.values():
        beside = F.regexp_replace(beside, pattern, " ")
    return ascii_lower(beside)


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"{WORD}{{3,}}"), 0))


def revealing_terms(values: DataFrame, texts: DataFrame, support: int) -> DataFrame:
    """(value, term, bits): words beside a value that leave less than GENERALISE bits to guess it.

    ``values`` has value, beside (its surroundings), term, key and copies (documents with this text); ``texts`` has
    one text per document.  Words seen beside a value in fewer than ``support`` different surroundings are no evidence.
    """

    def documents(n: str, *by: str) -> DataFrame:
        return values.select(*by, "key", "copies").distinct().groupBy(*by).agg(F.sum("copies").alias(n))

    seen = values.select("value", "term", "beside").distinct().groupBy("value", "term").count().filter(F.col("count") >= support)
    seen = store(seen.join(documents("together", "value", "term"), ["value", "term"]).join(documents("with_value", "value"), "value"), "terms-beside-values")
    # Words are counted before they meet those beside values, so that a common word is one row there and not one per document.
    used = texts.select(F.explode(_terms(ascii_lower(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("used"))
    left = F.log2(F.col("used") / F.col("together"))
    value = F.log2(texts.count() / F.col("with_value"))
    return seen.join(used, "term").filter((left < GENERALISE) & (value - left >= TELLS)).select("value", "term", left.alias("bits"))


def personal_data(docs: DataFrame, text: str = "text", support: int = 3) -> DataFrame:
    """(key, spans) of each different text with personal data, keyed by ``text_key``.

    ``spans`` has those of ``personal_spans`` and, for every word that reveals a value which it stands beside in
    this text, all of the word's places in the text.
    """
    texts = docs.select(text_key(docs[text]).alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    found = texts.withColumn("spans", personal_spans(F.col("text"))).filter(F.size("spans") > 0)
    beside = F.transform("spans", lambda s: _surroundings(F.col("text"), s))
    found = found.select("key", "spans", beside.alias("beside")).groupBy("key")
    found = store(found.agg(F.any_value("spans").alias("spans"), F.any_value("beside").alias("beside"), F.count("*").alias("copies")), "personal-data")

    each = found.select("key", "copies", F.explode(F.arrays_zip("spans", "beside")).alias("x"))
    plain = F.when(F.col("x.spans.nth") < 2, ascii_lower(F.col("x.spans.value"))).otherwise(_digits(F.col("x.spans.value")))
    each = each.select("key", "copies", plain.alias("value"), F.xxhash64("x.beside").alias("beside"), F.explode(_terms(F.col("x.beside"))).alias("term"))
    telling = revealing_terms(each, texts, support)
    words = each.join(telling, ["value", "term"]).groupBy("key", "term").agg(F.min("bits").alias("bits"))
    words = store(words.groupBy("key").agg(*[F.sort_array(F.collect_list(F.when(own, F.col("term")))).alias(k) for k, own in (("removed", F.col("bits") < REMOVE), ("generalised", F.col("bits") >= REMOVE))]), "telling-words")

    def places(kind: str) -> Column:
        # Words have no characters with a meaning in patterns; an empty list matches nothing.
        pattern = F.concat(F.lit(f"(?i)(?<!{WORD})(?:"), F.array_join(kind, "|"), F.lit(f")(?!{WORD})(?<={WORD})"))
        return _spans(matches(F.col("text"), pattern), kind)

    held = texts.join(broadcast_if_small(words), "key").select("key", F.concat(places("removed"), places("generalised")).alias("more")).dropDuplicates(["key"])
    every = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(found.schema["spans"].dataType))))
    return found.join(held, "key", "left").select("key", every.alias("spans"))


def sanitise(docs: DataFrame, text: str = "text", support: int = 3) -> DataFrame:
    """All rows of ``docs`` with personal data replaced by its kind, and revealing words removed or generalised.

    Texts without personal data stay as they are; so do null and empty ones.  Where spans overlap, their
    marks stand side by side.
    """
    key, spans = free_names(docs, "key", "spans")
    found = personal_data(docs, text, support).select(F.col("key").alias(key), F.col("spans").alias(spans))

    def mark(s: Column) -> Column:
        general = F.when(s["value"].rlike("[0-9]"), "[NUMBER]").when(s["value"].rlike("^\\p{Lu}"), "[NAME]").otherwise("[WORD]")
        named = F.element_at(F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS]), s["nth"] + 1)
        return F.when(s["nth"] == KINDS.index("generalised"), general).otherwise(named)

    def masked(s: Column) -> Column:
        def parts(done: Column) -> Column:
            def part(x: Column, i: Column) -> Column:
                kept = F.substring(F.col(text), F.get(done, i) + 1, F.greatest(x["start"] - F.get(done, i), F.lit(0)))
                return F.concat(kept, mark(x))

            return F.array_join(F.transform(s, part), "")

        ends = F.transform(s, lambda x: x["end"])
        rest = F.substring(F.col(text), F.array_max(ends) + 1, F.length(F.col(text)))
        return F.concat(let(running(ends, F.lit(0), lambda a, b: F.greatest(a, b)), parts), rest)

    joined = docs.withColumn(key, text_key(docs[text])).join(found, key, "left")
    return joined.withColumn(text, F.when(F.col(spans).isNull(), F.col(text)).otherwise(masked(F.col(spans)))).select(*docs.columns)


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["nth"] + 1), s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, and of the words that reveal it."""
    docs = read_table(spark, folder, "documents")
    found = personal_data(docs)
    joined = docs.select("doc_id", text_key(docs["text"]).alias("key")).join(found, "key", "left")
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    kinds = F.transform(spans, lambda s: s["nth"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    base = F.filter(spans, lambda s: s["nth"] < len(PATTERNS))
    return joined.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(spans).alias("spans"))
