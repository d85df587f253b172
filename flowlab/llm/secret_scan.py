"""Finding credentials in texts, with a random forest against false positives.

Candidates are all long runs of key characters, whatever stands around them, whole values right
after an assignment to a name such as ``token``, and passwords in URLs.  Each is described by its length, its changes between letters, digits
and capitals, the share of it that dictionary words cover, its path, and the words around it.
A random forest trained on labelled findings decides which candidates are secrets.

Everything runs as DataFrame expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.common import ascii_lower, broadcast_if_small, free_names, let, store, text_key
from flowlab.session import new_work_dir
from flowlab.sources.tables import read_table

NAMES = "key|token|secret|pass(?![a-oq-vx-z])|pwd|auth|cred|api|bearer|private"
DIGEST_NAMES = "commit|revision|merge|parent|tree|checksum|digest|integrity|hash|sha-?[0-9]|md5|etag|uuid|guid"
# A bare checksum, commit id or UUID.
DIGEST = "^(sha[0-9]+-.*|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"
VALUE = "[A-Za-z0-9+/_.~-]"
RUN_END = "[A-Za-z0-9+/_-]={0,2}"  # a full stop after a key is not part of it; padding is
# Sixteen or more key characters with a digit.  They start only where no run goes on, so long runs are read once.
LONG_RUN = f"(?<!{VALUE})(?=[A-Za-z+/_.~-]*+[0-9])({VALUE}{{15,}}{RUN_END})"
# What follows an assignment to a name: all between quotes, else the word if it ends the assignment, else the
# first run of key characters in it.  Or the password in a URL.
ASSIGNED = (
    f"([=:](?<=(?i:{NAMES})[A-Za-z0-9_-]{{0,64}}\\\\?[\"'`]?\\]?\\s{{0,64}}[=:])[=>]?\\s*+(?:(?i:bearer|basic|token)\\s++)?)"
    "(?:(\\\\?[\"'`])((?:(?!\\2)(?:\\\\.|[^\\\\\\r\\n]))++)(?=\\2)"
    "|([^\\s\"'`=,;(){}\\[\\]<>\\\\]{3,}[^\\s\"'`=,;(){}\\[\\]<>\\\\.:?])(?=[.:?]*+(?:[\\s,;)}\\]]|$))"
    f"|([\"'`]?)({VALUE}{{3,}}{RUN_END}))"
    "|(://[^\\s/:@\"'`<>]*+:)([^\\s/\"'`<>]+)(?=@)"
)
SHORTEST = 4  # characters; masking shorter values would mask ordinary text too
BESIDE = 160  # characters on each side of a value that describe it
MASK = "[SECRET]"
# Every dictionary has these, however few texts there are.
COMMON_WORDS = (
    "account address api application archive cache client cloud code config connection data database default device "
    "document download email example file folder format function group home host image index input install key library "
    "list local login manager message method model module name network node note number object output package page "
    "password path process profile project public query report request resource result script secret server service "
    "session setting source status storage stream string system table target task template test text time token update "
    "upload user value version video view web window"
).split()
LABELLED = 6000  # labelled findings used to fit the forest, at most

FEATURES = [
    "length", "changes", "digits", "capitals", "distinct", "covered",
    "in_path", "test_path", "named", "assigned", "quoted", "prose_after", "password", "digest", "digest_named",
]


def candidates(text: Column) -> Column:
    """An array of (value, word, before, after): all that may be a secret in a whole text.

    ``word`` is the value with its quotes, or the @ after it; ``before`` holds up to two words ahead in the
    same field, ``after`` the next word.
    """

    def marked(pattern: str, kept: str, value: str) -> Column:
        # Texts are cut at the marks, so that every second piece is a value.
        plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\0"), F.lit("\n"))
        return F.split(F.regexp_replace(plain, pattern, f"{kept}\0{value}\0"), "\0")

    def of_pieces(p: Column) -> Column:
        def look(x: Column, i: Column) -> Column:
            left = F.right(F.concat_ws("", F.get(p, i - 3), F.get(p, i - 2), F.get(p, i - 1)), F.lit(BESIDE))
            right = F.substring(F.concat_ws("", F.get(p, i + 1), F.get(p, i + 2), F.get(p, i + 3)), 1, BESIDE)
            return F.when(
                (i % 2 == 1) & (F.length(x) >= SHORTEST),
                F.struct(
                    x.alias("value"),
                    F.concat(F.regexp_extract(left, "[\"'`]$", 0), x, F.regexp_extract(right, "^[\"'`@]", 0)).alias("word"),
                    F.regexp_extract(left, "([^\\s,;&?{}()]*\\s*[^\\s,;&?{}()]*?)\\s*\\\\?[\"'`]?$", 1).alias("before"),
                    F.regexp_extract(right, "^\\S*\\s+(\\S*)", 1).alias("after"),
                ),
            )

        return F.filter(F.transform(p, look), lambda c: c.isNotNull())

    return F.concat(let(marked(LONG_RUN, "", "$1"), of_pieces), let(marked(ASSIGNED, "$1$2$5$7", "$3$4$6$8"), of_pieces))


def dictionary(docs: DataFrame, text: str = "text", least: int = 3) -> DataFrame:
    """(word): runs of at least three letters that ``least`` texts or more use, in lower case, and COMMON_WORDS."""
    words = docs.select(F.explode(F.array_distinct(F.split(ascii_lower(F.coalesce(docs[text], F.lit(""))), "[^a-z]+"))).alias("word"))
    used = words.filter(F.length("word") >= 3).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    common = docs.sparkSession.range(1).select(F.explode(F.array(*[F.lit(w) for w in COMMON_WORDS])).alias("word"))
    return used.select("word").union(common).distinct()


def describe(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Add FEATURES to findings with value, word, before, after and path.  ``words`` is a dictionary."""
    (row,) = free_names(findings, "row")
    findings = store(findings.withColumn(row, F.monotonically_increasing_id()), "findings")
    runs = findings.select(F.col(row).alias("row"), F.explode(F.split(ascii_lower(F.col("value")), "[^a-z]+")).alias("word"))
    covered = runs.filter(F.length("word") >= 3).join(words, "word").groupBy("row").agg(F.sum(F.length("word")).alias("letters"))
    value, n = F.col("value"), F.greatest(F.length("value"), F.lit(1))
    around = ascii_lower(F.concat_ws(" ", "before", "word"))
    number = {
        "length": F.length(value),
        "changes": F.regexp_count(value, F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])")) / n,
        "digits": F.length(F.regexp_replace(value, "[^0-9]+", "")) / n,
        "capitals": F.length(F.regexp_replace(value, "[^A-Z]+", "")) / n,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / n,
        "covered": F.coalesce(F.col("letters"), F.lit(0)) / n,
        "in_path": F.col("word").rlike("://|^[./~]|/.*/|\\.[a-z]{2,4}$|@"),
        "test_path": ascii_lower(F.coalesce("path", F.lit(""))).rlike("test|example|sample|mock|fixture|docs?/"),
        "named": around.rlike(NAMES),
        "assigned": around.rlike("[=:]"),
        "quoted": F.col("word").rlike("[\"'`]"),
        "prose_after": F.col("after").rlike("^[A-Za-z]+[.,]?$"),
        "password": around.rlike("pass(?![a-oq-vx-z])|pwd|://"),
        "digest": value.rlike(DIGEST),
        "digest_named": ascii_lower(F.col("before")).rlike(DIGEST_NAMES),
    }
    joined = findings.join(covered, findings[row] == covered["row"], "left")
    described = joined.select(*[findings[c] for c in findings.columns if c != row], *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(k) for k, c in number.items()])
    return described


def made_up_findings(words: DataFrame, number: int = LABELLED) -> DataFrame:
    """Labelled findings for users who have none of their own: made-up keys, and harmless strings.

    Both are built around dictionary words, from hashes, so that they are the same in every run.
    ``label`` is 1 for secrets.
    """
    hexes, mixed = F.col("hexes"), F.col("mixed")

    def pick(*options: str) -> Column:
        at = F.pmod(F.xxhash64(F.lit("pick"), "word"), F.lit(len(options))) + 1
        return F.element_at(F.array(*[F.lit(o) for o in options]), at.cast("int"))

    word = F.col("word")
    # Stored as columns, so that the expression for all kinds stays short enough to compile.
    parts = {
        "name": pick("token", "api_key", "secret", "password", "AUTH_TOKEN", "key"),
        "digits": F.regexp_replace(hexes, "[a-f]", ""),
        "symbols": F.concat(F.substring(mixed, 1, 4), pick("&", "#", "!", "$"), F.substring(mixed, 5, 5), pick("!", "%", "*", "?"), F.substring(mixed, 10, 2)),
        "uuid": F.concat_ws("-", *[F.substring(hexes, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]),
        "known": F.when(F.xxhash64("word") % 2 == 0, word).otherwise(F.reverse(word)),  # half of them in no dictionary
        "place": F.concat(pick("src/", "test/", "conf/"), word),
    }
    name, digits, symbols, uuid, known, place = map(F.col, parts)
    # (value, what stands before it, quoted, label)
    kinds = [
        (F.substring(hexes, 1, 40), F.concat(name, F.lit(" =")), True, 1),
        (F.substring(hexes, 1, 32), F.concat(name, F.lit(":")), True, 1),
        (F.substring(mixed, 1, 40), F.concat(name, F.lit(" =")), True, 1),
        (F.concat(pick("sk_live_", "ghp_", "xoxb-", "AKIA"), F.substring(mixed, 1, 30)), F.concat(word, F.lit(" "), word), False, 1),
        (F.substring(mixed, 1, 12), F.lit("password ="), True, 1),
        (F.substring(mixed, 1, 36), F.concat(name, F.lit(" =")), False, 1),
        (F.concat(word, F.lit("_"), word, F.lit("_"), F.substring(digits, 1, 4)), F.concat(word, F.lit(" "), word), False, 0),
        (F.concat(F.lit("your-"), word, F.lit("-here")), F.concat(name, F.lit(" =")), True, 0),
        (F.concat(F.lit("/"), word, F.lit("/"), word, F.lit("/v1.2.3/"), word), F.concat(word, F.lit(" in")), False, 0),
        (F.substring(digits, 1, 18), F.concat(word, F.lit(" "), word), False, 0),
        (F.concat(F.lit("2024-05-17T"), F.substring(digits, 1, 6), F.lit("."), word), F.lit("date:"), False, 0),
        (F.concat(word, word, word), F.concat(name, F.lit(" =")), False, 0),
        (symbols, F.lit("password ="), True, 1),
        (symbols, F.concat(name, F.lit("=")), False, 1),
        (F.substring(hexes, 3, 40), F.concat(name, F.lit("=")), False, 1),
        (F.concat(word, F.lit(" "), word, F.lit(" "), word), F.concat(name, F.lit(":")), True, 0),
        (F.substring(hexes, 5, 40), F.concat(F.lit('"'), name, F.lit('":')), True, 1),
        (F.substring(symbols, 2, 6), pick("password =", "DB_PASS=", "pwd:"), True, 1),
        (F.concat_ws("-", known, F.reverse(word), known, F.substring(digits, 1, 1)), pick("password =", "DB_PASS:", "pwd:"), False, 1),
        (F.concat_ws("-", word, word, F.substring(digits, 1, 1)), pick("key =", "api:", "auth:"), False, 0),
        (word, F.concat(name, F.lit(":")), False, 0),
        (F.substring(digits, 1, 5), F.concat(name, F.lit(" =")), False, 0),
        (F.substring(hexes, 7, 40), pick("commit", "parent", "tree", "merge"), False, 0),
        (hexes, pick("sha256:", "digest:", "checksum ="), False, 0),
        (F.substring(hexes, 9, 32), pick("md5:", "etag:", '"hash":'), True, 0),
        (hexes, F.concat(word, F.lit(" "), word), False, 0),
        (uuid, pick("id:", "uuid =", "run"), False, 0),
        (F.concat(F.lit("sha512-"), mixed), F.lit('"integrity":'), True, 0),
    ]
    # The same with an @ behind: passwords in URLs, and mail addresses.
    at_host = [
        (symbols, F.concat(F.lit("https://"), word, F.lit(":")), 1),
        (F.substring(mixed, 1, 14), F.concat(F.lit("https://"), word, F.lit(":")), 1),
        (F.concat(word, F.lit("."), word, F.substring(digits, 1, 4)), F.concat(word, F.lit(" "), word), 0),
    ]
    clinging = [(v, F.concat(F.lit('"'), v, F.lit('"')) if quoted else v, before, label) for v, before, quoted, label in kinds]
    clinging += [(v, F.concat(v, F.lit("@")), before, label) for v, before, label in at_host]
    few = words.orderBy(F.xxhash64("word"), "word").limit(number // len(clinging))  # a bounded sample of the dictionary
    few = few.withColumn("hexes", F.sha2("word", 256))
    few = few.withColumn("mixed", F.regexp_replace(F.base64(F.unhex("hexes")), "=", ""))
    few = store(few.select("*", *[part.alias(k) for k, part in parts.items()]), "made-up")
    made = [
        F.struct(
            value.alias("value"),
            around.alias("word"),
            before.alias("before"),
            word.alias("after"),
            place.alias("path"),
            F.lit(float(label)).alias("label"),
        )
        for value, around, before, label in clinging
    ]
    return few.select(F.explode(F.array(*made)).alias("f")).select("f.*")


def fit_forest(described: DataFrame, label: str = "label", number: int = LABELLED) -> RandomForestClassificationModel:
    """Train on at most ``number`` labelled findings with FEATURES, taken by hash."""
    sample = described.orderBy(F.xxhash64("value", "before"), "value", "before").limit(number)
    forest = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=30, maxDepth=7, seed=7)
    model = forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample))
    # The stored copy holds no training summary, and with it no session.
    path = new_work_dir(described.sparkSession, "secret-forest")
    model.save(path)
    return RandomForestClassificationModel.load(path)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str | None = "source", text: str = "text") -> DataFrame:
    """(key, value, secret) for each different candidate of each text, keyed by ``text_key``.

    ``labelled`` has value, word, before, after, path and label (1 for a secret); without it the
    forest learns from made-up findings.  ``path`` names the column that says where a text lies.
    """
    words = store(dictionary(docs, text), "dictionary")
    labelled = made_up_findings(words) if labelled is None else labelled
    model = fit_forest(describe(labelled, words))
    at = docs[path].cast("string") if path in docs.columns else F.lit(None).cast("string")
    found = docs.select(text_key(docs[text]).alias("key"), at.alias("path"), F.explode(candidates(docs[text])).alias("c"))
    described = describe(found.select("key", "path", "c.*"), words)
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described))
    return scored.groupBy("key", "value").agg((F.max("prediction") > 0).alias("secret"))


def mask_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str | None = "source", text: str = "text") -> DataFrame:
    """All rows of ``docs`` with every secret in ``text`` replaced by ``[SECRET]``.

    Other texts stay as they are, null and empty ones too.
    """
    key, values = free_names(docs, "key", "secrets")
    found = find_secrets(docs, labelled, path, text).filter("secret").groupBy(F.col("key").alias(key))
    found = broadcast_if_small(store(found.agg(F.collect_set("value").alias(values)), "secrets"))
    longest_first = F.array_sort(values, lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(longest_first, docs[text], lambda t, v: F.replace(t, v, F.lit(MASK)))
    joined = docs.withColumn(key, text_key(docs[text])).join(found, key, "left")
    return joined.withColumn(text, F.when(F.col(values).isNull(), F.col(text)).otherwise(masked)).select(*docs.columns)


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in every document, whether it is a secret, and its hash instead of the value."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs)
    keyed = docs.select("doc_id", text_key(docs["text"]).alias("key"))
    return keyed.join(found, "key").select("doc_id", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "secret")
