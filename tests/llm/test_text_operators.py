"""The text operators against brute force, on small rows with odd cases."""

import collections
import hashlib
import math
import os
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from flowlab.llm import chat, context_tree, decontaminate, licenses, packing, quality, repeats, secret_scan, simhash, token_counts

WORDS = "the river and a long road of stone lead to old towns with quiet gardens near hills é ñandú 東京".split()
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def prose(seed: int, n: int) -> str:
    pick = np.random.default_rng(seed).integers(0, len(WORDS), n)
    return " ".join(WORDS[i].capitalize() + "." if k % 9 == 8 else WORDS[i] for k, i in enumerate(pick))


PASSAGE = prose(99, 120)
# Made up for the tests: copies, near copies, junk, nulls, a long text, repeated rows and ids.
TEXTS = [
    (1, prose(1, 200)), (2, prose(1, 200)), (3, prose(1, 200) + " end"), (4, prose(2, 90) + "\n" + PASSAGE), (5, PASSAGE + " x " + prose(3, 50)),
    (6, None), (7, ""), (8, " \n\t "), (9, "one"), (10, "WOW!! BUY### NOW!! " * 40), (11, prose(5, 9000)), (11, prose(5, 9000)),
    (None, prose(6, 30)), (None, None), (12, "a" * 3000), (13, "line\nline\nline\n" * 5), (14, 'token = "' + hashlib.sha1(b"x").hexdigest() + '" ' + prose(7, 40)),
]
BENCHMARK = [(1, PASSAGE), (2, "stone lead"), (3, None), (4, "..."), (2, "stone lead"), (5, "Ñandú 東京 RIVER")]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(i, t, "s", 1, 2, 3) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key int, row int, fp int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeats(docs, empty, monkeypatch):
    length, data = 100, [(i, (t or "").encode()) for i, t in TEXTS]
    seen = collections.Counter(b[k : k + length] for _, b in data for k in range(len(b) - length + 1))
    want = collections.Counter()
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        want[i, len(b), np.frombuffer(b, np.uint8)[~gone].tobytes()] += 1
    for most in (20_000, 1):  # sorted in tasks, and grouped by Spark
        monkeypatch.setattr(repeats, "SORTED", most)
        found = repeats.remove_repeats(docs, length).select("doc_id", "n_bytes", "kept")
        assert collections.Counter((r[0], r[1], bytes(r[2])) for r in found.collect()) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_chunks_of_long_texts_repeat_too(monkeypatch, docs):
    monkeypatch.setattr(repeats, "CHUNK", 1000)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs, 100).collect()}
    assert len(found[11]["kept"]) == 0 and found[9]["kept"] == b"one"


def test_a_line_repeated_over_and_over_meets_in_several_tasks(spark, monkeypatch):
    largest = {}

    def measured(df, label):
        largest[label] = max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect() or [{"count": 0}])
        return store(df, label)

    store = repeats.store
    monkeypatch.setattr(repeats, "store", measured)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    # Made up for the test.
    docs = spark.createDataFrame([(1, "a line over and over.\n" * 40_000), (2, "another text")], "doc_id long, text string")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {r["doc_id"]: len(r["kept"]) for r in repeats.remove_repeats(docs).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {1: 0, 2: 12}
    assert 0 < largest["phrases"] < 30_000  # of some 40,000


def brute_print(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    prints = [(i, brute_print(t)) for i, t in TEXTS]
    assert sorted(r["fingerprint"] for r in found) == sorted(f"{p:016x}" for _, p in prints)
    group = {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None}
    assert group[2] == 1 and group[7] == group[8] == 6 and group[11] == 11
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["component_id"] for r in found if r["component_id"] is not None}) + (13 not in group) + 1
    assert simhash.near_duplicates(empty).count() == simhash.keep_one(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_all_close_prints(spark, distance):
    rng = np.random.default_rng(distance)
    prints = {int(x) for x in rng.integers(-(1 << 62), 1 << 62, 12)}
    for p in list(prints):
        for _ in range(5):
            for b in rng.integers(0, 62, 2):
                p ^= 1 << int(b)
            prints.add(p)
    edges = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"), distance).collect()

    def groups(pairs):
        root = {p: p for p in prints}

        def find(x):
            return x if root[x] == x else find(root[x])

        for u, v in pairs:
            root[max(find(u), find(v))] = min(find(u), find(v))
        return {p: find(p) for p in prints}

    ones = lambda x: (x & (1 << 64) - 1).bit_count()
    assert groups(edges) == groups((u, v) for u in prints for v in prints if ones(u ^ v) <= distance)


def test_thresholds_are_unequal_if_that_is_cheaper():
    assert simhash.allocate([[0, 1, 5], [0, 9, 99], [0, 9, 99]], 0 - 1) == [1, -1, -1]
    assert simhash.allocate([[0, 1, 9]] * 3, 0) == [0, 0, 0]


def test_contamination(spark, docs, empty):
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = collections.defaultdict(set)
    for item, text in BENCHMARK:
        w = re.findall(pattern, lower(text))
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[k : k + size])].add(str(item))
    want = collections.Counter()
    for i, text in TEXTS:
        w, hit, items = re.findall(pattern, lower(text)), set(), set()
        for k in range(len(w)):
            for size in {len(x) for x in windows}:
                if found := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    items |= found
        want[i, len(w), len(hit), tuple(sorted(items)), bool(hit)] += 1
    found = decontaminate.contamination(docs, benchmark).collect()
    assert collections.Counter((*r[:3], tuple(r[3]), r[4]) for r in found) == want
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for k, n in want.items() if not k[4])
    assert decontaminate.drop_contaminated(docs, benchmark.filter("false")).count() == len(TEXTS)
    assert decontaminate.contamination(empty, benchmark).count() == 0


def test_quality(docs, empty):
    def measure(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\f\v")]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    found = quality.assess(docs).collect()
    assert collections.Counter((r["doc_id"], *r["measures"][:5]) for r in found) == collections.Counter((i, *measure(t)) for i, t in TEXTS)
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert {1, 4, 5} <= kept and not kept & {6, 7, 8, 9, 10, 12, 13}
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(empty).count() == 0


# Made up for the tests: plain sentences in other scripts.
OTHER_SCRIPTS = [
    "Утром мы вышли из дома и пошли по старой дороге к реке, где рыбаки уже сушили сети и тихо говорили о погоде, о ценах и о детях.",
    "Το πρωί βγήκαμε από το σπίτι και πήραμε τον παλιό δρόμο για το ποτάμι, όπου οι ψαράδες άπλωναν ήδη τα δίχτυα και μιλούσαν για τον καιρό.",
    "خرجنا في الصباح من البيت وسرنا على الطريق القديم نحو النهر حيث كان الصيادون ينشرون شباكهم ويتحدثون بهدوء عن الطقس وعن الأسعار وعن أولادهم الصغار",
    "सुबह हम घर से निकले और पुरानी सड़क से नदी की ओर गए जहाँ मछुआरे अपने जाल सुखा रहे थे और मौसम के बारे में धीरे धीरे बात कर रहे थे",
]


def test_quality_in_other_scripts(spark, docs):
    junk = ["КУПИ### СЕЙЧАС!! $$$ " * 20, "да да да да " * 20]
    rows = [(100 + i, t) for i, t in enumerate(OTHER_SCRIPTS + junk)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {r["doc_id"] for r in quality.keep_good(both).collect()}
    assert {i for i in kept if i and i >= 100} == {100, 101, 102, 103}


def test_results_replace_columns_of_their_names(docs):
    clashing = docs.selectExpr("doc_id", "text", "1 measures", "2 votes", "3 kept", "4 piece", "5 length", "6 task", "7 nth")
    found = quality.assess(clashing)
    assert found.columns == ["doc_id", "piece", "length", "task", "nth", "measures", "votes", "quality", "kept"]
    assert found.count() == len(TEXTS) and quality.keep_good(clashing).columns == clashing.columns
    packed = packing.pack(clashing, os.path.join(TOKENIZERS, "word_bpe_49k.json"), 128)
    assert packed.columns[:6] == ["doc_id", "measures", "votes", "kept", "task", "nth"]
    assert packed.filter("piece = 0 and task = 6 and nth = 7").count() == len(TEXTS)


def test_quality_recovers_labels(spark):
    """Votes of rules with known accuracies: the better rule gets the higher one."""
    rng = np.random.default_rng(1)
    good = rng.random(3000) < 0.7
    votes = [np.where(rng.random(3000) < a, 1, -1) * np.where(good, 1, -1) for a in (0.95, 0.9, 0.7)]
    rows = [(tuple(int(x) for x in v),) for v in zip(*votes)]
    model = quality.fit_votes(spark.createDataFrame(rows, "votes struct<a: int, b: int, c: int>"))
    assert abs(model.prior - 0.7) < 0.05
    assert all(abs(model.accuracy[r] - a) < 0.05 for r, a in (("a", 0.95), ("b", 0.9), ("c", 0.7)))


def test_token_counts(docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    want = collections.Counter((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in TEXTS)
    found = token_counts.token_counts(docs.select("doc_id", "text"), path, limit=100)
    assert bag(found.select("doc_id", "n_bytes", "n_tokens")) == want
    assert found.filter("over_limit <> (n_tokens > 100)").count() == 0
    counter = token_counts.PieceCounter(path)
    for text in ("  two  spaces ", "</s><s> \x00 ﬁ ▁▁a\n\n\nb", "🙂" * 9, "e.g. www.x.com...", "ab" * 5000):
        assert counter.count(text) == len(library.encode(text))
    assert token_counts.token_counts(empty.select("doc_id", "text"), path).count() == 0


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    path, size = os.path.join(TOKENIZERS, "word_bpe_49k.json"), 128
    library = Tokenizer.from_file(path)
    want = collections.Counter()
    for i, text in TEXTS:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), size):
            want[i, k, len(ids[k : k + size]), zlib.crc32(ids[k : k + size].tobytes())] += 1
    found = packing.pack(docs.select("doc_id", "text"), path, size).collect()
    assert collections.Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in found) == want
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [o for o, _ in sorted(own)] == list(ends[:-1]) and ends[-1] <= size
    assert len(sequences) <= math.ceil(sum(r["length"] for r in found) / size) + 1
    encoder = packing.WordEncoder(path)
    for text in ("ΣΑΣ İstanbul ﬁ", "éa <|endoftext|> x<|startoftext|>y", "a b\x1cd\x85e", "it's THE 'S ok...", "ªº ǅ Ⅳ 12 ñÑ", "Å a.b., ..,"):
        assert encoder.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert packing.pack(empty.select("doc_id", "text"), path).count() == 0


def test_fullest_combination():
    assert packing.fullest({7: 1, 6: 1, 4: 2, 3: 1}, 10) == [7, 3]
    assert packing.fullest({6: 2, 5: 1}, 10) == [6]
    assert packing.fullest({5: 1, 2: 9}, 10) == [5, 2, 2]


def test_chat_round_trip(spark):
    # Made up for the tests: texts that hold chat marks and escapes themselves.
    texts = ["plain", "", None, "</s>[INST] ok [/INST]", "<\\s> <\\/s> <\\\\/s>", "a <", "\n<s>x\n</s>\\", "<<SYS>> <</SYS>>"]
    rows = [(1, k, role, t) for k, t in enumerate(texts) for role in ("user", "assistant")] + [(None, None, None, None), (2, 0, "a\n%<s>", "x")]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in turns.collect():
        assert [t[:2] for t in chat.parse(r["formatted"])] == [(r["role"] or "", r["text"] or "")]
        assert chat.unescape(r["formatted"][r["loss_begin"] : r["loss_end"]]) == ((r["text"] or "") if r["role"] == "assistant" else "")
    found = {r["conv_id"]: r for r in chat.read_back(turns).collect()}
    ordered = sorted((r for r in rows if r[0] == 1), key=lambda r: r[1:3])
    whole = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in ordered)
    assert found[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    learned = "".join(t or "" for t in texts)
    assert (found[1]["loss_sha256"], found[1]["loss_chars"]) == (hashlib.sha256(learned.encode()).hexdigest(), len(learned))
    assert found[None]["n_turns"] == found[2]["n_turns"] == 1
    with pytest.raises(ValueError):
        chat.parse("<s>user\nno end")


def test_context_tree_is_a_distribution_and_learns(spark, docs, empty):
    text = TEXTS[10][1].encode()[:5000]
    keys, n = np.unique(context_tree.grams(text, 3), return_counts=True)
    counts = dict(zip(keys.tolist(), n.tolist()))
    contexts = {k >> 8 for k in keys[::40].tolist()} | {int.from_bytes(b"xyz")}
    every = {c << 8 | b: 0 for c in contexts for b in range(256)} | counts
    counted = context_tree.in_slices(*(np.array(x) for x in (list(every), list(every.values()))), 4, 3)
    scores = {}
    for r in context_tree.gram_scores(spark.createDataFrame(counted, "slice long, grams binary, n binary"), 3).collect():
        own = context_tree.turned(context_tree.unpack_sorted(r["grams"]), 3).tolist()
        scores |= zip(own, context_tree.unpack_numbers(r["scores"], np.float32).tolist())
    for c in contexts:
        assert sum(10.0 ** scores[c << 8 | b] for b in range(256)) == pytest.approx(1, abs=1e-3)

    out = [i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 10 == 0]
    known, noise = prose(1234, 80), bytes(np.random.default_rng(0).integers(33, 126, 400, np.uint8)).decode()
    rare = "Zq7Xv9Kp3W" * 3  # made up: a word that four of the learned texts hold once each
    learned = [(i, prose(i, 30000) + " Zq7Xv9Kp3WZq7Xv9Kp3W") for i in range(101, 106) if i not in out][:4]
    more = spark.createDataFrame([*learned, *zip(out, (known, noise, rare))], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in context_tree.score_texts(docs.select("doc_id", "text").union(more)).collect()}
    assert found[out[0]] / len(known.encode()) > -0.9 and found[out[1]] / len(noise) < -1.5
    assert found[out[2]] / len(rare) > -0.6
    alone = spark.createDataFrame([(out[0], "ab")], "doc_id long, text string")
    assert context_tree.score_texts(alone).first()["score"] == pytest.approx(16 * math.log10(0.5), abs=1e-3)


def test_word_scores(docs, empty):
    tokens = [(i, [*lower(t).encode().split(), b""]) for i, t in TEXTS]
    out = {i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in TEXTS}
    seen = collections.Counter(w for i, own in tokens if not out[i] for w in own)
    total, kinds = sum(seen.values()), len(seen)
    want = sorted(
        (str(i), out[i], len(own), sum(seen[w] > 0 for w in own), total, round(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own), 4))
        for i, own in tokens
    )
    found = context_tree.score_texts(docs).collect()
    assert sorted((str(r[0]), *r[1:5], round(r[5], 4)) for r in found) == want
    assert context_tree.score_texts(empty).count() == 0


def test_secrets(docs, empty):
    found = {r["value"]: r["secret"] for r in secret_scan.find_secrets(docs).collect()}
    assert found[hashlib.sha1(b"x").hexdigest()] is True
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == len(TEXTS)
    texts = bag(masked.select("doc_id", "text"))
    assert texts[14, 'token = "[SECRET]" ' + prose(7, 40)] == 1
    assert sum((texts & collections.Counter(TEXTS)).values()) == len(TEXTS) - 1
    assert secret_scan.mask_secrets(empty).count() == 0


def test_secrets_inside_words(spark):
    # Keys and passwords are made up for the test.
    key, password = hashlib.sha1(b"y").hexdigest(), "tR4&x#Lq9!vZ"
    texts = [
        '{"token":"%s","user":"bob"}' % key, "see https://host/?token=%s&user=bob now" % key, "key=%s,region=x" % key,
        "clone https://bob:%s@host/path" % "kX93vbQz71Lm", "clone https://bob:%s@host/path" % password,
        'db_password = "%s" # local' % password, '{"user":"bob","password":"%s","port":1}' % password, "PASSWORD=%s\nPORT=1" % password,
        '{"token":"%s","secret":"%s"}' % (key, key[::-1]), 'DB_PASS="%s"' % password, 'password            = "%s"' % password,
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    masked = [r["text"] for r in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()]
    hidden = [key, key[::-1], password, "kX93vbQz71Lm"]
    assert masked == [re.sub("|".join(map(re.escape, hidden)), "[SECRET]", t) for t in texts]
    harmless = ["write to john.smith.the.second2024@example.com", "https://host/a/long/path/to/page-2024/view", 'api: "the old road to the river"']
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(harmless)], "doc_id long, text string")
    assert [r["text"] for r in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()] == harmless


def test_secrets_and_harmless_ids_in_unseen_places(spark):
    # Keys, passwords and ids are made up for the test.
    sha1, sha256, md5 = (hashlib.new(n, b"z").hexdigest() for n in ("sha1", "sha256", "md5"))
    key = "q8ZtW3nLx0PfVb7RyK2mHs5DcJ9gUe4A"
    secrets = [
        ("export GITHUB_TOKEN=%s", key), ("Authorization: Bearer %s", key), ('{"client_secret": "%s"}', key), ("aws_secret_access_key = %s", key + "/x7Qp2+w"),
        ("PGPASSWORD=%s psql", "tR4&x#L"), ('password = "%s"', "tR4&x#L"), ("DB_PASS: %s", "correct-horse-battery-staple9"), ("api-key: '%s'", sha1),
    ]
    harmless = [
        f"commit {sha1}", f"sha256:{sha256}", f"image: shop/app@sha256:{sha256}", f"Subproject commit {sha1}", f"{sha256}  archive.tar.gz",
        f'ETag: "{md5}"', "request id: 3f2b8c1e-9d47-4a60-b1c5-7e8f90a1b2c3 done", f"Merge revision {sha1} into main", "the key: open the old door",
        "password: required", f'"checksum": "{md5}"', "token: string", "api: version 2",
    ]
    texts = [*(t % v for t, v in secrets), *harmless]
    masked = secret_scan.mask_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = [r["text"] for r in masked.orderBy("doc_id").collect()]
    assert found == [*(t % "[SECRET]" for t, _ in secrets), *harmless]


def test_forest_on_held_out_findings(docs):
    words = secret_scan.dictionary(docs, least=1)
    described = secret_scan.describe(secret_scan.made_up_findings(words), words)
    learned, rest = described.filter("hash(value) % 3 <> 0"), described.filter("hash(value) % 3 = 0")
    assembled = secret_scan.VectorAssembler(inputCols=secret_scan.FEATURES, outputCol="features").transform(rest)
    scored = secret_scan.fit_forest(learned).transform(assembled)
    right, n = scored.filter("prediction = label").count(), scored.count()
    assert n > 100 and right >= 0.9 * n


def test_licenses(spark, empty):
    notice = "This work is licensed under the GNU General Public License, version 3"
    rows = [
        (1, f"{PASSAGE}\n{notice}.\n{PASSAGE} {notice.upper()}"),
        (2, "Released under the  MIT\nlicense"), (3, PASSAGE), (4, None), (5, ""), (6, "under the GNU version"),
    ]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    text = dict(rows)
    assert [(r["doc_id"], r["license"], text[r["doc_id"]][r["begin"] : r["end"]]) for r in sorted(found)] == [
        (1, "GPL-3.0", notice), (1, "GPL-3.0", notice.upper()), (2, "MIT", "Released under the  MIT\nlicense"),
    ]
    assert licenses.license_notices(empty.select("doc_id", "text")).count() == 0


GNU_NOTICE = (
    "This %s is free software; you can redistribute it and/or modify it under the terms of the GNU %s Public License as published "
    "by the Free Software Foundation; either version %s of the License, or (at your option) any later version."
)


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Released under the BSD License", []), ("Licensed under the Zlib License", []),
        ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 2. 3 more", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 1", []),
        ("This work is licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
        (GNU_NOTICE % ("program", "General", "2"), ["GPL-2.0"]), (GNU_NOTICE % ("program", "General", "3"), ["GPL-3.0"]),
        (GNU_NOTICE % ("library", "Lesser General", "2.1"), ["LGPL-2.1"]), (GNU_NOTICE % ("program", "Affero General", "3"), ["AGPL-3.0"]),
        ("# SPDX-License-Identifier: MIT", ["MIT"]), ("// SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]), ("SPDX-License-Identifier: Other", []),
        ("under the BSD 3-Clause License", ["BSD-3-Clause"]), ("under the BSD 4-Clause License", []),
        ("This work is licensed under the GNU General Public License v3", ["GPL-3.0"]),
        ("Licensed under the Apache License, Version 1.1", []), ("Licensed under the Apache License, Version 2.0", ["Apache-2.0"]),
        ("Licensed under CC BY 3.0", []), ("Licensed under CC BY-ND 4.0", []), ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ],
)
def test_names_and_versions_tell_licenses_apart(text, names):
    assert [f[0] for f in licenses.LicenseFinder(licenses.TEMPLATES, 0.8).find(f"a b {text}\nc d")] == names


@pytest.mark.parametrize("changed", [("", ""), ("under the", "under the open"), ("under the", "under")])
def test_repeated_notices_are_all_found(changed):
    finder = licenses.LicenseFinder(licenses.TEMPLATES, 0.8)
    for name, template in licenses.TEMPLATES:
        line = re.sub("[{}]", "", template).replace(*changed) if changed[0] else re.sub("[{}]", "", template)
        text = "\n".join([line] * 5)
        want = [(name, k * (len(line) + 1)) for k in range(5)]
        assert [(f[0], f[2]) for f in finder.find(text)] == want, line


def test_many_notices_in_one_text_take_seconds():
    finder, line = licenses.LicenseFinder(licenses.TEMPLATES, 0.8), "Released under the MIT License\n"
    start = time.perf_counter()
    assert [f[2] for f in finder.find(line * 20_000)] == [k * len(line) for k in range(20_000)]
    assert time.perf_counter() - start < 60


def test_patience_alignment():
    a, b = "x the quick brown fox the end".split(), "the quick red fox the end y".split()
    assert [a[i] for i, _ in licenses.align(a, b)] == "the quick fox the end".split()
    assert licenses.align(["a", "b"], ["b", "a"]) in ([(0, 1)], [(1, 0)])
    assert licenses.align([], ["a"]) == []
