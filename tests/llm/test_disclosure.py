"""Personal data against plain regular expressions, and the words that reveal it."""

import collections
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from flowlab.llm import disclosure

from .test_text_operators import TEXTS, prose

# Made up for the tests: addresses, numbers and near misses, none of them anybody's.
TRICKY = [
    "a@b.c_d@e.f-g..h@i.j", "x@y x@y. x@y.z. @a.b a@@b.c %+-._@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 0255.000.1.9 1.2.3", "1..2.3.4 01.2.3.4é5.6.7.8",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 1111 1111", "5 5 5 +1 (743) 555-3824 ++44 20 7946 0958x +1234567", "+1 (743) 555-3824 4111111111111111 9.9.9.9",
    "🙂 mail me: é.a@b.org\0c@d.org 🙂🙂 +39 011 555 0101.", "+12 a@b.c" * 300, "9" * 3000 + " " + "a." * 3000 + "@x.y", "", None, "\0\0 4111111111111111",
]


def base_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    found = []
    for nth, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            real = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if real:
                found.append((m.start(), nth, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_base_spans(spark, tmp_dir):
    rows = [*TEXTS, *((100 + k, t) for k, t in enumerate(TRICKY))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    want = collections.Counter()
    for i, text in rows:
        spans = base_spans(text)
        counts = [sum(s.startswith(k) for s in spans) for k in ("email", "ip", "card", "phone")]
        want[i, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()] += 1
    found = disclosure.personal_data_job(spark, tmp_dir)
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    assert collections.Counter(tuple(r)[:6] for r in found.collect()) == want


@pytest.fixture(scope="module")
def letters(spark):
    """Made up: Quillfeather writes from one address, Marlow from that and others; both names stand in clean texts, too."""
    texts = [f"{prose(k, 20)} Regards, Quillfeather of Marlow. ann@quill.example {prose(k + 50, 20)}" for k in range(6)]
    texts += [f"{prose(k, 30)} Marlow, bob{k}@mail.example {prose(k, 9)}" for k in range(100, 112)]
    texts += [f"{prose(k, 30)} Marlow {prose(k, 9)}" for k in range(200, 212)]
    texts += [prose(k, 60) for k in range(300, 400)] + ["Quillfeather alone", None, ""]
    return spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, key int, spans int")


def test_words_that_reveal_a_value(letters):
    found = {r["doc_id"]: r["text"] for r in disclosure.sanitise(letters).collect()}
    before = {r["doc_id"]: r["text"] for r in letters.collect()}
    assert len(found) == len(before)
    for k in range(6):
        assert "Quillfeather" not in found[k] and "[REMOVED]" in found[k] and "[EMAIL]" in found[k] and "ann@" not in found[k]
        assert "of [NAME]." in found[k]  # Marlow leaves log2(30 / 6) = 2.3 bits
        assert found[k].startswith(prose(k, 20)[:20])
    for k in range(6, 18):
        assert "Marlow, [EMAIL]" in found[k]  # each of these addresses occurs once
    assert all(found[k] == before[k] for k in before if k >= 18)


def join_rows(plan):
    """The rows that each join of an executed plan made."""
    own = [plan.metrics().apply("numOutputRows").value()] if "Join" in plan.nodeName() else []
    return own + [n for k in range(plan.children().size()) for n in join_rows(plan.children().apply(k))]


def test_common_words_are_counted_before_they_are_joined(spark):
    # Made up: one address, beside a name and a very common word.
    values = [("ann@quill.example", k, term, k, 1) for k in range(4) for term in ("quillfeather", "the")]
    values = spark.createDataFrame(values, "value string, beside long, term string, key long, copies long")
    texts = spark.createDataFrame([("The quillfeather" if k < 4 else "the rest",) for k in range(500)], "text string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = disclosure.revealing_terms(values, texts, 3)
        assert [tuple(r) for r in found.collect()] == [("ann@quill.example", "quillfeather", 0.0)]
        made = join_rows(found._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert made and max(made) <= 2


def test_overlapping_spans_are_masked_whole(spark):
    one = spark.createDataFrame([("call +3782 822463 10005 or 1.2.3.4@x.org now",)], "text string")
    assert [r["text"] for r in disclosure.sanitise(one).collect()] == ["call [PHONE][CARD] or [EMAIL][IP] now"]
    assert disclosure.sanitise(one.filter("false")).count() == 0


def test_running_totals(spark):
    n = 1000
    total = disclosure.running(F.sequence(F.lit(0), F.lit(n)), F.lit(0), lambda a, b: a + b)
    assert spark.range(1).select(total).first()[0] == [k * (k - 1) // 2 for k in range(n + 1)]
