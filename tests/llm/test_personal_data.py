"""Personal data against a plain reading of the rules, on invented rows and the small tables."""

from __future__ import annotations

import hashlib
import random
import re

from cellhour.llm import personal_data
from cellhour.llm.staging import read_table

SCHEMA = "doc_id bigint, text string"
# All addresses and numbers below are made up for these tests.
ODD_TEXTS = [
    None,
    "",
    "write to a.b@mail.example.com_x@c.de or @nobody, a@b, x@y..z",
    "from 1.2.3.4.5.6.7.8 and 999.1.2.3.4, 0001.002.3.255 and 1.2.3",
    "card 4111 1111-1111 1111 5, 4111111111111111, 41111111111111112, 5 4111-1111-1111-1111",
    "call +1 (555) 010-0199, +12, +1 2, +1234567890123456789 or +44 20 7946 0000.",
    "tel 555-010-0123 or mail somebody (at) example (dot) org; ünïcode +1 (555) 010-0199",
    "9" * 30_000 + " " + "a" * 30_000 + "@" + "b." * 30_000 + "c",
]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [
        (kind, m.start(), m.end()) for kind, (pattern, keep) in rules.items() for m in re.finditer(pattern, text or "") if keep(m[0])
    ]


def check(documents):
    texts = [(r["doc_id"], r["text"]) for r in documents.collect()]
    found = {r["doc_id"]: r for r in personal_data.personal_data(documents).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        want = plain_spans(text if text is None or len(text) < 50_000 else "")
        if text is None or len(text) < 50_000:
            assert [tuple(s) for s in found[doc_id]["certain"]] == want, (doc_id, (text or "")[:200])
        assert set(found[doc_id]["certain"]) <= set(found[doc_id]["spans"])


def test_certain_spans_follow_the_rules_on_odd_texts(spark):
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), SCHEMA)
    check(rows)
    long = personal_data.personal_data(rows.where("doc_id = 7")).first()["certain"]
    assert [tuple(s) for s in long] == [("email", 30_001, 30_001 + 30_000 + 1 + 60_000 + 1)]


def test_certain_spans_follow_the_rules_on_the_small_documents(spark, small_dir):
    check(read_table(spark, small_dir, "documents"))


def test_digest_of_spans(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, small_dir, "documents").collect()}
    for row in personal_data.document_personal_data(spark, small_dir).collect():
        spans = plain_spans(texts[row["doc_id"]])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == tuple(
            sum(s[0] == k for s in spans) for k in personal_data.WELL_FORMED
        )


def test_added_spans_are_right_on_labelled_rows(spark):
    """Rows made up for this test: each says whether its marked part is personal data."""
    rng = random.Random(7)
    fill = "the river ran past old mills and quiet gardens while people walked home in rain".split()

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def phone() -> str:
        return f"{rng.randint(200, 999)}-{digits(3)}-{digits(4)}"

    def key() -> str:
        return "a1" + "".join(rng.choices("0123456789abcdef", k=38))

    def name() -> str:
        return "".join(rng.choices("abcdefgh", k=6))

    kinds = [
        (True, "please call ", phone), (True, "mobile ", phone), (True, "write to ", lambda: f"{name()} (at) {name()} (dot) org"),
        (True, 'token = "', key), (True, "password: ", key),
        (False, "order ", phone), (False, "serial number ", phone), (False, "commit ", key), (False, "checksum: ", key),
        (False, "invoice no ", lambda: "9" + digits(15)),
    ]
    texts, want, against = [], set(), set()
    for i in range(600):
        real, before, make = kinds[i % len(kinds)]
        start, part = " ".join(rng.choices(fill, k=8)) + " " + before, make()
        texts.append((i, f"{start}{part} {' '.join(rng.choices(fill, k=5))}. From +1 (555) 010-{digits(4)} or {name()}@example.com"))
        (want if real else against).add((i, len(start), len(start) + len(part)))
    added = set()
    for r in personal_data.personal_data(spark.createDataFrame(texts, SCHEMA)).collect():
        sure = set(r["certain"])
        extra = [s for s in r["spans"] if s not in sure]
        assert not any(s["start"] < c["end"] and c["start"] < s["end"] for s in extra for c in sure)
        added |= {(r["doc_id"], s["start"], s["end"]) for s in extra}
    assert len(added & want) >= 0.9 * len(want)
    assert len(added & want) >= 0.9 * len(added)


def test_an_empty_table_gives_no_rows(spark):
    assert personal_data.personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_reliabilities_follow_agreement():
    # The third labeler votes at random, the others agree with each other.
    votes = [((1, 1, 1), 40), ((1, 1, -1), 40), ((-1, -1, 1), 40), ((-1, -1, -1), 40), ((1, -1, 1), 2), ((-1, 1, -1), 2)]
    belief = personal_data.estimate_reliabilities(votes)
    assert min(belief[:2]) > 0.9 and max(belief[2:4]) < 0.1
