"""Personal data in texts: labelling functions, their reliabilities, and a classifier.

Well-formed addresses and numbers are always found.  Looser forms (addresses with
the signs spelled out, phone numbers without a country code, card numbers with a
wrong digit, and strings that may be passwords or access keys) are candidates only,
unless they overlap something well formed.  Three labelers vote on every candidate: the
form itself, a list of known beginnings and endings, and the words before it.  No votes
are checked by hand; expectation-maximisation finds how far each labeler can be
trusted from how often they agree, and a logistic regression learns the result
from the candidate's make-up and the word before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellhour.llm.staging import read_table, staged

# Kinds with a well-formed pattern, and those of which only candidates are found.
WELL_FORMED = ("email", "ip", "card", "phone")
KINDS = (*WELL_FORMED, "secret")
# Probability from which a candidate counts as personal data.
ACCEPTED = 0.5
# Characters before a candidate in which the context labeler looks.
CONTEXT_CHARS = 40
EM_ROUNDS = 50

# Matches start where no earlier one could and never give back characters, so long
# runs are read once.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE_FORMS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?<!\+[0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    # At least 16 characters with a letter and a digit among them.
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[0-9_+/=-]*+[A-Za-z])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{16,}+",
}
# What a text must hold for its kind's form to match at all; cheap to look for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}
LOOSE_HINTS = {"email": r"[\[(]at[\])]", "phone": r"[0-9]{3}[ .-][0-9]{4}", "secret": r"[A-Za-z0-9_+/=-]{16}"}

# Common top-level domains, long runs of hexadecimal digits or of letters and digits, first digits of card issuers, and toll-free or fictional area codes.
KNOWN_ENDINGS = {"email": r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)[\])]?$", "secret": r"^(?:[0-9a-fA-F]{32,}|[A-Za-z0-9+/]{20,}=*)$"}
KNOWN_STARTS = {"ip": r"^(?!0|10\.|127\.|192\.168\.|22[4-9]|2[3-5][0-9])", "card": r"^(?:4|5[1-5]|3[47]|6011|65)", "phone": r"^\+?[ (]*[1-9]"}
# Words that speak for or against personal data when they stand just before it.
SPEAKS_FOR = r"(?i)\b(?:call|phone|tel|mobile|fax|mail|contact|write|card|visa|pay|account|address|server|host|from)\b"
SPEAKS_AGAINST = r"(?i)\b(?:version|isbn|issn|order|invoice|section|serial|id|number|no)\b"
# Names to which a password or key is assigned, and those of public strings that look alike.
SECRET_NAMES = r"(?i)(?:token|secret|passw(?:or)?d|passphrase|credentials?|(?:api|access|private|auth|secret)[ _-]?key)[\"']?\s*(?:[:=]|is)\s*[\"']?$"
PUBLIC_NAMES = r"(?i)(?:commit|sha-?[0-9]*|md5|hash|checksum|digest|revision|uuid|file|path|url|id)[\"']?\s*(?:[:=]|is)?\s*[\"']?$|[./@\\]$"


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Matches from left to right as structs of start, end and the text before and in them.

    The pieces between matches and the matches themselves alternate, so running
    sums of their lengths give the places.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"))
    empty = F.array().cast("array<struct<start:int,end:int,before:string,hit:string>>")

    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        before = F.right(piece["gap"], F.lit(CONTEXT_CHARS))
        found = F.struct(start.alias("start"), end.alias("end"), before.alias("before"), piece["hit"].alias("hit"))
        # The last piece has no match after it.
        return F.when(piece["hit"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))
        )

    first = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    return F.when(F.rlike(text, F.lit(hint)), F.aggregate(pieces, first, place)["found"]).otherwise(empty)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_check(kind: str, hit: Column) -> Column:
    """Whether a match is well formed beyond its pattern."""
    if kind == "ip":
        return F.rlike(hit, F.lit(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"))
    if kind == "card":
        return F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


# What the classifier sees of a candidate, each with its number of values.
WORD_GROUPS = 32
FEATURES = {
    "kind": len(KINDS), "loose": 2, "form": 3, "listed": 3, "context": 3,
    "length": 10, "digits": 5, "variety": 7, "sign": 4, "word": WORD_GROUPS,
}
VOTES = ("form", "listed", "context")


def _feature_values(kind: str, strict: bool, votes: dict[str, Column], m: Column) -> Column:
    """The features of a match as numbers that are unique over all features."""
    hit, before = m["hit"], m["before"]

    def size_class(n: Column, feature: str) -> Column:
        return F.least(F.floor(F.log2(F.greatest(n, F.lit(1)))), F.lit(FEATURES[feature] - 1))

    word = F.lower(F.regexp_extract(before, r"(\p{L}++)\P{L}*+$", 1))
    values = {
        "kind": F.lit(KINDS.index(kind)),
        "loose": F.lit(0 if strict else 1),
        **{name: vote + 1 for name, vote in votes.items()},
        "length": size_class(F.length(hit), "length"),
        "digits": F.floor(4 * F.length(_digits(hit)) / F.length(hit)),
        "variety": size_class(F.size(F.array_distinct(F.split(hit, ""))), "variety"),
        # What stands just before it: an assignment or quote, another sign, white space, or nothing.
        "sign": F.when(before == "", 0).when(F.rlike(before, F.lit(r"[:=\"']\s*$")), 1).when(F.rlike(before, F.lit(r"\s$")), 2).otherwise(3),
        "word": F.pmod(F.xxhash64(word), F.lit(WORD_GROUPS)),
    }
    numbers, first = [], 0
    for name, count in FEATURES.items():
        numbers.append((values[name] + first).cast("int"))
        first += count
    return F.array(*numbers)


def _candidates(text: Column, kind: str) -> Column:
    """All matches of a kind, with their votes and whether they are certain."""

    def judged(found: Column, strict: bool) -> Column:
        def judge(m: Column) -> Column:
            sound = passes_check(kind, m["hit"]) if strict else F.lit(False)
            known = KNOWN_ENDINGS.get(kind) or KNOWN_STARTS[kind]
            listed = F.rlike(m["hit"], F.lit(known))
            words = (SECRET_NAMES, PUBLIC_NAMES) if kind == "secret" else (SPEAKS_FOR, SPEAKS_AGAINST)
            votes = {
                "form": _vote(sound, F.lit(strict)),
                "listed": _vote(listed, ~listed),
                "context": _vote(*[F.rlike(m["before"], F.lit(w)) for w in words]),
            }
            return F.struct(
                m["start"].alias("start"), m["end"].alias("end"), sound.alias("certain"), F.lit(kind).alias("kind"),
                *[vote.alias(name) for name, vote in votes.items()], _feature_values(kind, strict, votes, m).alias("features"),
            )

        return F.transform(found, judge)

    forms = [(FORMS, HINTS, True), (LOOSE_FORMS, LOOSE_HINTS, False)]
    return F.concat(*[judged(_matches(text, f[kind], hints[kind]), strict) for f, hints, strict in forms if kind in f])


def _apart(found: Column) -> Column:
    """Certain matches, and the candidates that overlap none of them."""

    def kept(certain: Column, c: Column) -> Column:
        return c["certain"] | ~F.exists(certain, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))

    # Bound as an element, the certain matches are picked once for all candidates.
    certain = F.array(F.filter(found, lambda c: c["certain"]))
    return F.flatten(F.transform(certain, lambda sure: F.filter(found, lambda c: kept(sure, c))))


def estimate_reliabilities(votes: Iterable[tuple[tuple[int, ...], float]], rounds: int = EM_ROUNDS) -> list[float]:
    """Probability of personal data for every pattern of votes, by expectation-maximisation.

    ``votes`` lists the patterns (one vote of 1, 0 or -1 per labeler; 0 abstains) with
    their counts.  Starting from the majority, it alternates between how likely each
    labeler casts each vote in either class and how likely each pattern is of
    either class.  Counts are smoothed, so few candidates give careful estimates.
    """
    patterns = list(votes)
    belief = [0.5 + 0.4 * sum(v) / max(1, len(v)) for v, _ in patterns]
    for _ in range(rounds):
        total = [sum((b if c else 1 - b) * n for b, (_, n) in zip(belief, patterns)) for c in (0, 1)]
        share: list[dict[tuple[int, int], float]] = [{}, {}]
        for c in (0, 1):
            for b, (pattern, n) in zip(belief, patterns):
                for labeler, vote in enumerate(pattern):
                    share[c][labeler, vote] = share[c].get((labeler, vote), 0.0) + (b if c else 1 - b) * n
        belief = []
        for pattern, _ in patterns:
            likely = [total[c] + 1.0 for c in (0, 1)]
            for labeler, vote in enumerate(pattern):
                for c in (0, 1):
                    likely[c] *= (share[c][labeler, vote] + 1.0) / (total[c] + 3.0)
            belief.append(likely[1] / (likely[0] + likely[1]))
    return belief


def fit_classifier(candidates: DataFrame) -> tuple[float, list[float]]:
    """Intercept and weight of every feature value, learned from the votes on all candidates.

    ``candidates`` holds the votes and ``features``.  Equal candidates are counted first,
    so the classifier sees each combination once.  It learns from both classes, weighted
    by the beliefs that the votes lead to.
    """
    size = sum(FEATURES.values())
    counted = staged(candidates.groupBy(*VOTES, "features").agg(F.count("*").alias("n")), "candidate-counts")
    # At most one row for each of the 27 patterns of votes.
    patterns = [(tuple(r[:3]), r["n"]) for r in counted.groupBy(*VOTES).agg(F.sum("n").alias("n")).orderBy(*VOTES).collect()]
    if not patterns:
        return 0.0, [0.0] * size
    beliefs = [(*votes, b) for (votes, _), b in zip(patterns, estimate_reliabilities(patterns))]
    believed = candidates.sparkSession.createDataFrame(beliefs, "form int, listed int, context int, belief double")
    classes = F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("belief")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("belief"))).alias("weight")),
    )
    present = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.array_contains("features", i).cast("double"))
    rows = counted.join(F.broadcast(believed), list(VOTES)).select(array_to_vector(present).alias("features"), F.inline(classes))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30).fit(rows)
    return model.intercept, model.coefficients.toArray().tolist()


def personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Only ``doc_id`` and ``text`` are read.  Returns ``doc_id``, ``certain`` and
    ``spans``: arrays of structs ``kind``, ``start`` and ``end`` (code points, end
    exclusive), ordered by kind as in ``KINDS`` and then by start.  ``certain`` holds the
    well-formed matches, ``spans`` also the candidates that the classifier accepts.
    Null and empty texts have no spans; repeated rows are returned as often as they
    come.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("body"))
    marked = staged(
        rows.select("doc_id", *[_candidates(F.col("body"), k).alias(k) for k in KINDS]).select(
            "doc_id", _apart(F.concat(*KINDS)).alias("found")
        ),
        "candidates",
    )
    intercept, weights = fit_classifier(marked.select(F.inline("found")).select(*VOTES, "features"))
    weight = F.array(*map(F.lit, weights))
    least_odds = math.log(ACCEPTED / (1 - ACCEPTED))

    def sure(c: Column) -> Column:
        return c["certain"]

    def taken(c: Column) -> Column:
        odds = F.aggregate(c["features"], F.lit(intercept), lambda total, f: total + F.get(weight, f))
        return c["certain"] | (odds > least_odds)

    def placed(found: Column) -> Column:
        order = F.array(*map(F.lit, KINDS))

        def sortable(c: Column) -> Column:
            return F.struct(F.array_position(order, c["kind"]).alias("place"), *[c[n].alias(n) for n in ("start", "end", "kind")])

        ordered = F.array_sort(F.array_distinct(F.transform(found, sortable)))
        return F.transform(ordered, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))

    return marked.select("doc_id", placed(F.filter("found", sure)).alias("certain"), placed(F.filter("found", taken)).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of well-formed personal data per document, their digest, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = map(count, WELL_FORMED)
    return found.select("doc_id", *counts, F.sha2(_listed("certain"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
