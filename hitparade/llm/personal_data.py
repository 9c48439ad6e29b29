"""Personal data in texts: fixed patterns, plus credentials found by labelers that vote.

Addresses, ip numbers, card numbers and phone numbers follow from patterns with
checks. Credentials have no one pattern. Every token mixing letters and digits
is a candidate, and several labelers vote on it: known key formats (pattern),
words such as "password" before it (gazetteer), an assignment before it
(context), how the token is composed. How reliable each labeler is follows from
their agreement alone, by expectation-maximisation over the counts of vote
combinations; the resulting probabilities train a span classifier on the
token's own features, which decides.

Texts are read once and all of it runs as built-in column functions. Only
counts reach the driver: one for each combination of votes and features, at
most ``VOTES ** LABELERS`` times the number of feature values.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm.corpus import read_table
from hitparade.llm.text_columns import let
from hitparade.session import written

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# The patterns start only where a match could start and never step back, so they take linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TOKEN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{12,}+"

KEY_FORMATS = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,}|sk[-_][A-Za-z0-9_-]{16,}|xox[abp]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{30,})$"
CREDENTIAL_WORDS = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "api key", "access key",
                    "credential", "passwort", "contraseña", "mot de passe")
#: Characters before a token that the gazetteer and the context labeler see.
BEFORE = 24
LABELERS = 5
#: Probability from which a candidate counts as a credential.
CERTAIN = 0.5


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """``(start, end, hit)`` of all matches from left to right, in characters; texts without ``hint`` are only searched."""
    def located(hits: Column) -> Column:
        gaps = F.split(text, pattern, -1)  # the text between the matches
        pairs = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), hits.alias("hit"))
        state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string>>").alias("out"))

        def step(a: Column, x: Column) -> Column:
            start = a["at"] + x["gap"]
            end = start + F.length(x["hit"])
            return F.when(x["hit"].isNull(), a).otherwise(F.struct(end.alias("at"), F.array_append(
                a["out"], F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("hit"))).alias("out")))
        return F.aggregate(pairs, state, step, lambda a: a["out"])

    nothing = F.array().cast("array<struct<start:int,end:int,hit:string>>")
    return F.when(text.rlike(hint), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, located(hits)).otherwise(nothing))).otherwise(nothing)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _passes_luhn(number: Column) -> Column:
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    values = F.transform(F.split(F.reverse(number), ""), lambda c, i: F.when(
        i % 2 == 1, F.element_at(doubled, c.cast("int") + 1)).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end")))


def _base_spans(text: Column) -> Column:
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    email = _matches(text, EMAIL, "@")
    ip = F.filter(_matches(text, IP, r"[0-9]\.[0-9]"), lambda x: x["hit"].rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
    card = F.filter(_matches(text, CARD, "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"), lambda x: _passes_luhn(_digits(x["hit"])))
    phone = F.filter(_matches(text, PHONE, r"\+[0-9]"), lambda x: F.length(_digits(x["hit"])).between(10, 15))
    return F.concat(_spans(email, "email"), _spans(ip, "ip"), _spans(card, "card"), _spans(phone, "phone"))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def _candidates(text: Column) -> Column:
    """Each candidate with the votes of all labelers (1 yes, 0 no, -1 none) and its features, as one string each."""
    def judged(x: Column) -> Column:
        hit, n = x["hit"], F.length(x["hit"])
        before = F.lower(F.substring(text, F.greatest(x["start"] - BEFORE, F.lit(0)) + 1, F.least(x["start"], F.lit(BEFORE))))
        digits = F.length(_digits(hit))
        switches = F.regexp_count(hit, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]"))
        votes = [
            _vote(hit.rlike(KEY_FORMATS), F.lit(False)),
            _vote(before.rlike("(?:" + "|".join(CREDENTIAL_WORDS) + ")[^a-z]{0,4}$"), F.lit(False)),
            _vote(before.rlike("[=:][\"' ]?$"), before.rlike(r"[a-z] $")),
            _vote(switches >= 4, switches <= 1),
            _vote(digits.between(n * 0.15, n * 0.85) & (n >= 16), hit.rlike("[/_-]") & (switches <= 2)),
        ]
        features = [F.least(F.floor(n / 8), F.lit(5)), F.least(switches, F.lit(6)), F.floor(digits * 4 / n),
                    hit.rlike("[a-z]").cast("int"), hit.rlike("[A-Z]").cast("int"), hit.rlike("[/_+-]").cast("int"),
                    before.rlike("[=:][\"' ]?$").cast("int")]
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.concat_ws(",", *votes).alias("votes"),
                        F.concat_ws(",", *features).alias("features"))
    return F.transform(_matches(text, TOKEN, "[0-9]"), judged)


def reliabilities(counts: dict[tuple[int, ...], float], turns: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a combination of votes means yes, by expectation-maximisation.

    ``counts`` says how often each combination occurs. Each labeler votes yes, no or not at all with
    probabilities of its own for true and for false candidates; the start is the share of yes votes.
    """
    belief = {v: (1 + 2 * sum(x == 1 for x in v)) / (2 + 2 * sum(x >= 0 for x in v)) for v in counts}
    for _ in range(turns):
        total = [sum(n * (p if side else 1 - p) for (v, n), p in zip(counts.items(), belief.values())) for side in (0, 1)]
        odds = math.log((total[1] + 1) / (total[0] + 1))
        shares: list[dict] = [defaultdict(lambda: 0.0), defaultdict(lambda: 0.0)]
        for v, n in counts.items():
            for k, x in enumerate(v):
                shares[1][k, x] += n * belief[v]
                shares[0][k, x] += n * (1 - belief[v])
        belief = {v: _logistic(odds + sum(
            math.log((shares[1][k, x] + 1) / (total[1] + 3)) - math.log((shares[0][k, x] + 1) / (total[0] + 3))
            for k, x in enumerate(v))) for v in counts}
    return belief


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def train_classifier(candidates: DataFrame) -> tuple[float, dict[tuple[int, str], float]]:
    """Prior log odds, and the log odds each feature value adds, from ``(votes, features)`` of all candidates."""
    rows = candidates.groupBy("votes", "features").count().collect()
    by_vote: dict[tuple[int, ...], float] = defaultdict(float)
    for r in rows:
        by_vote[tuple(map(int, r["votes"].split(",")))] += r["count"]
    belief = reliabilities(dict(by_vote))
    total, seen = [0.0, 0.0], [defaultdict(float), defaultdict(float)]
    for r in rows:
        p = belief[tuple(map(int, r["votes"].split(",")))]
        for side, weight in ((1, p * r["count"]), (0, (1 - p) * r["count"])):
            total[side] += weight
            for k, x in enumerate(r["features"].split(",")):
                seen[side][k, x] += weight
    weights = {key: math.log((seen[1][key] + 0.5) / (total[1] + 2)) - math.log((seen[0][key] + 0.5) / (total[0] + 2))
               for key in {*seen[0], *seen[1]}}
    return math.log((total[1] + 0.5) / (total[0] + 0.5)), weights


def _score(features: Column, prior: float, weights: dict[tuple[int, str], float]) -> Column:
    if not weights:
        return F.lit(prior)
    table = F.create_map(*[F.lit(x) for (k, v), w in sorted(weights.items()) for x in (f"{k}:{v}", w)])
    return F.aggregate(F.transform(F.split(features, ","), lambda v, k: F.element_at(
        table, F.concat_ws(":", k.cast("string"), v))), F.lit(prior), lambda a, x: a + x)


def find_personal_data(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``base_spans`` and ``all_spans``, arrays of ``(start, kind, end)`` in order.

    Positions count characters, the end exclusive; ``kind`` indexes ``KINDS``. ``all_spans`` adds the
    credentials to the base spans; those overlapping a base span are left out. A null or empty text
    has none. Repeated rows are searched alike. With ``keep_text=False`` the text isn't carried along.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumns({"base_spans": F.sort_array(_base_spans(text)), "_tokens": _candidates(text)})
    found = written(found if keep_text else found.drop(text_col), "found-spans")
    prior, weights = train_classifier(found.select(F.explode("_tokens").alias("x")).select("x.votes", "x.features"))
    certain = math.log(CERTAIN / (1 - CERTAIN))
    secrets = F.filter("_tokens", lambda x: (_score(x["features"], prior, weights) > certain) & ~F.exists(
        "base_spans", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return found.withColumn("all_spans", F.sort_array(F.concat("base_spans", _spans(secrets, "secret")))).drop("_tokens")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans leave no character of either."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(a: Column, s: Column) -> Column:
        between = F.substring(text, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.concat(a["out"], between, F.get(names, s["kind"])).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text)))))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every stored document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS[:4]],
                        F.sha2(spans_text(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("all_spans")).alias("spans"))
