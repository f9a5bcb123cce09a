"""Finding personal data in documents without hand-labelled examples.

Exact forms of addresses and numbers always count. Looser candidates are put
to a vote: one labeler looks at the form, one at lists of known values, one at
the words before the candidate. How far each labeler can be trusted follows
from where they agree, by expectation-maximisation over all documents; a
classifier trained on the resulting labels decides about each candidate. It also sees how the candidate is written
and what stands around it, so it can tell candidates apart that got the same votes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import let, materialise, spans_of
from barsmith.llm.secrets import guarded, labelled

KINDS = ["email", "ip", "card", "phone", "id", "local_phone", "account", "handle"]
LOCAL = r"[A-Za-z0-9._%+-]"
# A search inside a run of address characters would only repeat what its start has tried.
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Looser forms: identity numbers, phone numbers without a country, bank accounts, names of accounts on a service.
LOOSE = {
    "id": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "local_phone": r"\(?\b[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}\b",
    "account": r"\b[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\b",
    "handle": r"(?<![\w.@])@[A-Za-z][A-Za-z0-9_]{2,29}\b",
}
# Countries whose bank account numbers start with their code; area codes that are in use nowhere are left out.
ACCOUNT_COUNTRIES = (
    "AD AE AL AT AZ BA BE BG BH BI BR BY CH CR CY CZ DE DJ DK DO EE EG ES FI FK FO FR GB GE GI GL GR GT HN HR HU IE IL IQ IS IT JO KW KZ "
    "LB LC LI LT LU LV LY MC MD ME MK MN MR MT MU NI NL NO OM PK PL PS PT QA RO RS RU SA SC SD SE SI SK SM SO ST SV TL TN TR UA VA VG XK YE").split()
# Numbers that were printed in advertisements and forms, and words that follow an @ in code, style sheets and group chats.
KNOWN_NOT_PERSONAL = {"id": ["078-05-1120", "219-09-9999", "123-45-6789"],
                      "handle": ["@author", "@channel", "@everyone", "@here", "@import", "@media", "@override", "@param", "@property", "@return", "@see", "@test"]}
CUES = r"(?i)(?:phone|call|tel|mobile|fax|contact|ssn|social security|iban|account|twitter|instagram|mail|ip|card)\W{0,3}(?:\w+\W{1,3})?$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds: from the right, every second digit counts double."""
    def add(total: Column, digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (1 + i % 2)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    numbered = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.alias("d"), i.alias("i")))
    return F.aggregate(numbered, F.lit(0), lambda total, x: add(total, x["d"], x["i"])) % 10 == 0


def exact_forms(text: Column) -> Column:
    """Spans of mail addresses, IPv4 addresses, card numbers and international phone numbers."""
    size = lambda x: F.length(_digits(x["value"]))
    ips = F.filter(spans_of(text, IP), lambda x: x["value"].rlike(rf"^(?:{IP_PART}\.){{3}}{IP_PART}$"))
    cards = F.filter(spans_of(text, CARD), lambda x: size(x).between(14, 19) & passes_luhn(_digits(x["value"])))
    phones = F.filter(spans_of(text, PHONE), lambda x: size(x).between(10, 15))
    return F.concat(
        guarded(text, "@", labelled(spans_of(text, EMAIL), "email", KINDS)), guarded(text, r"[0-9]\.[0-9]", labelled(ips, "ip", KINDS)),
        guarded(text, CARD, labelled(cards, "card", KINDS)), guarded(text, r"\+[0-9]", labelled(phones, "phone", KINDS)))


def signs(value: Column, before: Column, after: Column) -> Column:
    """How a candidate is written and what stands next to it, as a few names such as ``after:space``."""
    def beside(edge: Column) -> Column:
        return F.when(edge == "", "end").when(edge.rlike(r"\s"), "space").when(edge.rlike(r"[.,;:!?()]"), "stop").otherwise("other")

    written = F.when(value.contains("."), "dots").when(value.contains("-"), "dashes").otherwise("plain")
    around = F.concat_ws(" | ", before, after)
    return F.array(F.concat(F.lit("before:"), beside(F.right(before, F.lit(1)))), F.concat(F.lit("after:"), beside(F.left(after, F.lit(1)))),
                   F.concat(F.lit("written:"), written), F.concat(F.lit("numbers:"), around.rlike("[0-9]{2}").cast("string")),
                   F.concat(F.lit("name:"), around.rlike(r"\b\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+\b").cast("string")))


def _candidates(text: Column, known: Column) -> Column:
    """Loose candidates that no ``known`` span touches, with the votes of the labelers: 1, 0 or -1 for none."""
    def votes(kind: str, x: Column) -> Column:
        value, digits = x["value"], _digits(x["value"])
        before = F.substring(text, F.greatest(x["start"] - 39, F.lit(1)), F.least(x["start"], F.lit(40)))
        form = {"id": ~digits.rlike("^(?:000|666|9)") & ~digits.rlike("^...00"), "local_phone": digits.rlike("^[2-9]..[2-9]"),
                "account": F.length(value).between(15, 34), "handle": value.rlike("[a-z]")}[kind]
        after = F.substring(text, x["end"] + 1, F.lit(20))
        known_value = {"account": F.when(F.substring(value, 1, 2).isin(ACCOUNT_COUNTRIES), 1).otherwise(0),
                       "local_phone": F.when(F.substring(digits, 1, 3).isin("800", "888", "877", "866", "900"), 0).otherwise(-1)}
        known_value |= {k: F.when(F.lower(value).isin(known), 0).otherwise(-1) for k, known in KNOWN_NOT_PERSONAL.items()}
        return F.struct(F.lit(kind).alias("kind"), F.when(form, 1).otherwise(0).alias("form"),
                        known_value[kind].alias("listed"), F.when(before.rlike(CUES), 1).otherwise(0).alias("context"),
                        signs(value, before, after).alias("signs"))

    empty = F.array().cast("array<struct<start:int,end:int,votes:struct<kind:string,form:int,listed:int,context:int,signs:array<string>>>>")
    found = []
    for kind, pattern in LOOSE.items():
        free = F.filter(spans_of(text, pattern), lambda x: ~F.exists(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
        voted = F.transform(free, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), votes(kind, x).alias("votes")))
        found.append(F.when(text.rlike(pattern), voted).otherwise(empty))
    return F.concat(*found)


VOTES = ["form", "listed", "context"]


def estimate_labels(patterns: list[dict], rounds: int = 100) -> list[float]:
    """For each voting pattern with its count ``n``, the probability that its candidates are personal data.

    Each labeler says yes to true and to false candidates with two unknown rates; both and the
    share of true candidates are estimated in turn with the labels. A labeler that gives no vote is skipped.
    """
    share, yes = 0.5, {v: (0.8, 0.2) for v in VOTES}
    labels = [0.5] * len(patterns)
    for _ in range(rounds):
        for k, p in enumerate(patterns):
            true, false = share, 1 - share
            for v in VOTES:
                if p[v] >= 0:
                    true *= yes[v][0] if p[v] else 1 - yes[v][0]
                    false *= yes[v][1] if p[v] else 1 - yes[v][1]
            labels[k] = true / (true + false)
        total = sum(p["n"] for p in patterns)
        share = (1 + sum(p["n"] * q for p, q in zip(patterns, labels))) / (2 + total)
        for v in VOTES:
            voted = [(p["n"], p[v], q) for p, q in zip(patterns, labels) if p[v] >= 0]
            # One candidate each way in advance keeps the rates off 0 and 1, and better than chance.
            yes[v] = ((4 + sum(n * x * q for n, x, q in voted)) / (5 + sum(n * q for n, _, q in voted)),
                      (1 + sum(n * x * (1 - q) for n, x, q in voted)) / (5 + sum(n * (1 - q) for n, _, q in voted)))
    return labels


def features(p: dict) -> dict[str, float]:
    names = ["bias", f"kind:{p['kind']}", *(f"{v}:{p[v]}" for v in VOTES if p[v] >= 0), *p.get("signs", [])]
    return dict.fromkeys(names, 1.0)


def train_classifier(patterns: list[dict], labels: list[float], steps: int = 500, rate: float = 0.5, decay: float = 1e-3) -> dict[str, float]:
    """Weights of a logistic regression on the kind, the votes and the signs, fitted to the estimated labels."""
    names = sorted({f for p in patterns for f in features(p)})
    has = np.array([[f in features(p) for f in names] for p in patterns], dtype=float).reshape(len(patterns), len(names))
    share = np.array([p["n"] for p in patterns]) / max(1, sum(p["n"] for p in patterns))
    weights = np.zeros(len(names))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-has @ weights)) - labels
        weights -= rate * (has.T @ (error * share) + decay * weights)
    return dict(zip(names, weights.tolist()))


def accepted(votes: Column, weights: dict[str, float]) -> Column:
    """The classifier's decision about a candidate; names that have no weight count nothing."""
    if not weights:
        return F.lit(False)
    table = F.create_map(*(F.lit(x) for item in weights.items() for x in item))
    names = F.concat(F.array(F.lit("bias"), *(F.concat(F.lit(f"{v}:"), votes[v].cast("string")) for v in ["kind", *VOTES])), votes["signs"])
    return F.aggregate(names, F.lit(0.0), lambda total, name: total + F.coalesce(F.try_element_at(table, name), F.lit(0.0))) > 0


def find_personal_data(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` as the struct ``doc``, with ``known`` and ``spans``: sorted ``(start, rank, kind, end)``.

    ``known`` has the exact forms, ``spans`` also the candidates that the trained classifier accepts.
    Positions count code points of the whole text. NULL and empty texts have none. ``doc``
    holds the ``carried`` columns, or all.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = let(F.sort_array(exact_forms(text)), lambda known: F.struct(known.alias("known"), _candidates(text, known).alias("loose")))
    scanned = materialise(docs.select(F.struct(*(carried or ["*"])).alias("doc"), found.alias("found")), "personal-data")
    # There are at most a few thousand patterns, however many candidates.
    patterns = [r.asDict() for r in scanned.select(F.explode("found.loose.votes").alias("v")).groupBy(*(f"v.{c}" for c in ["kind", *VOTES, "signs"]))
                .agg(F.count(F.lit(1)).alias("n")).orderBy("kind", *VOTES, "signs").collect()]
    weights = train_classifier(patterns, estimate_labels(patterns))
    added = F.filter("found.loose", lambda x: accepted(x["votes"], weights))
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1
    extra = F.transform(added, lambda x: F.struct(x["start"].alias("start"), rank(x["votes"]["kind"]).alias("rank"), x["votes"]["kind"].alias("kind"), x["end"].alias("end")))
    return scanned.select("doc", "found.known", F.sort_array(F.concat("found.known", extra)).alias("spans"))
