r"""Personal data in texts: e-mail addresses, IP addresses, payment cards, phone numbers.

Strict patterns give spans that always count.  Wider patterns propose more:
spelled-out addresses, numbers without a country code, cards with a wrong check
digit.  Three labelers vote on every candidate: its form, a gazetteer of known
endings and prefixes, and cue words before it.  Expectation-maximisation
estimates how reliable each labeler is from the votes alone.  The resulting
probabilities train a classifier on what a span looks like: its kind, length
and separators, what stands right before it, and the labelers' votes.  The form
labeler only votes on what a strict pattern matched, so a malformed address
or card counts as such, and a number in another notation is not held against
itself.

Only counts per combination of votes and features, a few thousand rows at most,
are worked on in the estimation.  Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.session import reliable_checkpoint

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats and the check before an address keep matching linear on
# texts of any length; they accept exactly what plain repeats would.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?i)\b[a-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]{1,63}){1,8}",
    "phone": r"(?<![0-9+()-])(?<![0-9]\.)\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9-]|\.[0-9])",
}
# Common endings of addresses, first digits of cards, public networks and area codes.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]\.|2[345]|[3-9][0-9]{2})",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[4-8]|6011|65)",
    "phone": r"^(?:\+(?:1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?0|\(?[2-9][0-9]{2}\)?)",
}
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|login|adresse)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:tel|phone|call|mobile|fax|telefon|téléphone|teléfono)\b",
}
LABELERS = ["form", "known", "cue"]
# What the classifier sees of a span, with the number of values of each.
FEATURES = {"kind": len(KINDS), "known": 2, "cue": 2, "size": 5, "marks": 4, "before": 3}
# How often a labeler is right until the votes tell, and how many spans of average kind back up every rate.
FIRST_GUESS = 0.8
BACKING = 10.0
# The form labeler's vote on a span that only a wide pattern proposes.
NO_VOTE = 2
CUE_REACH = 30
ROUNDS = 12

_SPAN = "struct<start: int, kind: int, end: int, found: string, lead: string>"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Places of the leftmost non-overlapping matches, counted in code points from the gaps between them."""

    def locate(matches: Column) -> Column:
        pairs = F.zip_with(
            matches, F.split(text, F.lit(pattern), -1), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap"))
        )

        def step(done: Column, x: Column) -> Column:
            start = (done["at"] + F.char_length(x["gap"])).cast("int")
            end = (start + F.char_length(x["m"])).cast("int")
            span = F.struct(
                start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["m"].alias("found"),
                F.right(x["gap"], F.lit(CUE_REACH)).alias("lead"),
            )
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        start = F.expr(f"named_struct('at', 0, 'spans', cast(array() as array<{_SPAN}>))")
        return F.aggregate(F.filter(pairs, lambda x: x["m"].isNotNull()), start, step, lambda done: done["spans"])

    matches = F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    return F.transform(matches, lambda m: F.when(F.size(m) > 0, locate(m)).otherwise(none))[0]


def _luhn(digits: Column) -> Column:
    """Does a string of digits pass the Luhn check?"""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + k % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _by_kind(kind: Column, choices: dict[str, Column]) -> Column:
    chosen = F.when(kind == KINDS.index(next(iter(choices))), next(iter(choices.values())))
    for name, value in list(choices.items())[1:]:
        chosen = chosen.when(kind == KINDS.index(name), value)
    return chosen


def _well_formed(span: Column) -> Column:
    found = span["found"]
    digits = F.regexp_replace(found, "[^0-9]", "")
    return _by_kind(span["kind"], {
        "email": F.contains(found, F.lit("@")),
        "ip": found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.char_length(digits).between(14, 19) & _luhn(digits),
        "phone": F.startswith(found, F.lit("+")) & F.char_length(digits).between(10, 15),
    })


def _vote(span: Column, patterns: dict[str, str], of: str) -> Column:
    return _by_kind(span["kind"], {kind: span[of].rlike(pattern) for kind, pattern in patterns.items()})


def _looks(span: Column) -> list[Column]:
    """Length in steps of five characters, separators, and what stands right before the span."""
    found, lead = span["found"], span["lead"]
    marks = F.when(F.contains(found, F.lit("(")), 1).when(F.contains(found, F.lit(" ")), 2).when(found.rlike("[.-]"), 3).otherwise(0)
    before = F.when(lead.rlike(r"[:=#]\s*$"), 1).when(lead.rlike(r"\p{L}[\x20,]*$"), 2).otherwise(0)
    size = F.least(F.char_length(found), F.lit(24)) / 5
    return [size.cast("int").alias("size"), marks.alias("marks"), before.alias("before")]


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): every candidate with its kind, place, votes and looks; ``form`` marks those that always count."""
    text = F.coalesce("text", F.lit(""))
    strict, wide = (F.concat(*[_spans(text, p, KINDS.index(kind)) for kind, p in patterns.items()]) for patterns in (STRICT, WIDE))

    def judged(spans: str, form: Callable[[Column], Column]) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), form(s).alias("form"),
                _vote(s, GAZETTEER, "found").cast("int").alias("known"), _vote(s, CUES, "lead").cast("int").alias("cue"), *_looks(s),
            ),
        )

    return docs.select("doc_id", strict.alias("strict"), wide.alias("wide")).select(
        "doc_id",
        F.concat(judged("strict", lambda s: _well_formed(s).cast("int")), judged("wide", lambda s: F.lit(NO_VOTE))).alias("spans"),
    )


@dataclass
class SpanClassifier:
    """Log-odds of being personal data: a base value and one for each value of each feature."""

    base: float
    weights: dict[str, list[float]]

    def log_odds(self, span: Column) -> Column:
        total = F.lit(self.base)
        for feature, values in self.weights.items():
            total = total + F.element_at(F.array(*map(F.lit, values)), span[feature] + 1)
        return total


def fit_classifier(found: DataFrame, rounds: int = ROUNDS) -> SpanClassifier:
    """Estimate labeler reliabilities from the votes of ``found``, and train on what they imply.

    No span needs a label.  The first guess is that each labeler is right in
    ``FIRST_GUESS`` of all cases.  What was hardly ever seen counts for nothing,
    be it a labeler that never spoke or a rare length.  Without candidates the classifier knows nothing and
    gives log-odds of 0.
    """
    votes = reliable_checkpoint(
        found.select(F.explode("spans").alias("s")).groupBy("s.form", *[f"s.{x}" for x in FEATURES])
        .agg(F.count(F.lit(1)).alias("n")).coalesce(1)
    )
    share, rates = 0.5, {x: (FIRST_GUESS, 1 - FIRST_GUESS) for x in LABELERS}  # spoken for: personal data, and the rest
    for _ in range(rounds):
        yes, no = F.lit(share), F.lit(1 - share)
        for x, (on_yes, on_no) in rates.items():
            yes = yes * F.when(F.col(x) == 1, on_yes).when(F.col(x) == 0, 1 - on_yes).otherwise(1.0)
            no = no * F.when(F.col(x) == 1, on_no).when(F.col(x) == 0, 1 - on_no).otherwise(1.0)
        sides = {"yes": yes / (yes + no), "no": no / (yes + no)}
        values = {"form": 2} | FEATURES
        row = votes.agg(*[
            F.sum(F.when(F.col(x) == v, F.col("n") * p).otherwise(0.0)).alias(f"{x}_{v}_{side}")
            for x, n in values.items() for v in range(n) for side, p in sides.items()
        ]).first()
        if row["kind_0_yes"] is None:
            return SpanClassifier(0.0, {"kind": [0.0] * len(KINDS)})

        def rate(x: str, v: int, side: str) -> float:
            """Share of value ``v`` on one side, backed by its share on both."""
            own = sum(row[f"{x}_{k}_{side}"] for k in range(values[x]))
            both = sum(row[f"{x}_{k}_{s}"] for k in range(values[x]) for s in sides)
            overall = (sum(row[f"{x}_{v}_{s}"] for s in sides) + 1) / (both + values[x])
            return (row[f"{x}_{v}_{side}"] + BACKING * overall) / (own + BACKING)

        total = {side: sum(row[f"kind_{k}_{side}"] for k in range(len(KINDS))) for side in sides}
        share = (total["yes"] + 1) / (total["yes"] + total["no"] + 2)
        rates = {x: (rate(x, 1, "yes"), rate(x, 1, "no")) for x in LABELERS}
    weights = {x: [log(rate(x, v, "yes") / rate(x, v, "no")) for v in range(n)] for x, n in FEATURES.items()}
    weights["form"] = [log(rate("form", v, "yes") / rate("form", v, "no")) for v in range(2)] + [0.0]
    return SpanClassifier(log(share / (1 - share)), weights)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans by start and kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
        ),
        ",",
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for every row of ``docs``.

    The counts and the digest cover strict spans; ``spans`` lists these and
    the proposed ones that the classifier accepts and that touch no strict
    one.  Places are in code points, the end exclusive.  A null text is empty.
    Rows that repeat a doc_id each get a result.
    """
    found = reliable_checkpoint(candidates(docs))
    model = fit_classifier(found)
    strict = F.filter("spans", lambda s: s["form"] == 1)
    split = found.select("doc_id", "spans", strict.alias("strict"))

    def accepted(form: int, apart_from: str) -> Column:
        """Spans of ``form`` that the classifier accepts and that touch none of those in a column."""
        return F.filter(
            "spans",
            lambda s: (s["form"] == form) & (model.log_odds(s) > 0)
            & ~F.exists(apart_from, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        )

    # A malformed match may be a good number run into others; the number itself is the better span.
    split = split.withColumn("certain", F.concat("strict", accepted(NO_VOTE, "strict")))
    every = F.concat("certain", accepted(0, "certain"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return split.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"), _listed(every).alias("spans"),
    )
