"""Personal data: strict spans against plain regular expressions, and what the classifier adds."""

from __future__ import annotations

import hashlib
import random
import re

from shopmart.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def _strict(text):
    spans = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and _luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((m.start(), k, m.end(), kind))
    return sorted(spans)


def test_strict_spans_against_plain_patterns(documents):
    # Made-up fragments that look like personal data, joined at random.
    parts = [
        "a.b@c.d", "@", "x@y", "%+q@host-1.example.com", ".", "1.2.3.4", "300.1.1.1", "001.2.3.4.5", "7", "12",
        "4111 1111 1111 1111", "4111-1111-1111-1111", "5500000000000004", "411111111111111", "+1 (202) 555-0143",
        "+49 30 1234567", "+1", "é", "漢", "😀", " ", " ", "-", "(", "text", "\n", "0000000000000000000000",
    ]
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 14)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "x" * 200_000 + "@a.b"), (903, "1 " * 60_000), (904, "a@b.c," * 300), (904, "a@b.c")]
    got = personal.personal_data(documents(rows)).collect()
    assert len(got) == len(rows)
    expected = sorted(
        (i, *[sum(s[3] == kind for s in spans) for kind in PLAIN], hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest())
        for i, spans in ((i, _strict(t)) for i, t in rows)
    )
    assert sorted(tuple(r)[:6] for r in got) == expected
    texts = dict(rows)
    for r in got:
        if r.doc_id != 904:
            assert {f"{k}:{a}:{b}" for a, _, b, k in _strict(texts[r.doc_id])} <= set(r.spans.split(",")) | {""}


def test_classifier_adds_what_labelers_agree_on(documents):
    # Made-up numbers and addresses.
    rows = [(i, f"write an email to user{i}@mail.example.com or phone +1 (202) 555-01{i:02d}") for i in range(60)]
    rows += [(100 + i, f"invoice {i} 1234567890123{i:02d} of batch 999.{i}.1.1") for i in range(60)]
    rows += [(200, "please phone (202) 555-0199 today"), (201, "mail: jo [at] example [dot] com")]
    got = {r.doc_id: r for r in personal.personal_data(documents(rows)).collect()}
    assert got[200].spans == "phone:13:27" and got[200].n_phone == 0
    assert got[201].spans == "email:6:31"
    assert all(got[100 + i].spans == "" for i in range(60) if not got[100 + i].n_card)
    assert personal.personal_data(documents([])).count() == 0
    assert personal.personal_data(documents([(1, "plain")])).first().spans == ""


def test_recall_on_spans_that_strict_patterns_miss(documents):
    # Made-up text around made-up contacts; most have the strict form, some don't.
    rng = random.Random(6)
    words = "the river ran under old stone bridges while people walked home in 1999 or room 12".split()
    rows, planted = [], {}
    for i in range(600):
        number = f"({rng.randrange(201, 989)}) 555-{rng.randrange(1000, 9999)}"
        user = f"user{i}@mail.example.com"
        span, kind = rng.choice([(f"+1 {number}", None), (user, None), ("40.161.181.40", None), (number, "phone"), (user.replace("@", " [at] "), "email")])
        before, after = (" ".join(rng.choices(words, k=rng.randrange(3, 30))) for _ in range(2))
        rows.append((i, f"{before} {span} {after}"))
        if kind:
            planted[i] = f"{kind}:{len(before) + 1}:{len(before) + 1 + len(span)}"
    rows += [(1000 + i, f"{' '.join(rng.choices(words, k=20))} 10.0.{i}.1 {i} and 999.1.{i}.300") for i in range(100)]
    got = {r.doc_id: r for r in personal.personal_data(documents(rows)).collect()}
    assert sum(planted[i] == got[i].spans for i in planted) >= 0.9 * len(planted) > 200
    assert [r for r in got.values() if "," in r.spans] == []


def test_silent_cues_do_not_count_against_a_span(documents):
    # Made-up numbers; no cue word ever stands before one, but in the last text.
    rows = [(i, f"oren hely +1 (988) 555-{i:04d} nd 42.144.35.{i} anth a{i}@mail.example.com") for i in range(200)]
    rows += [(900, "please phone (202) 555-0199 today")]
    got = {r.doc_id: r.spans for r in personal.personal_data(documents(rows)).collect()}
    assert got[900] == "phone:13:27"
    assert all("phone:10:27" in got[i] and got[i].count("phone") == 1 for i in range(200))
