"""Quality, toxicity and personal data on small made-up documents with known answers."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixelframe.llm import private_data, quality, toxicity

WORDS = ["river", "stone", "green", "walks", "under", "bright", "morning", "garden", "quiet", "letter", "paper", "window"]


def made_up(spark, mark, share):
    """Documents where a share carries ``mark``, with that as the label; every tenth label is missing."""
    draw = random.Random(4)
    rows = []
    for i in range(400):
        words = [draw.choice(WORDS) for _ in range(draw.randint(8, 60))]
        marked = draw.random() < share
        if marked:
            words = mark(words)
        rows.append((i, " ".join(words), marked if i % 10 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, marked boolean")
    return docs, {i: (t, i in {r[0] for r in rows if r[2]}) for i, t, m in rows if m is not None}


def test_ranking_separates_good_from_bad(spark):
    docs, known = made_up(spark, lambda words: [w + "$$$" for w in words], 0.2)
    model = quality.fit_quality(docs, docs.select("doc_id", (~F.col("marked")).alias("good")))
    rows = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= quality.THRESHOLD) != known[r.doc_id][1] for r in rows if r.doc_id in known)
    assert 0 <= model.score(None) <= 1 and model.score("") == model.score(None)
    one_kind = quality.fit_quality(docs, docs.select("doc_id", F.lit(True).alias("good")))
    assert one_kind.score("anything") >= quality.THRESHOLD


def test_field_finds_toxic_words(spark):
    # "grumblefoo" and its endings are invented insults.
    insults = ["grumblefoo", "grumblefooing", "grumblefoos"]
    docs, known = made_up(spark, lambda words: [*words[:3], *insults, *words[3:]], 0.3)
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", F.col("marked").alias("toxic")), window=16)
    found = docs.select("doc_id", "text", toxicity.toxic_spans(F.col("text"), model).alias("found")).collect()
    for r in found:
        if r.doc_id in known:
            assert (r.found.score >= 0.5) == known[r.doc_id][1]
            spans = [r.text[s.start:s.end] for s in r.found.spans]
            assert spans == (insults if known[r.doc_id][1] else [])
    assert model.detector()(None)["score"] < 0.5
    clean = toxicity.fit_toxicity(docs, docs.select("doc_id", F.lit(False).alias("toxic")))
    assert clean.detector()("grumblefoo")["score"] < 0.5


def test_long_clean_texts_leave_the_field_its_toxic_windows(spark):
    # "grumblefoo" is an invented insult.
    draw = random.Random(5)
    rows = []
    for i in range(120):  # words of its own keep a text from counting as a copy of another
        toxic = i % 6 == 0
        words = draw.choices([f"{word}{i}" for word in WORDS], k=12 if toxic else 30_000)
        rows.append((i, " ".join(words + ["grumblefoo"] * toxic), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"), window=16)
    detect = model.detector()
    for _, text, toxic in rows:
        found = detect(text)
        assert (found["score"] >= 0.5) == toxic
        assert [text[s["start"]:s["end"]] for s in found["spans"]] == ["grumblefoo"] * toxic


def test_marginals_equal_the_sum_over_all_labellings():
    field = toxicity.TokenField(np.array([-1.0, 0.5, 0.7]), np.array([0.3, -0.4, 0.9]))
    evidence = {1: 1.5, 4: 0.4, 5: 2.0}
    total, toxic = 0.0, dict.fromkeys(evidence, 0.0)
    for labelling in range(2**7):
        states = [labelling >> i & 1 for i in range(7)]
        weight = np.exp(sum(-1.0 + (0.5 + 0.7 * evidence[i] if i in evidence else 0) for i, s in enumerate(states) if s)
                        + sum(field.matrix()[a, b] for a, b in zip(states, states[1:])))
        total += weight
        for i in evidence:
            toxic[i] += weight * states[i]
    found = field.marginals(7, list(evidence), list(evidence.values()))
    assert np.allclose(found, [toxic[i] / total for i in evidence])


def test_private_data_and_its_mentions(spark):
    # All contact data here is made up for the test.
    text = "Call +1 (229) 555-4838, later 229-555-4838; write mo.na@mail.example.com (mo.na) from 10.0.0.300 or 10.0.0.30."
    docs = spark.createDataFrame([(text,), (None,), ("",), ("4111 1111 1111 1111, 4111 1111 1111 1112",)], "text string")
    rows = docs.select("text", private_data.private_spans(F.col("text")).alias("found"),
                       private_data.mask_private_data(F.col("text")).alias("masked")).collect()
    spans = [(s.kind, rows[0].text[s.start:s.end]) for s in rows[0].found]
    assert spans == [("email", "mo.na@mail.example.com"), ("ip", "10.0.0.30"), ("phone", "+1 (229) 555-4838"),
                     ("email_mention", "mo.na"), ("phone_mention", "229-555-4838")]
    assert rows[0].masked == "Call <phone>, later <phone>; write <email> (<email>) from 10.0.0.300 or <ip>."
    assert (rows[1].found, rows[1].masked, rows[2].found, rows[2].masked) == ([], None, [], "")
    assert [s.kind for s in rows[3].found] == ["card"]


@pytest.mark.parametrize("before, after", [(0, 3), (3, 0), (0, 10), (10, 0), (0, 2_000), (2_000, 0), (1_000, 1_000)])
@pytest.mark.parametrize("match, mention, kind", [
    # All contact data here is made up for the test.
    ("+1 (229) 555-4838", "229-555-4838", "phone"), ("mo.na@mail.example.com", "mo.na", "email"),
    ("4111 1111 1111 1111", "4111.1111.1111.1111", "card")])
def test_every_mention_is_found_however_many_there_are(before, after, match, mention, kind):
    said = f"then {mention} again; "
    text = said * before + f"first {match}; " + said * after
    spans = private_data.find_private_data(text)
    assert [text[s["start"]:s["end"]] for s in spans if s["kind"] == kind] == [match]
    assert [text[s["start"]:s["end"]] for s in spans if s["kind"] == f"{kind}_mention"] == [mention] * (before + after)
    assert mention not in private_data.mask_text(text)


def test_personal_data_in_odd_texts_is_found_quickly():
    # All contact data here is made up for the test.
    zeros = "10." + "0" * 5_000 + "7.0.1"
    texts = {zeros: [zeros], f"{'1' * 5_000}.1.1.1": [], "x" * 1_000_000 + "!x@b.c": ["x@b.c"], "a" * 1_000_000 + "@b": [],
             "a@" * 200_000: [], "a@b-" * 100_000 + ".c": ["b-a@b-.c"], "-" * 1_000_000: [], "1 " * 300_000 + "+1": []}
    for text, found in texts.items():
        start = time.process_time()
        spans = [s for s in private_data.find_private_data(text) if s["kind"] in private_data.KINDS]
        assert [text[s["start"]:s["end"]] for s in spans] == found, text[:20]
        assert time.process_time() - start < 5


def test_a_number_inside_an_address_with_several_ips_is_no_mention():
    # All contact data here is made up for the test.
    address = "1.1.1.1-2.2.2.2-3.3.3.3-4.4.4.4-5.5.5.5-229-555-4838@mail.example.com"
    spans = private_data.find_private_data(f"+1 (229) 555-4838 or {address}")
    assert [s["kind"] for s in spans] == ["email"] + ["ip"] * 5 + ["phone"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"a.@-%1 +()0", "b.c", "@d.e", "255", "256", "1.2.3.4", "4111 1111 1111 1111", "+12345678"]),
                max_size=14).map("".join))
def test_base_spans_equal_the_plain_patterns(text):
    number = lambda t: "".join(c for c in t if c.isdigit())
    plain = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(number(t)) <= 19 and private_data.luhn(number(t))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(number(t)) <= 15)]
    assert private_data.pattern_spans(text) == [
        [m.span() for m in re.finditer(pattern, text) if passes(m[0])] for pattern, passes in plain]


def test_the_field_decides_what_a_lookup_would_get_wrong():
    # All contact data here is made up for the test.
    phone = "+1 (229) 555-4838"
    kinds = lambda text: {text[s["start"]:s["end"]]: s["kind"] for s in private_data.find_private_data(text)}
    # An order number that only ends like the phone number is no mention, although its last digits lead there.
    assert kinds(f"{phone}; order 99887766 5554838") == {phone: "phone"}
    # The same digits behind a long dialling code resemble the finding too little, but a form in between links them.
    far = "0111 0012295554838"
    assert kinds(f"{phone}; dial {far}") == {phone: "phone"}
    assert kinds(f"{phone}; 0012295554838; dial {far}") == {
        phone: "phone", "0012295554838": "phone_mention", far: "phone_mention"}


def test_likely_potentials():
    alone, alike = private_data.potentials()
    assert alone < 0 and alone + alike[private_data.SAME] > 0 and alone + alike[private_data.TAIL] > 0
    assert alone + alike[private_data.ENDING] < 0 == alike[private_data.NONE]
