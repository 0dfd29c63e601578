"""Personal data in texts by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. People also repeat such data in
another form: a phone number without its country code, a card number with other separators, an address's name
alone. So every other token that resembles personal data becomes a node of a graph. Neighbouring tokens share a
potential, as in a linear chain, and so do tokens that equal or resemble each other, however far apart. The potentials
are learned. Loopy message passing spreads the certainty of the patterns' findings along these links.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.pieces import per_value
from pixelframe.session import read_table

KINDS = ("email", "ip", "card", "phone")
#: What the field adds for each kind: a mention of the same data in a form that no pattern accepts.
MENTIONS = tuple(f"{kind}_mention" for kind in KINDS)

# An address's name is read backwards from its ``@``, and its domain forwards, so no character is read often.
_NAME = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can't start inside a run of digits, and saying so keeps long runs from being scanned again and again.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Tokens that may be personal data in another form: long digit groups and joined names.
_CANDIDATE = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}|(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9]*(?:[._+-][A-Za-z0-9]+)+")

ROUNDS = 10
NEIGHBOUR = 0.5  # potential of directly neighbouring tokens with one label

#: How two tokens can resemble each other, from the strongest to the weakest.
SAME, TAIL, ENDING, NONE = range(4)


def luhn(digits: str) -> bool:
    """Whether a number passes the checksum of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_byte(digits: str) -> bool:
    """Whether a number is at most 255, whatever zeros it begins with."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _emails(text: str) -> list[tuple[int, int]]:
    """The addresses, each from the characters around its ``@``."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        name = _NAME.match(text[free:at][::-1])
        domain = _DOMAIN.match(text, at + 1)
        free = at + 1
        if name and domain:
            free = domain.end()
            found.append((at - name.end(), free))
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[list[tuple[int, int]]]:
    """The leftmost non-overlapping matches of each kind that pass its check, as code-point offsets."""
    if not any(c in text for c in "0123456789@"):
        return [[], [], [], []]
    ips = [m.span() for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    cards = [m.span() for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    phones = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return [_emails(text), ips, cards, phones]


def _identity(kind: int | None, value: str) -> str:
    """What a token says whatever its form: its digits, or the name before an ``@``."""
    if kind == 0 or kind is None and not value.lstrip("(")[:1].isdigit():
        return value.partition("@")[0].lower()
    return _digits(value)


def _keys(identity: str) -> set[str]:
    """Tokens that share one of these may be similar."""
    return {identity, identity[-7:]} if identity[:1].isdigit() and len(identity) >= 7 else {identity}


def similarity(a: str, b: str) -> int:
    """How two identities resemble each other: equal, one the tail of the other, or only the last seven digits equal."""
    if a == b:
        return SAME
    if not (a[:1].isdigit() and b[:1].isdigit() and min(len(a), len(b)) >= 7 and a[-7:] == b[-7:]):
        return NONE
    # A number without its country code or with a dialling prefix; longer ones are other numbers that end alike.
    return TAIL if (a.endswith(b) or b.endswith(a)) and abs(len(a) - len(b)) <= 4 else ENDING


@lru_cache
def potentials(examples: int = 2000, seed: int = 1) -> tuple[float, tuple[float, ...]]:
    """The field's learned potentials: of a token being personal data, and of one label for two similar tokens.

    They are learned from phone and card numbers that are drawn at random and written as people repeat them, among other
    numbers, some of which end like them by chance. The features of an example exclude each other, so the likelihood is
    highest at the logs of the observed odds.
    """
    draw = random.Random(seed)
    number = lambda least, most: "".join(draw.choices("0123456789", k=draw.randint(least, most)))
    counts = np.full((4, 2), 0.5)
    for _ in range(examples):
        national, code = number(8, 10), str(draw.randint(1, 999))
        finding = draw.choice([code + national, number(13, 19)])
        repeated = draw.choice([finding, finding[len(code):], "00" + finding])
        for other, is_data in ((repeated, 1), (number(6, 20), 0), (number(1, 12) + finding[-7:], 0)):
            counts[similarity(finding, other), is_data] += 1
    odds = np.log(counts[:, 1] / counts[:, 0])
    return float(odds[NONE]), tuple((odds - odds[NONE]).tolist())


def mention_spans(text: str, found: list[list[tuple[int, int]]]) -> list[list[tuple[int, int]]]:
    """For each kind, further spans that the field labels as mentions of it.

    Nodes are the patterns' findings, whose labels are fixed, and candidate tokens outside them. A candidate is linked to
    the finding that it resembles most, and to the similar candidate before it, so a token repeated very often costs no
    more than its number, and a form that resembles no finding can still be recognised by a form between the two.
    """
    taken = sorted((start, end, kind) for kind, spans in enumerate(found) for start, end in spans)
    if not taken:
        return [[], [], [], []]
    starts = [span[0] for span in taken]
    reach = [0, *accumulate((span[1] for span in taken), max)]  # the furthest end of the first findings
    findings: dict[str, dict[str, int]] = {}  # by key the identities of findings, and a finding for each
    identities = [_identity(kind, text[start:end]) for start, end, kind in taken]
    for i, identity in enumerate(identities):
        for key in _keys(identity):
            findings.setdefault(key, {}).setdefault(identity, i)
    nodes: list[tuple[int, int, int | None]] = list(taken)
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if reach[bisect_left(starts, end)] <= start:
            identity = _identity(None, match[0])
            if not findings.keys().isdisjoint(_keys(identity)):
                nodes.append((start, end, None))
                identities.append(identity)
    if len(nodes) == len(taken):
        return [[], [], [], []]

    alone, alike = potentials()
    labels = len(KINDS) + 1  # the last label is other text
    local = np.zeros((len(nodes), labels))
    edges: dict[tuple[int, int], float] = {}
    closest: dict[str, tuple[int, int | None]] = {}  # how each identity resembles its closest finding
    before: dict[str, int] = {}  # by key the last candidate
    for i, (_, _, kind) in enumerate(nodes):
        if kind is not None:
            local[i] = -np.inf
            local[i, kind] = 0
            continue
        local[i, :-1] = alone
        identity, links = identities[i], {}
        if identity not in closest:
            near = {j: similarity(identity, other) for key in _keys(identity) for other, j in findings.get(key, {}).items()}
            closest[identity] = min((how, j) for j, how in near.items())
        links[closest[identity][1]] = closest[identity][0]
        for key in _keys(identity):
            if key in before:
                links[before[key]] = similarity(identity, identities[before[key]])
            before[key] = i
        for j, how in links.items():
            edges[j, i] = alike[how]
    order = sorted(range(len(nodes)), key=lambda i: nodes[i][:2])
    for i, j in zip(order, order[1:]):
        if nodes[j][0] - nodes[i][1] <= 1 and (nodes[i][2] is None or nodes[j][2] is None):
            ends = min(i, j), max(i, j)
            edges[ends] = edges.get(ends, 0.0) + NEIGHBOUR
    beliefs = _pass_messages(local, edges)
    added: list[list[tuple[int, int]]] = [[], [], [], []]
    for (start, end, kind), label in zip(nodes, beliefs.argmax(1)):
        if kind is None and label < len(KINDS):
            added[label].append((start, end))
    return added


def _pass_messages(local: np.ndarray, edges: dict[tuple[int, int], float]) -> np.ndarray:
    """Label beliefs after loopy max-sum message passing; an edge rewards its ends for being one kind of data."""
    if not edges:
        return local
    ends = np.array(list(edges))
    source, target = np.concatenate([ends, ends[:, ::-1]]).T
    reverse = np.roll(np.arange(len(source)), len(ends))
    # That both are other text says nothing, so the last label has no reward.
    reward = np.outer(np.tile(list(edges.values()), 2), np.arange(local.shape[1]) < len(KINDS))
    messages = np.zeros((len(source), local.shape[1]))
    for _ in range(ROUNDS):
        beliefs = local.copy()
        np.add.at(beliefs, target, messages)
        ahead = beliefs[source] - messages[reverse]
        new = np.maximum(ahead + reward, ahead.max(1, keepdims=True))
        new -= new.max(1, keepdims=True)
        if np.abs(new - messages).max() < 1e-6:
            break
        messages = new
    beliefs = local.copy()
    np.add.at(beliefs, target, messages)
    return beliefs


def find_private_data(text: str | None) -> list[dict]:
    """All spans of one text by kind, base kinds first, then by start."""
    if not text:
        return []
    found = pattern_spans(text)
    spans = [*zip(KINDS, found), *zip(MENTIONS, mention_spans(text, found))]
    return [{"kind": kind, "start": start, "end": end} for kind, places in spans for start, end in places]


def private_spans(text: Column) -> Column:
    """The personal data in each whole text: an array of ``kind``, ``start`` and ``end``.

    Offsets count code points, and ends are exclusive. Null and empty texts have none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return per_value(lambda: find_private_data, "array<struct<kind: string, start: long, end: long>>",
                     pa.list_(span))(text)


def mask_text(text: str | None) -> str | None:
    """The text with every span of personal data replaced by its kind in angle brackets."""
    parts, at = [], 0
    for span in sorted(find_private_data(text), key=lambda s: (s["start"], -s["end"])):
        if span["end"] <= at:
            continue
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"<{span['kind'].removesuffix('_mention')}>"]
        at = span["end"]
    return "".join(parts) + text[at:] if parts else text


def mask_private_data(text: Column) -> Column:
    """Each text with its personal data replaced, such as ``<email>``; null stays null."""
    def masker() -> Callable[[str | None], str | None]:
        return mask_text

    return per_value(masker, "string", pa.string())(text)


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts by kind, all spans, and a digest of those found by patterns."""
    found = read_table(spark, folder, "documents").select("doc_id", private_spans(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("found", lambda s: s.kind.isin(*KINDS))
    kinds = F.transform("found", lambda s: s.kind)
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
