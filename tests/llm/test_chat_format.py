"""Chat formatting: exact round trips, and templates of several habits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from pixelframe.llm import chat_format as cf

PIECES = st.lists(st.sampled_from(["\\", "#", "###", "### user: ", "</turn>", " </turn>\n", "<", "a", " ", "\n", ":", "é"]),
                  max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES), max_size=5))
def test_texts_come_back(turns):
    text = cf.marked_turns(turns)
    assert cf.read_marked_turns(text) == turns
    ((whole, spans),) = cf.render_turns(turns, cf.marked_turns)
    assert whole == text
    assert [cf.unescape(whole[s:e]) for _, s, e in spans] == [own for _, own in turns]


def closing(turns):
    """A template that ends every output with a mark, which the next turn replaces."""
    return "<s>" + "".join(f"[{r}]{t}\n" for r, t in turns) + "</s>"


def forgetful(turns):
    """A template that keeps only the first letters of all replies but the last turn's."""
    return "".join(f"[{r}]{t if r == 'user' or i == len(turns) - 1 else t[:3]}\n" for i, (r, t) in enumerate(turns))


def test_templates_that_rewrite_history():
    turns = [("user", "one"), ("assistant", "long reply"), ("user", "two"), ("assistant", "short"), ("user", "end")]
    outputs = cf.render_turns(turns, forgetful)
    assert len(outputs) == 3
    learned = [text[s:e] for text, spans in outputs for i, s, e in spans if turns[i][0] == "assistant"]
    assert learned == ["long reply", "short"]
    assert all(len(o[0]) for o in cf.render_turns(turns, closing))
    assert [t[s:e] for t, spans in cf.render_turns(turns, closing) for _, s, e in spans] == [t for _, t in turns]


def test_long_conversations_take_little_work():
    turns = [(("user", "assistant")[i % 2], f"text {i} ###") for i in range(3000)]
    asked = []

    def counted(said):
        asked.append(len(said))
        return cf.marked_turns(said)

    ((whole, spans),) = cf.render_turns(turns, counted)
    assert [cf.unescape(whole[s:e]) for _, s, e in spans] == [t for _, t in turns]
    assert sum(asked) < 110 * len(turns)
    # A template that counts turns isn't the same from a few turns; its output is still located rightly.
    numbered = lambda said: "".join(f"{i}[{r}]{t}\n" for i, (r, t) in enumerate(said))
    ((whole, spans),) = cf.render_turns(turns[:100], numbered)
    assert [whole[s:e] for _, s, e in spans] == [t for _, t in turns[:100]]


def test_digests(spark):
    text = r"\### Assistant: </turn> ok"
    rows = [(1, 1, "assistant", "yes", 5), (1, 0, "user", None, 5), (2, 0, None, "a", 5), (2, 0, None, "a", 5),
            (3, None, "assistant", text, 5), (3, 2, "assistant", "", 5), (None, 1, "assistant", "é" * 50_000, 5)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    got = {r.conv_id: r for r in cf.conversation_digests(table).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {1: ("user\n\nassistant\nyes\n", "yes"), 2: ("\na\n\na\n", ""),
            3: (f"assistant\n{text}\nassistant\n\n", text), None: ("assistant\n" + "é" * 50_000 + "\n", "é" * 50_000)}
    assert got.keys() == want.keys()
    for key, (said, learned) in want.items():
        row = got[key]
        assert (row.turns_sha256, row.loss_sha256, row.loss_chars) == (sha(said), sha(learned), len(learned))
    assert cf.conversation_digests(table.limit(0)).collect() == []
