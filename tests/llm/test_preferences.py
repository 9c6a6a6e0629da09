"""Preference formatting against a plain loop, on conversations made up for this test."""

from __future__ import annotations

from clientele.llm import preferences

SCHEMA = f"pair_id long, chosen {preferences.TURNS}, rejected {preferences.TURNS}, prompt int"


def plain(chosen, rejected):
    chosen, rejected = ([t for t in side or []] for side in (chosen, rejected))
    n = 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1
    out = [n, "".join(f"<|{r}|>\n{t}\n" for r, t in chosen[:n])]
    for side in (chosen, rejected):
        text, spans = "", []
        for role, said in side[n:]:
            text += f"<|{role}|>\n"
            if role == "assistant":
                spans.append((len(text), len(text) + len(said)))
            text += f"{said}\n"
        out += [text, spans]
    return out


def test_pairs(spark):
    a = [("user", "hi"), ("assistant", "hello é😀"), ("user", "more?"), ("assistant", "yes")]
    pairs = [(1, a, a[:3] + [("assistant", "no")], 0), (2, a, a, 0), (3, a, a[:1], 0), (4, [], a, 0), (5, None, a[:2], 0),
             (6, [("system", "x")] + a, a, 0), (7, None, None, 0), (None, a[1:], a[1:2] + a[:1], 0),
             (8, [("assistant", "w " * 100_000)], [("assistant", "")], 0)]
    got = preferences.format_preferences(spark.createDataFrame(pairs, SCHEMA)).collect()
    want = {p[0]: plain(p[1], p[2]) for p in pairs}
    assert len(got) == len(pairs)
    for r in got:
        spans = [[tuple(s) for s in r[side]] for side in ("chosen_spans", "rejected_spans")]
        assert [r.n_prompt_turns, r.prompt, r.chosen_completion, spans[0], r.rejected_completion, spans[1]] == want[r.pair_id]


def test_turns_are_put_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, None, None), (None, 0, "user", "x")]
    got = preferences.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {
        1: [("user", "a"), ("assistant", "b")], 2: [("unknown", "")]}
