import functools
import hashlib
import itertools
import random
import re

import pytest

from vitrine.llm import conversation_repair
from vitrine.llm.conversation_repair import (
    NO_EDITS, Repair, audit_conversations, repaired_roles, repaired_turns, sorts_before, transcript_digests,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """The cheapest audit, ties to the least string, by trying all of them.
    turns: (role initial, fault)."""
    @functools.cache
    def rest(k, made):
        if made and not re.fullmatch("s?(ua)*u?", made):
            return (10**9, "")
        options = [(0, "")] if k == len(turns) and re.fullmatch("(s?(ua)+)?", made) else []
        if len(made) <= 2 * len(turns) + 1:
            options += [(2 + c, "I" + e) for c, e in (rest(k, made + x) for x in "ua")]
        if k < len(turns):
            initial, fault = turns[k]
            options.append((lambda c, e: (3 + c, "D" + e))(*rest(k + 1, made)))
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                options += [(2 + more + c, "R" + e) for c, e in (rest(k + 1, made + x) for x in "ua")]
                if initial and initial in "sua":
                    options.append((lambda c, e: (more + c, "K" + e))(*rest(k + 1, made + initial)))
        return min(options, default=(10**9, ""))

    return rest(0, "")


def test_audits_equal_a_full_search():
    faults = [None, "truncated", "duplicate"]
    short = [t for n in range(4) for t in itertools.product([(r, f) for r in ("s", "u", "a", "x") for f in faults], repeat=n)]
    draw = random.Random(1)
    longer = [tuple((draw.choice(["s", "u", "a", "u", "a", "", " "]), draw.choice([None, None, None, *faults])) for _ in range(draw.randint(4, 7))) for _ in range(300)]
    for turns in short + longer:
        repair = Repair()
        for initial, fault in turns:
            repair.turn(initial, fault)
        assert repair.end() == cheapest(turns), turns


@pytest.mark.parametrize("prime", [conversation_repair.HASH_PRIME, 3])
def test_audits_sort_like_their_strings(monkeypatch, prime):
    monkeypatch.setattr(conversation_repair, "HASH_PRIME", prime)  # 3: nearly all hashes collide
    draw, nodes = random.Random(2), [NO_EDITS]
    for _ in range(400):
        nodes.append(draw.choice(nodes[-30:]).then(draw.choice("DIKR")))
    for _ in range(3000):
        a, b = draw.choices(nodes, k=2)
        assert sorts_before(a, b) == (a.text() < b.text())


def made_up_turns(seed=4, conversations=60):
    """Chat turns made up for the test, with all faults."""
    draw, texts = random.Random(seed), ["Hello there.", "What now?", "It breaks off", "", " \t\n\x0b", None, "Ends. \n", "Yes!", "no-break ", "é."]
    rows = []
    for conv_id in [None, *range(conversations)]:
        for turn in range(draw.randint(1, 8)):
            if draw.random() < 0.9:
                rows.append((conv_id, None if draw.random() < 0.05 else turn, draw.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"]), draw.choice(texts)))
                rows += rows[-1:] * (draw.random() < 0.1)
    return rows


def expected(rows):
    out = {}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode())
    for conv_id in {r[0] for r in rows}:
        own = sorted(((c, t, " " if role is None else role, " " if text is None else text) for c, t, role, text in rows if c == conv_id), key=key)
        seen, faults = set(), []
        for _, _, role, text in own:
            shown = re.findall(r"[^\x20\x09-\x0D]", text)
            faults.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
            seen.add((role, text))
        numbers = {t for _, t, _, _ in own} - {None}
        cost, audit = cheapest(tuple((r[2][:1], f) for r, f in zip(own, faults, strict=True)))
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(own))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        left, lines = iter(own), []
        for letter in audit:
            row = None if letter == "I" else next(left)
            if letter != "D":
                lines.append([row[2] if letter == "K" else None, "" if row is None else row[3]])
        for k, line in enumerate(lines):  # an odd number of turns starts with the system's
            line[0] = line[0] or ("user", "assistant")[(k + len(lines)) % 2]
        counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        out[conv_id] = (gaps, *counts, illegal, cost, audit), [":".join(x) for x in lines]
    return out


def test_conversations_are_audited_and_repaired(spark):
    rows = made_up_turns()
    turns, want = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' audit", "'clash' ends"), expected(rows)
    audits = audit_conversations(turns).cache()
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {k: x for k, (x, _) in want.items()}
    repaired, lines = repaired_turns(turns, audits), {k: [] for k in want}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert lines == {k: x for k, (_, x) in want.items()}
    digests = {r.conv_id: r.repaired_sha256 for r in transcript_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(x).encode()).hexdigest() for k, (_, x) in want.items() if x}


def test_long_conversations_long_texts_and_no_rows(spark):
    rows = [(1, k, "user" if k % 3 else "tool", f"made-up line {k}.") for k in range(5000)] + [(2, 0, "user", "word " * 200_000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in audit_conversations(turns).collect()}
    assert len(found[1].audit) >= 5000 and found[2][1:] == (0, 0, 0, 1, 0, 3, "D")
    none = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(none).count() == repaired_turns(none, audit_conversations(none)).count() == 0
