"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or has user and assistant by turns, after at
most one system turn. Turns are kept, given another role, deleted or inserted;
the edits of one conversation, one letter each, are its audit. Of equally cheap
audits the one that sorts first counts, so every best audit so far is a linked
node after the edits that it shares with others, and two of them are compared
by a search for their longest common prefix.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a turn that breaks off costs if it is not deleted.
TRUNCATED_COST = 1

SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
#: The places in a repaired conversation, and where the initial of the next role leads.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = ({"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER})

HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class Edits(NamedTuple):
    """An audit as its last letter and the nodes 1, 2, 4 ... letters before."""

    letter: str
    length: int
    hash: int
    before: tuple

    def then(self, letter: str) -> Edits:
        before = [self]
        while len(before[-1].before) >= len(before):
            before.append(before[-1].before[len(before) - 1])
        return Edits(letter, self.length + 1, (self.hash * HASH_BASE + ord(letter)) % HASH_PRIME, tuple(before))

    def first(self, length: int) -> Edits:
        """The node of the first `length` letters."""
        node = self
        while node.length > length:
            node = node.before[(node.length - length).bit_length() - 1]
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.before:
            letters.append(node.letter)
            node = node.before[0]
        return "".join(reversed(letters))


NO_EDITS = Edits("", 0, 0, ())


def same(a: Edits, b: Edits) -> bool:
    """Whether two audits of equal hash are equal letter by letter; the walk
    ends where they share a node."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.before[0], b.before[0]
    return True


def sorts_before(a: Edits, b: Edits) -> bool:
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x.hash == y.hash:
        return a.length < b.length if same(x, y) else a.text() < b.text()
    for k in reversed(range(len(x.before))):  # up to the first letters that differ
        if k < len(x.before) and x.before[k].hash != y.before[k].hash:
            x, y = x.before[k], y.before[k]
    return x.letter < y.letter if same(x.before[0], y.before[0]) else a.text() < b.text()


class Repair:
    """The cheapest audits of the turns so far, one for each place that the
    repaired conversation can have reached."""

    def __init__(self):
        self.best: dict[int, tuple[int, Edits]] = {START: (0, NO_EDITS)}

    def _offer(self, best: dict, place: int, cost: int, edits: Edits, letter: str) -> None:
        if place not in best or cost <= best[place][0]:
            new = edits.then(letter)
            if place not in best or cost < best[place][0] or sorts_before(new, best[place][1]):
                best[place] = cost, new

    def _insert(self) -> None:
        """Offers an inserted user turn, then an inserted assistant turn; more
        in a row never pay."""
        for role, places in (("u", (START, AFTER_SYSTEM, AFTER_ASSISTANT)), ("a", (AFTER_USER,))):
            for place in places:
                if place in self.best:
                    cost, edits = self.best[place]
                    self._offer(self.best, FOLLOWS[place][role], cost + COSTS[INSERT], edits, INSERT)

    def turn(self, initial: str, fault: str | None) -> None:
        self._insert()
        now: dict[int, tuple[int, Edits]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for place, (cost, edits) in self.best.items():
            self._offer(now, place, cost + COSTS[DELETE], edits, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            for role, follows in FOLLOWS[place].items():
                if role == initial:
                    self._offer(now, follows, cost + COSTS[KEEP] + extra, edits, KEEP)
                elif role in ROLES:
                    self._offer(now, follows, cost + COSTS[REROLE] + extra, edits, REROLE)
        self.best = now

    def end(self) -> tuple[int, str]:
        self._insert()
        whole = [self.best[x] for x in (START, AFTER_ASSISTANT) if x in self.best]
        least = min(cost for cost, _ in whole)
        return least, min(edits.text() for cost, edits in whole if cost == least)


def repaired_roles(audit: str, roles: Iterable[str]) -> Iterator[tuple[str, str | None]]:
    """The letter of each edit and the role that its turn then has, None if
    deleted. Roles are read as far as the audit asks for them."""
    place, roles = START, iter(roles)
    for letter in audit:
        role = None if letter == INSERT else next(roles)
        if letter == DELETE:
            yield letter, None
            continue
        if letter != KEEP:
            role = ROLES["a" if place == AFTER_USER else "u"]
        place = FOLLOWS[place][role[0]]
        yield letter, role


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            yield from zip(*(x.to_pylist() for x in batch.slice(start, 1024).columns), strict=True)


def _tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(itertools.islice(rows, 1024)):
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


def _turns(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))


AUDITS = pa.schema([("conv_id", pa.int64()), *((x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: gaps, blank, duplicate, truncated, illegal, cost, audit.

    turns has the columns conv_id, turn, role and text; others are ignored.
    Turns count in the order of turn, nulls first, then of role and text. Null
    roles and texts count as one space; rows without conv_id are one
    conversation. gaps: turn numbers missing between the least and the
    largest. The first fault of a turn counts: blank; duplicate, if an earlier
    one has the same role and text; truncated, if its last visible character
    ends no sentence. illegal: neighbours whose roles may not follow each
    other. cost and audit: the cheapest edits, blank and duplicate turns being
    deleted. Letters K, R, D, I: keep, give another role, delete, insert.

    Sorted turns stream through a task, which keeps about a kilobyte for each
    turn of one conversation but no texts. No turns, no rows.
    """
    blank = F.length(F.translate("text", SPACE, "")) == 0
    ends = F.rtrim(F.translate("text", SPACE, " " * len(SPACE))).rlike(r"[.!?]\z")
    # Python gets digests of role and text, however long a text is.
    facts = _turns(turns).select("conv_id", "turn", "role", "text", blank.alias("blank"), ends.alias("ends"),
                                 F.unhex(F.md5(F.concat_ws("\0", "role", "text"))).alias("digest"))
    ordered = _by_conversation(facts, F.col("turn"), F.col("role"), F.col("text")).drop("text")

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in itertools.groupby(_rows(batches), key=lambda row: row[0]):
                repair, seen, last, illegal, numbers, low = Repair(), set(), None, 0, 0, None
                faults, high = dict.fromkeys(("blank", "duplicate", "truncated"), 0), None
                for _, turn, role, is_blank, is_ended, digest in own:
                    fault = "blank" if is_blank else "duplicate" if digest in seen else None if is_ended else "truncated"
                    seen.add(digest)
                    if fault:
                        faults[fault] += 1
                    if turn is not None and turn != high:  # they are sorted
                        low, high, numbers = turn if low is None else low, turn, numbers + 1
                    illegal += last is not None and last + role[:1] not in ("su", "ua", "au")
                    last = role[:1]
                    repair.turn(last, fault)
                yield (conv_id, high - low + 1 - numbers if numbers else 0, *faults.values(), illegal, *repair.end())

        return _tables(rows(), AUDITS)

    return ordered.mapInArrow(audit, ", ".join(f"{x.name} {'string' if x.name == 'audit' else 'long'}" for x in AUDITS))


def _by_conversation(rows: DataFrame, *order: Column) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of every turn of the repaired
    conversations; inserted turns have an empty text.

    audits: what audit_conversations found for the same turns. A conversation's
    turns lie next to each other and in order within a partition.
    """
    given = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = audits.select("conv_id", "audit")
    # A conversation's audit sorts before its turns, so it is at hand when they arrive.
    ordered = _by_conversation(given.unionByName(edits, allowMissingColumns=True), F.col("audit").isNull(), F.col("turn"), F.col("role"), F.col("text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in itertools.groupby(_rows(batches), key=lambda row: row[0]):
                *_, audit = next(own)
                texts: list[str] = []

                def roles(own=own, texts=texts) -> Iterator[str]:
                    for _, _, role, text, _ in own:
                        texts[:] = [text]
                        yield role

                place = 0
                for letter, role in repaired_roles(audit, roles()):
                    if role is not None:
                        yield conv_id, place, role, "" if letter == INSERT else texts[0]
                        place += 1

        return _tables(rows(), REPAIRED)

    return ordered.mapInArrow(repair, "conv_id long, place long, role string, text string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256: the SHA-256, in hexadecimal, of each
    conversation's `role:text` lines joined by newlines.

    repaired comes straight from repaired_turns, whose order it relies on. A
    conversation without turns has no row.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in itertools.groupby(_rows(batches), key=lambda row: row[0]):
                found = hashlib.sha256()
                for _, place, role, text in own:
                    found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv_id, found.hexdigest()

        return _tables(rows(), DIGESTS)

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")
