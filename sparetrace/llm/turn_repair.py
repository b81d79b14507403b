"""Cheapest repair of damaged conversations by depth-first branch-and-bound.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns may be kept, given another role, deleted, or
inserted with an empty text, each at a price.  The search goes through a
conversation's turns with an explicit stack.  Suffix lower bounds say what the
rest costs at least, the incumbent (cost, audit) cuts off what cannot beat it, and
a dominance table for each turn and place in the pattern drops prefixes that are
no better than one seen before.  It ends when nothing is left that could be
cheaper, or as cheap with a smaller audit.

Turns reach the search sorted, as a stream.  Very long conversations are searched
in sections: for each place in the pattern where a section can end, the best prefix
is carried on with its audit and the running digest of its text, so that no
conversation has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import md5, sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparetrace.llm.common import SPACE_CHARS

ROLES = {"u": "user", "a": "assistant"}
#: Places in the pattern: before anything, after the system turn, inside a pair, after a pair.
START, OPENED, ASKED, ANSWERED = range(4)
#: The turns that may follow at each place, and where they lead.
NEXT = {START: {"s": OPENED, "u": ASKED}, OPENED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
COMPLETE = (START, ANSWERED)
KEEP, INSERT, REROLE, DELETE, UNFINISHED = 0, 2, 2, 3, 1
#: Turns searched at a time.
SECTION = 2_000
FAULTS = ("blank", "duplicate", "truncated")


@lru_cache(maxsize=10_000)
def _edits(turn: str, fault: str, place: int) -> list[tuple[int, str, int, int]]:
    """What may be done at ``place`` with a turn (its role's initial): cost, letter, turns used, next place.

    With no turn left only insertions remain.
    """
    edits = [(DELETE, "D", 1, place)] if turn else []
    for role, then in NEXT[place].items():
        if role in ROLES:
            edits.append((INSERT, "I", 0, then))
        if turn and fault not in "bd":
            extra = UNFINISHED if fault == "t" else 0
            if turn == role:
                edits.append((KEEP + extra, "K", 1, then))
            elif role in ROLES:
                edits.append((REROLE + extra, "R", 1, then))
    return edits


def _suffix_bounds(turns: str, faults: str, ends: tuple[int, ...]) -> list[list[float]]:
    """Least cost of the turns from each position on, for each place, whatever the audit."""
    bounds = [[0.0 if place in ends else float("inf") for place in NEXT]]
    for at in range(len(turns), -1, -1):
        turn, fault = turns[at:at + 1], faults[at:at + 1] or "-"
        later, own = bounds[-1], bounds[-1][:] if not turn else [float("inf")] * len(NEXT)
        for _ in NEXT:  # insertions lead from place to place at the same turn
            for place in NEXT:
                for cost, _, used, then in _edits(turn, fault, place):
                    own[place] = min(own[place], cost + (later if used else own)[then])
        bounds.append(own)
    return bounds[:0:-1]


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, faults: str, start: int = START, ends: tuple[int, ...] = COMPLETE) -> tuple[int, str] | None:
    """Cost and audit of the cheapest repair, of equally cheap ones the smallest audit in ASCII order.

    ``turns`` has the initial of each role, ``faults`` for each turn b (blank),
    d (duplicate), t (truncated) or a hyphen.
    """
    bounds = _suffix_bounds(turns, faults, ends)
    if bounds[0][start] == float("inf"):
        return None
    incumbent: tuple[float, str] = (float("inf"), "")
    dominant: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, at, place = stack.pop()
        least = cost + bounds[at][place]
        if (least, audit) > (incumbent[0], incumbent[1][:len(audit)]):
            continue
        if (at, place) in dominant and dominant[at, place] <= (cost, audit):
            continue
        dominant[at, place] = cost, audit
        if at == len(turns) and place in ends:
            incumbent = min(incumbent, (cost, audit))
        options = [(cost + more + bounds[at + used][then], letter, cost + more, at + used, then)
                   for more, letter, used, then in _edits(turns[at:at + 1], faults[at:at + 1] or "-", place)]
        # The most promising edit is popped first.
        for _, letter, total, position, then in sorted(options, reverse=True):
            stack.append((total, audit + letter, position, then))
    return int(incumbent[0]), incumbent[1]


def repaired_turns(rows: list[tuple[str, str]], audit: str, place: int = START) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns that an audit leaves."""
    left = iter(rows)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[next(r for r in NEXT[place] if r in ROLES)]
        place = NEXT[place][role[:1]]
        yield role, text


class Repair:
    """One conversation's counts and best prefixes, fed with its turns in order."""

    def __init__(self):
        self.counts = dict.fromkeys((*FAULTS, "illegal"), 0)
        self.turns: set[int] = set()
        self.seen: set[bytes] = set()
        self.last = ""
        #: For each place reached: cost, audit and digest of the text so far.
        self.prefixes = {START: (0, "", sha256())}

    def _fault(self, role: str, text: str) -> str:
        body = text.rstrip(SPACE_CHARS)
        key = md5(f"{len(role)}:{role}{text}".encode()).digest()
        fault = "b" if not body else "d" if key in self.seen else "t" if body[-1] not in ".!?" else "-"
        self.seen.add(key)
        return fault

    def add(self, rows: list[tuple[int | None, str, str]], last: bool) -> None:
        """Take in the next section; ``last`` says that the conversation ends with it."""
        turns, faults = "", ""
        for turn, role, text in rows:
            if turn is not None:
                self.turns.add(turn)
            initial = role[:1] or " "
            if self.last and self.last + initial not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.last = initial
            turns += initial
            faults += self._fault(role, text)
        for name in FAULTS:
            self.counts[name] += faults.count(name[0])
        ways = []
        for start, (cost, audit, digest) in self.prefixes.items():
            for ends in [COMPLETE] if last else [(place,) for place in NEXT]:
                if (found := cheapest_edits(turns, faults, start, ends)) is not None:
                    ways.append((ends, cost + found[0], audit + found[1], start, found[1], digest))
        pairs = [(role, text) for _, role, text in rows]
        self.prefixes = {}
        for ends, group in groupby(sorted(ways, key=itemgetter(0, 1, 2)), key=itemgetter(0)):
            _, cost, audit, start, own, digest = next(group)
            digest = digest.copy()
            for k, (role, text) in enumerate(repaired_turns(pairs, own, start)):
                digest.update(f"{chr(10) if k or start != START else ''}{role}:{text}".encode())
            self.prefixes[ends[0]] = cost, audit, digest

    def result(self) -> tuple:
        gaps = max(self.turns) - min(self.turns) + 1 - len(self.turns) if self.turns else 0
        (cost, audit, digest), = self.prefixes.values()
        return gaps, *self.counts.values(), cost, audit, digest.hexdigest()


COLUMNS = ["gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, section: int = SECTION) -> DataFrame:
    """Rows (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256), one a conversation.

    Turns go by their number, those without one first, and turns of one number
    by role and text.  Each turn's first fault counts: no visible character, a
    role and text seen earlier, or no closing mark at the end.  ``illegal``
    counts neighbours whose roles cannot follow each other, ``gaps`` the missing
    turn numbers.  ``conversations`` may name ids that are reported even without
    turns, with zeros and an empty audit.  A null role or text is read as one blank.  Null ids form one
    conversation; an empty table gives an empty result; other columns are not read.
    """
    blank = F.lit(" ")
    id_type = dict(turns.dtypes)["conv_id"]
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"),
                        F.coalesce("text", blank).alias("text"), F.lit(True).alias("present"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("present")).distinct(),
                                allowMissingColumns=True)
    # Equal ids meet in one partition and stand together there.
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done))
            types = [id_pa, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *COLUMNS])

        id_pa = pa.string() if id_type == "string" else pa.int64()
        for conv_id, own in groupby(stream, key=itemgetter(0)):
            state, part = Repair(), []
            for _, *row, present in own:
                if len(part) == section:
                    state.add(part, last=False)
                    part = []
                if present:
                    part.append(row)
            state.add(part, last=True)
            done.append((conv_id, *state.result()))
            if len(done) >= 1_000:
                yield flush()
                done = []
        if done:
            yield flush()

    return rows.mapInArrow(repair, f"conv_id {id_type}, " + ", ".join(f"{c} long" for c in COLUMNS[:6])
                           + ", audit string, repaired_sha256 string")
