"""Repair of conversations whose rows were lost, repeated, emptied, cut short or given a wrong role.

A repaired conversation may open with a system turn, after which user and assistant alternate and the
assistant has the last word. The cheapest edits that lead there are found by iterative-deepening A*: a
depth-first search that tries edits in the order of their letters within a bound on the cost, and starts
again with a higher bound when nothing is found. States that failed are remembered with the cost that was
left, so no state is searched twice with as little. The first way that is found is the answer.

Rows are sorted over all tasks and searched in spans of at most SPAN rows, so that one very long
conversation is spread like many short ones. A span that holds a whole conversation has one start and
one end. Other spans are searched once for each pair of states they may start and end in, and the best
chain of spans is chosen from the costs alone. Two ways through a span with the same start part at some
row, so their order decides the order of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import prepare
from clinicflow.session import shared_dir

#: Most rows that are searched together, and rows of a task's group of spans.
SPAN = 64
GROUP_BITS = 11

#: What a repaired conversation may hold so far: nothing, a system turn, a user turn last, an assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: State after a kept row by its role's first letter, and after a new or changed role.
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

DELETE, INSERT, REROLE = 3, 2, 2
#: Faults of a row as they are stored.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def cheapest_edits(initials: str, faults: bytes, start: int, ends: tuple[int, ...], last: bool) -> tuple[int, str]:
    """Cost and letters of the cheapest edits from one state to one of others; the least letters win ties.

    D deletes a row, I inserts an empty one, K keeps one and R gives one the role that is due. Blank and
    repeated rows must go; kept truncated ones cost one more. ``last`` allows I behind the last row. Some
    edits must lead there.
    """
    n = len(initials)
    if n == 0 and start in ends:
        return 0, ""
    least = [0] * (n + 1)  # what the rows from here on cost at least
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE if faults[i] in (BLANK, DUPLICATE) else int(faults[i] == TRUNCATED))

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i < n:
            yield "D", DELETE, i + 1, state
        if i < n or last:
            yield "I", INSERT, i, NEXT[state]
        if i < n and faults[i] in (SOUND, TRUNCATED):
            more = int(faults[i] == TRUNCATED)
            if (state, initials[i]) in KEPT:
                yield "K", more, i + 1, KEPT[state, initials[i]]
            yield "R", REROLE + more, i + 1, NEXT[state]

    failed: dict[tuple[int, int], int] = {}  # the most cost left with which a state has failed
    for bound in count(least[0]):
        path, stack = [], [(0, start, bound, edits(0, start))]
        while stack:
            i, state, left, open_ = stack[-1]
            edit = next(open_, None)
            if edit is None:
                failed[i, state] = max(left, failed.get((i, state), -1))
                stack.pop()
                del path[len(stack) - 1 :]
                continue
            letter, cost, to, then = edit
            rest = left - cost
            if rest < least[to]:
                continue
            if to == n and then in ends:
                return bound - rest, "".join(path) + letter
            if failed.get((to, then), -1) < rest:
                path.append(letter)
                stack.append((to, then, rest, edits(to, then)))
    raise AssertionError("bounds never end")


def ways(initials: str, faults: bytes, first: bool) -> list[dict]:
    """The cheapest edits of a span for each pair of states, in the order of their letters.

    Only a conversation's first span can start empty, and only there can a system turn be kept.
    """
    opens = any(c == "s" and f in (SOUND, TRUNCATED) for c, f in zip(initials, faults))
    found = []
    for start in ((EMPTY,) if first else range(4)):
        for end in range(4):
            if end in (USER, ASSISTANT) or end == start or (start == EMPTY and end == SYSTEM and opens):
                cost, edits = cheapest_edits(initials, faults, start, (end,), last=False)
                found.append({"start": start, "end": end, "cost": cost, "edits": edits})
    return sorted(found, key=lambda w: w["edits"])


def _searcher(size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Search neighbouring rows in spans. A conversation that may go on outside them is left open."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        keys, places = pdf["conversation"].to_numpy(), pdf["place"].tolist()
        initials, faults = "".join(pdf["initial"]), pdf["fault"].to_numpy(np.uint8).tobytes()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        rows = []
        for a, b in zip(bounds, bounds[1:]):
            whole = 0 < a and b < len(keys) and b - a <= size
            for at in range(a, b, size):
                span = initials[at : min(b, at + size)], faults[at : min(b, at + size)]
                if whole:
                    cost, edits = cheapest_edits(*span, EMPTY, (EMPTY, ASSISTANT), last=True)
                    found = [{"start": EMPTY, "end": ASSISTANT, "cost": cost, "edits": edits}]
                else:
                    found = ways(*span, first=0 < a == at)
                rows.append((keys[at], places[at], whole, found))
        return pd.DataFrame(rows, columns=["conversation", "place", "whole", "ways"])

    return run


def _chain(pdf: pd.DataFrame) -> pd.DataFrame:
    """The cheapest way through all spans of a conversation, and what it inserts at the end.

    Ways are in the order of their letters, so that among equal costs the first one is right.
    """
    pdf = pdf.sort_values("place")
    ahead = {EMPTY: 0, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0}
    picks = []
    for span in reversed(pdf["ways"].tolist()):
        best: dict[int, tuple[int, int]] = {}
        for i, way in enumerate(span):
            if way["end"] in ahead:
                cost = way["cost"] + ahead[way["end"]]
                if way["start"] not in best or cost < best[way["start"]][0]:
                    best[way["start"]] = cost, i
        ahead = {state: cost for state, (cost, _) in best.items()}
        picks.append({state: i for state, (_, i) in best.items()})
    state, chosen = EMPTY, []
    for span, pick in zip(pdf["ways"], reversed(picks)):
        chosen.append(pick[state])
        state = span[pick[state]]["end"]
    ending = [""] * (len(pdf) - 1) + [{SYSTEM: "II", USER: "I"}.get(state, "")]
    return pd.DataFrame({"place": pdf["place"], "pick": chosen, "ending": ending})


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry out the edits of rows that come in order. Only the present row is held."""
    key, state, edits = None, EMPTY, ""
    columns = ["conversation", "edit", "turn", "old_role", "fault", "role", "text"]
    for pdf in batches:
        rows = []

        def insert() -> None:
            nonlocal state, edits
            while edits.startswith("I"):
                state, edits = NEXT[state], edits[1:]
                rows.append((key, "I", None, None, None, ROLES[state], ""))

        for conversation, turn, role, text, fault, more in pdf.itertuples(index=False, name=None):
            if more is not None:  # the first row of a span
                insert()
                if key is None or conversation != key:
                    state = EMPTY
                key, edits = conversation, more
            insert()
            edit, edits = edits[0], edits[1:]
            if edit == "K":
                state = KEPT[state, role[:1]]
            elif edit == "R":
                state = NEXT[state]
            new = role if edit == "K" else ROLES[state] if edit == "R" else None
            rows.append((key, edit, turn, role, fault, new, None if edit == "D" else text))
            if not edits.strip("I"):
                insert()
        yield pd.DataFrame(rows, columns=columns)


def _fault(text: Column, first: Column) -> Column:
    inked = F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return (F.when(inked == "", BLANK).when(~first, DUPLICATE).when(~F.right(inked, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
            .otherwise(SOUND))


def repair(rows: DataFrame, conversation_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The edits that repair each conversation: one row for each edit, the rows of a conversation together and in order.

    Rows are taken by turn, null turns first, and by role and text where turns are equal. A null role or
    text counts as one space; rows with a null conversation are one conversation. A row is blank, or
    repeats an earlier one's role and text, or is truncated if it doesn't end in a full stop, exclamation
    or question mark. Columns: conversation, edit (D, I, K or R), turn, old_role, fault (1 blank, 2
    repeated, 3 truncated, else 0), and role and text after the edit, null for deleted rows.
    """
    prepare(rows.sparkSession)
    shared_dir(rows.sparkSession)
    # Ids and turns travel as text, since pandas would turn whole numbers beside nulls into floats.
    base = rows.select(F.col(conversation_col).alias("_id"), F.col(turn_col).alias("_turn"),
                       *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    order = ["_id", "_turn", "role", "text"]
    # The checkpoint keeps the rows' places when a task is redone.
    placed = (base.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
              .checkpoint().withColumn("conversation", F.coalesce(F.concat(F.lit("="), F.col("_id").cast("string")), F.lit(""))))
    firsts = (placed.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
              .select("place", F.lit(True).alias("first")))
    judged = placed.join(firsts, "place", "left").withColumn("fault", _fault(F.col("text"), F.col("first").isNotNull()))
    way = "array<struct<start:int,end:int,cost:int,edits:string>>"
    spans = (judged.select("conversation", "place", F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"), "fault")
             .groupBy(F.shiftright("place", GROUP_BITS)).applyInPandas(_searcher(SPAN), f"conversation string, place long, whole boolean, ways {way}")
             .checkpoint())
    costs = spans.where("not whole").select("conversation", "place", F.transform("ways", lambda w: w.dropFields("edits")).alias("ways"))
    picks = costs.groupBy("conversation").applyInPandas(_chain, "place long, pick int, ending string")
    edits = (spans.join(picks, "place", "left")
             .select("place", F.concat(F.get("ways", F.coalesce("pick", F.lit(0)))["edits"], F.coalesce("ending", F.lit(""))).alias("edits")))
    kinds = {c: placed.schema[f"_{c}"].dataType for c in ("id", "turn")}
    done = (judged.join(edits, "place", "left").repartition("conversation").sortWithinPartitions("conversation", "place")
            .select("conversation", F.col("_turn").cast("string").alias("turn"), "role", "text", "fault", "edits")
            .mapInPandas(_apply, "conversation string, edit string, turn string, old_role string, fault int, role string, text string"))
    return (done.withColumn("turn", F.col("turn").cast(kinds["turn"]))
            .withColumn("conversation", F.nullif(F.col("conversation"), F.lit("")).substr(F.lit(2), F.lit(1 << 30)).cast(kinds["id"])))


def summarize(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair`: its faults, the cost and letters of its edits, and a hash.

    ``gaps`` counts the turns missing between the least and greatest, ``illegal`` the neighbouring rows
    whose roles don't follow each other. The hash is SHA-256 over the repaired ``role:text`` lines. It takes
    a conversation's lines one after another, so one task reads them all, but holds one batch at most.
    """
    kind = edits.schema["conversation"].dataType

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for pdf in batches:
            done = []
            for key, edit, turn, old, fault, role, text in pdf.itertuples(index=False, name=None):
                if now is None or key != now.key:
                    done += [now.row()] if now else []
                    now = _Summary(key)
                now.add(edit, turn, old, fault, role, text)
            yield pd.DataFrame(done, columns=_Summary.COLUMNS)
        if now:
            yield pd.DataFrame([now.row()], columns=_Summary.COLUMNS)

    plain = edits.select(F.coalesce(F.concat(F.lit("="), F.col("conversation").cast("string")), F.lit("")).alias("conversation"), "edit",
                         F.col("turn").cast("string").alias("turn"), "old_role", F.coalesce("fault", F.lit(0)).alias("fault"), "role", "text")
    return (plain.mapInPandas(run, "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                   "cost long, audit string, repaired_sha256 string")
            .withColumn("conversation", F.nullif(F.col("conversation"), F.lit("")).substr(F.lit(2), F.lit(1 << 30)).cast(kind)))


class _Summary:
    """What is counted over the edits of one conversation, which come in order."""

    COLUMNS = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def __init__(self, key: str):
        self.key, self.faults, self.illegal, self.cost, self.letters = key, [0] * 4, 0, 0, []
        self.first = self.turn = self.initial = None
        self.turns, self.hash, self.lines = 0, hashlib.sha256(), 0

    def add(self, edit: str, turn: str | None, old: str | None, fault: int, role: str | None, text: str | None) -> None:
        self.letters.append(edit)
        self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit] + (fault == TRUNCATED and edit != "D")
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + old[:1] not in ("su", "ua", "au")
            self.initial = old[:1]
            if turn is not None and turn != self.turn:
                self.first = self.first or turn
                self.turn, self.turns = turn, self.turns + 1
        if edit != "D":
            self.hash.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = int(self.turn) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.letters), self.hash.hexdigest())
