"""Repair of conversations whose turns are damaged, by generalised LR parsing of their roles.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Each turn may be kept, given another role or
deleted, and empty turns may be inserted. Blank turns and repeats must go;
turns that end within a sentence may stay at a price. The parser follows all
of these at once on a stack whose branches share what they have in common.
Branches with equal tops are merged: the cheapest edits stay, and of equally
cheap ones those whose initials come first in the alphabet.

Turns are numbered in the order of the whole table and parsed in blocks, so a
conversation may be longer than a task can hold. Where a block begins within a
conversation, it is parsed from every top that the stack can have there, and
the blocks' results are chained afterwards.

Turns with one number are ordered by role and text. A null role or text counts
as one space, null turn numbers come first, and rows without a conversation id
are one conversation.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import in_order, runs_of, stored

#: LR states of the grammar "pairs: u a | pairs u a", with a system turn or nothing before the pairs.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
REDUCE = {5: 2, 7: 3}
AFTER_PAIRS = {0: 3, 1: 4}
ACCEPTED = (0, 3, 4)
#: For each top of a stack one stack that has it; what may follow depends on the top alone.
STACKS = {0: (0, None), 1: (1, (0, None)), 2: (2, (0, None)), 3: (3, (0, None)), 4: (4, (1, (0, None))), 6: (6, (3, (0, None)))}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Turns per block, as a power of two.
BLOCK_BITS = 13
SPACE = " \t\n\x0b\x0c\r"
PART = (
    "conv string, block long, first_place long, blank long, duplicate long, truncated long, illegal long, "
    "first_role string, last_role string, first_turn long, last_turn long, turns long, "
    "paths array<struct<entry:int,exit:int,cost:long,place:int,kept:long,audit:string>>"
)
CHAINED = "conv string, block long, entry int, exit int, tail int, illegal long, turns long, offset long, has_system boolean"


def _shift(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role``, with finished pairs reduced; None where that role can't follow."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (AFTER_PAIRS[stack[0]], stack)
    return stack


def _merge(tops: dict, cost: int, audit: str, stack: tuple | None) -> bool:
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
        return False
    tops[stack[0]] = (cost, audit, stack)
    return True


def _with_inserts(tops: dict) -> dict:
    tops = dict(tops)
    open_tops = list(tops.values())
    while open_tops:
        cost, audit, stack = open_tops.pop()
        for role in "ua":
            after = _shift(stack, role)
            if _merge(tops, cost + INSERT, audit + "I", after):
                open_tops.append(tops[after[0]])
    return tops


def parse(turns: str, entry: int = 0) -> dict[int, tuple[int, str]]:
    """The cheapest edits of ``turns`` for each top that the stack can end with: their cost and initials.

    A turn is given as the initial of its role, as a capital if it is
    truncated, or as ``-`` if it must be deleted.
    """
    tops = {entry: (0, "", STACKS[entry])}
    for turn in turns:
        reached: dict = {}
        role, extra = turn.lower(), TRUNCATED * turn.isupper()
        for cost, audit, stack in _with_inserts(tops).values():
            _merge(reached, cost + DELETE, audit + "D", stack)
            if turn != "-":
                _merge(reached, cost + extra, audit + "K", _shift(stack, role))
                for other in "ua":
                    _merge(reached, cost + extra + REROLE, audit + "R", _shift(stack, other))
        tops = reached
    return {top: (cost, audit) for top, (cost, audit, _) in tops.items()}


def inserts_to_finish(top: int) -> int:
    """How many turns are missing after a stack with this top."""
    stack, n = STACKS[top], 0
    while stack[0] not in ACCEPTED:
        stack, n = _shift(stack, "u") or _shift(stack, "a"), n + 1
    return n


@functools.lru_cache(100_000)
def repair(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a whole conversation sound."""
    ends = [(cost + INSERT * (n := inserts_to_finish(top)), audit + "I" * n) for top, (cost, audit) in parse(turns).items()]
    return min(ends)


def _kept(audit: str) -> int:
    return len(audit) - audit.count("D")


def _paths(turns: str) -> list[dict]:
    paths = []
    for entry in STACKS:
        found = sorted((audit, top, cost) for top, (cost, audit) in parse(turns, entry).items())
        paths += [
            {"entry": entry, "exit": top, "cost": cost, "place": place, "kept": _kept(audit), "audit": audit}
            for place, (audit, top, cost) in enumerate(found)
        ]
    return paths


def _parse_block(turns: pd.DataFrame, firsts: pd.DataFrame) -> pd.DataFrame:
    turns = turns.sort_values("place")
    blank, conv = turns.blank.to_numpy(bool), turns.conv.to_numpy(object)
    duplicate = ~blank & ~turns.place.isin(firsts.place).to_numpy(bool)
    truncated = ~blank & ~duplicate & turns.truncated.to_numpy(bool)
    roles = turns.role.str[:1].where(turns.role.str[:1].isin(["s", "u", "a"]), "x").to_numpy(object)
    codes = "".join(np.where(blank | duplicate, "-", np.where(truncated, np.char.upper(roles.astype(str)), roles.astype(str))))
    names = "".join(roles)
    number = turns.turn.to_numpy(float, na_value=np.nan)
    known = turns.turn.astype("Int64").tolist()
    starts = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
    out = []
    for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(turns)], strict=True):
        illegal = sum(names[k : k + 2] not in ("su", "ua", "au") for k in range(i, j - 1))
        first = i + int(np.isnan(number[i:j]).sum())
        numbers = known[first:j]
        # A conversation that may go on in the next block or come from the last one is parsed from every top.
        if 0 < i and j < len(turns):
            cost, audit = repair(codes[i:j])
            paths = [{"entry": 0, "exit": None, "cost": cost, "place": 0, "kept": _kept(audit), "audit": audit}]
        else:
            paths = _paths(codes[i:j])
        out.append((
            conv[i], turns.block.iloc[0], turns.place.iloc[i], blank[i:j].sum(), duplicate[i:j].sum(), truncated[i:j].sum(), illegal,
            names[i], names[j - 1], numbers[0] if numbers else None, numbers[-1] if numbers else None, len(set(numbers)), paths,
        ))
    result = pd.DataFrame(out, columns=[c.split()[0] for c in PART.split("<")[0].split(", ")])
    return result.astype({"first_turn": "Int64", "last_turn": "Int64"})


def _chain(parts: pd.DataFrame) -> pd.DataFrame:
    """The best way through the parts of one conversation, from costs and the order of initials within each part."""
    parts = parts.sort_values("block")
    tops, back = {0: (0, (0,))}, []
    for paths in parts.paths:
        reached: dict = {}
        for p in paths:
            if p["entry"] in tops:
                cost, place = tops[p["entry"]]
                option = (cost + p["cost"], (*place, p["place"]), p["entry"], p["kept"])
                reached[p["exit"]] = min(option, reached.get(p["exit"], option))
        order = sorted(option[1] for option in reached.values())
        tops = {top: (option[0], (order.index(option[1]),)) for top, option in reached.items()}
        back.append({top: option[2:] for top, option in reached.items()})
    exit_top = min(tops, key=lambda top: (tops[top][0] + INSERT * inserts_to_finish(top), tops[top][1]))
    tail, chosen = inserts_to_finish(exit_top), []
    for step in reversed(back):
        entry, kept = step[exit_top]
        chosen.append((entry, exit_top, kept))
        exit_top = entry
    chosen.reverse()
    total, offset, rows = sum(kept for *_, kept in chosen) + tail, 0, []
    role = turn = None
    for part, (entry, top, kept) in zip(parts.itertuples(), chosen, strict=True):
        illegal = part.illegal + (role is not None and role + part.first_role not in ("su", "ua", "au"))
        turns = part.turns - (turn is not None and part.first_turn == turn)
        rows.append((part.conv, part.block, entry, top, 0, illegal, turns, offset, total % 2 == 1))
        role, offset = part.last_role, offset + kept
        turn = turn if pd.isna(part.last_turn) else part.last_turn
    rows[-1] = (*rows[-1][:4], tail, *rows[-1][5:])
    return pd.DataFrame(rows, columns=[c.split()[0] for c in CHAINED.split(", ")])


def _edits(parts: pd.DataFrame) -> pd.DataFrame:
    """One row per edit that leaves a turn: where it ends up, the role due there, and the place of the turn it was made from."""
    sizes = parts.audit.str.len().to_numpy()
    edits = np.frombuffer("".join(parts.audit).encode(), "S1")
    owner = np.repeat(np.arange(len(parts)), sizes)
    starts = np.cumsum(sizes) - sizes

    def counted(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return total[1:] - total[starts][owner]

    stays, is_row = edits != b"D", edits != b"I"
    position = parts.offset.to_numpy()[owner] + counted(stays)
    roles = np.where((position - parts.has_system.to_numpy(np.int64)[owner]) % 2 == 1, "user", "assistant")
    places = pd.Series(parts.first_place.to_numpy()[owner] + counted(is_row) - 1, dtype="Int64").where(is_row)
    found = {"conv": parts.conv.to_numpy()[owner], "position": position, "edit": edits.astype(str), "new_role": roles, "place": places}
    return pd.DataFrame(found)[stays]


class Repairs:
    """The cheapest repair of every conversation in ``turns``."""

    def __init__(self, turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        self.id_type, self.conv_id = turns.schema[conv_id].dataType, conv_id
        words = F.coalesce(F.col(text), F.lit(" "))
        stripped = F.rtrim(words, F.lit(SPACE))
        rows = turns.select(
            F.coalesce(F.concat(F.lit("+"), F.col(conv_id).cast("string")), F.lit("")).alias("conv"), F.col(turn).cast("long").alias("turn"),
            F.coalesce(F.col(role), F.lit(" ")).alias("role"), words.alias("text"), F.left(words, F.lit(64)).alias("beginning"),
            F.sha2(words, 256).alias("text_key"), (stripped == "").alias("blank"), (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
            F.monotonically_increasing_id().alias("row"),
        )
        self.rows = in_order(rows, "conv", "turn", "role", "beginning", "text_key", "row").withColumn("block", F.shiftright("place", BLOCK_BITS))
        # Copies meet in the partial aggregation; what goes on is the place of the first one.
        firsts = self.rows.filter("not blank").groupBy("conv", "role", "text_key").agg(F.min("place").alias("place"))
        firsts = firsts.select("place", F.shiftright("place", BLOCK_BITS).alias("block"))
        slim = self.rows.select("block", "place", "conv", "turn", "role", "blank", "truncated")
        parts = stored(slim.groupBy("block").cogroup(firsts.groupBy("block")).applyInPandas(_parse_block, PART), "parsed_blocks")

        whole = parts.filter("paths[0].exit is null").select(
            "*", F.lit(0).cast("long").alias("offset"), (F.col("paths")[0]["kept"] % 2 == 1).alias("has_system"),
            F.col("paths")[0]["cost"].alias("cost"), F.col("paths")[0]["audit"].alias("audit"),
        )
        split = parts.filter("paths[0].exit is not null")
        costs = F.transform("paths", lambda p: p.dropFields("audit"))
        chained = split.withColumn("paths", costs).groupBy("conv").applyInPandas(_chain, CHAINED)
        split = split.drop("illegal", "turns").join(chained, ["conv", "block"])
        path = F.filter("paths", lambda p: (p["entry"] == F.col("entry")) & (p["exit"] == F.col("exit")))[0]
        split = split.withColumns({
            "cost": path["cost"] + INSERT * F.col("tail"), "audit": F.concat(path["audit"], F.repeat(F.lit("I"), F.col("tail"))),
        })
        self.parts = stored(whole.select(sorted(whole.columns)).unionByName(split.select(sorted(whole.columns))).drop("paths"), "repairs")

    def _original_id(self):
        return F.when(F.col("conv") != "", F.substring("conv", 2, 2**31 - 1)).cast(self.id_type).alias(self.conv_id)

    def summary(self) -> DataFrame:
        """One row per conversation: its faults, what their repair costs and the initials of all edits in order.

        A fault is counted once per turn: blank, else a repeat of an earlier
        turn, else truncated. ``gaps`` are missing turn numbers, ``illegal``
        neighbours whose roles can't follow each other.
        """
        totals = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
        gaps = F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0))
        pieces = F.sort_array(F.collect_list(F.struct("block", "audit")))
        audit = F.array_join(F.transform(pieces, lambda p: p["audit"]), "")
        found = self.parts.groupBy("conv").agg(gaps.alias("gaps"), *totals, audit.alias("audit"))
        return found.select(self._original_id(), *found.columns[1:])

    def repaired(self) -> DataFrame:
        """The turns of all conversations after repair: ``position`` from 1, the ``edit`` made, ``role`` and ``text``."""

        def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for some in runs_of(batch.audit.str.len().to_numpy(), 500_000):
                    yield _edits(batch.iloc[some])

        edits = self.parts.select("conv", "first_place", "audit", "offset", "has_system")
        edits = edits.mapInPandas(expand, "conv string, position long, edit string, new_role string, place long")
        found = edits.join(self.rows.select("place", "role", "text"), "place", "left")
        role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
        return found.select(self._original_id(), "position", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(repaired: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines.

    A digest has to read its lines one after another, so a conversation passes
    through one task; it is read as a stream and never held there.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.conv, batch.line, strict=True):
                if conv != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv", "digest"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conv", "digest"])

    key = F.coalesce(F.concat(F.lit("+"), F.col(conv_id).cast("string")), F.lit("")).alias("conv")
    lines = repaired.select(key, "position", F.concat_ws(":", "role", "text").alias("line"))
    found = lines.repartition("conv").sortWithinPartitions("conv", "position").drop("position").mapInPandas(digest, "conv string, digest string")
    original = F.when(F.col("conv") != "", F.substring("conv", 2, 2**31 - 1)).cast(repaired.schema[conv_id].dataType)
    return found.select(original.alias(conv_id), "digest")
