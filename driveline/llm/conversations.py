"""Repair of conversation structure with the cheapest edits.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn. Each damaged conversation gets the cheapest edits
that make it so, and of several cheapest lists of edits the first in ASCII
order: D deletes a turn, I inserts an empty one, K keeps a turn and R gives it
another role.

Dynamic programming keeps, after each turn, the best edits for each role that
the repaired part may end with. These lists share their beginnings as linked
nodes, so a turn adds a few nodes and copies nothing. Two lists of equal cost
are compared by finding their longest common beginning: rolling hashes of the
beginnings, reached through links to the ancestors 1, 2, 4, ... nodes back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
LEGAL_PAIRS = ("su", "ua", "au")
DELETE, CHANGE, CUT_OFF = 3, 2, 1
#: What a repaired beginning ends with: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Endings after which a turn of this role may follow.
AFTER = {"s": (NOTHING,), "u": (NOTHING, SYSTEM, ASSISTANT), "a": (USER,)}
ENDING = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
PRIME, BASE = (1 << 61) - 1, 1_000_003
#: Nodes after which edits that all lists share are written out.
MANY_NODES = 20_000
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class EditLists:
    """Strings of edits as paths from one root; a string is named by its last node."""

    def __init__(self):
        self.settled = bytearray()
        self.clear()

    def clear(self) -> None:
        self.letters, self.depths, self.hashes, self.ups = [""], [0], [0], [[]]

    def add(self, node: int, letter: str) -> int:
        """``node``'s string with one more letter."""
        up = [node]  # ancestors 1, 2, 4, ... nodes back
        while len(self.ups[up[-1]]) >= len(up):
            up.append(self.ups[up[-1]][len(up) - 1])
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * BASE + ord(letter)) % PRIME)
        self.ups.append(up)
        return len(self.letters) - 1

    def ancestor(self, node: int, depth: int) -> int:
        """The node at ``depth`` on the way to ``node``."""
        while back := self.depths[node] - depth:
            node = self.ups[node][back.bit_length() - 1]
        return node

    def text(self, node: int) -> str:
        found = []
        while node:
            found.append(self.letters[node])
            node = self.ups[node][0]
        return "".join(reversed(found))

    def same(self, a: int, b: int) -> bool:
        """Whether two nodes of equal depth and hash have equal strings, letter by letter up to a shared node."""
        while a != b and self.letters[a] == self.letters[b]:
            a, b = self.ups[a][0], self.ups[b][0]
        return a == b

    def less(self, a: int, b: int) -> bool:
        """Whether ``a``'s string comes before ``b``'s."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if self.hashes[x] == self.hashes[y]:
            return self.depths[a] < self.depths[b] if self.same(x, y) else self.text(a) < self.text(b)
        for k in reversed(range(len(self.ups[x]))):
            if k < len(self.ups[x]) and self.hashes[self.ups[x][k]] != self.hashes[self.ups[y][k]]:
                x, y = self.ups[x][k], self.ups[y][k]
        if not self.same(self.ups[x][0], self.ups[y][0]):  # two strings with one hash
            return self.text(a) < self.text(b)
        return self.letters[x] < self.letters[y]

    def settle(self, ends: list[int]) -> list[int]:
        """Write out what the strings ``ends`` all begin with and forget all others; returns the new names of ``ends``."""
        kept, tips = set(), set(ends)
        while len(tips) > 1:  # an ancestor has a smaller number than its descendants
            last = max(tips)
            kept.add(last)
            tips = tips - {last} | {self.ups[last][0]}
        root = tips.pop()
        self.settled += self.text(root).encode()
        rest = [(n, self.ups[n][0], self.letters[n]) for n in sorted(kept)]
        names = {root: 0}
        self.clear()
        for node, parent, letter in rest:
            names[node] = self.add(names[parent], letter)
        return [names[n] for n in ends]


@dataclass
class Best:
    """The best edits for one ending: cost, string of edits, and the running hash of the repaired turns."""

    cost: int
    edits: int
    digest: object


@dataclass
class Repair:
    """One conversation, fed turn by turn; what it remembers of a turn is a few letters, never its text."""

    lists: EditLists = field(default_factory=EditLists)
    first: int | None = None
    turn: int | None = None
    turns: int = 0
    initial: str | None = None
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(COUNTS, 0))

    def __post_init__(self):
        self.best: list[Best | None] = [Best(0, 0, hashlib.sha256()), None, None, None]
        self.insert()

    def choose(self, ending: int, options: list[tuple[int, int, str, str | None]], now: Best | None = None) -> Best | None:
        """The best of ``now`` and ``options`` (cost, ending before, edit, line that it adds)."""
        least = min([o[0] for o in options] + ([now.cost] if now else []), default=None)
        best, line, before = (now, None, None) if now and now.cost == least else (None, None, None)
        for cost, start, edit, added in options:
            if cost == least:
                found = Best(cost, self.lists.add(self.best[start].edits, edit), None)
                if best is None or self.lists.less(found.edits, best.edits):
                    best, line, before = found, added, start
        if before is not None:
            best.digest = self.best[before].digest
            if line is not None:
                best.digest = best.digest.copy()
                best.digest.update((line if before == NOTHING else "\n" + line).encode())
        return best

    def insert(self) -> None:
        """Let each ending also come from an inserted turn. A second one in a row can only follow the first."""
        for role in "ua":
            options = [(self.best[b].cost + CHANGE, b, "I", ROLES[role] + ":") for b in AFTER[role] if self.best[b]]
            self.best[ENDING[role]] = self.choose(ENDING[role], options, self.best[ENDING[role]])

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.turn
            self.turn = turn
        visible = text.rstrip(BLANKS)
        fault = "blank" if not visible else "duplicate" if repeated else "truncated" if visible[-1] not in SENTENCE_ENDS else None
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        self.counts["illegal"] += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
        self.initial = initial
        options: list[list] = [[(b.cost + DELETE, end, "D", None)] if b else [] for end, b in enumerate(self.best)]
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF if fault else 0
            edits = [(r, CHANGE, "R", name) for r, name in ROLES.items()] + ([(initial, 0, "K", role)] if initial in AFTER else [])
            for r, cost, edit, name in edits:
                options[ENDING[r]] += [(self.best[b].cost + cost + extra, b, edit, f"{name}:{text}") for b in AFTER[r] if self.best[b]]
        self.best = [self.choose(end, found) for end, found in enumerate(options)]
        self.insert()
        # edits that end with an assistant turn can go on like these two at no more than the cost of one deletion
        last = self.best[ASSISTANT].cost
        for end, extra in ((NOTHING, DELETE), (SYSTEM, 0)):
            if self.best[end] and self.best[end].cost > last + extra:
                self.best[end] = None
        if len(self.lists.letters) > MANY_NODES:
            live = [b for b in self.best if b]
            for b, edits in zip(live, self.lists.settle([b.edits for b in live]), strict=True):
                b.edits = edits

    def result(self) -> list:
        best, empty = self.best[ASSISTANT], self.best[NOTHING]
        if empty and (empty.cost < best.cost or empty.cost == best.cost and self.lists.less(empty.edits, best.edits)):
            best = empty
        self.counts["cost"] = best.cost
        self.counts["gaps"] = self.turn - self.first + 1 - self.turns if self.turns else 0
        return [*self.counts.values(), self.lists.settled.decode() + self.lists.text(best.edits), best.digest.hexdigest()]


def _plain(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, gaps (missing turn numbers), the number of blank,
    duplicate and truncated turns (each turn counts for its first fault), illegal
    (neighbouring roles out of order), cost, audit (the edits' letters in order)
    and repaired_sha256 (of the repaired ``role:text`` lines). Deleting costs 3,
    inserting and changing a role 2, keeping a truncated turn 1; blank and
    duplicate turns must go.

    Turns follow one another by number, those without one first, then by role and
    text. A null role or text counts as one space. ``conversations`` (conv_id)
    names more conversations to report; one without turns has zeros, no edits and
    the hash of nothing. A conversation passes through one task turn by turn,
    since its hash depends on all of them in order; none is held in memory.
    Other columns are ignored; an empty table gives an empty one.
    """
    near = _plain(turns).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ordered = near.withColumn("repeated", seen > 1).sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
        key, repair = None, None
        for batch in batches:
            done = []
            columns = (batch["conv_id"], batch["turn"].astype(object).where(batch["turn"].notna(), None), batch["role"], batch["text"], batch["repeated"])
            for conv, turn, *rest in zip(*(c.tolist() for c in columns), strict=True):
                if repair is None or conv != key:
                    done += [[key, *repair.result()]] if repair else []
                    key, repair = conv, Repair()
                repair.add(None if turn is None else int(turn), *rest)
            yield pd.DataFrame(done, columns=names)
        if repair:
            yield pd.DataFrame([[key, *repair.result()]], columns=names)

    kind = turns.schema["conv_id"].dataType.simpleString()
    found = ordered.mapInPandas(run, f"conv_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    nothing = dict.fromkeys(COUNTS, 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").fillna(nothing)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the repaired conversations, turn by turn.

    ``repairs`` comes from :func:`repair_conversations` over the same ``turns``.
    """
    numbered = _plain(turns).withColumn("_row", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))).drop("turn")
    letters = repairs.select(F.col("conv_id").alias("_conv"), F.posexplode(F.split("audit", "")).alias("_at", "edit")).where("edit <> ''")
    so_far = Window.partitionBy("_conv").orderBy("_at")
    letters = letters.withColumn("_nth", F.count(F.when(F.col("edit") != "I", 1)).over(so_far)).where("edit <> 'D'")
    source = (F.col("_conv") == F.col("conv_id")) & (F.col("_nth") == F.col("_row")) & (F.col("edit") != "I")
    placed = letters.join(numbered, source, "left").withColumn("place", F.row_number().over(so_far))
    system = F.max(F.when((F.col("edit") == "K") & F.col("role").startswith("s"), 1).otherwise(0)).over(Window.partitionBy("_conv"))
    made = F.when((F.col("place") - system) % 2 == 1, "user").otherwise("assistant")
    return placed.select(
        F.col("_conv").alias("conv_id"), "place", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(made).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
