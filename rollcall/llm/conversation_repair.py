"""Give conversations a legal order of roles at the least cost.

A legal conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Its possible repairs are the paths of a lattice:
a node is a number of turns read and what the last turn written was, an arc is an
edit.  An auction finds the cheapest path.  It holds a price for every node, at
most the cost of what follows, and one path: the path's last node either raises
its price to the best offer of its neighbours and leaves the path, or the path
goes on to the neighbour that made the offer.  Prices along a path that arrives
are exact costs, so an edit belongs to a cheapest repair if it joins two exact
prices without a gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.line_runs import MARGIN

KEEP, REROLE, DELETE, INSERT = "KRDI"
ROLES = {"u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Turn codes: a role's initial, in upper case if the text is cut off; OTHER_* for other roles; GONE must be deleted.
OTHER, OTHER_CUT, GONE = "-", "+", "x"
#: A long conversation is priced in stretches of so many turns, the last one first.
STRETCH = 8

Node = tuple[int, int]


class Auction:
    """Prices and cheapest repair of one conversation, given a code for each turn."""

    def __init__(self, codes: str):
        self.codes = codes
        self.price: dict[Node, int] = {}
        self.exact = {(len(codes), START), (len(codes), ASSISTANT)}
        #: What every node of a stretch costs at least: the cheapest way on from its end.
        self.floors = [0]
        for turn in range(len(codes) - STRETCH, 0, -STRETCH):
            self.floors.append(min([self.settle((turn, state)) for state in range(4)]))

    def at(self, node: Node) -> int:
        """The price of a node."""
        price = self.price.get(node)
        return self.floors[max(len(self.codes) - node[0] - 1, 0) // STRETCH] if price is None else price

    def arcs(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        """The edits possible at a node, by initial: what each costs and where it leads."""
        turn, state = node
        code = self.codes[turn:turn + 1]
        due = "a" if state == USER else "u"
        if code:
            yield DELETE, DELETE_COST, (turn + 1, state)
        yield INSERT, INSERT_COST, (turn, AFTER[due])
        if code and code != GONE:
            cut = TRUNCATED_COST if code.isupper() or code == OTHER_CUT else 0
            role = code.lower()
            if role == due or role == "s" and state == START:
                yield KEEP, cut, (turn + 1, AFTER[role])
            yield REROLE, REROLE_COST + cut, (turn + 1, AFTER[due])

    def settle(self, origin: Node) -> int:
        """Extend and contract a path from ``origin`` until its prices are exact."""
        path = [origin]
        while path[-1] not in self.exact:
            node = path[-1]
            offer, following = min((cost + self.at(to), to) for _, cost, to in self.arcs(node))
            if self.at(node) < offer:
                self.price[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        self.exact.update(path)
        return self.at(origin)

    def cheapest(self) -> tuple[int, str, list[int], list[str]]:
        """Cost and edits of the cheapest repair, the first by initials of equal ones.

        Also returns, for each turn that it leaves, where it comes from (-1: nowhere)
        and its new role (empty: its own).
        """
        node, edits, sources, roles = (0, START), "", [], []
        cost = self.settle(node)
        while node not in ((len(self.codes), START), (len(self.codes), ASSISTANT)):
            edit, to = next((edit, to) for edit, cost_of, to in self.arcs(node)
                            if cost_of + self.settle(to) == self.at(node))
            edits += edit
            if edit != DELETE:
                sources.append(-1 if edit == INSERT else node[0])
                roles.append("" if edit == KEEP else ROLES["u" if to[1] == USER else "a"])
            node = to
        return cost, edits, sources, roles


@lru_cache(100_000)
def _repair(codes: str) -> tuple[int, str, list[int], list[str]]:
    return Auction(codes).cheapest()


@F.pandas_udf(T.StructType().add("cost", T.LongType()).add("edits", T.StringType())
              .add("sources", T.ArrayType(T.IntegerType())).add("roles", T.ArrayType(T.StringType())))
def _repairs(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_repair(c) for c in codes], columns=["cost", "edits", "sources", "roles"])


def _turn_code() -> Column:
    cut = F.col("fault") == "truncated"
    initial = F.substring("role", 1, 1)
    return (F.when(F.col("fault").isin("blank", "duplicate"), GONE)
            .when(initial.isin("s", "u", "a"), F.when(cut, F.upper(initial)).otherwise(initial))
            .when(cut, OTHER_CUT).otherwise(OTHER))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Count each conversation's faults and repair it: one row per ``conv_id``.

    ``turns`` holds ``conv_id, turn, role, text``.  A conversation's rows are taken by
    ``turn``, nulls first, equal ones by role and text.  Null roles and texts count
    as empty.  A row is ``blank`` (no text), else ``duplicate`` (an earlier row has its
    role and text), else ``truncated`` (its text does not end a sentence).

    Roles are told apart by their first letter.  ``gaps`` counts the numbers missing
    between the first and the last turn, ``illegal`` the neighbours that may not
    follow each other.  ``cost`` and ``edits`` describe the cheapest repair: K keeps a
    row, R gives it another role, D deletes it (a must for blank and duplicate rows)
    and I inserts an empty turn.  ``repaired`` holds the ``(role, text)`` left.  An empty
    table gives an empty result.

    Rows are shuffled once, by conversation.  A conversation is one value of the
    result and must fit into a task; the auction sees one letter per turn.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    body = F.btrim("text", F.lit(MARGIN))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(body == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated"))
    rows = (rows.repartition("conv_id").withColumn("again", again).withColumn("fault", fault).withColumn("code", _turn_code()))
    whole = rows.groupBy("conv_id").agg(
        *[F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "again", "code"))).alias("turns"))
    numbers = F.array_compact(F.col("turns.turn"))
    initials = F.transform("turns.role", lambda r: F.substring(r, 1, 1))
    # The last turn has no next one: its pair is null and never counts.
    follows = F.transform("initials", lambda r, i: F.concat(r, F.get("initials", i + 1)))
    left = F.transform(F.arrays_zip("repair.sources", "repair.roles"), lambda x: F.struct(
        F.when(x["roles"] != "", x["roles"]).otherwise(F.get("turns.role", x["sources"])).alias("role"),
        F.coalesce(F.get("turns.text", x["sources"]), F.lit("")).alias("text")))
    return (whole.withColumns({"numbers": numbers, "initials": initials})
            .withColumn("repair", _repairs(F.array_join("turns.code", "")))
            .select("conv_id",
                    F.coalesce(F.array_max("numbers") - F.array_min("numbers") + 1 - F.size(F.array_distinct("numbers")), F.lit(0)).alias("gaps"),
                    "blank", "duplicate", "truncated",
                    F.size(F.filter(follows, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
                    "repair.cost", "repair.edits", left.alias("repaired")))
