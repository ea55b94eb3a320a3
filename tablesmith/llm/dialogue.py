"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A good conversation is an optional system turn and then pairs of a user and an assistant turn, or nothing at all. Every turn is kept,
given another role or deleted, and empty turns may be inserted. Of the cheapest repairs, the one whose edits' letters come first counts.

A turn moves the repair between four states: 0 at the start, 1 after a system turn, 2 after a user turn and 3 after an assistant turn.
Costs are found by dynamic programming over these states. Long conversations are cut into segments: each segment's costs form a small
matrix, matrices are joined per conversation, and every segment then finds its own edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import job_dir

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
FAULTS = ["", "blank", "duplicate", "truncated"]
WHITE = " \t\n\x0b\f\r"
#: Turns in a segment, at most, as a power of two.
BLOCK_BITS = 10
FAR = 1 << 40
#: The state after a user or assistant turn that is inserted or gets its role, and after a system, user, assistant or other turn that is kept.
NEW = [2, 2, 3, 2]
KEPT = [[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1] * 4]
#: What is still to pay in each state after the last turn.
END = [0, 2 * INSERT, INSERT, 0]


def placed_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rows (conv, turn, role, text, pos) stored in order: ``pos`` rises along each conversation, by turn with nulls first.

    Turns with equal numbers are ordered by role and text. Null roles and texts count as a blank. Rows are dealt to tasks by ranges,
    so a conversation with very many turns is spread over several.
    """
    spark = turns.sparkSession
    rows = turns.select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    order = ["conv", "turn", "role", F.left("text", F.lit(100)), F.md5("text"), F.xxhash64(F.monotonically_increasing_id())]
    names = [f"o{i}" for i in range(3)]
    rows = rows.select("*", *[c.alias(n) for c, n in zip(order[3:], names)])
    keys = ["conv", "turn", "role", *names]
    path = f"{job_dir(spark, 'dialogue')}/turns"
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*names)
    rows.withColumn("pos", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def judged_turns(placed: DataFrame) -> DataFrame:
    """Rows (conv, turn, pos, sign, fault) without texts: the role's initial, and the turn's first fault as an index of ``FAULTS``."""
    shown = F.rtrim(F.col("text"), F.lit(WHITE))
    same = F.md5(F.to_json(F.struct("conv", "role", "text")))
    rows = placed.select("conv", "turn", "pos", F.left("role", F.lit(1)).alias("sign"), same.alias("same"), F.right(shown, F.lit(1)).alias("last"))
    first = rows.groupBy("same").agg(F.min("pos").alias("first"))
    fault = F.when(F.col("last") == "", 1).when(F.col("pos") > F.col("first"), 2).when(~F.col("last").isin(*".!?"), 3).otherwise(0)
    return rows.join(first, "same").select("conv", "turn", "pos", "sign", fault.alias("fault"))


def _steps():
    """The cost of getting from each state to each other one by one turn of each kind, turns inserted before it included."""
    import numpy as np

    steps = np.full((12, 4, 4), FAR)
    for kind in range(12):
        for a in range(4):
            state, paid = a, 0
            for _ in range(3):
                ways = [(state, DELETE)]
                if kind % 3 < 2:
                    extra = TRUNCATED * (kind % 3)
                    ways += [(NEW[state], REROLE + extra), (KEPT[kind // 3][state], KEEP + extra)]
                for b, cost in ways:
                    if b >= 0:
                        steps[kind, a, b] = min(steps[kind, a, b], paid + cost)
                state, paid = NEW[state], paid + INSERT
    return steps


def least_edits(kinds, tails, firsts, lasts):
    """For each segment: the state it ends in and its edits, for each state that it can start in.

    ``kinds`` has an array for each segment, ``tails`` what is to pay in each state after it. A turn's edits are letters (Delete, Insert,
    Keep, Rerole), each with the initial of a new role, such as ``IuK``; turns inserted at the end go with the last one.

    After the costs, the optimal steps are ranked by the letters that follow: ranks of 1, 2, 4, ... letters come from two ranks of half
    the length. In each state the step of least rank is taken, and pointers that double in length mark the path.
    """
    import numpy as np

    sizes = np.array([len(k) for k in kinds])
    base = np.concatenate([[0], np.cumsum(sizes + 1)])
    kind = np.full(base[-1], -1)
    kind[np.delete(np.arange(base[-1]), base[1:] - 1)] = np.concatenate(kinds)
    cost, steps = np.full((base[-1], 4), FAR), _steps()
    cost[base[1:] - 1] = tails
    for t in range(1, sizes.max() + 1):
        at = base[1:][sizes >= t] - 1 - t
        cost[at] = (steps[kind[at]] + cost[at + 1][:, None]).min(2)

    layer, state = np.repeat(np.arange(base[-1]), 4), np.tile(np.arange(4), base[-1])
    own, ending = kind[layer], np.zeros(base[-1], bool)
    ending[(base[1:] - 1)[lasts]] = True
    extra, turn, free = TRUNCATED * (own % 3 == 1), own >= 0, (own >= 0) & (own % 3 < 2)
    new, kept = np.array(NEW)[state], np.array(KEPT)[own // 3, state]
    ways = [
        (turn, layer + 1, state, DELETE), (turn | ending[layer], layer, new, INSERT),
        (free & (kept >= 0), layer + 1, kept, KEEP + extra), (free, layer + 1, new, REROLE + extra),
    ]
    steps = []
    for letter, (allowed, to, b, price) in enumerate(ways):
        to = np.minimum(to, base[-1] - 1)
        good = np.flatnonzero(allowed & (cost[to, b] + price == cost[layer, state]) & (cost[layer, state] < FAR))
        steps.append(np.stack([good, 4 * to[good] + b[good], np.full(len(good), letter)]))
    origin, target, letter = np.concatenate(steps, 1)
    nodes = np.arange(4 * base[-1])

    def best_of(rank):
        order, best = np.lexsort((-rank, origin)), np.full(len(nodes), -1)
        best[origin[order]] = order
        return best

    rank, end = letter + 1, target
    while (following := best_of(rank)[end]).max(initial=-1) >= 0:
        then = np.where(following >= 0, rank[following], 0)
        rank = np.unique(rank * (rank.max() + 1) + then, return_inverse=True)[1] + 1
        end = np.where(following >= 0, end[following], end)
    best = best_of(rank)
    jumps = [np.where(best >= 0, target[best], nodes)]
    while not np.array_equal(more := jumps[-1][jumps[-1]], jumps[-1]):
        jumps.append(more)

    segment = np.repeat(np.arange(len(sizes)), sizes + 1)
    exits, edits = [[-1] * 4 for _ in sizes], [[None] * 4 for _ in sizes]
    for a in range(4):
        starting = np.flatnonzero(~firsts | (a == 0))
        at = 4 * base[starting] + a
        seen = np.zeros(len(nodes), bool)
        seen[at] = True
        for jump in reversed(jumps):
            seen[jump[np.flatnonzero(seen)]] = True
        for s, out in zip(starting, jumps[-1][at] % 4):
            exits[s][a], edits[s][a] = int(out), [""] * int(sizes[s])
        path = np.flatnonzero(seen & (best >= 0))
        insert = letter[best[path]] == 1
        # Within a turn's own states, inserted turns come first; a second one follows the first.
        later = insert & np.isin(path, target[best[path[insert]]])
        path = path[np.lexsort((~insert * 2 + later, path // 4))]
        spots = np.minimum(path // 4 - base[segment[path // 4]], sizes[segment[path // 4]] - 1)
        for s, i, way, to in zip(segment[path // 4], spots, letter[best[path]], target[best[path]] % 4):
            edits[s][a][i] += "DIKR"[way] + ("  ua"[to] if way % 2 else "")
    return exits, edits


def repair(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns and a report on each conversation.

    Turns are rows (conv, pos, step, edit, role, text), ordered by pos and step; deleted ones stay with null role and text. The report
    has conv, gaps (missing turn numbers), blank, duplicate, truncated (turns by first fault), illegal (neighbours whose roles do not
    follow each other), cost, and audit, the edits' letters. A null conversation key is a key of its own; other columns are left out. An empty
    table gives no rows.
    """
    spark = turns.sparkSession
    placed = placed_turns(turns, conv, turn, role, text)
    path = job_dir(spark, "dialogue")
    judged = judged_turns(placed)
    sign = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.col("sign")), F.lit(0)), F.lit(4)) - 1
    kind = sign * 3 + F.element_at(F.array(*map(F.lit, (0, 2, 2, 1))), F.col("fault") + 1)
    turns_of = F.sort_array(F.collect_list(F.struct("pos", kind.cast("int").alias("kind"), "sign", "turn", "fault")))
    segments = judged.groupBy("conv", F.shiftright("pos", BLOCK_BITS).alias("block")).agg(turns_of.alias("turns"))
    segments.select("conv", F.col("turns")[0]["pos"].alias("segment"), "turns").write.parquet(f"{path}/segments")
    segments = spark.read.parquet(f"{path}/segments")

    @F.pandas_udf("array<long>")
    def matrix(kinds):
        import numpy as np
        import pandas as pd

        steps = _steps()

        def joined(own):
            total = steps[own[0]]
            for k in own[1:]:
                total = (total[:, :, None] + steps[k][None]).min(1)
            return np.minimum(total, FAR).ravel()

        return pd.Series([joined(k) for k in kinds])

    @F.pandas_udf("array<array<long>>")
    def tails(matrices):
        import numpy as np
        import pandas as pd

        out = []
        for own in matrices:
            tail = [np.array(END)]
            for m in own[:0:-1]:
                tail.append((np.asarray(m).reshape(4, 4) + tail[-1]).min(1))
            out.append([t.tolist() for t in reversed(tail)])
        return pd.Series(out)

    @F.pandas_udf("exits array<int>, edits array<array<string>>")
    def edits(kinds, tail, first, last):
        import numpy as np
        import pandas as pd

        if not len(kinds):
            return pd.DataFrame({"exits": [], "edits": []})
        found = least_edits(list(kinds), np.array(tail.tolist()), first.to_numpy(bool), last.to_numpy(bool))
        return pd.DataFrame({"exits": found[0], "edits": found[1]})

    @F.pandas_udf("array<int>")
    def entries(exits):
        import pandas as pd

        out = []
        for own in exits:
            states = [0]
            for e in own[:-1]:
                states.append(int(e[states[-1]]))
            out.append(states)
        return pd.Series(out)

    kinds = F.transform("turns", lambda t: t["kind"])
    parts = F.sort_array(F.collect_list(F.struct("segment", "m")))
    whole = segments.select("conv", "segment", matrix(kinds).alias("m")).groupBy("conv").agg(parts.alias("p"))
    whole = whole.select("p.segment", tails(F.col("p.m")).alias("tail"))
    whole = whole.select(F.size("segment").alias("n"), F.posexplode(F.arrays_zip("segment", "tail")))
    whole = whole.select(F.col("col.segment").alias("segment"), F.col("col.tail").alias("tail"), (F.col("pos") == 0).alias("first"), (F.col("pos") == F.col("n") - 1).alias("last"))
    found = segments.join(whole, "segment").withColumn("e", edits(kinds, "tail", "first", "last"))
    found.select("conv", "segment", "turns", "e.*").write.parquet(f"{path}/edits")
    found = spark.read.parquet(f"{path}/edits")

    ways = found.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("segment", "exits"))).alias("p"))
    ways = ways.select("p.segment", entries(F.col("p.exits")).alias("entry")).select(F.inline(F.arrays_zip("segment", "entry")))
    chosen = found.join(ways, "segment").select("conv", "segment", "turns", F.col("edits")[F.col("entry")].alias("edits"))
    each = chosen.select(F.inline(F.transform(F.arrays_zip("turns", "edits"), lambda x: F.struct(x["turns"]["pos"].alias("pos"), x["edits"].alias("edits")))))
    each = placed.join(each, "pos").select("conv", "pos", "role", "text", F.posexplode(F.regexp_extract_all("edits", F.lit("[DIKR][ua]?"), 0)).alias("step", "edit"))
    letter, name = F.left("edit", F.lit(1)), F.when(F.right("edit", F.lit(1)) == "u", "user").otherwise("assistant")
    repaired = each.select(
        "conv", "pos", "step", letter.alias("edit"),
        F.when(letter == "K", F.col("role")).when(letter != "D", name).alias("role"),
        F.when(letter == "I", "").when(letter != "D", F.col("text")).alias("text"),
    )
    return repaired, _report(chosen, judged)


def _report(chosen: DataFrame, judged: DataFrame) -> DataFrame:
    """The report of ``repair`` from segments with their turns and edits."""

    def number(array, test):
        return F.size(F.filter(array, test)).cast("long")

    found = F.transform("turns", lambda t: t["fault"])
    faults = {name: F.size(found) - F.size(F.array_remove(found, i)) for i, name in enumerate(FAULTS) if name}
    signs = F.array_join(F.transform("turns", lambda t: F.when(t["sign"].isin(*"sua"), t["sign"]).otherwise("x")), "")
    left = number(F.arrays_zip("turns", "edits"), lambda x: (x["turns"]["fault"] == 3) & ~x["edits"].contains("D"))
    letters = F.translate(F.array_join("edits", ""), "ua", "")
    parts = F.sort_array(F.collect_list(F.struct("segment", signs.alias("signs"), letters.alias("letters"))))
    out = chosen.groupBy("conv").agg(*[F.sum(n).alias(c) for c, n in faults.items()], F.sum(left).alias("left"), parts.alias("p"))
    out = out.withColumn("signs", F.array_join("p.signs", "")).withColumn("audit", F.array_join("p.letters", ""))
    legal = F.regexp_count("signs", F.lit("(?=su|ua|au)"))
    prices = {"D": DELETE, "I": INSERT, "R": REROLE}
    cost = TRUNCATED * F.col("left") + sum(n * F.regexp_count("audit", F.lit(c)) for c, n in prices.items())
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    gaps = judged.select("conv", "turn").distinct().groupBy(F.col("conv").alias("of")).agg(gaps)
    out = out.join(gaps, F.col("conv").eqNullSafe(F.col("of")))
    return out.select("conv", "gaps", *faults, (F.length("signs") - 1 - legal).cast("long").alias("illegal"), cost.cast("long").alias("cost"), "audit")
