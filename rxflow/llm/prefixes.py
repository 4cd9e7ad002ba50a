"""The tree of common beginnings of conversations.

Each conversation becomes rows with a column for each of COLUMNS turns in a row. One SQL ``ROLLUP``
over these columns groups the conversations by every beginning at once, and ``grouping_id`` tells
how many turns a group has in common. A longer conversation goes on in further rows, which are also
grouped by the node that its earlier turns lead to, so all lengths take the same two passes.

Nothing has to be passed up the tree. A node belongs to the least id among its conversations, so
the nodes of one conversation are the end of its path, and what it shares with lesser ids is the
rest. Sums of that over a group give the totals of the whole subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.llm.corpus import frequent_keys, join_by_key, stored

#: Turns in one row; also the number of columns that are rolled up.
COLUMNS = 8
TURNS = [f"turn_{i}" for i in range(1, COLUMNS + 1)]


def node_id(p: Column, q: Column) -> Column:
    """Id of a node from the two hashes of the turns that lead to it."""
    return F.concat(F.hex(p), F.lit("."), F.hex(q))


def conversation_rows(turns: DataFrame, conversations: DataFrame | None = None, tokens: Column | None = None) -> DataFrame:
    """Conversations (``conv_id``, ``turn``, ``role``, ``text``) as rows of COLUMNS turns, stored.

    Turns are ordered by ``turn``, nulls first, then by role and a hash of the text. A null role or text is an
    empty one, a repeated row is a further turn, and rows without a ``conv_id`` are left out.
    ``conversations`` adds ids that may have no turns. ``tokens`` is the cost of a turn, by default the
    bytes of ``text``.

    A row has the turns' hashes and costs, ``start`` (hashes, depth and cost of the turns before),
    and of the whole conversation its ``total`` cost and the ``node`` it ends at. One conversation is
    ordered in one task, which keeps only a few of its turns in memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    cost = F.octet_length(text) if tokens is None else tokens
    hashes = [F.xxhash64(F.lit(i), role, text).alias(x) for i, x in enumerate("pq")]
    known = turns.where("conv_id is not null")
    own = known.select("conv_id", "turn", role.alias("role"), cost.cast("long").alias("cost"), *hashes)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "p", "q")
    placed = own.select("conv_id", "cost", "p", "q", (F.row_number().over(order) - 1).alias("place"))
    marked = placed.select("conv_id", "place", "cost", *(F.xxhash64("place", x).alias(x) for x in "pq"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.struct(
        *(F.coalesce(F.bit_xor(x).over(before), F.lit(0)).alias(x) for x in "pq"),
        F.col("place").alias("depth"),
        F.coalesce(F.sum("cost").over(before), F.lit(0)).alias("cost"),
    )
    end = node_id(F.bit_xor("p").over(whole), F.bit_xor("q").over(whole))
    along = marked.select("*", start.alias("start"), end.alias("node"), F.sum("cost").over(whole).alias("total"))
    turn = F.struct("place", "p", "q", "cost", "start")
    rows = along.groupBy("conv_id", F.floor(F.col("place") / COLUMNS).alias("part"), "node", "total").agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )
    columns = [F.get("turns", F.lit(i)) for i in range(COLUMNS)]
    hashes = [F.when(c.isNotNull(), F.struct(c["p"], c["q"], c["cost"])).alias(name) for c, name in zip(columns, TURNS)]
    table = rows.select("conv_id", columns[0]["start"].alias("start"), *hashes, "node", "total")
    if conversations is not None:
        without = conversations.select("conv_id").where("conv_id is not null").distinct().join(known, "conv_id", "left_anti")
        root = F.struct(F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("q"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("cost"))
        nothing = [F.lit(None).cast(table.schema[name].dataType).alias(name) for name in TURNS]
        at_root = node_id(F.lit(0), F.lit(0)).alias("node")
        table = table.unionByName(without.select("conv_id", root.alias("start"), *nothing, at_root, F.lit(0).cast("long").alias("total")))
    return stored(table, "conversation-rows")


def rolled_up(rows: DataFrame, measures: str) -> DataFrame:
    """``measures`` of the conversations of every node, with ``node``, ``parent``, ``depth``, and ``before``.

    ``before`` is the cost of the turns above the node's own.
    """
    groups = rows.sparkSession.sql(
        f"""SELECT start, array({", ".join(TURNS)}) AS turns, {COLUMNS} - bit_count(grouping_id()) AS taken, {measures}
        FROM {{rows}} GROUP BY start, ROLLUP ({", ".join(TURNS)})""",
        rows=rows,
    )
    # A group that takes more turns than its conversations have repeats a shorter one.
    real = F.when(F.col("taken") == 0, F.col("start.depth") == 0).otherwise(
        F.get("turns", F.col("taken") - 1).isNotNull()
    )
    path, above = F.slice("turns", 1, F.col("taken")), F.slice("turns", 1, F.greatest(F.col("taken") - 1, F.lit(0)))

    def hashed(turns: Column, name: str) -> Column:
        return F.aggregate(turns, F.col(f"start.{name}"), lambda earlier, turn: earlier.bitwiseXOR(turn[name]))

    def node_after(turns: Column) -> Column:
        return node_id(hashed(turns, "p"), hashed(turns, "q"))

    depth = F.col("start.depth") + F.col("taken")
    return groups.where(real).select(
        node_after(path).alias("node"),
        F.when(depth > 0, node_after(above)).alias("parent"),
        depth.cast("long").alias("depth"),
        F.aggregate(above, F.col("start.cost"), lambda cost, turn: cost + turn["cost"]).alias("before"),
        *groups.columns[3:],
    )


def prefix_tree(rows: DataFrame) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``conversation_rows``.

    Returns ``node``, ``depth`` (turns in common; 0 for the root, which all conversations share),
    ``conv_id`` (the least one that begins so), ``parent_conv_id`` (that of the beginning one turn
    shorter), ``n_convs`` (conversations that begin so), ``n_children`` (ways in which they go on),
    ``n_leaves`` (beginnings below or at this one that no conversation continues) and
    ``saved_tokens`` (cost of the turns from this one on that a tree stores once and the
    conversations repeat). There is no row without conversations.
    """
    nodes = stored(rolled_up(rows, "min(conv_id) AS conv_id, count(*) AS n_convs"), "prefix-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "prefix-children")

    shares = counted.groupBy("conv_id").agg(
        F.min("before").alias("shared"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf")
    )
    owned = rows.join(shares, "conv_id", "left").select(
        "start", *TURNS, F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    sums = rolled_up(owned, "sum(leaf) AS n_leaves, sum(shared) - min(shared) AS repeated").select("node", "n_leaves", "repeated")

    parents = counted.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = join_by_key(counted, parents, "parent", frequent_keys(counted, "parent"), "left")
    saved = F.col("repeated") - (F.col("n_convs") - 1) * F.col("before")
    return placed.join(sums, "node").select(
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        saved.alias("saved_tokens"),
    )
