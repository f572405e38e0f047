"""A Merkle tree over a table: one root digest stands for every row, and a row proves that it belongs.

Each source has a tree of its own over its rows, and the roots of those trees are the leaves of
one more tree. A built node is a row that names its parent, so a proof is a climb along parents:
a recursive query takes all leaves up together, adds the siblings met on the way to the proof and
folds them into the digest of the copy that is checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm.rows import written
from schoolpulse.operators.keys import join_on_keys
from schoolpulse.operators.ordering import with_position

#: Nodes hashed into one parent, the letters of a digest, and the number of the tree of sources.
FAN_OUT, DIGEST, TOP = 16, 64, -1
#: Leaves that pass a node in one lane. Near the root all leaves meet in a few nodes; a node has a
#: copy for each of its lanes, so that these leaves stay spread over many tasks.
LANE = 4096


def row_digest(*fields: Column | str) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and the value, or ``-`` if null."""

    def field(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, fields)), 256)


def _linked(nodes: DataFrame, trees: int) -> DataFrame:
    """Nodes (tree, height, place, peers, ...) with their parent and their ``slot`` among its children.

    A tree's root goes on to the tree of sources; the last root of all has no parent.
    """

    def node(tree: Column, height: Column, place: Column) -> Column:
        return F.struct(tree.cast("long").alias("tree"), height.cast("int").alias("height"), F.floor(place / FAN_OUT).cast("long").alias("place"))

    inside, above = F.col("peers") > 1, (F.col("tree") != TOP) & F.lit(trees > 1)
    parent = F.when(inside, node(F.col("tree"), F.col("height") + 1, F.col("place"))).when(above, node(F.lit(TOP), F.lit(1), F.col("tree")))
    return nodes.withColumns({"parent": parent, "slot": (F.when(inside, F.col("place")).otherwise(F.col("tree")) % FAN_OUT).cast("int")})


def _parents(nodes: DataFrame) -> DataFrame:
    """One level up: a node for each run of ``FAN_OUT`` nodes, in trees that still have several."""
    run = F.array_sort(F.collect_list(F.struct("place", "hash")))
    joined = (
        nodes.where("peers > 1")
        .groupBy("tree", (F.col("height") + 1).alias("height"), F.floor(F.col("place") / FAN_OUT).alias("place"))
        .agg(F.ceil(F.first("peers") / FAN_OUT).alias("peers"), F.sum("below").alias("below"), F.array_join(run.hash, "").alias("children"))
    )
    return joined.withColumn("hash", F.sha2("children", 256))


def _levels(spark: SparkSession, nodes: DataFrame, widest: int) -> list[DataFrame]:
    """All levels above ``nodes``, the widest tree of which has ``widest`` of them."""
    levels = []
    while widest > 1:
        nodes = written(spark, _parents(nodes), "merkle-level")
        levels.append(nodes)
        widest = -(-widest // FAN_OUT)
    return levels


# Leaves with one parent share their way up and climb as one row. In the state, ``run`` is the
# digests of the leaves' own run, from which each leaf later takes its siblings; ``above`` is the
# siblings met since, which all of them share.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT parent, 0L AS lane, leaves, '' AS run, '' AS above, CAST(NULL AS STRING) AS hash, 0 AS steps FROM {runs}
  UNION ALL
  SELECT n.parent, pmod(xxhash64(c.leaves[0].leaf), n.parent_lanes),
    transform(c.leaves, l -> named_struct(
      'row', l.row, 'leaf', l.leaf, 'start', l.start, 'slot', n.slot,
      'folded', sha2(concat(left(n.children, {digest} * l.slot), l.folded, substr(n.children, {digest} * (l.slot + 1) + 1)), 256),
      'subroot', if(n.subroots, substr(n.children, {digest} * l.slot + 1, {digest}), l.subroot))),
    if(c.steps = 0, n.children, c.run),
    if(c.steps = 0, '', concat(c.above, left(n.children, {digest} * c.leaves[0].slot), substr(n.children, {digest} * (c.leaves[0].slot + 1) + 1))),
    n.hash, c.steps + 1
  FROM climb c JOIN {nodes} n ON n.node = c.parent AND n.lane = c.lane
)
SELECT * FROM climb WHERE parent IS NULL
"""


def _climbed(spark: SparkSession, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The state of every run of leaves at the root, as a table."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # the number of rows is that of the table, whatever its size
    try:
        return written(spark, spark.sql(CLIMB, runs=runs, nodes=nodes, digest=DIGEST), "merkle-proofs")
    finally:
        spark.conf.set(setting, before)


def prove(spark: SparkSession, rows: DataFrame, source: str, order: str, leaf: str, copy: str) -> DataFrame:
    """Each row's place in the tree, its proof, and whether a copy of it is the same row.

    ``leaf`` and ``copy`` are columns with the :func:`row_digest` of the row and of the copy to
    be checked. Rows of a source are leaves in the order of the column ``order``, then of their
    digests; sources are in the order of their UTF-8 bytes, null first.

    Returns (order's column, leaf, subroot, root, proof, folded_root, verified): the roots of the
    source's tree and of all, the digests of all siblings from the bottom up as one text, and
    the root that results if the copy takes the row's place. Repeated rows and null keys are
    leaves like others. A source with one row has that leaf as its root; a table with one row
    has an empty proof. An empty table gives no rows.

    Leaves are numbered by a range-partitioned sort, and each level up has a sixteenth of the rows.
    """
    own = rows.select(F.col(source).alias("tree_name"), F.col(order).alias("row"), F.col(leaf).alias("leaf"), F.col(copy).alias("copy"))
    ranked = with_position(own, ["tree_name", "row", "leaf"], "rank")
    names = ranked.groupBy("tree_name").agg(F.count("*").alias("peers"), F.min("rank").alias("first"))
    names = with_position(names, ["tree_name"], "tree").withColumn("tree", F.col("tree") - 1)
    size = names.agg(F.count("*").alias("trees"), F.coalesce(F.max("peers"), F.lit(0)).alias("widest")).first()

    leaves = written(
        spark,
        join_on_keys(ranked, names, ["tree_name"]).select(
            "tree", F.lit(0).alias("height"), (F.col("rank") - F.col("first")).alias("place"), "peers", F.lit(1).cast("long").alias("below"), F.col("leaf").alias("hash"), "row", "copy"
        ),
        "merkle-leaves",
    )
    levels = _levels(spark, leaves, size.widest)
    roots = [level.where("peers = 1").select("tree", "below", "hash") for level in (leaves, *levels)]
    top = reduce(DataFrame.union, roots).select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("height"), F.col("tree").alias("place"), F.lit(size.trees).cast("long").alias("peers"), "below", "hash"
    )
    levels += _levels(spark, top, size.trees)

    runs = (
        _linked(leaves, size.trees)
        .withColumn("own", F.struct("row", F.col("hash").alias("leaf"), F.col("slot").alias("start"), "slot", F.col("copy").alias("folded"), F.lit(None).cast("string").alias("subroot")))
        .groupBy("parent")
        .agg(F.collect_list("own").alias("leaves"))
    )
    if not levels:  # no row, or only one, which is the root
        levels = [leaves.select("tree", "height", "place", "peers", "below", F.lit("").alias("children"), "hash").where("false")]
    nodes = _linked(reduce(DataFrame.unionByName, levels), size.trees).select(
        F.struct(F.col("tree").cast("long").alias("tree"), F.col("height").cast("int").alias("height"), F.col("place").cast("long").alias("place")).alias("node"),
        "parent",
        "slot",
        "hash",
        "children",
        ((F.col("tree") == TOP) & (F.col("height") == 1)).alias("subroots"),
        F.ceil(F.col("below") / LANE).alias("lanes"),
    )
    nodes = written(spark, nodes, "merkle-nodes")
    # Only the few nodes near the root have several lanes.
    busy = nodes.where("lanes > 1").select(F.col("node").alias("parent"), F.col("lanes").alias("parent_lanes"))
    nodes = nodes.join(busy, "parent", "left").withColumns(
        {"parent_lanes": F.coalesce("parent_lanes", F.lit(1).cast("long")), "lane": F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1))}
    )
    found = _climbed(spark, runs, written(spark, nodes, "merkle-lanes")).withColumn("own", F.explode("leaves"))
    start, run = F.col("own.start") * DIGEST, F.col("run")
    siblings = F.concat(F.left(run, start), F.substr(run, start + DIGEST + 1), F.col("above"))
    root = F.coalesce("hash", "own.leaf")
    return found.select(
        F.col("own.row").alias(order),
        F.col("own.leaf").alias("leaf"),
        F.coalesce("own.subroot", root).alias("subroot"),
        root.alias("root"),
        siblings.alias("proof"),
        F.col("own.folded").alias("folded_root"),
        (F.col("own.folded") == root).alias("verified"),
    )
