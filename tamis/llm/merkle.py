"""A manifest that proves, row by row, what a dataset held.

Rows are leaves of a hash tree: one subtree per group, and a tree over the
subtrees' roots. Whoever knows the root alone can check a single row with its
proof, the hashes of its neighbours on the way up. Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.operators.ordering import assign_ids
from tamis.session import read_table, stored

_STEPS = "array<struct<left string, right string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the columns, each as ``-`` if null, else its size in bytes, ``:`` and its text."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nodes side by side in runs of ``fanout``, with what the run hashes to.

    The only node of a tree is its root and stays as it is.
    """
    run = nodes.groupBy("tree", "size", F.expr(f"pos div {fanout}").alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "digest", "row"))).alias("members"))
    digests = F.col("members.digest")
    return run.withColumn("digest", F.when(F.col("size") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)))


def _step(members: Column, at: Column, size: Column) -> Column:
    """What stands left and right of a member in its run; a tree's only node has no step."""
    digests = F.transform(members, lambda m: m["digest"])
    left = F.array_join(F.slice(digests, F.lit(1), at), "")
    right = F.array_join(F.slice(digests, at + 2, F.size(members)), "")
    return F.when(size > 1, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(
        F.array().cast(_STEPS))


def _name(tree: Column | str, level: int, pos: Column | str) -> Column:
    return F.concat_ws("/", tree, F.lit(level), pos)


def _grow(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """All levels above ``leaves`` (``tree``, ``size``, ``pos``, ``digest``, ``row``).

    Returns the runs of leaves, the links from every inner node to its parent
    with the siblings passed on the way, and the root of each tree. Each level
    is an eighth of the one below, so that all of them cost little more than the first.
    """
    bottom = runs = stored(_runs(leaves, fanout), "runs")
    links, roots, level = None, None, 1
    while True:
        above = F.expr(f"(size + {fanout} - 1) div {fanout}")
        nodes = runs.select("tree", above.alias("size"), F.col("run").alias("pos"), "digest",
                            F.lit(None).cast(leaves.schema["row"].dataType).alias("row"))
        done = nodes.where("size = 1").select("tree", "digest", _name("tree", level, "pos").alias("node"))
        roots = done if roots is None else roots.unionByName(done)
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return bottom, links, roots
        runs = stored(_runs(nodes, fanout), "runs")
        own = runs.select("*", F.explode("members").alias("m")).select(
            _name("tree", level, "m.pos").alias("node"), _name("tree", level + 1, "run").alias("ancestor"),
            _step(F.col("members"), (F.col("m.pos") % fanout).cast("int"), F.col("size")).alias("steps"))
        links = own if links is None else links.unionByName(own)
        level += 1


def _reach_root(links: DataFrame, root: str) -> DataFrame:
    """``node`` and ``steps``, all siblings between a node and the root.

    Each round a node takes over what its ancestor holds, which doubles the
    distance covered. Nodes that have reached the root take no further part.
    """
    links = stored(links, "proofs")
    done, open_ = links.where(F.col("ancestor") == root), links.where(F.col("ancestor") != root)
    while not open_.isEmpty():
        hop = done.unionByName(open_).select(F.col("node").alias("ancestor"), F.col("ancestor").alias("next"),
                                             F.col("steps").alias("more"))
        moved = stored(open_.join(hop, "ancestor").select(
            "node", F.col("next").alias("ancestor"), F.concat("steps", "more").alias("steps")), "proofs")
        done, open_ = done.unionByName(moved.where(F.col("ancestor") == root)), moved.where(F.col("ancestor") != root)
    return done.select("node", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def merkle_proofs(rows: DataFrame, group: str, key: str, fanout: int = 8) -> DataFrame:
    """``leaf``, ``subroot``, ``root`` and ``steps``, its proof, for every row.

    ``rows`` has ``leaf`` (a hexadecimal digest), a text column to group by and
    a key to order by, both of which may be null; nulls come first. Repeated rows
    are leaves of their own. All columns are kept; an empty table gives none. The
    proof holds what stands left and right of the row's own branch on each level.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    # Null sorts before every text, also before the empty one.
    named = stored(rows.select(F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"),
                               F.col(key).alias("key"), F.col("leaf").alias("digest"), kept.alias("row")), "leaves")
    placed = assign_ids(named, ["tree", "key", "digest"], out="at", start=0)
    trees = placed.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    leaves = placed.join(trees, "tree").select(
        F.col("first").cast("string").alias("tree"), "size", (F.col("at") - F.col("first")).alias("pos"), "digest", "row")
    runs, links, subroots = _grow(leaves, fanout)

    # Groups in order are the leaves of a tree of their own.
    subroots = stored(subroots, "subroots")
    tops = assign_ids(subroots, [F.col("tree").cast("bigint")], out="pos", start=0)
    tops = tops.select(F.lit("top").alias("tree"), F.lit(subroots.count()).cast("bigint").alias("size"), "pos", "digest",
                       F.struct("node").alias("row"))
    top_runs, top_links, root = _grow(tops, fanout)
    root = root.first()
    if root is None:
        return rows.select("*", *[F.lit(None).cast("string").alias(c) for c in ("subroot", "root")],
                           F.array().cast(_STEPS).alias("steps"))
    joints = top_runs.select("*", F.explode("members").alias("m")).select(
        F.col("m.row.node").alias("node"), _name("tree", 1, "run").alias("ancestor"),
        _step(F.col("members"), (F.col("m.pos") % fanout).cast("int"), F.col("size")).alias("steps"))
    for more in (links, top_links):
        joints = joints if more is None else joints.unionByName(more)
    upward = _reach_root(joints, root["node"])

    proved = (runs.withColumn("node", _name("tree", 1, "run")).drop("digest").join(upward, "node")
              .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree"))
    return proved.select("*", F.explode("members").alias("m")).select(
        "m.row.*", "subroot", F.lit(root["digest"]).alias("root"),
        F.concat(_step(F.col("members"), (F.col("m.pos") % fanout).cast("int"), F.col("size")), "steps").alias("steps"))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof, and whether it still leads to the root after some texts were changed.

    The change, lower-casing A-Z in a third of the texts, shows that the
    manifest notices it.
    """
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.translate("text", capitals, capitals.lower())
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", row_digest([F.col(c) for c in columns]).alias("leaf"),
                         F.when(touched, row_digest([*map(F.col, columns[:-1]), changed])).alias("tampered"))
    folded = fold(F.coalesce("tampered", "leaf"), F.col("steps"))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    return (merkle_proofs(leaves, "lang", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
