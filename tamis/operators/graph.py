"""Feeds over a follow graph, reply trees, and link distances.

Feeds never build every (viewer, post) pair of a followed account: the best k
posts of each author are chosen first, since a viewer's top k can only come
from the top k of the authors they follow, and only those are fanned out to
followers. Iterative jobs (reply-tree roots, breadth-first distances)
checkpoint their state each round in the shared folder, so a lost executor
replays one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.operators.ordering import top_k_per_group
from tamis.session import cut_lineage, discard, stored


def distinct_edges(follows: DataFrame, src: str = "user_from", dst: str = "user_to") -> DataFrame:
    """Distinct directed edges; repeated rows and extra columns do not matter."""
    return follows.select(src, dst).distinct()


def friend_feed(posts: DataFrame, follows: DataFrame, day) -> DataFrame:
    """Original posts published on ``day`` by accounts each viewer follows."""
    todays = (posts.where(F.col("parent_id").isNull() & (F.col("post_date") == F.lit(day)))
              .select("post_id", F.col("user_id").alias("user_to")))
    edges = distinct_edges(follows)
    joined = edges.join(todays, "user_to")
    return joined.select(F.col("user_from").alias("viewer"), "post_id",
                         F.col("user_to").alias("author"))


def reply_counts(posts: DataFrame, name: str = "replies") -> DataFrame:
    """Number of direct replies per parent post id (whether or not it exists)."""
    return (posts.where(F.col("parent_id").isNotNull())
            .groupBy(F.col("parent_id").alias("post_id"))
            .agg(F.count(F.lit(1)).alias(name)))


def top_feed(candidates: DataFrame, follows: DataFrame, score: str, k: int = 10) -> DataFrame:
    """Per viewer, the k best candidate posts of followed accounts.

    ``candidates`` has (post_id, user_id, score); order is score descending,
    then post_id ascending. Each author's own top k is taken first.
    """
    order = [F.col(score).desc(), F.col("post_id").asc()]
    per_author = top_k_per_group(candidates, ["user_id"], order, k, rank="_author_rank")
    per_author = per_author.select(F.col("user_id").alias("user_to"), "post_id", score)
    fanned = distinct_edges(follows).join(per_author, "user_to")
    ranked = top_k_per_group(fanned.withColumnRenamed("user_from", "viewer"), ["viewer"], order, k)
    return ranked.select("viewer", "rank", "post_id", score)


def most_replied(posts: DataFrame, follows: DataFrame, k: int = 10) -> DataFrame:
    """Per viewer, the k original posts of followed accounts with most direct replies."""
    originals = posts.where(F.col("parent_id").isNull()).select("post_id", "user_id")
    cands = originals.join(reply_counts(posts), "post_id")
    return top_feed(cands, follows, "replies", k)


def most_liked(posts: DataFrame, follows: DataFrame, k: int = 10) -> DataFrame:
    """Per viewer, the k most liked original posts of followed accounts."""
    cands = (posts.where(F.col("parent_id").isNull() & F.col("likes").isNotNull())
             .select("post_id", "user_id", "likes"))
    return top_feed(cands, follows, "likes", k)


def thread_roots(posts: DataFrame) -> DataFrame:
    """The original post each reply descends from: ``(post_id, root)``.

    Pointer jumping: every reply holds an ancestor, and each round replaces it
    with that ancestor's own, which doubles the distance covered. A reply whose
    ancestor is an original post is done and takes no further part. Replies to a
    missing post drop out. Once the distance exceeds the number of replies, only
    loops are left, and these have no root.
    """
    nodes = posts.select("post_id", "parent_id")
    originals = nodes.where(F.col("parent_id").isNull()).select(F.col("post_id").alias("anc"), F.lit(True).alias("_done"))
    pointers = nodes.where(F.col("parent_id").isNotNull()).select("post_id", F.col("parent_id").alias("anc"))
    pointers = cut_lineage(pointers.join(originals, "anc", "left"))
    done, open_ = pointers.where("_done"), pointers.where("_done IS NULL")
    replies, distance = pointers.count(), 1
    while distance <= replies and not open_.isEmpty():
        hop = done.unionByName(open_).select(F.col("post_id").alias("anc"), F.col("anc").alias("_next"), "_done")
        moved = cut_lineage(open_.select("post_id", "anc").join(hop, "anc")
                            .select("post_id", F.col("_next").alias("anc"), "_done"))
        done, open_ = done.unionByName(moved.where("_done")), moved.where("_done IS NULL")
        distance *= 2
    return done.select("post_id", F.col("anc").alias("root"))


def thread_totals(posts: DataFrame) -> DataFrame:
    """Per original post: direct replies and replies at any depth."""
    originals = posts.where(F.col("parent_id").isNull()).select("post_id")
    direct = reply_counts(posts, "n_direct")
    total = (thread_roots(posts).groupBy(F.col("root").alias("post_id"))
             .agg(F.count(F.lit(1)).alias("n_total")))
    return (originals.join(direct, "post_id", "left").join(total, "post_id", "left")
            .select("post_id", F.coalesce("n_direct", F.lit(0)).alias("n_direct"),
                    F.coalesce("n_total", F.lit(0)).alias("n_total")))


def link_distance(edges: DataFrame, sources: DataFrame, target: str, max_depth: int = 3,
                  src: str = "src", dst: str = "dst", page: str = "page") -> DataFrame:
    """Fewest hops from each source page to ``target`` within ``max_depth`` edges.

    Breadth-first search backwards from the target: round d finds the pages
    whose shortest distance is d by joining the frontier with the edges that
    point into it and removing pages already reached. Pages out of reach get
    a null distance; the target itself is at distance 0.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).distinct()
    reached = spark.createDataFrame([(target, 0)], f"{page} string, distance int")
    frontier = reached.select(F.col(page).alias("_to"))
    for depth in range(1, max_depth + 1):
        step = (e.join(frontier, "_to").select(F.col("_from").alias(page)).distinct()
                .join(reached.select(page), page, "left_anti"))
        step = cut_lineage(step.withColumn("distance", F.lit(depth)))
        reached = cut_lineage(reached.unionByName(step))
        frontier = step.select(F.col(page).alias("_to"))
        if frontier.limit(1).count() == 0:
            break
    return sources.select(page).distinct().join(reached, page, "left")


def ranked_accounts(posts: DataFrame, follows: DataFrame) -> DataFrame:
    """Followed accounts with their original post count and mean likes (0 when none)."""
    accounts = follows.select(F.col("user_to").alias("user_id")).distinct()
    stats = (posts.where(F.col("parent_id").isNull()).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("likes").alias("mean_likes")))
    return (accounts.join(stats, "user_id", "left")
            .select("user_id", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
                    F.coalesce("mean_likes", F.lit(0.0)).alias("mean_likes")))


def score_order(score: str, key: str) -> list[Column]:
    return [F.col(score).desc(), F.col(key).asc()]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for links ``a``, ``b``.

    Each round ties every node's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until nothing changes. Stars so
    grow together in a number of rounds that follows the logarithm of the
    longest path. Minima are combined before each shuffle, so a node with very
    many links sends one row per task, and no link ever reaches the driver.
    Nodes without a link to another one have no row.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    tied = stored(links.where("a <> b").select(high, low).distinct(), "links")
    before = None
    while True:
        state = tied.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (tied.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(tied.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before = state
        both = tied.unionByName(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
        last, tied = tied, stored(small.distinct(), "links")
        discard(last)


def shared_value_groups(rows: DataFrame, key: str, values: list[Column]) -> DataFrame:
    """Groups of rows that share a value, directly or through other rows.

    ``values`` are text columns; equal non-null values of the same column link
    two rows. One row per row of ``rows``: its ``key``, ``group`` (the lowest key it is
    connected with) and ``n_rows`` (the size of the group). Every row is linked
    to the first one with its value, so a value that a third of all rows have
    gives as many links as rows, never pairs.
    """
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in enumerate(values)])
    held = (rows.select(F.col(key).alias("a"), F.explode(kinds).alias("_v"))
            .select("a", "_v.kind", "_v.value").where("value is not null"))
    firsts = held.groupBy("kind", "value").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    components = connected_components(held.join(firsts, ["kind", "value"]).select("a", "b"))
    grouped = stored(rows.select(key).join(components.withColumnRenamed("node", key), key, "left")
                     .select(key, F.coalesce("component", key).alias("group")), "groups")
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n_rows"))
    return grouped.join(sizes, "group").select(key, "group", "n_rows")


def visit_shares(edges: DataFrame, pages: DataFrame, follow: float = 0.85, precision: float = 0.001) -> DataFrame:
    """How likely a reader who follows links at random is to be on each page.

    ``edges`` has distinct ``src`` and ``dst``; ``pages`` has the ``page`` column of pages
    that may lack links. The reader follows a random link with probability
    ``follow`` and else, or where no link leaves, opens any page. Returns
    ``page``, ``n_in`` (links that lead to it) and ``score``; scores sum to 1.

    All scores are computed anew from the last ones until none changes by more
    than ``precision`` of the least possible score. The exact scores then differ
    by that share at most: every further change is a sum of what this one passes
    on, and the least score passed on in the same way makes up the exact ones.
    """
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n_out"))
    into = edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("n_in"))
    known = pages.select("page").union(edges.select("src")).union(edges.select("dst")).distinct()
    state = stored(known.join(into, "page", "left").join(out.withColumnRenamed("src", "page"), "page", "left")
                   .select("page", F.coalesce("n_in", F.lit(0)).alias("n_in"), "n_out"), "articles")
    total = state.count()
    if not total:
        return state.select("page", "n_in", F.lit(0.0).alias("score"))
    least, change = (1 - follow) / total, None
    state = state.withColumns({"score": F.lit(1.0 / total), "change": F.lit(1.0)})
    while change is None or change > precision * least:
        stuck = state.agg(F.sum(F.when(F.col("n_out").isNull(), F.col("score")))).first()[0] or 0.0
        passed = (edges.join(state.select(F.col("page").alias("src"), (F.col("score") / F.col("n_out")).alias("part")), "src")
                  .groupBy(F.col("dst").alias("page")).agg(F.sum("part").alias("got")))
        score = least + follow * (F.coalesce("got", F.lit(0.0)) + stuck / total)
        state = stored(state.select("page", "n_in", "n_out", F.col("score").alias("_last")).join(passed, "page", "left")
                       .select("page", "n_in", "n_out", score.alias("score"), F.abs(score - F.col("_last")).alias("change")),
                       "articles")
        change = state.agg(F.max("change")).first()[0]
    return state.select("page", "n_in", "score")


def unseen_feed(posts: DataFrame, follows: DataFrame, reactions: DataFrame, k: int = 10) -> DataFrame:
    """Per viewer, the k original posts of followed accounts that most followed accounts have liked.

    Posts that the viewer has a ``view`` of are left out. Likes meet the
    followers of who gave them and are counted per viewer and post within each task, before
    anything is shuffled again.
    """
    edges = distinct_edges(follows)
    originals = posts.where(F.col("parent_id").isNull()).select("post_id", F.col("user_id").alias("author"))
    likes = (reactions.where("action = 'like'").select("post_id", F.col("user_id").alias("user_to")).distinct()
             .join(originals, "post_id"))
    liked = (likes.join(edges, "user_to").groupBy(F.col("user_from").alias("viewer"), "author", "post_id")
             .agg(F.count(F.lit(1)).alias("friend_likes")))
    followed = edges.select(F.col("user_from").alias("viewer"), F.col("user_to").alias("author"))
    seen = reactions.where("action = 'view'").select(F.col("user_id").alias("viewer"), "post_id")
    open_ = liked.join(followed, ["viewer", "author"], "left_semi").join(seen, ["viewer", "post_id"], "left_anti")
    ranked = top_k_per_group(open_, ["viewer"], score_order("friend_likes", "post_id"), k)
    return ranked.select("viewer", "rank", "post_id", "friend_likes")


def suggested_accounts(follows: DataFrame, k: int = 10) -> DataFrame:
    """Per viewer, the k accounts not followed yet that most followed accounts follow."""
    edges = distinct_edges(follows).where("user_from <> user_to")
    onward = edges.select(F.col("user_from").alias("user_to"), F.col("user_to").alias("account"))
    common = (edges.join(onward, "user_to").groupBy(F.col("user_from").alias("viewer"), "account")
              .agg(F.count(F.lit(1)).alias("n_common")).where("viewer <> account"))
    followed = edges.select(F.col("user_from").alias("viewer"), F.col("user_to").alias("account"))
    ranked = top_k_per_group(common.join(followed, ["viewer", "account"], "left_anti"), ["viewer"],
                             score_order("n_common", "account"), k)
    return ranked.select("viewer", "rank", "account", "n_common")
