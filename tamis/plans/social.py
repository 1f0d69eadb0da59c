"""Jobs over the social network: ``posts`` (with reply links) and ``follows``.

Feeds are computed for every user at once. Twenty widely followed accounts
receive a large share of all follow edges, so the per-author top posts are
cut before the fan-out and the join relies on a size-checked broadcast or
adaptive skew handling rather than on a uniform key spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.operators import graph as G
from tamis.operators import ordering as O
from tamis.session import read_table

FEED_SIZE = 10


def _posts(spark, base_dir):
    return read_table(spark, base_dir, "posts")


def _follows(spark, base_dir):
    return read_table(spark, base_dir, "follows")


def latest_original_day(posts: DataFrame):
    """The latest publication day that has an original post (a scalar)."""
    return posts.where(F.col("parent_id").isNull()).agg(F.max("post_date")).first()[0]


def friend_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every viewer, followed accounts' original posts of the latest day."""
    posts = _posts(spark, base_dir)
    day = latest_original_day(posts)
    if day is None:
        return spark.createDataFrame([], "viewer bigint, post_id bigint, author bigint")
    return G.friend_feed(posts, _follows(spark, base_dir), day)


def most_replied_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every viewer, the ten most replied original posts of followed accounts."""
    return G.most_replied(_posts(spark, base_dir), _follows(spark, base_dir), FEED_SIZE)


def most_liked_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every viewer, the ten most liked original posts of followed accounts."""
    return G.most_liked(_posts(spark, base_dir), _follows(spark, base_dir), FEED_SIZE)


def unseen_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every viewer, the ten unseen posts of followed accounts that most friends liked."""
    return G.unseen_feed(_posts(spark, base_dir), _follows(spark, base_dir), read_table(spark, base_dir, "reactions"),
                         FEED_SIZE)


def suggested_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user, the ten unfollowed accounts that most accounts they follow do follow."""
    return G.suggested_accounts(_follows(spark, base_dir), FEED_SIZE)


def accounts_by_mean_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Followed accounts ranked by mean likes of their original posts."""
    accounts = G.ranked_accounts(_posts(spark, base_dir), _follows(spark, base_dir))
    ranked = O.assign_ids(accounts, G.score_order("mean_likes", "user_id"), out="rank")
    return ranked.select("user_id", "n_posts", "mean_likes", "rank")


def thread_reply_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every original post, direct replies and the size of its reply tree."""
    return G.thread_totals(_posts(spark, base_dir))


_EDGES_SQL = "SELECT DISTINCT user_from, user_to FROM follows"

FRIEND_FEED_SQL = f"""
WITH d AS (SELECT max(post_date) AS day FROM posts WHERE parent_id IS NULL)
SELECT e.user_from AS viewer, p.post_id, p.user_id AS author
FROM ({_EDGES_SQL}) e JOIN posts p ON p.user_id = e.user_to
WHERE p.parent_id IS NULL AND p.post_date = (SELECT day FROM d)
"""
MOST_REPLIED_FEED_SQL = f"""
WITH r AS (SELECT parent_id AS post_id, count(*) AS replies FROM posts
           WHERE parent_id IS NOT NULL GROUP BY parent_id),
c AS (SELECT p.post_id, p.user_id, r.replies FROM posts p JOIN r USING (post_id)
      WHERE p.parent_id IS NULL),
f AS (SELECT e.user_from AS viewer, c.post_id, c.replies,
             row_number() OVER (PARTITION BY e.user_from ORDER BY c.replies DESC, c.post_id) AS rk
      FROM ({_EDGES_SQL}) e JOIN c ON c.user_id = e.user_to)
SELECT viewer, rk::INTEGER AS rank, post_id, replies::BIGINT AS replies FROM f WHERE rk <= {FEED_SIZE}
"""
MOST_LIKED_FEED_SQL = f"""
WITH f AS (SELECT e.user_from AS viewer, p.post_id, p.likes,
             row_number() OVER (PARTITION BY e.user_from ORDER BY p.likes DESC, p.post_id) AS rk
      FROM ({_EDGES_SQL}) e JOIN posts p ON p.user_id = e.user_to
      WHERE p.parent_id IS NULL AND p.likes IS NOT NULL)
SELECT viewer, rk::INTEGER AS rank, post_id, likes FROM f WHERE rk <= {FEED_SIZE}
"""
ACCOUNTS_BY_MEAN_LIKES_SQL = """
WITH a AS (SELECT DISTINCT user_to AS user_id FROM follows),
s AS (SELECT user_id, count(*) AS n_posts, avg(likes) AS mean_likes FROM posts
      WHERE parent_id IS NULL GROUP BY user_id),
j AS (SELECT a.user_id, coalesce(s.n_posts, 0)::BIGINT AS n_posts,
             coalesce(s.mean_likes, 0.0) AS mean_likes FROM a LEFT JOIN s USING (user_id))
SELECT user_id, n_posts, mean_likes,
       row_number() OVER (ORDER BY mean_likes DESC, user_id)::BIGINT AS rank FROM j
"""
THREAD_REPLY_TOTALS_SQL = """
WITH RECURSIVE tree(root, q) AS (
  SELECT post_id, post_id FROM posts WHERE parent_id IS NULL
  UNION ALL
  SELECT t.root, p.post_id FROM tree t JOIN posts p ON p.parent_id = t.q)
SELECT o.post_id,
       (SELECT count(*) FROM posts c WHERE c.parent_id = o.post_id)::BIGINT AS n_direct,
       (SELECT count(*) - 1 FROM tree t WHERE t.root = o.post_id)::BIGINT AS n_total
FROM posts o WHERE o.parent_id IS NULL
"""

UNSEEN_FEED_SQL = f"""
WITH edges AS (SELECT DISTINCT user_from, user_to FROM follows),
likes AS (SELECT DISTINCT user_id, post_id FROM reactions WHERE action = 'like')
SELECT viewer, rank, post_id, friend_likes FROM (
  SELECT viewer, post_id, friend_likes,
         row_number() OVER (PARTITION BY viewer ORDER BY friend_likes DESC, post_id)::INTEGER AS rank
  FROM (SELECT a.user_from AS viewer, p.post_id, count(DISTINCT l.user_id) AS friend_likes
        FROM posts p JOIN edges a ON a.user_to = p.user_id
        JOIN likes l ON l.post_id = p.post_id JOIN edges f ON f.user_from = a.user_from AND f.user_to = l.user_id
        WHERE p.parent_id IS NULL AND NOT EXISTS (
          SELECT 1 FROM reactions r WHERE r.action = 'view' AND r.user_id = a.user_from AND r.post_id = p.post_id)
        GROUP BY ALL))
WHERE rank <= {FEED_SIZE}
"""

SUGGESTED_ACCOUNTS_SQL = f"""
WITH edges AS (SELECT DISTINCT user_from, user_to FROM follows)
SELECT viewer, rank, account, n_common FROM (
  SELECT viewer, account, n_common,
         row_number() OVER (PARTITION BY viewer ORDER BY n_common DESC, account)::INTEGER AS rank
  FROM (SELECT a.user_from AS viewer, b.user_to AS account, count(DISTINCT a.user_to) AS n_common
        FROM edges a JOIN edges b ON b.user_from = a.user_to
        WHERE b.user_to <> a.user_from AND NOT EXISTS (
          SELECT 1 FROM edges e WHERE e.user_from = a.user_from AND e.user_to = b.user_to)
        GROUP BY ALL))
WHERE rank <= {FEED_SIZE}
"""
