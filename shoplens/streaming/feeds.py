"""The stored tables of the micro-blog: posts, relations and inboxes, kept current from posts, follows and unfollows.

A batch of actions is merged into posts and relations first.  Then the inboxes it concerns are filled again from those: of every fan whose author has
posted, and of every pair that was followed or unfollowed.  So neither the order of actions nor a repeated batch matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n_per_group
from shoplens.session import work_path
from shoplens.sources.tables import read_table_stream
from shoplens.streaming.tables import StoredTable, newest

#: Posts of an author that an inbox holds.
KEPT = 2


class Feeds:
    """The stored tables below ``path``.  ``newest_posts`` has the times of each author's last posts, newest first.  Relations stand
    once with each side as ``owner``; one that has ended stays, marked as ``gone``.  An inbox row without posts is empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.posts = StoredTable(spark, f"{path}/posts", "author bigint, ts bigint, content string", ["author", "ts"])
        self.newest_posts = StoredTable(spark, f"{path}/newest", "author bigint, times array<bigint>", ["author"])
        self.relations = StoredTable(spark, f"{path}/relations", "owner bigint, family string, other bigint, ts bigint, gone boolean", ["owner"])
        self.inboxes = StoredTable(spark, f"{path}/inboxes", "fan bigint, author bigint, times array<bigint>", ["fan"])

    def apply(self, actions: DataFrame) -> None:
        """Bring all tables up to a batch of actions.  Posts without content and relations without a target are left out."""
        posts = actions.where("action = 'post' and content is not null and user_id is not null").select(F.col("user_id").alias("author"), "ts", "content")
        self.posts.merge(posts, newest(["author", "ts"], ["content"]))
        last = top_n_per_group(posts.select("author", "ts").distinct(), ["author"], [F.desc("ts")], KEPT) \
            .groupBy("author").agg(F.sort_array(F.collect_list("ts"), asc=False).alias("times"))
        self.newest_posts.merge(last, lambda stored, batch: stored.unionByName(batch).groupBy("author").agg(
            F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("times"))), asc=False), 1, KEPT).alias("times")))

        changed = actions.where("action in ('follow', 'unfollow') and target_id is not null and user_id is not null") \
            .select("user_id", "target_id", "ts", (F.col("action") == "unfollow").alias("gone"))
        sides = [changed.select(F.col(owner).alias("owner"), F.lit(family).alias("family"), F.col(other).alias("other"), "ts", "gone")
                 for owner, family, other in (("user_id", "attends", "target_id"), ("target_id", "fans", "user_id"))]
        self.relations.merge(sides[0].unionByName(sides[1]), newest(["owner", "family", "other"], ["ts", "gone"]))

        posted = posts.select(F.col("author").alias("owner")).distinct()
        pairs = sides[1].select("owner", "other").distinct()
        fans = self.relations.near(posted.union(pairs.select("owner"))).where("family = 'fans'")
        concerned = fans.join(posted, "owner", "left_semi").where("not gone").unionByName(fans.join(pairs, ["owner", "other"], "left_semi")) \
            .select(F.col("other").alias("fan"), F.col("owner").alias("author"), "gone").distinct()
        filled = concerned.join(self.newest_posts.near(concerned.select("author")), "author", "left") \
            .select("fan", "author", F.when(~F.col("gone"), F.col("times")).alias("times"))
        self.inboxes.merge(filled, lambda stored, batch: stored.join(batch, ["fan", "author"], "left_anti").unionByName(batch))

    def cells(self) -> DataFrame:
        """What the three tables hold, one row per cell: ``table_name``, ``row_key``, ``family``, ``qualifier``, ``version``, ``value``."""
        def text(column: str) -> Column:
            return F.col(column).cast("string")

        def rows(df: DataFrame, table: str, key: Column, family: Column, qualifier: Column, version: Column, value: Column) -> DataFrame:
            return df.select(F.lit(table).alias("table_name"), key.alias("row_key"), family.alias("family"), qualifier.alias("qualifier"),
                             version.cast("int").alias("version"), value.alias("value"))

        info, one = F.lit("info"), F.lit(1)
        posts = rows(self.posts.read(), "content", F.concat_ws("_", text("author"), text("ts")), info, F.lit("content"), one, F.col("content"))
        related = self.relations.read().where("not gone")
        relations = rows(related, "relation", text("owner"), F.col("family"), text("other"), one, text("other"))
        held = self.inboxes.read().select("fan", "author", F.posexplode("times").alias("at", "ts"))
        return posts.unionByName(relations).unionByName(
            rows(held, "inbox", text("fan"), info, text("author"), F.col("at") + 1, F.concat_ws("_", text("author"), text("ts"))))


def feed_stream(spark: SparkSession, root: str, path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> Feeds:
    """Follow the stream of actions into the stored tables until all that is there has been applied."""
    feeds = Feeds(spark, path)
    read_table_stream(spark, root, "social_actions", max_files_per_trigger).writeStream.foreachBatch(lambda df, _: feeds.apply(df)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return feeds


def feed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Follow all actions into the micro-blog's tables and return their cells."""
    path = work_path(spark, "feeds")
    return feed_stream(spark, root, path, f"{path}-checkpoint").cells()


#: Expected result of ``feed_tables`` over the same actions.
FEED_TABLES_SQL = """
with d as (select user_id, target_id, arg_max(action, (ts, case when action = 'unfollow' then 1 else 0 end)) as a
           from social_actions where action in ('follow', 'unfollow') and target_id is not null group by all),
g as (select user_id::varchar as fan, target_id::varchar as author, target_id from d where a = 'follow'),
p as (select user_id, ts, user_id::varchar || '_' || ts::varchar as row_key, max(content) as content
      from social_actions where action = 'post' and content is not null group by user_id, ts),
n as (select *, row_number() over (partition by user_id order by ts desc)::int as version from p)
select 'content' as table_name, row_key, 'info' as family, 'content' as qualifier, 1::int as version, content as value from p
union all select 'relation', fan, 'attends', author, 1::int, author from g
union all select 'relation', author, 'fans', fan, 1::int, fan from g
union all select 'inbox', fan, 'info', author, version, row_key from g join n on n.user_id = g.target_id where version <= 2
"""
