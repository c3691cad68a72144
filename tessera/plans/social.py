"""Jobs over the social network: news feeds and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.plans import graph, messages
from tessera.sources.scratch import Scratch
from tessera.sources.tables import read_table

FEED = 10


def friend_feed(spark: SparkSession, tables_dir: str, k: int = FEED) -> DataFrame:
    """The ``k`` latest publications of every person's friends.

    Only an author's own latest ``k`` can be in a feed, so no more of them meet
    the friendships, however many friends an author has.
    """
    latest = [F.col("publication_date").desc(), F.col("msg_id").desc()]
    friends = (graph.friend_list(spark, tables_dir).where(F.col("person_id") != F.col("friend_id"))
               .select("person_id", "friend_id", "friend_name").distinct())
    posts = messages.publications(spark, tables_dir).withColumnRenamed("user_id", "friend_id")
    own = F.row_number().over(Window.partitionBy("friend_id").orderBy(*latest))
    posts = posts.withColumn("own", own).where(F.col("own") <= k).drop("own")
    rank = F.row_number().over(Window.partitionBy("person_id").orderBy(*latest))
    return (friends.join(posts, "friend_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("person_id", "rank", "msg_id", "friend_id", "friend_name", "description", "publication_date"))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person's community: all that any chain of friendships connects."""
    people = read_table(spark, tables_dir, "graph_vertices").where(F.col("label") == graph.PERSON).select(F.col("id").alias("person_id"))
    ends = read_table(spark, tables_dir, "graph_edges").where(F.col("rel") == graph.FRIEND).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    links = (ends.join(people.withColumnRenamed("person_id", "a"), "a", "left_semi")
             .join(people.withColumnRenamed("person_id", "b"), "b", "left_semi"))
    groups = connected_components(links, Scratch(spark, "communities"))
    found = people.join(groups, F.col("person_id") == F.col("node"), "left").select(
        "person_id", F.coalesce("component", "person_id").alias("community_id"))
    sizes = found.groupBy("community_id").agg(F.count("*").alias("members"))
    return found.join(sizes, "community_id").select("person_id", "community_id", "members")


FRIEND_FEED_SQL = """
WITH m AS (SELECT * FROM queue_messages WHERE routing_key = 'publications.new'
           QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY redelivered) = 1),
p AS (SELECT msg_id, CAST(json_extract(body, '$.user_id') AS BIGINT) AS friend_id, json_extract_string(body, '$.description') AS description,
             strftime(published_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS publication_date
      FROM m WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT')
        AND json_type(body, '$.description') = 'VARCHAR'),
f AS (SELECT DISTINCT e.src AS person_id, e.dst AS friend_id, b.name AS friend_name FROM graph_edges e
      JOIN graph_vertices a ON a.id = e.src AND a.label = 'Person' JOIN graph_vertices b ON b.id = e.dst AND b.label = 'Person'
      WHERE e.rel = 'FRIEND' AND e.src <> e.dst)
SELECT person_id, CAST(row_number() OVER (PARTITION BY person_id ORDER BY publication_date DESC, msg_id DESC) AS INTEGER) AS rank,
       msg_id, friend_id, friend_name, description, publication_date
FROM f JOIN p USING (friend_id) QUALIFY rank <= 10
"""
