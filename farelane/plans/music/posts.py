"""Parse and flatten the music post feed (nested objects in JSON Lines format)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.strict_json import parse_json_object
from farelane.operators.columns import select_without_pushdown
from farelane.operators.grouping import with_share
from farelane.reporting import write_report
from farelane.sources.files import TEXT_LINES, store
from farelane.sources.tables import raw_table
from farelane.workspace import job_folder, subfolder

_USED_FIELDS = """
    id: bigint,
    entities: struct<urls: array<struct<url: string>>>,
    user: struct<follower_count: bigint>
"""


def flat_posts(feed: DataFrame) -> DataFrame:
    """Parse each line into a flat row. Malformed lines yield nulls with ``is_valid`` false."""
    parsed = feed.select(parse_json_object(F.col("line"), _USED_FIELDS).alias("post"))
    urls = F.col("post.entities.urls")
    return select_without_pushdown(
        parsed,
        F.col("post").isNotNull().alias("is_valid"),
        F.col("post.id").alias("post_id"),
        F.array_size(urls).alias("url_count"),
        F.get(urls, 0)["url"].alias("first_url"),
        F.col("post.user.follower_count").alias("follower_count"),
    )


def infer_feed_schema(feed: DataFrame) -> str:
    """Infer the merged schema of all JSON objects in the feed, ignoring malformed lines."""
    object_lines = feed.filter(F.ltrim("line").startswith("{"))
    return object_lines.agg(F.schema_of_variant_agg(F.try_parse_json("line"))).first()[
        0
    ]


def flatten_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract each post's first URL, URL count and follower count from the feed files.

    Malformed lines yield a row of nulls with ``is_valid`` false. Also reports the feed's inferred
    schema.
    """
    output_dir = output or job_folder(spark, "flatten_posts", data_dir)
    # A newline would split the record in the file. Use a tab, which JSON treats the same way.
    single_line = F.replace("line", F.lit("\n"), F.lit("\t")).alias("line")
    posts = raw_table(spark, data_dir, "posts").select(single_line)
    feed = store(posts, subfolder(output_dir, "posts"), TEXT_LINES)
    write_report(spark, output_dir, "post_feed", schema=infer_feed_schema(feed))
    return flat_posts(feed)


def post_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of URLs per post. A null ``url_count`` means no URL array."""
    posts = flat_posts(raw_table(spark, data_dir, "posts")).filter("is_valid")
    return with_share(
        posts.groupBy("url_count").agg(F.count("*").alias("posts")), "posts"
    )
