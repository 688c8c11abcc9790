"""Music service jobs: web logs, the post feed and recommendations."""

from farelane.plans.music.posts import flatten_posts, post_link_counts

__all__ = [
    "flatten_posts",
    "post_link_counts",
]
