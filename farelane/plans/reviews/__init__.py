"""Text analysis of rider reviews: tokenization, term counts and topic modelling."""

from farelane.plans.reviews.themes import review_topic_mixtures, review_topics
from farelane.plans.reviews.words import (
    review_bigram_counts,
    review_term_vectors,
    review_word_counts,
    reviewed_rides,
    tokenize_reviews,
)

__all__ = [
    "review_bigram_counts",
    "review_term_vectors",
    "review_topic_mixtures",
    "review_topics",
    "review_word_counts",
    "reviewed_rides",
    "tokenize_reviews",
]
