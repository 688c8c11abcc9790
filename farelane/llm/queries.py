"""Job entry points for the corpus operators. Each takes a session and a folder of Parquet tables.

The folder holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark``. Where an
operator's output is as large as the corpus, the job reports sizes and SHA-256 digests instead, so
that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.decontamination import find_contamination
from farelane.llm.embedding_dedup import deduplicate_embeddings
from farelane.llm.jaccard_join import jaccard_join
from farelane.llm.language import fit_languages, identify_language
from farelane.llm.line_dedup import drop_frequent_lines
from farelane.llm.pseudonyms import pseudonymize
from farelane.llm.repeated_spans import remove_repeated_spans
from farelane.llm.tokenization import encode
from farelane.llm.toxicity import fit_toxicity, score_toxicity
from farelane.llm.wrappers import extract_main_text
from farelane.reporting import LOGGER
from farelane.workspace import subfolder

TOXIC_SCORE = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
SECRET_SETTING = "spark.farelane.pseudonyms.secret"
# Anyone can reverse pseudonyms made with this secret. It exists only so demos run without setup.
DEMO_SECRET = "not a secret"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet``."""
    return spark.read.parquet(subfolder(data_dir, f"{name}.parquet"))


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether a document is held out from training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        holdout_fold
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = identify_language(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity >= 0.93, and keep one per cluster."""
    clustered = deduplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path to the vocabulary file. The folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of both outputs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode(documents, tokenizer_file(tokenizer_dir), and_decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the secret from the session config."""
    secret = spark.conf.get(SECRET_SETTING, DEMO_SECRET)
    if secret == DEMO_SECRET:
        LOGGER.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return pseudonymize(read_corpus_table(spark, data_dir, "documents"), secret).select(
        "doc_id", "text", F.size("replaced").cast("long").alias("n_replaced")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a word 10-gram shared with a benchmark item."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return find_contamination(*tables).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and report line counts and output digests."""
    cleaned = drop_frequent_lines(read_corpus_table(spark, data_dir, "documents"))
    text_digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring, and report sizes and output digests."""
    num_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    clustered = jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), words=3, similarity=0.9
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")
