"""Language identification: predict the language whose character model has the lowest cross-entropy.

A text is rejected if its per-symbol cross-entropy under the best model is well above that
language's baseline. Baselines are measured on labelled texts held out from the n-gram counts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.batches import Columns, map_chunks, make_struct_udf
from farelane.llm.columns import extract_fields, text_or_empty, with_derived_columns
from farelane.llm.kneser_ney import ORDER, SYMBOL_BITS, KneserNey, NgramStats, grams_of
from farelane.scratch import Scratch

UNDETERMINED = "und"
MAX_GRAMS = 2_000_000
FALSE_REJECTION_RATE = 0.001

_PREDICTION_TYPES = {
    "lang_pred": "string",
    "score": "double",
    "bits": "double",
    "rejected": "boolean",
}
_CALIBRATION_FOLDS = 10
_NGRAMS_PER_BATCH = 2_000_000
# The cross-entropy of a text with this many symbols has twice the variance of a long text's.
_SHORT_TEXT_LENGTH = 200
# Minimum number of distinct held-out texts needed to estimate the tail of the excess cross-entropy.
_MIN_CALIBRATION_TEXTS = 100
# Lower bound on the tolerance, in bits per symbol. Applies only with too few held-out texts.
_MIN_TOLERANCE = 2.0


def _iter_ngram_batches(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all n-grams of the texts in bounded batches of (row indices, row offsets, n-grams)."""
    chunks = [
        (row, ngrams[start : start + _NGRAMS_PER_BATCH])
        for row, ngrams in enumerate(map(grams_of, texts))
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH)
    ]
    sizes = np.array([len(ngrams) for _, ngrams in chunks], np.int64)
    offsets = np.cumsum(sizes) - sizes
    for batch_id in np.unique(offsets // _NGRAMS_PER_BATCH):
        indices = np.flatnonzero(offsets // _NGRAMS_PER_BATCH == batch_id)
        rows, ngrams = zip(*(chunks[index] for index in indices), strict=True)
        yield np.array(rows), offsets[indices] - offsets[indices[0]], np.concatenate(
            ngrams
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and baseline cross-entropies, with the tolerance used for rejection."""

    models: dict[str, KneserNey]
    usual_bits: dict[str, float] = field(default_factory=dict)
    tolerance: float = np.inf

    def judge(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Return the ``identify_language`` columns and the ``symbols`` count for each text."""
        total_bits = np.zeros((len(texts), max(len(self.models), 1)))
        symbol_counts = np.zeros(len(texts), np.int64)
        for rows, offsets, ngrams in _iter_ngram_batches(texts if self.models else []):
            codes, unique_ngrams = pd.factorize(ngrams)
            symbol_counts[rows] += np.diff(offsets, append=len(ngrams))
            for column, model in enumerate(self.models.values()):
                total_bits[rows, column] += np.add.reduceat(
                    model.bits(unique_ngrams).take(codes), offsets
                )
        is_blank = symbol_counts == 0
        length = np.maximum(symbol_counts, 1)
        entropies = total_bits / length[:, None]
        best = entropies.argmin(axis=1)
        bits = entropies.min(axis=1)
        languages = list(self.models) or [UNDETERMINED]
        baseline_bits = np.array(
            [self.usual_bits.get(name, np.inf) for name in languages]
        )
        excess_bits = (bits - baseline_bits[best]) / np.sqrt(
            1 + _SHORT_TEXT_LENGTH / length
        )
        # Symbols are strongly correlated, so scale the evidence by the square root of the length.
        odds = np.exp2((bits[:, None] - entropies) * np.sqrt(length)[:, None])
        return {
            "lang_pred": np.where(
                is_blank, UNDETERMINED, np.array(languages, object)[best]
            ),
            "score": np.where(is_blank, 0.0, 1 / odds.sum(axis=1)),
            "bits": np.ma.masked_where(is_blank, bits),
            "rejected": (is_blank & bool(self.models)) | (excess_bits > self.tolerance),
            "symbols": symbol_counts,
        }


def _count_ngrams(piece: pa.RecordBatch) -> Columns:
    tables = [
        pd.DataFrame(
            {"lang": [], "held_out": [], "gram": [], "count": []}, dtype=object
        )
    ]
    for (language, held_out), rows in piece.to_pandas().groupby(["lang", "held_out"]):
        for _, _, ngrams in _iter_ngram_batches(rows["text"].tolist()):
            unique_ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
            columns = {
                "lang": language,
                "held_out": held_out,
                "gram": unique_ngrams,
                "count": counts,
            }
            tables.append(pd.DataFrame(columns))
    return dict(pd.concat(tables[1:] or tables).items())


def _compute_ngram_stats(counts: DataFrame) -> DataFrame:
    """Aggregate all n-grams into per-language ``NgramStats``: ``count`` by ``part`` and ``key``."""
    ngram = F.col("gram")
    count = F.col("count")
    one = F.lit(1).cast("long")
    parts = {
        "contexts": (ngram.bitwiseAND((1 << SYMBOL_BITS * (ORDER - 1)) - 1), count),
        "endings": (F.shiftrightunsigned(ngram, SYMBOL_BITS), one),
        "spectrum": (count, one),
    }
    structs = [
        F.struct(F.lit(part).alias("part"), key.alias("key"), value.alias("count"))
        for part, (key, value) in parts.items()
    ]
    exploded = counts.select("lang", F.inline(F.array(*structs)))
    return exploded.groupBy("lang", "part", "key").agg(F.sum("count").alias("count"))


def _build_model(rows: pd.DataFrame) -> KneserNey:
    def get_part(name: str) -> tuple[np.ndarray, np.ndarray]:
        part_rows = rows[rows["part"] == name].sort_values("key")
        return (
            part_rows["key"].to_numpy().view(np.uint64),
            part_rows["count"].to_numpy(),
        )

    count_of_counts = dict(zip(*get_part("spectrum"), strict=True))
    stats = NgramStats(
        count_of_counts.get(1, 0),
        count_of_counts.get(2, 0),
        *get_part("contexts"),
        *get_part("endings"),
    )
    return KneserNey.estimate(*get_part("stored"), stats)


def _estimate_models(counts: DataFrame, max_grams: int) -> dict[str, KneserNey]:
    """Fit a model per ``lang`` from ``gram`` and ``count``, splitting ``max_grams`` evenly."""
    max_per_language = max_grams // max(counts.select("lang").distinct().count(), 1)
    count_of_counts = counts.groupBy("lang", "count").agg(F.count("*").alias("grams"))
    running_total = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(F.desc("count"))
    )
    within_limit = count_of_counts.withColumn("so_far", running_total).where(
        F.col("so_far") <= max_per_language
    )
    cutoffs = within_limit.groupBy("lang").agg(F.min("count").alias("cutoff"))
    top_ngrams = counts.join(cutoffs, "lang").where("count >= cutoff")
    stored = top_ngrams.selectExpr("lang", "'stored' AS part", "gram AS key", "count")
    parts = stored.unionByName(_compute_ngram_stats(counts)).toArrow().to_pandas()
    return {language: _build_model(rows) for language, rows in parts.groupby("lang")}


def _predict_batch(identifier: LanguageIdentifier, texts: pa.Array) -> Columns:
    return identifier.judge(texts.to_pylist())


def _add_predictions(
    df: DataFrame, identifier: LanguageIdentifier, text: str, output_types: dict
) -> DataFrame:
    schema = ", ".join(map(" ".join, output_types.items()))
    predict_udf = make_struct_udf(
        df.sparkSession, functools.partial(_predict_batch, identifier), schema
    )
    return with_derived_columns(
        df, predict_udf(text_or_empty(text)), extract_fields(*output_types)
    )


def _calibrate(
    identifier: LanguageIdentifier,
    held_out: DataFrame,
    false_rejection_rate: float,
    scratch: Scratch,
) -> LanguageIdentifier:
    predictions = _add_predictions(
        held_out, identifier, "text", _PREDICTION_TYPES | {"symbols": "long"}
    )
    correct = scratch.store(predictions.drop("text")).where(
        "lang = lang_pred AND symbols > 0"
    )
    medians = correct.groupBy("lang").agg(F.median(F.round("bits", 2)).alias("usual"))
    excess_bits = (F.col("bits") - F.col("usual")) / F.sqrt(
        1 + _SHORT_TEXT_LENGTH / F.col("symbols")
    )
    # Rounding keeps the cardinality low, so these exact quantiles need little memory at any scale.
    # Round the excess up, or the texts at the quantile could exceed the tolerance they define.
    quantile = F.percentile(F.ceil(excess_bits * 100) / 100, 1 - false_rejection_rate)
    (tolerance,) = correct.join(medians, "lang").agg(quantile).first()
    if (
        correct.select("bits").distinct().limit(_MIN_CALIBRATION_TEXTS).count()
        < _MIN_CALIBRATION_TEXTS
    ):
        tolerance = max(tolerance or 0, _MIN_TOLERANCE)
    return replace(identifier, usual_bits=dict(medians.collect()), tolerance=tolerance)


def fit_languages(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    max_grams: int = MAX_GRAMS,
) -> LanguageIdentifier:
    """Fit character n-gram models on all labelled documents and calibrate the rejection threshold.

    Similar documents are rejected at about ``false_rejection_rate``. The rate is calibrated on a
    10% holdout set, and n texts can't resolve a rate below 1 / n. If that set has fewer than 100
    distinct texts, an excess cross-entropy of 2 bits per symbol is always tolerated.

    The models are estimated from all n-grams, but together store only the ``max_grams`` most
    frequent of the highest order. The probability mass of pruned n-grams goes to the lower orders,
    which are not pruned.

    Rows without a language or without letters are ignored; duplicate rows count each time. If a
    language has too few texts to hold any out, texts predicted as that language are never rejected.
    """
    labelled = documents.select(
        F.col(language).alias("lang"), F.col(text).alias("text")
    ).dropna()
    with_holdout_flag = labelled.withColumn(
        "held_out", F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0
    )
    partial_counts = map_chunks(
        with_holdout_flag,
        _count_ngrams,
        "lang string, held_out boolean, gram long, count long",
    )
    train_count = F.sum(F.when(~F.col("held_out"), F.col("count"))).alias("outside")
    with Scratch(documents.sparkSession) as scratch:
        counts = scratch.store(
            partial_counts.groupBy("lang", "gram").agg(
                F.sum("count").alias("all"), train_count
            )
        )
        calibration_models = _estimate_models(
            counts.selectExpr("lang", "gram", "outside AS count").dropna(), max_grams
        )
        final_models = _estimate_models(
            counts.selectExpr("lang", "gram", "all AS count"), max_grams
        )
        held_out = with_holdout_flag.where("held_out")
        calibrated = _calibrate(
            LanguageIdentifier(calibration_models),
            held_out,
            false_rejection_rate,
            scratch,
        )
    return replace(calibrated, models=final_models)


def identify_language(
    documents: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its cross-entropy ``bits``, and ``rejected``.

    Texts are never truncated. A rejected text still gets its most likely language, with ties broken
    alphabetically. A text that is null or has no letters is labelled "und", has score 0 and null
    bits, and is rejected. An identifier without languages labels every text "und" and rejects
    none.
    """
    return _add_predictions(documents, identifier, text, _PREDICTION_TYPES)


def drop_rejected(
    documents: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Filter out the documents that ``identify_language`` rejects, leaving the schema unchanged."""
    predict = functools.partial(_predict_batch, identifier)
    predict_udf = make_struct_udf(documents.sparkSession, predict, "rejected boolean")
    return documents.where(~predict_udf(text_or_empty(text))["rejected"])
