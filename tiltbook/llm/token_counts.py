"""Token budget statistics computed from an exact histogram of document token counts.

The corpus is tokenized once, and each task shuffles one partial count per length. Totals, quantiles and truncation
statistics are then derived from the histogram's suffix sums without rescanning the text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    shiftright,
    when,
    zeroifnull,
)

from tiltbook.execution import checkpoint_df
from tiltbook.llm.bpe import token_count
from tiltbook.llm.columns import array_literal, sanitize_text

# Lengths fit in 31 bits, so neither a single band nor the table of band totals can exceed 65,536 rows.
_BAND_BITS = 16


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct token count (``n_tokens``) in ``docs``; see ``histogram_of_lengths``.

    Null or empty text has length 0, duplicate rows are counted, other columns are ignored, and empty input
    returns no rows.
    """
    return histogram_of_lengths(
        docs.select(token_count(sanitize_text(), tokenizer_path).alias("n_tokens"))
    )


def histogram_of_lengths(lengths: DataFrame) -> DataFrame:
    """Compute the histogram of the ``n_tokens`` column and its suffix sums.

    ``n_docs`` counts documents of exactly that length. ``docs_at_least`` and ``tokens_at_least`` count the documents
    of at least that length and their tokens. With that length as the context limit, ``share_at_most`` is the
    fraction of documents that fit and ``truncated_tokens`` is the number of tokens left after truncation.
    """
    counts = checkpoint_df(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    counts = counts.withColumn("band", shiftright("n_tokens", _BAND_BITS))
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(col("n_docs") * col("n_tokens"))

    band_window = Window.orderBy(desc("band"))
    higher_bands_window = band_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = counts.groupBy("band").agg(
        doc_sum.alias("docs"), token_sum.alias("tokens")
    )
    band_totals = band_totals.select(
        "band",
        zeroifnull(F.sum("docs").over(higher_bands_window)).alias("docs_above"),
        zeroifnull(F.sum("tokens").over(higher_bands_window)).alias("tokens_above"),
        F.sum("docs").over(all_bands_window).alias("total_docs"),
        F.sum("tokens").over(all_bands_window).alias("total_tokens"),
    )

    within_band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums = counts.join(broadcast(band_totals), "band").select(
        "n_tokens",
        "n_docs",
        (doc_sum.over(within_band_window) + col("docs_above")).alias("docs_at_least"),
        (token_sum.over(within_band_window) + col("tokens_above")).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.withColumns(
        {
            "share_at_most": expr("(total_docs - docs_at_least + n_docs) / total_docs"),
            "truncated_tokens": expr(
                "total_tokens - tokens_at_least + n_tokens * docs_at_least"
            ),
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` that covers at least that fraction of documents."""
    exploded = histogram.withColumn(
        "share", explode(array_literal(list(probabilities), "double"))
    )
    candidates = exploded.filter(col("share_at_most") >= col("share"))
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Per ``context_limit``, count documents over it (``truncated_docs``) and tokens kept (``truncated_tokens``)."""
    exploded = histogram.withColumn(
        "context_limit", explode(array_literal(list(limits), "long"))
    )
    exceeds_limit = col("n_tokens") > col("context_limit")
    long_doc_count = F.max(when(exceeds_limit, col("docs_at_least")).otherwise(0))
    long_doc_tokens = F.max(when(exceeds_limit, col("tokens_at_least")).otherwise(0))
    return exploded.groupBy("context_limit").agg(
        long_doc_count.alias("truncated_docs"),
        (
            F.max("total_tokens")
            - long_doc_tokens
            + col("context_limit") * long_doc_count
        ).alias("truncated_tokens"),
    )
