"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

Each document is evaluated independently, so this runs in a single pass without a shuffle.
"""

import re
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tiltbook.llm.batches import map_batches
from tiltbook.llm.columns import (
    let,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
    with_text,
)

LineRule = Callable[[Column], Column]

_SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*+(?:\s|$)|[。！？]|:\s*+$"""
_NOISE = r"[#*$%&<>!?~^=\\]"
_MENU_SEPARATORS = ("|", "»", "›", "•", "·", "→", "> ", "/ ")
# Common labels of navigation links and buttons.
_MENU_LINE = (
    r"(?i)^\W*+(?:home|menu|search|log ?in|sign (?:in|up)|skip to (?:main )?content|back to top|read more"
    r"|(?:next|previous) (?:page|post|article)|page \d+ of \d+|share (?:this|on)(?: \w+)?)\W*+$"
)
# Common phrases in legal notices and site prompts.
_NOTICE = (
    r"©|all rights reserved|copyright (?:\(c\) )?\d{4}|(?:licensed|released) under (?:the|cc)|terms of (?:use|service)"
    r"|(?:privacy|cookie) policy|uses? cookies|enable javascript|subscribe to our|lorem ipsum"
)
# Longer lines that match _NOTICE are treated as prose about the topic rather than boilerplate.
_MAX_NOTICE_CHARS = 160

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_WORD_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def bad_punctuation(line: Column) -> Column:
    """Flag lines with no sentence-ending punctuation, or with over 10% (and more than three) noise characters."""
    is_noisy = regexp_count(line, lit(_NOISE)) > greatest(length(line) / 10, lit(3))
    return ~line.rlike(_SENTENCE_END) | is_noisy


def navigation(line: Column) -> Column:
    """Flag lines that are a menu of three or more short items, or a link label."""
    # Few lines contain a separator, and a substring check rules out the rest much faster than a regex.
    has_separator = reduce(or_, map(line.contains, _MENU_SEPARATORS))
    item_count = regexp_count(line, lit("|".join(map(re.escape, _MENU_SEPARATORS)))) + 1
    return (
        has_separator & (item_count >= greatest(length(line) / 30, lit(3)))
    ) | line.rlike(_MENU_LINE)


def boilerplate(line: Column) -> Column:
    """Flag lines that are a short notice or an all-caps banner."""
    is_notice = (length(line) <= _MAX_NOTICE_CHARS) & lower(line).rlike(_NOTICE)
    return is_notice | (
        ~line.rlike(r"[\p{Ll}\p{Lo}]") & (regexp_count(line, lit(r"\p{Lu}{2,}")) >= 3)
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": navigation,
    "punctuation": bad_punctuation,
    "boilerplate": boilerplate,
}


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add word statistics, ``clean_text`` and a ``kept`` flag to ``docs``.

    A line is removed if it duplicates an earlier line or matches one of the ``rules``; blank lines are preserved.
    ``n_<rule>_lines`` counts lines by their first matching rule, and ``lost_share`` is the fraction of characters
    removed. ``base_failed`` flags documents with too few words, or too many words in repeated trigrams. A document is
    kept unless ``base_failed`` is true or ``lost_share`` exceeds ``max_lost_share``; values at a threshold pass.

    Null or empty text has no words and fails. All rows are returned, including duplicates, and existing columns with
    the same names as the new ones are overwritten.
    """
    stats_df = with_struct_fields(
        docs, map_batches(sanitize_text(), _count_words, _WORD_COUNTS_SCHEMA)
    )
    cleaned_df = with_struct_fields(
        stats_df, let(sanitize_text(), lambda text: _apply_line_rules(text, rules))
    )
    word_count = col("n_words")
    repeated_word_count = col("n_repeat_words")
    base_failed = (word_count < min_words) | (
        100 * repeated_word_count > max_repeat_percent * word_count
    )
    is_kept = ~base_failed & (col("lost_share") <= max_lost_share)
    return cleaned_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def filter_by_quality(docs: DataFrame, **quality_options) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their text cleaned and no extra columns."""
    temp_col = unique_column_name(docs, "row")
    passed_df = assess_quality(
        docs.select("text", struct("*").alias(temp_col)), **quality_options
    ).where("kept")
    return with_text(
        passed_df.select(f"{temp_col}.*", col("clean_text").alias(temp_col)),
        col(temp_col),
    ).drop(temp_col)


def _apply_line_rules(text: Column, rules: Mapping[str, LineRule]) -> Column:
    def check_line(line: Column) -> Column:
        failed_rule = coalesce(
            *[when(rule(line), name) for name, rule in rules.items()],
            lit(None).cast("string"),
        )
        return struct(
            line.alias("line"), when(line.rlike(r"\S"), failed_rule).alias("failed")
        )

    def summarize(line_results: Column) -> Column:
        def count_failures(name: str) -> Column:
            return size(
                F.filter(
                    line_results["failed"], lambda failed_rule: failed_rule == name
                )
            ).cast("long")

        return let(
            array_join(
                F.filter(line_results, lambda result: result["failed"].isNull())[
                    "line"
                ],
                "\n",
            ),
            lambda clean_text: struct(
                *[count_failures(name).alias(f"n_{name}_lines") for name in rules],
                (
                    (length(text) - length(clean_text)) / greatest(length(text), lit(1))
                ).alias("lost_share"),
                clean_text.alias("clean_text"),
            ),
        )

    return let(transform(_deduplicate_lines(text), check_line), summarize)


def _deduplicate_lines(text: Column) -> Column:
    """Split text into distinct lines. Blank lines get a temporary index prefix so they are all preserved."""
    lines = split(text, "\n")
    indexed = transform(
        lines,
        lambda line, i: when(line.rlike(r"\S"), line).otherwise(
            concat_ws("\n", i, line)
        ),
    )
    return transform(
        array_distinct(indexed), lambda line: substring_index(line, "\n", -1)
    )


def _count_words(texts: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = {
        "n_words": pc.list_value_length(words).fill_null(0).to_numpy(),
        "word_chars": [
            len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES))
            for text in encoded
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": _count_repeated_words(words),
    }
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in counts.values()], list(counts)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: pa.ListArray) -> np.ndarray:
    """Count the words in each document that belong to a trigram repeated within that document."""
    doc_indices = pc.list_parent_indices(words).to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    # Pack each pair of IDs into one int64 and factorize it, so the combined trigram keys cannot collide.
    prefix_ids, _ = pd.factorize(doc_indices[starts] << 32 | word_ids[starts])
    suffix_ids, _ = pd.factorize(word_ids[starts + 1] << 32 | word_ids[starts + 2])
    repeated_starts = starts[
        pd.Index(prefix_ids << 32 | suffix_ids).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words))
