"""Detect documents that contain a benchmark item, even if its sentences are reordered or interleaved with other text.

A *seed* is an n-gram of ``min_match`` words. The corpus is scanned once, keeping only excerpts whose seeds pass a Bloom
filter built from the benchmark. Excerpts are joined to items by seed, and candidate pairs that could reach the coverage
threshold are verified by string tiling. Candidates are batched into blocks, so a text that quotes a whole benchmark is
not replicated per item. The filter and pruning bounds are only optimizations: they cause no false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    min_by,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from tiltbook.execution import checkpoint_df, spread
from tiltbook.llm.batches import map_batches, map_values
from tiltbook.llm.columns import sanitize_text
from tiltbook.llm.tiling import SeedIndex, Tile, Words
from tiltbook.operators.joins import skew_safe_join

# A leak must cover at least this many words (or all of a shorter item), since smaller overlaps occur by chance.
_MIN_COVERED_WORDS = 8
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_ITEMS_PER_BLOCK = 1024


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair whose ``tiles`` cover at least ``min_coverage`` of the item's words.

    Words are case-insensitive runs of letters and digits. Tiles are matching sequences of at least ``min_match`` words,
    in any order, that do not overlap in either text; ``coverage`` is the fraction of the item they cover. Items shorter
    than ``min_match`` words never match, nor do null or empty texts on either side. Items are deduplicated. Documents
    with null or duplicate ids each produce their own rows. Other columns are ignored.
    """
    excerpts, leaks = _find_leaks_by_text(docs, benchmark, min_match, min_coverage)
    return skew_safe_join(
        excerpts.select("doc_id", "digest"), leaks, ["digest"], "doc_id"
    ).drop("digest")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and ``n_items``, its match count from ``find_leaks``.

    ``item_id`` and ``coverage`` describe the highest-coverage item (lowest id on ties), and are null if none matches.
    """
    excerpts, leaks = _find_leaks_by_text(docs, benchmark, min_match, min_coverage)
    leak_summary = leaks.groupBy("digest").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    flagged = skew_safe_join(
        excerpts.select("doc_id", "digest"), leak_summary, ["digest"], "doc_id", "left"
    )
    contaminated = col("n_items").isNotNull().alias("contaminated")
    return flagged.select(
        "doc_id",
        contaminated,
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` finds no match, preserving all columns."""
    _, leaks = _find_leaks_by_text(docs, benchmark, min_match, min_coverage)
    rows = docs.select(
        _digest(sanitize_text()).alias("digest"), "doc_id", struct("*").alias("row")
    )
    return skew_safe_join(
        rows, leaks.select("digest").distinct(), ["digest"], "doc_id", "left_anti"
    ).select("row.*")


def _find_leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return each document's excerpt and the leaks per distinct text, both keyed by the text's ``digest``."""
    items = _prepare_benchmark_items(benchmark, min_match, min_coverage)
    excerpt = _extract_excerpt(sanitize_text(), min_match, _build_bloom_filter(items))
    excerpts = checkpoint_df(
        docs.select(
            "doc_id", _digest(sanitize_text()).alias("digest"), excerpt.alias("doc")
        )
    )
    candidate_docs = (
        excerpts.filter(size("doc.seeds") > 0)
        .select("digest", "doc")
        .dropDuplicates(["digest"])
    )
    candidate_docs = checkpoint_df(candidate_docs)

    doc_seeds = candidate_docs.select(
        "digest", explode(array_distinct("doc.seeds")).alias("seed")
    )
    seed_matches = skew_safe_join(
        doc_seeds, _select_rare_seeds(items, min_match), ["seed"], "digest"
    )
    match_counts = seed_matches.groupBy("digest", "item_key", "missing").agg(
        F.sum("places").alias("places")
    )
    pairs = match_counts.filter(min_match * col("places") >= col("missing")).select(
        "digest", "item_key"
    )

    tiled = _tile_candidate_pairs(pairs, candidate_docs, items, min_match)
    covered_words = aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
    coverage = (covered_words / size("words")).alias("coverage")
    return excerpts, tiled.filter(covered_words >= col("required")).select(
        "digest", "item_id", coverage, "tiles"
    )


def _tile_candidate_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Return each pair's ``digest`` and ``tiles``, with the ``item_id``, ``words`` and ``required`` word count."""
    item_index = row_number().over(Window.partitionBy("digest").orderBy("item_key")) - 1
    pairs = spread(
        checkpoint_df(pairs.withColumn("block", floor(item_index / _ITEMS_PER_BLOCK))),
        "digest",
        "block",
    )
    items = items.select(
        "item_key", struct("item_id", "required", "item.words").alias("item")
    )
    blocks = skew_safe_join(pairs, items, ["item_key"], "digest").groupBy(
        "digest", "block"
    )
    excerpts = candidate_docs.select("digest", "doc.words", "doc.positions")
    blocks = skew_safe_join(
        blocks.agg(collect_list("item").alias("items")), excerpts, ["digest"], "block"
    )

    texts = struct("words", "positions", col("items.words").alias("items"))
    tile_type = "array<array<struct<doc_start: int, item_start: int, length: int>>>"
    blocks = blocks.withColumn(
        "tiles",
        map_batches(
            texts, partial(_compute_block_tiles, min_match=min_match), tile_type
        ),
    )
    return blocks.select("digest", inline(arrays_zip("items", "tiles"))).select(
        "digest", "items.*", "tiles"
    )


def _digest(text: Column) -> Column:
    return unhex(md5(text))


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Deduplicate items, drop those without seeds, and add the number of covered words ``required`` for a leak."""
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    key = _digest(to_json(struct("item_id", "text")))
    items = items.select(
        key.alias("item_key"),
        "item_id",
        _extract_excerpt(col("text"), min_match, None).alias("item"),
    )
    word_count = size("item.words")
    words_for_coverage = ceil(word_count * lit(min_coverage).cast("decimal(7, 6)"))
    required_words = greatest(
        words_for_coverage, least(word_count, lit(_MIN_COVERED_WORDS))
    ).cast("int")
    return (
        checkpoint_df(items)
        .filter(word_count > 0)
        .withColumn("required", required_words)
    )


def _select_rare_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return each item's seeds and their occurrence counts (``places``), excluding those most frequent across items.

    A template shared by many items would pair them all with every document that quotes it. The excluded seeds cover
    too few words for a leak on their own, so at least ``missing`` words must be covered by the remaining seeds.
    """
    occurrences = items.select(
        "item_key", "required", posexplode(arrays_zip("item.words", "item.seeds"))
    )
    occurrences = occurrences.select(
        "item_key", "required", "pos", col("col.seeds").alias("seed")
    )
    seed_counts = occurrences.groupBy("seed").agg(count("*").alias("uses"))
    item_window = Window.partitionBy("item_key")
    covering_seeds_window = item_window.orderBy("pos").rowsBetween(1 - min_match, 0)
    frequency_window = item_window.orderBy(desc("commonness"))
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    occurrences = (
        skew_safe_join(occurrences, seed_counts, ["seed"], "item_key", "left")
        .withColumn("commonness", F.max("uses").over(covering_seeds_window))
        .withColumn("rank", row_number().over(frequency_window))
        .withColumn(
            "limit",
            F.max(when(col("rank") == col("required"), col("commonness"))).over(
                full_window
            ),
        )
        .withColumn(
            "missing",
            col("required")
            - count_if(col("commonness") > col("limit")).over(full_window),
        )
    )
    rare_seeds = occurrences.filter(col("uses") <= col("limit"))
    return rare_seeds.groupBy("seed", "item_key", "missing").agg(
        count("*").alias("places")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the items' seeds, capped at 32 MB. Each 32-bit half of a seed hash sets one bit."""
    seeds = items.select(explode("item.seeds").alias("seed"))
    num_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    halves = seeds.select(
        explode(array("seed", shiftrightunsigned("seed", 32))).alias("half")
    )
    bit_index = col("half").bitwiseAND(num_bits - 1)
    bitmask = bit_or(
        call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    )
    blocks = (
        halves.groupBy(shiftright(bit_index, 6).alias("block"))
        .agg(bitmask.alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return bitset.view(np.uint8)


def _bloom_might_contain(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    bit_indices = seeds.view(np.uint32) & np.uint32(8 * len(bloom_filter) - 1)
    is_set = bloom_filter[bit_indices >> 3] >> (bit_indices & 7) & 1
    return (is_set[::2] & is_set[1::2]).astype(bool)


def _extract_excerpt(
    text: Column, min_match: int, bloom_filter: np.ndarray | None
) -> Column:
    """Extract the ``seeds`` that pass the optional Bloom filter, with their ``words`` and word ``positions``."""

    def build_excerpt(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words.of(text)
        starts, seeds = words.windows(min_match)
        if bloom_filter is not None:
            passes_filter = _bloom_might_contain(seeds, bloom_filter)
            starts = starts[passes_filter]
            seeds = seeds[passes_filter]
        positions = (
            np.unique(starts[:, None] + np.arange(min_match)) if len(starts) else starts
        )
        return (
            seeds.view(np.int64),
            words.words[positions].view(np.int64),
            positions.astype(np.int32),
        )

    return map_values(
        text,
        build_excerpt,
        "seeds array<long>, words array<long>, positions array<int>",
    )


def _compute_block_tiles(blocks: pa.StructArray, min_match: int) -> pa.Array:
    """Compute the tiles between each block's text and each of its candidate items."""

    def tile_block(block: pa.StructScalar) -> list[list[Tile]]:
        index = SeedIndex(
            Words(
                block["words"].values.to_numpy(), block["positions"].values.to_numpy()
            ),
            min_match,
        )
        return [index.tiles(words.values.to_numpy()) for words in block["items"].values]

    tile_type = pa.struct(dict.fromkeys(Tile._fields, pa.int32()))
    return pa.array(
        [tile_block(block) for block in blocks], pa.list_(pa.list_(tile_type))
    )
