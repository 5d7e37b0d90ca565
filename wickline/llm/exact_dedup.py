"""Exact deduplication using Karp-Miller-Rosenberg naming (1972).

Texts are split into blocks, and sorting assigns the same integer ID (the `name` column) to equal blocks. Adjacent
IDs are then paired and the pairs are assigned IDs in the same way, until each text has a single ID. Hashes only
select the shard in which a value is sorted, so a hash collision cannot make different texts compare equal.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_arrays,
    pmod,
    posexplode_outer,
    rank,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from wickline.llm.texts import sanitized_text
from wickline.operators.joins import broadcast_if_small
from wickline.session import get_parallelism, written

# Matches runs of ASCII whitespace, except a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

# An ID packs the shard number into the high bits and the value's dense rank within that shard into the low bits.
SHARD_BITS, RANK_BITS = 30, 32

# Values that occur more often than this are salted across several shards. Outside the `MAX_SALTED_VALUES` most
# frequent values, no value can account for more than 0.1% of the rows.
COPIES_PER_SHARD = 200
MAX_SALTED_VALUES = 1_000


def find_exact_duplicates(documents: DataFrame, block_bytes: int = 2_048) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts are compared after collapsing runs of ASCII whitespace, and null is treated as empty. Each group keeps its
    smallest `doc_id`; a null ID is kept only if the group has no other. Identical rows all count towards the group
    size and get the same result. Columns other than `doc_id` and `text` are ignored.
    """
    text_ids = written(_resolve_text_ids(_split_into_blocks(documents, block_bytes)))
    groups = text_ids.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Materialize the groups so that Spark can split a skewed join partition caused by a very large group.
    duplicate_groups = written(groups.filter(col("group_size") > 1))
    keep_id = coalesce("keep_id", "doc_id")
    return text_ids.join(
        broadcast_if_small(duplicate_groups), ["level", "name"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block. The digest is included for the output and to distinguish rows sharing a `doc_id`."""
    normalized = regexp_replace(
        sanitized_text(), IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    num_blocks = greatest(ceil(length("normal") / block_bytes), lit(1)).cast("int")
    block_array = transform(
        sequence(lit(0), num_blocks - 1),
        lambda i: substring("normal", i * block_bytes + 1, block_bytes),
    )
    texts = documents.select("doc_id", normalized.alias("normal")).select(
        "doc_id",
        unhex(sha2("normal", 256)).alias("digest"),
        num_blocks.alias("width"),
        block_array.alias("blocks"),
    )
    blocks = posexplode_outer("blocks").alias("place", "value")
    return texts.select("doc_id", "digest", "width", lit(1).alias("repeats"), blocks)


def _resolve_text_ids(parts: DataFrame) -> DataFrame:
    """Return each row's final ID (`name`) and the `level` that assigned it, which together identify its text."""
    resolved, hot_values = [], None
    for level in count():
        # A pair is never more frequent than its elements, so skip skew detection once a level has no hot values.
        hot_values = _find_hot_values(parts) if hot_values is None or hot_values else {}
        observation = Observation()
        part_ids = _replace_values_with_ids(parts, hot_values, observation)
        resolved.append(
            part_ids.filter(col("width") == 1).withColumn("level", lit(level))
        )
        if not observation.get["unfinished"]:
            repeat_index = explode(sequence(lit(1), "repeats")).alias("repeat")
            return reduce(DataFrame.unionByName, resolved).select(
                "doc_id", "digest", "level", "name", repeat_index
            )
        parts = _pairs(part_ids.filter(col("width") > 1))


def _find_hot_values(parts: DataFrame) -> dict[int, int]:
    """Map the hash of each high-frequency value to the number of shards to salt it across."""
    hot_counts = (
        parts.groupBy(xxhash64("value")).count().filter(col("count") > COPIES_PER_SHARD)
    )
    max_shards = 4 * get_parallelism(parts.sparkSession)
    top_counts = hot_counts.orderBy(desc("count")).take(MAX_SALTED_VALUES)
    return {
        value_hash: min(frequency // COPIES_PER_SHARD + 1, max_shards)
        for value_hash, frequency in top_counts
    }


def _replace_values_with_ids(
    parts: DataFrame, hot_values: dict[int, int], observation: Observation
) -> DataFrame:
    """Replace each part's `value` with an integer ID in the `name` column."""
    value_hash = xxhash64("value")
    shard = pmod(
        xxhash64(value_hash, pmod(xxhash64("doc_id", "place"), "spread")),
        1 << SHARD_BITS,
    )
    sharded = parts.withColumn(
        "spread", _hot_value_shard_count(value_hash, hot_values)
    ).withColumn("shard", shard)
    window = Window.partitionBy("shard").orderBy("value")
    value_id = shiftleft("shard", RANK_BITS) + dense_rank().over(window)
    # A salted value gets a different ID in each shard. Keep the value on one row per shard to merge those IDs later.
    is_first_hot = col("spread").isNotNull() & (
        rank().over(window) == row_number().over(window)
    )
    ranked = sharded.withColumns(
        {"name": value_id, "value": when(is_first_hot, col("value"))}
    ).drop("spread", "shard")
    part_ids = written(
        ranked.observe(observation, count_if(col("width") > 1).alias("unfinished"))
    )
    if not hot_values:
        return part_ids.drop("value")
    canonical_id = F.min("name").over(Window.partitionBy("value")).alias("least")
    id_mapping = written(
        part_ids.filter(col("value").isNotNull()).select("name", canonical_id)
    )
    joined = part_ids.drop("value").join(broadcast_if_small(id_mapping), "name", "left")
    return joined.withColumn("name", coalesce("least", "name")).drop("least")


def _hot_value_shard_count(value_hash: Column, hot_values: dict[int, int]) -> Column:
    hashes, shard_counts = (
        lit(list(items)).cast("array<long>")
        for items in (hot_values, hot_values.values())
    )
    return when(
        value_hash.isin(list(hot_values)),
        map_from_arrays(hashes, shard_counts)[value_hash],
    )


def _pairs(part_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into one value. If the count is odd, the last ID is paired with null."""
    is_left = col("place") % 2 == 0
    pair_keys = [
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("place", 1).alias("place"),
    ]
    pair = struct(*(F.max(when(side, col("name"))) for side in (is_left, ~is_left)))
    repeats = F.sum(when(is_left, col("repeats")))
    return part_ids.groupBy("doc_id", "digest", *pair_keys).agg(
        repeats.alias("repeats"), pair.alias("value")
    )
