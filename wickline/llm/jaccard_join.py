"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs come from R-trees of count vectors and are verified against the shingles. A single tree over the
whole corpus would prune poorly, so two lossless filters first decide which documents share a tree. A count filter
requires enough shingles that also occur in other documents, and a prefix filter requires similar documents to
share one of their rarest shingles (Xiao et al., WWW 2008).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    monotonically_increasing_id,
    octet_length,
    row_number,
    size,
)

from wickline.llm.arrays import (
    count_keys,
    hash_windows,
    mix64,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
    sum_by_key,
)
from wickline.llm.count_tree import CountTree, meets_jaccard_threshold
from wickline.llm.linking import (
    LinkTile,
    assign_buckets,
    find_similar_components,
    linked_pairs,
)
from wickline.llm.rows import ROW_KEY_TYPE, row_key, deduplicate_rows
from wickline.llm.shards import (
    BUNDLE_SCHEMA,
    encode_bundles,
    map_shards,
    choose_shard_count,
)
from wickline.llm.texts import (
    TextArray,
    map_batches,
    coalesce_arrays,
    temp_column_name,
    iter_text_chunks,
    sanitized_text,
)
from wickline.operators.joins import broadcast_if_small
from wickline.session import written

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# Count vectors only separate unrelated sets when each group contains few tokens.
TOKENS_PER_GROUP = 2
MAX_GROUPS = 2_048

# Estimated bytes per word, including the trailing space. Only used to size shards.
TYPICAL_WORD_BYTES = 6

# Number of shingles a task buffers before shuffling them to the shards.
SHINGLES_PER_BATCH = 750_000

# Sentinel fingerprint for a shingle already known to occur in multiple documents.
KNOWN_SHARED = 0


class SimilarPairs(NamedTuple):
    """Each row's `representative` among rows with identical shingles, and the links between representatives."""

    members: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest ID in the connected component) for every row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `percent` percent. ASCII
    letters are lowercased, and a text with fewer than `shingle_size` words forms a single shingle. A null or
    wordless text has no shingles and is never linked. Duplicate rows and rows with a shared or null ID are each
    grouped by their own text; `component_id` is null only if the group has no other ID. Other columns are ignored.
    """
    grouped = _assign_groups(documents, shingle_size, percent)
    return grouped.select(
        "key.doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one full row with the smallest ID per `find_near_duplicate_groups` group, plus all wordless rows."""
    grouped = _assign_groups(documents, shingle_size, percent)
    key_col = temp_column_name()
    duplicate_keys = written(
        grouped.filter(col("key") != col("first"))
        .select(col("key").alias(key_col))
        .distinct()
    )
    retained = (
        documents.withColumn(key_col, row_key())
        .join(broadcast_if_small(duplicate_keys), key_col, "left_anti")
        .drop(key_col)
    )
    return deduplicate_rows(
        retained, grouped.filter(col("n_shingles") > 0).select("key")
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> SimilarPairs:
    """Return all links that define the groups of `find_near_duplicate_groups`, as `doc_id` and `other_id`.

    Rows with identical shingles are collapsed to one representative. The number of links is quadratic in the size
    of a near-duplicate cluster, so prefer the groups unless individual pairs are needed.
    """
    sets = _shingle_sets(documents, shingle_size, percent)
    nodes = _distinct_sets(sets)
    links = linked_pairs(
        _cells(nodes, percent),
        _to_link_items(nodes),
        partial(_link_similar_sets, percent),
    )
    for node_col, id_col in (("node", "doc_id"), ("neighbour", "other_id")):
        links = links.join(
            nodes.select(
                col("node").alias(node_col), col("first.doc_id").alias(id_col)
            ),
            node_col,
        ).drop(node_col)
    members = sets.join(nodes.select("digest", "first"), "digest", "left")
    representative = coalesce("first", "key")["doc_id"].alias("representative")
    return SimilarPairs(members.select("key.doc_id", representative), links)


def _assign_groups(documents: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with the smallest key in its group as `first`."""
    sets = _shingle_sets(documents, shingle_size, percent)
    nodes = _distinct_sets(sets)
    components = find_similar_components(
        _cells(nodes, percent),
        _to_link_items(nodes),
        partial(_link_similar_sets, percent),
    )
    group_id = coalesce("component", "node").alias("group")
    labelled = nodes.join(components, "node", "left").select(
        "digest", "first", group_id
    )
    min_keys = written(labelled.groupBy("group").agg(F.min("first").alias("first")))
    min_key_by_digest = written(
        labelled.drop("first").join(broadcast_if_small(min_keys), "group").drop("group")
    )
    joined = sets.join(broadcast_if_small(min_key_by_digest), "digest", "left")
    return joined.select("key", "n_shingles", coalesce("first", "key").alias("first"))


def _hash_shingles(
    texts: TextArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text offsets."""
    words = texts.lower_ascii().words()
    hashes, is_shingle = hash_windows(words.hashes, words.offsets, shingle_size)
    is_shingle[words.offsets[words.offsets < len(hashes)]] = True
    hashes = hashes[is_shingle]
    offsets = sizes_to_offsets(segment_sums(is_shingle, words.offsets))
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.append(hashes != np.roll(hashes, 1), True)
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(segment_sums(is_first[:-1], offsets))


def _shingle_sets(documents: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Return each row's `key`, `n_shingles`, set `digest` and `shingles` (empty if too few occur in other rows)."""
    texts = documents.select(row_key().alias("key"), sanitized_text().alias("text"))
    # Shared-shingle counts are summed over rows with the same owner, which can only make the filter more permissive.
    texts = texts.withColumn("owner", coalesce("key.doc_id", "key.text_hash"))
    shared_counts = broadcast_if_small(
        _count_shared_shingles(texts.select("owner", "text"), shingle_size)
    )

    def build_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows, chunk in iter_text_chunks(batches):
            hashes, offsets = _hash_shingles(chunk, shingle_size)
            sizes = np.diff(offsets)
            is_candidate = 100 * rows["shared"].to_numpy() >= percent * sizes
            digests = list(
                map(
                    xxhash.xxh3_128_digest,
                    TextArray(hashes.view(np.uint8), 8 * offsets),
                )
            )
            candidate_hashes = hashes[np.repeat(is_candidate, sizes)].view(np.int64)
            yield [
                rows["key"],
                sizes,
                digests,
                pa.LargeListArray.from_arrays(
                    sizes_to_offsets(sizes * is_candidate), candidate_hashes
                ),
            ]

    schema = f"key {ROW_KEY_TYPE}, n_shingles long, digest binary, shingles array<long>"
    return written(
        map_batches(
            texts.join(shared_counts, "owner", "left").fillna({"shared": 0}),
            build_shingle_sets,
            schema,
        )
    )


def _count_shared_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return `shared`, an upper bound on the number of each `owner`'s shingles that also occur in another row."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = choose_shard_count(
        texts.sparkSession, total_bytes // TYPICAL_WORD_BYTES
    )

    def iter_shingles_with_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for rows, chunk in iter_text_chunks(batches):
            hashes, offsets = _hash_shingles(chunk, shingle_size)
            yield [hashes, np.repeat(rows["owner"].to_numpy(), np.diff(offsets))]

    def partition_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for hashes, owners in coalesce_arrays(
            iter_shingles_with_owners(batches), SHINGLES_PER_BATCH
        ):
            # Two occurrences prove a shingle is shared. The rest only add to owner counts, so shard them by owner.
            order = np.argsort(hashes)
            extra_indices = order[2:][hashes[order[2:]] == hashes[order[:-2]]]
            hashes[extra_indices] = (
                mix64(owners[extra_indices].view(np.uint64)) << 32 | KNOWN_SHARED
            )
            yield encode_bundles(
                num_shards,
                ((hashes >> 32) * num_shards >> 32).astype(np.int32),
                owners,
                hashes & 0xFFFFFFFF,
            )

    def count_shared_by_owner(
        owners: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[list]:
        order = np.argsort(fingerprints)
        sorted_fingerprints = fingerprints.astype(np.uint32)[order]
        is_duplicate = np.append(
            False, sorted_fingerprints[1:] == sorted_fingerprints[:-1]
        )
        is_shared = (
            is_duplicate
            | np.roll(is_duplicate, -1)
            | (sorted_fingerprints == KNOWN_SHARED)
        )
        owners, shared_counts = count_keys(owners[order[is_shared]])
        yield encode_bundles(
            num_shards,
            mix64(owners.view(np.uint64)) % num_shards,
            owners,
            shared_counts,
        )

    partial_counts = map_shards(
        map_batches(texts, partition_shingles, BUNDLE_SCHEMA),
        num_shards,
        count_shared_by_owner,
        BUNDLE_SCHEMA,
    )
    return written(
        map_shards(
            partial_counts,
            num_shards,
            lambda *columns: [sum_by_key(*columns)],
            "owner long, shared long",
        )
    )


def _distinct_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate the candidate shingle sets, giving each a `node` ID and its smallest row key as `first`."""
    by_digest = sets.filter(size("shingles") > 0).groupBy("digest")
    set_columns = [first(name).alias(name) for name in ("n_shingles", "shingles")]
    distinct_sets = by_digest.agg(F.min("key").alias("first"), *set_columns)
    return written(distinct_sets.withColumn("node", monotonically_increasing_id()))


def _to_link_items(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", (8 * col("n_shingles")).alias("bytes"), "shingles")


def _cells(nodes: DataFrame, percent: int) -> DataFrame:
    """Assign sets to buckets by prefix filtering, so that every similar pair shares at least one bucket.

    Two sets with `k` shingles in common share one that is not among the `k - 1` most frequent of either set. The
    overlap is at least `percent` percent of the larger set and an even higher fraction of the smaller set, so the
    smaller set only needs a shorter prefix, flagged by `leads`.
    """
    tokens = nodes.select("node", "n_shingles", explode("shingles").alias("key"))
    doc_freqs = written(tokens.groupBy("key").count().filter(col("count") > 1))
    rank = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "key"))
        .cast("long")
    )
    scaled_min_overlap = percent * col("n_shingles")
    prefix_tokens = (
        tokens.join(doc_freqs, "key")
        .withColumn("rank", rank)
        .filter(100 * col("rank") >= scaled_min_overlap)
    )
    return assign_buckets(
        written(
            prefix_tokens.select(
                "node",
                "key",
                ((100 + percent) * col("rank") >= 2 * scaled_min_overlap).alias(
                    "leads"
                ),
            )
        )
    )


def _link_similar_sets(
    percent: int, tile: LinkTile, sets: Sequence[np.ndarray]
) -> None:
    sizes = np.array([len(shingles) for shingles in sets])
    hashes, tokens, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Tokens that occur in only one set cannot contribute to an overlap, and dropping them tightens the bounds.
    is_shared = doc_freqs[tokens] > 1
    set_ids = segment_ids(sizes_to_offsets(sizes))[is_shared]
    tokens = tokens[is_shared]
    offsets = np.searchsorted(set_ids, np.arange(len(sets) + 1))
    num_groups = min(int(sizes.mean()) // TOKENS_PER_GROUP + 1, MAX_GROUPS)
    count_vectors = np.bincount(
        set_ids * num_groups + (hashes % num_groups)[tokens],
        minlength=len(sets) * num_groups,
    )
    count_vectors = count_vectors.reshape(-1, num_groups).astype(np.int32)
    tree = CountTree(count_vectors, sizes)
    in_query = np.zeros(len(hashes), bool)
    for query, eligible in tile.open_pairs():
        candidates = tree.search(count_vectors[query], sizes[query], percent, eligible)
        if len(candidates):
            query_tokens = tokens[offsets[query] : offsets[query + 1]]
            candidate_offsets = sizes_to_offsets(
                offsets[candidates + 1] - offsets[candidates]
            )
            in_query[query_tokens] = True
            overlap = segment_sums(
                in_query[
                    tokens[
                        offsets[candidates][segment_ids(candidate_offsets)]
                        + segment_positions(candidate_offsets)
                    ]
                ],
                candidate_offsets,
            )
            in_query[query_tokens] = False
            for other in candidates[
                meets_jaccard_threshold(
                    overlap, sizes[query], sizes[candidates], percent
                )
            ]:
                tile.link(query, other)
