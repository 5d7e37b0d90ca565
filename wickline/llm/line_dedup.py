"""Remove exact and near-duplicate lines across a corpus.

Each distinct normalised line gets a SimHash (Charikar, STOC 2002). Signatures that differ in fewer bits than they
have blocks match on at least one block, so blocks are the join keys and candidate pairs are verified by edit distance.

If all of a line's n-grams contributed to every bit, editing one word in twenty would flip a tenth of the bits across
the signature and rarely leave a block intact. The projections are therefore sparse: each block uses its own sample of
n-grams, and an edit flips bits only in the blocks whose samples it changes.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wickline.llm.arrays import (
    GOLDEN_RATIO_64,
    pack_byte_ngrams,
    count_keys,
    mix64,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
)
from wickline.llm.edit_distance import plainly_within_edits, within_edits
from wickline.llm.linking import LinkTile, assign_buckets, find_similar_components
from wickline.llm.rows import ROW_KEY_TYPE, row_key
from wickline.llm.texts import (
    TextArray,
    map_batches,
    temp_column_name,
    make_text_udf,
    iter_text_chunks,
    sanitized_text,
    with_struct_fields,
)
from wickline.operators.joins import broadcast_if_small
from wickline.session import written

MIN_SIMILARITY_PERCENT = 85

# Number of 32-bit blocks per signature. Lines that share a block by chance differ in about half of the remaining bits.
SIGNATURE_BLOCKS = 8
MAX_DIFFERING_BITS = 80

# Shorter n-grams or fewer samples improve recall but produce more false-positive candidates. An odd sample count
# avoids ties in the majority vote.
NGRAM_BYTES = 7
SAMPLES_PER_BLOCK = 5

# An n-gram's hash is packed into this many bits below its line index, so one sort orders the n-grams of all lines.
BITS_PER_SAMPLE = 40

SIGNATURE_BATCH_BYTES = 1 << 17
SEPARATORS = (string.punctuation + string.whitespace).encode()


def dedup_lines(
    documents: DataFrame, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Remove duplicate lines from `text`, adding the original `n_lines` and the zero-based `removed_lines`.

    Lines are split on `\\n` and compared in lowercase, with runs of ASCII punctuation and whitespace collapsed to one
    space. Two lines match if their signatures share a block and differ in at most `MAX_DIFFERING_BITS` bits, and their
    edit distance is at most `100 - percent` percent of the longer line's length. Each connected component keeps only
    its first line in the smallest `doc_id`, with null IDs sorted last. Separator-only lines are always kept, null text
    stays null, and a text that loses every line becomes empty. Rows with the same ID and text are treated as one
    document and get the same result. Other columns pass through unless an output column overwrites them.
    """
    texts = documents.select(row_key().alias("key"), sanitized_text().alias("text"))
    lines = written(
        map_batches(
            texts,
            _compute_line_signatures,
            f"key {ROW_KEY_TYPE}, line_no int, digest binary, signature array<int>",
        )
    )
    lines = lines.select(struct("key", "line_no").alias("place"), "digest", "signature")
    aggregations = [
        F.min("place").alias("first"),
        first("signature").alias("signature"),
        count("*").alias("copies"),
    ]
    distinct_lines = written(
        lines.groupBy("digest")
        .agg(*aggregations)
        .withColumn("node", monotonically_increasing_id())
    )

    repeated_lines = broadcast_if_small(
        distinct_lines.filter(col("copies") > 1).select("digest", "first")
    )
    exact_duplicates = (
        lines.join(repeated_lines, "digest")
        .filter(col("place") != col("first"))
        .select("place.*")
    )
    return _remove_lines(
        documents,
        exact_duplicates.union(
            _find_near_duplicate_lines(texts, distinct_lines, percent)
        ),
    )


def normalise_lines(lines: TextArray) -> TextArray:
    """Lowercase each line and collapse its separators so that every word is followed by exactly one space."""
    lower = pc.utf8_lower(lines.to_arrow().view(pa.large_string()))
    padded = TextArray.of(
        pc.binary_join_element_wise(
            lower, *(pa.scalar(value, lower.type) for value in ("", " "))
        )
    )
    data = np.frombuffer(
        padded.data.tobytes().translate(
            bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
        ),
        np.uint8,
    )
    keep_mask = data != ord(" ")
    keep_mask |= np.roll(keep_mask, 1)
    return TextArray(
        data[keep_mask],
        padded.offsets - np.searchsorted(np.flatnonzero(~keep_mask), padded.offsets),
    )


def signatures(lines: TextArray) -> np.ndarray:
    """Compute each line's SimHash blocks by bitwise majority vote over each block's samples. Lines must be non-empty."""
    sample_bits = np.unpackbits(
        _sample_ngram_hashes(lines).astype(np.uint32).view(np.uint8), axis=-1
    )
    return np.packbits(
        sample_bits.sum(axis=0, dtype=np.uint8) > SAMPLES_PER_BLOCK // 2, axis=-1
    ).view(np.int32)


def _sample_ngram_hashes(lines: TextArray) -> np.ndarray:
    """Return the sampled n-gram hashes, indexed by (sample, line, block).

    A line's distinct n-grams form a hash ring. Each block samples those that follow its own fixed anchor on the ring,
    so similar lines get mostly the same samples. An n-gram sampled again after wrapping around gets a different hash.
    """
    line_prefixes = np.arange(len(lines) + 1, dtype=np.uint64) << BITS_PER_SAMPLE
    hashes = (
        mix64(pack_byte_ngrams(lines.data, lines.offsets, NGRAM_BYTES))
        >> 64 - BITS_PER_SAMPLE
    )
    rings, _ = count_keys(
        np.repeat(line_prefixes[:-1], np.diff(lines.offsets)) | hashes
    )
    offsets = np.searchsorted(rings, line_prefixes)
    line_prefixes = line_prefixes[:-1, None]
    starts = offsets[:-1, None]
    sizes = np.diff(offsets)[:, None]

    anchors = (
        np.arange(SIGNATURE_BLOCKS, dtype=np.uint64) << BITS_PER_SAMPLE
    ) // SIGNATURE_BLOCKS
    first_positions = np.searchsorted(rings, line_prefixes + anchors) - starts
    wrap_counts, positions = np.divmod(
        first_positions + np.arange(SAMPLES_PER_BLOCK)[:, None, None], sizes
    )
    return mix64(
        rings[starts + positions]
        - line_prefixes
        + wrap_counts.view(np.uint64) * GOLDEN_RATIO_64
    )


def _compute_line_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for rows, texts in iter_text_chunks(batches, SIGNATURE_BATCH_BYTES):
        line_lists = pc.split_pattern(texts.to_arrow(), "\n")
        offsets = line_lists.offsets.to_numpy()
        lines = normalise_lines(TextArray.of(line_lists.values))
        non_empty = np.flatnonzero(np.diff(lines.offsets))
        lines = TextArray(
            lines.data, np.append(lines.offsets[non_empty], len(lines.data))
        )
        blocks = np.concatenate(
            [np.empty((0, SIGNATURE_BLOCKS), np.int32), *map(signatures, lines.runs())]
        )
        yield [
            rows["key"].take(segment_ids(offsets)[non_empty]),
            segment_positions(offsets)[non_empty],
            list(map(xxhash.xxh3_128_digest, lines)),
            pa.LargeListArray.from_arrays(
                sizes_to_offsets(np.full(len(lines), SIGNATURE_BLOCKS)), blocks.ravel()
            ),
        ]


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, percent: int
) -> DataFrame:
    """Return the first occurrence of each distinct line that is not the earliest in its connected component."""
    blocks = distinct_lines.select(
        "node", posexplode("signature").alias("block", "bits")
    )
    blocking_key = (col("bits").cast("long") * SIGNATURE_BLOCKS + col("block")).alias(
        "key"
    )
    buckets = assign_buckets(
        blocks.select("node", blocking_key, lit(True).alias("leads"))
    )
    candidates = written(
        distinct_lines.join(
            broadcast_if_small(buckets.select("node")), "node", "left_semi"
        ).drop("digest", "copies")
    )
    components = find_similar_components(
        buckets,
        _with_normalised_text(candidates, texts),
        partial(_link_similar_lines, percent),
    )
    linked = candidates.join(components, "node")
    earliest = written(
        linked.groupBy("component").agg(min_by("node", "first").alias("node"))
    )
    return linked.join(earliest, "node", "left_anti").select("first.*")


def _with_normalised_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Re-read and normalise the candidate lines. Only these few are needed, so the other lines' text is never stored."""
    candidate_list = collect_list(struct("node", "signature", "first.line_no")).alias(
        "wanted"
    )
    candidates_by_doc = broadcast_if_small(
        written(candidates.groupBy("first.key").agg(candidate_list)), candidates
    )
    doc_lines = texts.join(candidates_by_doc, "key").select(
        split("text", "\n").alias("lines"), "wanted"
    )
    line = get("lines", "line_no").alias("line")
    candidate_lines = doc_lines.select("lines", inline("wanted")).select(
        "node", "signature", line
    )
    normalise_udf = make_text_udf(
        lambda lines: [normalise_lines(lines).to_arrow()], "line string"
    )
    return written(
        with_struct_fields(candidate_lines, normalise_udf(col("line"))).withColumn(
            "bytes", octet_length("line")
        )
    )


def _link_similar_lines(
    percent: int, tile: LinkTile, blocks: Sequence[np.ndarray], lines: Sequence[str]
) -> None:
    """Link similar lines with a cheap check first, then use the exact edit distance only for pairs still unconnected."""
    blocks, lines = np.array(blocks).view(np.uint32), [line[:-1] for line in lines]
    lengths = np.array([len(line) for line in lines])
    for is_similar in (plainly_within_edits, within_edits):
        for index, candidate_mask in tile.open_pairs():
            candidates = np.flatnonzero(candidate_mask)
            hamming_distances = np.bitwise_count(blocks[candidates] ^ blocks[index])
            edit_limits = (
                np.maximum(lengths[candidates], lengths[index]) * (100 - percent) // 100
            )
            is_close = ~hamming_distances.all(axis=1) & (
                hamming_distances.sum(axis=1) <= MAX_DIFFERING_BITS
            )
            is_close &= abs(lengths[candidates] - lengths[index]) <= edit_limits
            for candidate, max_edits in zip(
                candidates[is_close].tolist(), edit_limits[is_close].tolist()
            ):
                if tile.apart(index, candidate) and is_similar(
                    lines[index], lines[candidate], max_edits
                ):
                    tile.link(index, candidate)


def _remove_lines(documents: DataFrame, places: DataFrame) -> DataFrame:
    key_col = temp_column_name()
    removed_col = temp_column_name()
    lines_col = temp_column_name()
    removed_by_doc = places.groupBy(col("key").alias(key_col)).agg(
        sort_array(collect_set("line_no")).alias(removed_col)
    )
    joined = documents.withColumn(key_col, row_key()).join(
        written(removed_by_doc), key_col, "left"
    )
    retained_line_nos = array_except(sequence(lit(0), size(lines_col) - 1), removed_col)
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    output_columns = {
        "text": when(col(removed_col).isNull(), col("text")).otherwise(deduped_text),
        "n_lines": size(lines_col),
        "removed_lines": coalesce(removed_col, array().cast("array<int>")),
    }
    return (
        joined.withColumn(lines_col, split(sanitized_text(), "\n"))
        .withColumns(output_columns)
        .drop(key_col, removed_col, lines_col)
    )
