"""Near-duplicate detection using SimHash (Charikar, 2002) and an exact, tiled Hamming distance search.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so a large group of duplicates becomes one
entry. They are then sorted by population count (popcount) and split into tiles, which are compared by XOR and popcount.

Flipping a bit changes the popcount by one, so tile pairs whose popcounts differ by more than the radius are pruned.
A single 64-bit popcount would prune only a fixed fraction of the pairs, so larger corpora split the fingerprint into
more segments and sum the per-segment differences. The segment count affects performance only, never the result.
"""

from collections.abc import Iterator
from itertools import repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from tallymill.llm.chunks import apply_chunked_udf
from tallymill.llm.components import EDGE_SCHEMA, connected_components, star_edges
from tallymill.llm.ragged import RaggedArray
from tallymill.workspace import scratch_table, materialise

SEED = 42
FINGERPRINT_BITS = 64
TILE_SIZE = 512
# Approximate cost of shuffling one fingerprint to another tile, measured in comparisons.
SHUFFLE_COST = 1000
MAX_SEGMENTS = 16
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in over half of the shingles'
    XXH64 hashes, including duplicates. Text shorter than a shingle forms one shingle; blank or null text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        fingerprints = [
            _compute_simhash(row.tobytes().lower().split(), shingle_words)
            for row in RaggedArray.of_bytes(texts).rows()
        ]
        return np.concatenate(fingerprints).view("<i8")

    return apply_chunked_udf(compute_fingerprints, text, "bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints are within Hamming distance ``radius``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Blank texts are linked like any other. Other columns are ignored.
    See ``cluster_fingerprints`` for the handling of null and duplicate ids.
    """
    fingerprints = docs.select(
        col("doc_id").cast("bigint"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    return cluster_fingerprints(materialise(fingerprints), radius)


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = 2,
    tile_size: int = TILE_SIZE,
    segments: int | None = None,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``. The search runs eagerly.

    ``segments`` defaults to the lowest-cost value for the number of distinct fingerprints. Rows with a null ``doc_id``
    create no edges and get a null component. Fingerprints with the same minimum ``doc_id`` are linked.
    """
    if not 0 <= radius <= FINGERPRINT_BITS or tile_size < 1:
        raise ValueError(
            f"radius must be from 0 to {FINGERPRINT_BITS}, and tile_size at least 1"
        )
    has_id = col("doc_id").isNotNull()
    nodes = materialise(
        fingerprints.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    widths = _segment_widths(segments or _choose_segment_count(nodes.count(), radius))
    with scratch_table(
        _build_tiles(nodes, _cell_id(widths, radius), tile_size)
    ) as tiles:
        pairs = _build_tile_pairs(tiles, _neighbour_cell_offsets(widths, radius))
        components = connected_components(
            pairs.mapInArrow(
                lambda batches: _find_near_duplicate_edges(batches, radius), EDGE_SCHEMA
            )
        )
    groups = nodes.join(components, "node", "left")
    component_id = when(has_id, coalesce("component", "node")).alias("component_id")
    return fingerprints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, with all its columns unchanged.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null ``doc_id`` are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) AS leads"), count("*").alias("copies")
    )
    # Materialise for size statistics, so Spark broadcasts the table when it is small and avoids shuffling the texts.
    duplicate_ids = materialise(
        id_stats.filter("NOT leads OR copies > 1").drop("copies")
    )
    # Nest the input columns in a struct to avoid name collisions with the helper column.
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    if not (repeated_canonical_ids := duplicate_ids.filter("leads")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        tied_rows = rows.join(repeated_canonical_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.withColumn("copy", row_number).filter("copy = 1").drop("copy")
        )
    return deduplicated.select("row.*")


def _compute_simhash(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes))


def _segment_widths(segments: int) -> list[int]:
    return [len(bits) for bits in np.array_split(range(FINGERPRINT_BITS), segments)]


def _choose_segment_count(num_fingerprints: int, radius: int) -> int:
    """Choose the lowest-cost segment count. More segments mean fewer fingerprints but more neighbours per cell."""

    def estimate_cost(widths: list[int]) -> float:
        num_neighbours = sum(
            2**k * comb(len(widths), k) * comb(radius, k) for k in range(radius + 1)
        )
        collision_probability = prod(
            comb(2 * width, width) / 4**width for width in widths
        )
        return num_neighbours * (
            num_fingerprints * collision_probability + SHUFFLE_COST
        )

    layouts = map(_segment_widths, range(1, MAX_SEGMENTS + 1))
    return len(
        min(
            (widths for widths in layouts if _places(widths, radius)[-1] < 2**62),
            key=estimate_cost,
        )
    )


def _places(widths: list[int], radius: int) -> list[int]:
    """Return each segment's stride in the mixed-radix cell id, followed by the total number of cells."""
    return [
        prod(width + radius + 1 for width in widths[:segment])
        for segment in range(len(widths) + 1)
    ]


def _cell_id(widths: list[int], radius: int) -> Column:
    """Encode the fingerprint's per-segment popcounts as a mixed-radix cell id."""
    cell = lit(0)
    for segment, (width, stride) in enumerate(zip(widths, _places(widths, radius))):
        bits = shiftrightunsigned(
            shiftleft("fingerprint", sum(widths[:segment])), FINGERPRINT_BITS - width
        )
        cell += bit_count(bits).cast("bigint") * stride
    return cell


def _neighbour_cell_offsets(widths: list[int], radius: int) -> list[int]:
    """Return the cell id offsets reachable within ``radius`` bit flips, omitting negative offsets by symmetry."""
    deltas = [
        0,
        *(sign * stride for stride in _places(widths, radius)[:-1] for sign in (1, -1)),
    ]
    offsets = {0}
    for _ in range(radius):
        offsets = {offset + delta for offset in offsets for delta in deltas}
    return sorted(offset for offset in offsets if offset >= 0)


def _build_tiles(nodes: DataFrame, cell: Column, tile_size: int) -> DataFrame:
    """Split cells into tiles of up to ``tile_size``, keyed by minimum fingerprint. A skewed cell spans many tasks."""
    sort_cols = ["cell", "fingerprint"]
    sorted_df = (
        nodes.withColumn("cell", cell)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    runs = sorted_df.withColumn(
        "run", expr(f"monotonically_increasing_id() div {tile_size}")
    )
    tiles = runs.groupBy("cell", "run").agg(
        F.min("fingerprint").alias("tile"),
        collect_list(struct("fingerprint", "node")).alias("entries"),
    )
    return tiles.select("cell", "tile", "entries.fingerprint", "entries.node")


def _build_tile_pairs(tiles: DataFrame, offsets: list[int]) -> DataFrame:
    """Build the unique tile pairs in the same or neighbouring cells. Pair the ids first, then join the contents."""
    probes = tiles.select("tile", "cell", explode(lit(offsets)).alias("step"))
    other_tiles = tiles.toDF(
        "other_cell", "other_tile", "other_fingerprint", "other_node"
    )
    id_pairs = probes.join(
        other_tiles.select("other_cell", "other_tile"), expr("cell + step = other_cell")
    )
    id_pairs = id_pairs.filter("step > 0 OR tile <= other_tile").select(
        "tile", "other_tile"
    )
    pairs = id_pairs.join(tiles, "tile").join(other_tiles, "other_tile")
    return pairs.select("fingerprint", "node", "other_fingerprint", "other_node")


def _find_near_duplicate_edges(
    pairs: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges between fingerprints within ``radius``, reduced to a spanning forest per tile pair, then per batch."""

    def compare_tiles(
        fingerprints: np.ndarray,
        nodes: np.ndarray,
        other_fingerprints: np.ndarray,
        other_nodes: np.ndarray,
    ) -> tuple:
        distances = np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ other_fingerprints.view(np.uint64)
        )
        rows, columns = np.divmod(
            np.flatnonzero(distances <= radius), len(other_fingerprints)
        )
        return star_edges(nodes[rows], other_nodes[columns])

    for batch in pairs:
        forests = map(
            compare_tiles,
            *(RaggedArray.of_lists(column).rows() for column in batch.columns),
        )
        yield pa.record_batch(
            list(star_edges(*map(np.concatenate, zip(*forests)))), ["high", "low"]
        )
