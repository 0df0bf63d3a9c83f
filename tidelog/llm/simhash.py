"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each fingerprint maps to a grid cell whose coordinates are the popcounts of its segments. Flipping a
bit moves it by one cell, so the Manhattan distance between cells is a lower bound on the Hamming
distance. A range join on the grid therefore has no false negatives, and its candidate pairs are then
verified. Dense cells are split by halving the segment width to avoid all-pairs comparisons.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidelog.llm.lookups import DEMAND_COLUMN, LookupTable
from tidelog.llm.workers import map_values, encode_utf8
from tidelog.operators.components import find_connected_components
from tidelog.storage.scratch import stage

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000

# Two unrelated fingerprints fall within two cells of each other with probability 3e-7 for 4-bit
# segments and 2e-11 for 2-bit segments. The finer grid has more neighbour cells to probe, so it
# only pays off above this many fingerprints.
_COARSE_GRID_FINGERPRINTS = 50_000_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and A to Z are lowercased. Repeated shingles count each
    time. A text shorter than `shingle_words` is a single shingle. Null or wordless texts return 0.
    """
    return map_values(
        lambda raw: _compute_simhash(raw, shingle_words), "long", encode_utf8(text)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the minimum doc_id in the connected component, or null if all its doc_ids are null. Texts
    without words share fingerprint 0. Duplicate rows are preserved, empty input returns no rows,
    and other columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "identity.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest doc_id is kept, with nulls last. Ties are broken by the smallest text
    hash, then arbitrarily.
    """
    is_canonical = F.col("identity") == F.col("keeper")
    duplicate_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("has_copies")
        .groupBy("identity", is_canonical.alias("stays"))
        .agg(F.count("*").alias(DEMAND_COLUMN))
        .filter(~F.col("stays") | (F.col(DEMAND_COLUMN) > 1))
    )
    lookup = LookupTable(duplicate_keys, "identity")
    rows = docs.select(F.struct("*").alias("row"), _document_key())
    deduplicated = lookup.join(rows, "left_anti")
    tied_keys = lookup.table.filter("stays")
    if not tied_keys.isEmpty():
        tied_rows = LookupTable(tied_keys, "identity").join(rows, "left_semi")
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 4,
    cell_capacity: int = 16,
) -> DataFrame:
    """Return `left`, `right` pairs of distinct fingerprints within Hamming distance `max_distance`.

    A cell with more than `cell_capacity` fingerprints is collapsed to a single point to find the
    fingerprints in range. These and the cell's own are then joined recursively with half the
    segment width, down to one bit, where each cell holds one fingerprint. Each fingerprint is thus
    compared with at most `cell_capacity` others per cell in range. The capacity does not affect
    which pairs are found. The result may contain duplicate pairs.
    """
    if segment_bits not in (1, 2, 4, 8, 16) or cell_capacity < 1:
        raise ValueError(
            "segments have 1, 2, 4, 8 or 16 bits, and cells hold at least one point"
        )
    points = fingerprints.select(
        "fingerprint", _grid_cell_key(F.col("fingerprint"), segment_bits).alias("cell")
    )
    cell_sizes = points.groupBy("cell").agg(F.count("*").alias(DEMAND_COLUMN))
    dense_cells = LookupTable(
        cell_sizes.filter(F.col(DEMAND_COLUMN) > cell_capacity), "cell"
    )
    hamming_distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    is_match = hamming_distance.between(1, max_distance) & (
        _popcount_sort_key("left") > _popcount_sort_key("right")
    )
    if segment_bits == 1 or dense_cells.is_empty:
        return _in_range(points, max_distance, segment_bits).filter(is_match)

    # Replace each dense cell with a single placeholder point that has a null fingerprint.
    collapsed = dense_cells.join(points, "left_anti").unionByName(
        dense_cells.table.select("cell"), allowMissingColumns=True
    )
    is_dense_neighbour = F.isnull("left") != F.isnull("right")
    pairs = stage(
        _in_range(collapsed, max_distance, segment_bits).filter(
            is_match | is_dense_neighbour
        )
    )
    neighbours = (
        pairs.filter(is_dense_neighbour).select(F.coalesce("left", "right")).distinct()
    )
    to_refine = stage(
        dense_cells.join(points, "left_semi").select("fingerprint").union(neighbours)
    )
    refined_pairs = find_near_duplicate_pairs(
        to_refine, max_distance, segment_bits // 2, cell_capacity
    )
    return pairs.filter(~is_dense_neighbour).union(refined_pairs)


def _in_range(points: DataFrame, max_distance: int, segment_bits: int) -> DataFrame:
    """Return `left`, `right` fingerprint pairs whose cells are at most `max_distance` apart.

    Each side is expanded by half the distance and joined on the intermediate cell. The point with
    the higher popcount needs at least as many decrements as increments to reach the other, so it
    is expanded downward only, as `left`. The other is expanded in both directions.
    """

    def expand_side(name: str, steps: int, directions: tuple[int, ...]) -> DataFrame:
        return _expand_to_neighbour_cells(
            points.withColumnRenamed("fingerprint", name),
            steps,
            directions,
            segment_bits,
        )

    left_cells = expand_side("left", (max_distance + 1) // 2, (-1,))
    right_cells = expand_side("right", max_distance // 2, (-1, 1))
    # The optimizer can't estimate the expansion's fan-out and might broadcast a large side.
    return left_cells.join(right_cells.hint("merge"), "cell").select("left", "right")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint`, canonical document (`keeper`) and `has_copies`.

    Rows are deduplicated by fingerprint before pairs are generated.
    """
    rows = stage(
        docs.select(
            _document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("identity.doc_id").alias("lacks_id"), "identity")
    fingerprints = stage(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias(DEMAND_COLUMN)
        )
    )
    segment_bits = 4 if fingerprints.count() <= _COARSE_GRID_FINGERPRINTS else 2
    components = find_connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance, segment_bits),
        "left",
        "right",
    )
    members = stage(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = (
        members.groupBy("root")
        .agg(
            F.min("first")["identity"].alias("keeper"),
            F.sum(DEMAND_COLUMN).alias("n_rows"),
            F.count("*").alias(DEMAND_COLUMN),
        )
        .filter(F.col("n_rows") > 1)
    )
    canonical_keys = (
        LookupTable(groups, "root")
        .join(members, "inner")
        .select("fingerprint", "keeper", DEMAND_COLUMN)
    )
    assigned = LookupTable(canonical_keys, "fingerprint").join(rows)
    return assigned.withColumns(
        {
            "has_copies": F.isnotnull("keeper"),
            "keeper": F.coalesce("keeper", "identity"),
        }
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("identity")


def _popcount_sort_key(name: str) -> Column:
    return F.struct(F.bit_count(name).alias("set_bits"), F.col(name).alias("value"))


def _grid_cell_key(bits: Column, segment_bits: int) -> Column:
    """Pack each segment's popcount into one long, at that segment's bit offset."""
    counts = F.lit(0).cast("long")
    for shift in range(0, _FINGERPRINT_BITS, segment_bits):
        segment = F.shiftrightunsigned(bits, shift).bitwiseAND((1 << segment_bits) - 1)
        counts = counts.bitwiseOR(F.shiftleft(F.bit_count(segment).cast("long"), shift))
    return counts


def _expand_to_neighbour_cells(
    points: DataFrame, steps: int, directions: tuple[int, ...], segment_bits: int
) -> DataFrame:
    """Explode each row into one row per `cell` within `steps` moves in the given directions."""
    moves = [
        (0, 0),
        *(
            (s, d)
            for s in range(0, _FINGERPRINT_BITS, segment_bits)
            for d in directions
        ),
    ]
    move_array = F.array(
        *(F.struct(F.lit(s).alias("shift"), F.lit(d).alias("by")) for s, d in moves)
    )
    count = F.call_function("shiftrightunsigned", F.col("cell"), F.col("move.shift"))
    count = count.bitwiseAND((1 << segment_bits) - 1)
    new_count = count + F.col("move.by")
    xor_mask = F.call_function(
        "shiftleft", count.bitwiseXOR(new_count), F.col("move.shift")
    )

    expanded = points.withColumn("last_move", F.lit(0))
    for _ in range(steps):
        # Moves commute, so apply them in index order to skip equivalent permutations.
        expanded = (
            expanded.select("*", F.posexplode(move_array).alias("number", "move"))
            .filter(
                (F.col("number") >= F.col("last_move"))
                & new_count.between(0, segment_bits)
            )
            .withColumns(
                {
                    "cell": F.col("cell").bitwiseXOR(xor_mask),
                    "last_move": F.col("number"),
                }
            )
            .drop("number", "move")
        )
    return expanded.drop("last_move")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
