"""Detect benchmark passages in a corpus using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional word shingles. A document span of the same
length matches the window if enough of those shingles appear at the same offsets. A match that may
miss k shingles must contain at least one of any k + 1, so only each window's k + 1 rarest shingles
(its prefix) are joined to the corpus. See Chaudhuri et al. (2006) and Xiao et al. (2008).

The corpus is scanned twice: once to count the benchmark's shingles and once to join. A small
benchmark is indexed in memory for a map-side join. A larger one stays distributed throughout, and a
third scan joins the matches back to the documents.
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.barriers import pushdown_barrier, chain_transforms
from tidelog.llm.arrays import positions, cumulative_max, zip_with_next
from tidelog.llm.lookups import DEMAND_COLUMN, LookupTable
from tidelog.llm.workers import map_values, iter_rows, ship_package, encode_utf8
from tidelog.storage.scratch import stage

_MATCHES_SCHEMA = (
    "n_words long, spans array<struct<start int, end int>>, item_ids array<string>"
)

# Lowercases A-Z and maps all non-alphanumeric ASCII bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 22
_PREFILTER_ROWS = 1 << 19
_CANDIDATE_BATCH_SIZE = 100_000
_PADDING, _OTHER_WORD = -1, -2
_ITEM_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class OverlapRule:
    """Matching parameters and thresholds for contamination detection.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches where at least a `min_containment` fraction of its shingles appear at the same offsets;
    1 requires an exact match. A document is contaminated if matches cover at least one word and at
    least `min_hit_percent` percent of its words.
    """

    window_words: int = 13
    shingle_words: int = 5
    min_containment: float = 1.0
    min_hit_percent: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "windows and shingles need words, and containment lies in (0, 1]"
            )

    @property
    def needed_shingles(self) -> list[int]:
        """Minimum number of matching shingles, indexed by the window's shingle count."""
        thresholds = (
            size * self.min_containment for size in range(self.window_words + 1)
        )
        return [max(math.ceil(round(threshold, 9)), 1) for threshold in thresholds]


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` per document.

    Text is split on ASCII punctuation, whitespace and control characters, with A-Z lowercased.
    `spans` are the word index ranges covered by matches, and `item_ids` are sorted strings.
    A benchmark (`item_id`, `text`) of up to `block_bytes` is broadcast; a larger one uses a
    distributed join with identical results.

    Null and empty texts in either input have no words, and long texts are not truncated. An item
    with a null ID still matches but is omitted from `item_ids`, and duplicate IDs are listed once.
    Duplicate documents each get a row. Either input may be empty, and other columns are ignored.
    """
    overlap_df = _with_overlap(docs, F.struct("doc_id"), benchmark, rule, block_bytes)
    return overlap_df.select(
        "row.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop rows that `compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    overlap_df = _with_overlap(docs, F.struct("*"), benchmark, rule, block_bytes)
    return overlap_df.filter(~F.col("contaminated")).select("row.*")


def _with_overlap(
    docs: DataFrame,
    row: Column,
    benchmark: DataFrame,
    rule: OverlapRule,
    block_bytes: int,
) -> DataFrame:
    texts = docs.select(row.alias("row"), encode_utf8("text").alias("text"))
    items = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    )
    item_bytes = (
        F.length("text") + F.length(encode_utf8("item_id")) + _ITEM_OVERHEAD_BYTES
    )
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        matches = texts.withColumn(
            "matches", _match_via_broadcast(texts, _Windows(items.collect(), rule))
        )
        matches = matches.select("row", "matches.*")
    else:
        matches = _match_via_join(texts, items, rule)
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= rule.min_hit_percent * F.col("n_words")
    )
    overlap_df = matches.withColumn(
        "n_hit", chain_transforms(F.col("spans"), _covered_length)
    )
    return overlap_df.withColumn("contaminated", is_contaminated)


def _match_via_join(texts: DataFrame, items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compute `n_words`, `spans` and `item_ids` for each `row` without collecting the benchmark."""
    windows = stage(_build_window_table(items, rule))
    widths = [width for (width,) in windows.select("width").distinct().collect()]
    shingle_arrays = (
        _positional_shingles(F.lit(width)) for width in widths or [rule.shingle_words]
    )
    doc_shingles = (
        texts.select(_text_key(), pushdown_barrier(_tokenize_text()).alias("words"))
        .withColumn("placed", pushdown_barrier(F.concat(*shingle_arrays)))
        .select("text_key", "words", F.inline("placed"))
    )
    matches = _find_verified_matches(
        doc_shingles, _build_prefix_lookup(windows, doc_shingles), rule
    )
    joined_df = LookupTable(matches, "text_key").join(texts.select("*", _text_key()))
    return joined_df.select(
        "row",
        F.size(_tokenize_text()).cast("long").alias("n_words"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def _build_window_table(items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return distinct windows with `words`, `item_ids`, shingle `width` and `needed` matches."""
    length = F.size("words")
    starts = positions(length - F.least(length, F.lit(rule.window_words)) + 1)
    windows = F.transform(
        starts, lambda start: F.slice("words", start + 1, rule.window_words)
    )
    return (
        items.select("item_id", pushdown_barrier(_tokenize_text()).alias("words"))
        .filter(length > 0)
        .select("item_id", F.explode(windows).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("width", F.least(length, F.lit(rule.shingle_words)))
        .withColumn("needed", F.lit(rule.needed_shingles)[length - F.col("width") + 1])
    )


def _build_prefix_lookup(windows: DataFrame, doc_shingles: DataFrame) -> LookupTable:
    """Index each `window` by its prefix shingles, excluding shingles absent from the corpus."""
    shingles = windows.select("words", F.inline(_positional_shingles(F.col("width"))))
    counts = (
        _prefilter_shingles(doc_shingles.select("shingle"), shingles)
        .groupBy("shingle")
        .count()
    )
    entry = F.struct(
        F.coalesce("count", F.lit(0)).alias(DEMAND_COLUMN), "shingle", "position"
    )
    ranked_df = shingles.join(counts, "shingle", "left").groupBy("words")
    ranked_df = ranked_df.agg(F.sort_array(F.collect_list(entry)).alias("rarest_first"))
    prefix = F.slice("rarest_first", 1, F.size("rarest_first") - F.col("needed") + 1)
    prefixes = windows.join(ranked_df, "words").select(
        *windows.columns, F.inline(prefix)
    )
    prefixes = prefixes.withColumnsRenamed({"words": "window", "position": "offset"})
    return LookupTable(prefixes.filter(F.col(DEMAND_COLUMN) > 0), "shingle")


def _find_verified_matches(
    doc_shingles: DataFrame, prefixes: LookupTable, rule: OverlapRule
) -> DataFrame:
    """Return `spans` and `item_ids` per distinct matching text, comparing words, not hashes."""
    lookback = F.least("position", F.lit(rule.window_words - 1))
    context = F.slice(
        "words", F.col("position") - lookback + 1, 2 * rule.window_words - 1
    )
    candidates = _prefilter_shingles(doc_shingles, prefixes.table)
    candidates = candidates.select(
        "text_key", "shingle", "position", context.alias("around")
    )
    start = F.col("position") - F.col("offset")
    length = F.size("window")

    def shingle_matches(index: Column) -> Column:
        doc_words = F.slice("around", lookback - F.col("offset") + index + 1, "width")
        return doc_words == F.slice("window", index + 1, "width")

    match_count = F.when(
        start >= 0,
        F.size(F.filter(positions(length - F.col("width") + 1), shingle_matches)),
    )
    in_bounds = lookback - F.col("offset") + length <= F.size("around")
    span = F.struct(start.alias("start"), (start + length).alias("end"))
    return (
        prefixes.join(candidates, "inner")
        .filter(in_bounds & (match_count >= F.col("needed")))
        .groupBy("text_key", span.alias("span"), "item_ids")
        .count()
        .groupBy("text_key")
        .agg(
            chain_transforms(F.sort_array(F.collect_set("span")), _merge_spans).alias(
                "spans"
            ),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
            F.max("count").alias(DEMAND_COLUMN),
        )
    )


def _prefilter_shingles(
    doc_shingles: DataFrame, target_shingles: DataFrame
) -> DataFrame:
    """Keep rows whose `shingle` may be a target, using a fixed-size bitmap to reduce shuffling."""
    slot = F.pmod(F.shiftright("shingle", 6), F.lit(_PREFILTER_ROWS)).alias("slot")
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = target_shingles.groupBy(slot).agg(F.bit_or(bit).alias("bits"))
    joined_df = doc_shingles.select("*", slot).join(F.broadcast(bitmap), "slot")
    return joined_df.filter(F.col("bits").bitwiseAND(bit) != 0).select(
        doc_shingles.columns
    )


def _tokenize_text() -> Column:
    """Tokenize `text` the same way as `_words`, decoding each byte as one character."""
    text = F.decode("text", "ISO-8859-1")
    text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(text, F.lit(r"[0-9a-z\x80-\xFF]+"), 0)


def _positional_shingles(width: Column) -> Column:
    """Return the `position` and `shingle` hash of each n-gram of length `width` in `words`."""

    def build_shingle(index: Column) -> Column:
        shingle = F.xxhash64(F.slice("words", index + 1, width))
        return F.struct(index.alias("position"), shingle.alias("shingle"))

    return F.transform(positions(F.size("words") - width + 1), build_shingle)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge(max_ends: Column) -> Column:
        def is_group_start(index: Column) -> Column:
            return (index == 0) | (spans[index]["start"] > max_ends[index])

        def build_span(group_start: Column, next_group_start: Column) -> Column:
            end = max_ends[F.coalesce(next_group_start, F.size(spans))]
            return F.struct(
                spans[group_start]["start"].alias("start"), end.alias("end")
            )

        return chain_transforms(
            F.filter(positions(F.size(spans)), is_group_start),
            lambda starts: zip_with_next(starts, build_span),
        )

    return chain_transforms(cumulative_max(spans["end"]), merge)


def _text_key() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("text_key")


def _covered_length(spans: Column) -> Column:
    """Return the total length of the union of sorted spans."""
    max_ends = F.slice(cumulative_max(spans["end"]), 1, F.size(spans))
    increments = F.zip_with(
        spans, max_ends, lambda s, max_end: s["end"] - F.greatest(s["start"], max_end)
    )
    return F.aggregate(
        increments, F.lit(0).cast("long"), lambda acc, x: acc + F.greatest(x, F.lit(0))
    )


def _match_via_broadcast(texts: DataFrame, windows: "_Windows") -> Column:
    frequencies = _count_corpus_frequencies(texts, windows.shingles)
    index = texts.sparkSession.sparkContext.broadcast(
        _PrefixIndex(windows, frequencies)
    )
    return map_values(
        lambda text: index.value.matches(text), _MATCHES_SCHEMA, F.col("text")
    )


def _count_corpus_frequencies(texts: DataFrame, shingles: "_Shingles") -> np.ndarray:
    """Count the occurrences of each benchmark shingle across all documents."""
    ship_package(texts.sparkSession)
    broadcast_shingles = texts.sparkSession.sparkContext.broadcast(shingles)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_shingles.value.hashes), np.int64)
        for row in iter_rows(batches):
            _, shingle_ids = broadcast_shingles.value.find(_words(row["text"]))
            np.add.at(counts, shingle_ids, 1)
        nonzero_ids = np.flatnonzero(counts)
        yield pa.record_batch({"shingle": nonzero_ids, "count": counts[nonzero_ids]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "shingle long, count long"
    )
    merged_counts = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(len(shingles.hashes), np.int64)
    totals[merged_counts["shingle"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals


class _Shingles:
    """A set of shingles of the given widths, with IDs assigned in hash order."""

    def __init__(self, hashes: np.ndarray, widths: np.ndarray):
        self.hashes = np.unique(hashes)
        self._widths = np.unique(widths).tolist()
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self._screen[self.hashes >> (64 - _PREFILTER_BITS)] = True

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and IDs of this set's shingles found in `words`."""
        word_hashes = _hash_words(words)
        matches = [np.empty((2, 0), np.int64)]
        for width in self._widths:
            hashes = _hash_shingles(word_hashes, width)
            starts = np.flatnonzero(self._screen[hashes >> (64 - _PREFILTER_BITS)])
            if len(starts):
                shingle_ids = self.hashes.searchsorted(hashes[starts])
                is_member = self.hashes.take(shingle_ids, mode="clip") == hashes[starts]
                matches.append(np.array([starts[is_member], shingle_ids[is_member]]))
        positions, shingle_ids = np.concatenate(matches, axis=1)
        return positions, shingle_ids


class _Windows:
    """The distinct windows of a block of items, stored as rows of word IDs and shingle hashes."""

    def __init__(self, items: list[tuple], rule: OverlapRule):
        self.item_ids = [item_id for item_id, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        windows_by_item = [
            self._cut(_words(bytes(text)), rule.window_words) for _, text in items
        ]
        all_windows = np.concatenate(
            [self._cut([], rule.window_words), *windows_by_item]
        )
        self.words, window_ids = np.unique(all_windows, axis=0, return_inverse=True)
        item_indices = np.repeat(
            np.arange(len(items)), np.fromiter(map(len, windows_by_item), np.int64)
        )
        self.owners = _GroupedValues(window_ids.ravel(), item_indices, len(self.words))

        self.lengths = (self.words != _PADDING).sum(axis=1)
        self.widths = np.minimum(self.lengths, rule.shingle_words)
        self.sizes = self.lengths - self.widths + 1
        self.needed = np.array(rule.needed_shingles)[self.sizes]

        self.has_shingle = np.arange(self.sizes.max(initial=1)) < self.sizes[:, None]
        self.hashes = np.zeros(self.has_shingle.shape, np.uint64)
        word_hashes = _hash_words(list(self.vocabulary))
        for width in np.unique(self.widths):
            shingle_hashes = _hash_shingles(
                word_hashes[self.words[self.widths == width]], width
            )
            self.hashes[self.widths == width] = shingle_hashes[
                :, : self.hashes.shape[1]
            ]
        self.shingles = _Shingles(self.hashes[self.has_shingle], self.widths)

    def _cut(self, words: list[bytes], window_words: int) -> np.ndarray:
        if not words:
            return np.empty((0, window_words), np.int32)
        word_ids = [
            self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words
        ]
        word_ids += [_PADDING] * (window_words - len(word_ids))
        return np.lib.stride_tricks.sliding_window_view(
            np.array(word_ids, np.int32), window_words
        )


class _PrefixIndex:
    """An inverted index from prefix shingles to windows, used as the broadcast side of the join."""

    def __init__(self, windows: _Windows, frequencies: np.ndarray):
        self._vocabulary = windows.vocabulary
        self._item_ids = windows.item_ids
        self._words = windows.words
        self._owners = windows.owners
        self._lengths = windows.lengths
        self._widths = windows.widths
        self._needed = windows.needed

        frequency_matrix = np.full(windows.hashes.shape, np.inf, np.float32)
        shingle_ids = windows.shingles.hashes.searchsorted(
            windows.hashes[windows.has_shingle]
        )
        frequency_matrix[windows.has_shingle] = frequencies[shingle_ids]
        rarest_first = np.lexsort((windows.hashes, frequency_matrix))
        max_misses = windows.sizes - windows.needed
        window, rank = np.nonzero(
            np.arange(rarest_first.shape[1]) <= max_misses[:, None]
        )
        offset = rarest_first[window, rank]

        self._prefixes = _Shingles(windows.hashes[window, offset], windows.widths)
        keys = self._prefixes.hashes.searchsorted(windows.hashes[window, offset])
        self._postings = _GroupedValues(
            keys, np.column_stack([window, offset]), len(self._prefixes.hashes)
        )

    def matches(self, text: bytes) -> dict:
        words = _words(text)
        positions, shingle_ids = self._prefixes.find(words)
        if not len(positions):
            return {"n_words": len(words), "spans": [], "item_ids": []}

        word_ids = np.array(
            [self._vocabulary.get(word, _OTHER_WORD) for word in words], np.int32
        )
        coverage_deltas, matched_windows = np.zeros(len(words) + 1, np.int64), np.empty(
            0, np.int64
        )
        for windows, starts in self._candidates(positions, shingle_ids, len(words)):
            is_match = self._contained(word_ids, windows, starts)
            windows = windows[is_match]
            starts = starts[is_match]
            np.add.at(coverage_deltas, starts, 1)
            np.add.at(coverage_deltas, starts + self._lengths[windows], -1)
            matched_windows = np.union1d(matched_windows, windows)
        boundaries = np.flatnonzero(
            np.diff(coverage_deltas.cumsum() > 0, prepend=False)
        )
        item_ids = {
            self._item_ids[index]
            for index in np.unique(self._owners.expand(matched_windows)[1])
        }
        return {
            "n_words": len(words),
            "spans": list(map(tuple, boundaries.reshape(-1, 2).tolist())),
            "item_ids": sorted(item_ids - {None}),
        }

    def _candidates(
        self, positions: np.ndarray, shingle_ids: np.ndarray, n_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate windows and their start positions in batches of bounded size.

        The start is the shingle's position minus its offset in the window. Candidates that would
        extend past either end of the document are dropped.
        """
        batch_size = max(
            _CANDIDATE_BATCH_SIZE // self._postings.sizes[shingle_ids].max(), 1
        )
        for batch_start in range(0, len(positions), batch_size):
            key_indices, postings = self._postings.expand(
                shingle_ids[batch_start : batch_start + batch_size]
            )
            windows = postings[:, 0]
            starts = positions[batch_start + key_indices] - postings[:, 1]
            in_bounds = (starts >= 0) & (starts + self._lengths[windows] <= n_words)
            yield windows[in_bounds], starts[in_bounds]

    def _contained(
        self, words: np.ndarray, windows: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Flag candidates with enough matching shingles, comparing words rather than hashes."""
        run_lengths = match_counts = np.zeros(len(windows), np.int64)
        for offset, expected in enumerate(self._words[windows].T):
            run_lengths = (run_lengths + 1) * (
                words.take(starts + offset, mode="clip") == expected
            )
            match_counts = match_counts + (run_lengths >= self._widths[windows])
        return match_counts >= self._needed[windows]


class _GroupedValues:
    """Values grouped by integer keys in `range(key_count)`."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, key_count: int):
        self.sizes = np.bincount(keys, minlength=key_count)
        self._starts = self.sizes.cumsum() - self.sizes
        self._values = values[np.argsort(keys, kind="stable")]

    def expand(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up all values for `keys`, returning parallel arrays of key indices and values."""
        sizes = self.sizes[keys]
        key_indices = np.repeat(np.arange(len(keys)), sizes)
        offsets = self._starts[keys] - (sizes.cumsum() - sizes)
        return (
            key_indices,
            self._values[np.arange(len(key_indices)) + offsets[key_indices]],
        )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of `width` consecutive words along the last axis."""
    count = max(word_hashes.shape[-1] - width + 1, 0)
    hashes = np.zeros((*word_hashes.shape[:-1], count), np.uint64)
    for start in range(width):
        hashes += word_hashes[..., start : start + count]
        hashes *= _HASH_MULTIPLIER
    return hashes
