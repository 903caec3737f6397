"""Find benchmark passages in a corpus using a set-similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles with their offsets. With the shingles sorted
by ascending corpus frequency, any passage that meets the containment threshold must contain one
of the first few, the *prefix*. Only prefix shingles are joined with the documents. The window
length and shingle position then locate a candidate passage, which is verified against the window.

Both sides of the join can be arbitrarily large. Tasks that scan the corpus receive only a
size-bounded Bloom filter, which drops non-matching shingles before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import Segments
from ledgerloom.llm.batches import Columns, with_computed_columns, map_partition_batches
from ledgerloom.llm.links import ROW_KEY, filter_by_row_key, text_hash
from ledgerloom.llm.words import (
    ALPHANUMERIC,
    TokenisedTexts,
    hash_ngrams,
    build_shingles,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.storage.scratch import materialize

SHINGLE_WORDS = 4

# The Bloom filter has at least two 64-bit cells per shingle hash, up to a cap of 32 MB. Each hash
# sets three bits in one cell, selected by the hash's 6-bit fields at these shifts.
_MAX_FILTER_CELLS = 1 << 22
_FILTER_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A Bloom filter of shingle hashes, with the distinct ``widths`` of those shingles."""

    cells: np.ndarray
    widths: list[int]

    def matches(
        self, words: TokenisedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the start indices and hashes of shingles that pass the filter."""
        word_hashes = words.hashes()
        remaining = words.remaining()
        for width in self.widths:
            shingle_hashes = hash_ngrams(word_hashes, remaining, width).view(np.int64)
            cells = self.cells[shingle_hashes & (len(self.cells) - 1)]
            is_candidate = (remaining >= width).astype(np.int64)
            for shift in _FILTER_SHIFTS:
                is_candidate &= cells >> ((shingle_hashes >> shift) & 63)
            starts = np.flatnonzero(is_candidate)
            yield width, starts, shingle_hashes[starts]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Report where documents match windows of ``benchmark_df`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A passage of
    the same length matches if at least the fraction ``containment`` of the window's shingles appear
    at the same offsets; 1 requires a word-for-word match.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``hit_spans`` (merged ranges of
    matched word positions, ``end`` exclusive) and sorted, distinct ``item_ids``. Other columns are
    ignored. Null and empty texts have no words, in either input. Rows with a duplicate or null id
    are evaluated independently. Items with a null id produce matches but are omitted from
    ``item_ids``. Texts are never truncated, and an empty corpus returns no rows.
    """
    scanned_df, matches_df, windows_df = _find_window_matches(
        docs_df, benchmark_df, window_words, containment
    )
    matches_df = materialize(matches_df.select("row_id", "window", "start", "length"))
    matched_positions = F.expr(
        "array_distinct(flatten(collect_set(sequence(start, start + length - 1))))"
    )
    spans_df = (
        matches_df.groupBy("row_id")
        .agg(F.sort_array(matched_positions).alias("positions"))
        .select("row_id", _collapse_to_ranges(F.col("positions")).alias("hit_spans"))
    )
    item_ids_df = (
        lookup(
            matches_df.select("row_id", "window").distinct(),
            windows_df,
            ["window"],
            "inner",
        )
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return scanned_df.join(
        spans_df.join(item_ids_df, "row_id"), "row_id", "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("hit_spans", F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match and return the rest unchanged.

    Null and empty texts are kept. Rows with a duplicate or null id are evaluated independently.
    """
    _, matches_df, _ = _find_window_matches(
        docs_df, benchmark_df, window_words, containment
    )
    contaminated_keys_df = materialize(matches_df.select(*ROW_KEY).distinct())
    return filter_by_row_key(docs_df, contaminated_keys_df, "anti").select("row.*")


def _find_window_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int, containment: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the scanned documents with row ids, their window matches and the benchmark windows."""
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "a window needs a word, and the containment must lie in (0, 1]"
        )
    windows_df = materialize(_build_benchmark_windows(benchmark_df, window_words))
    shingles_df = materialize(
        _shingle_windows(windows_df.select("window").distinct(), containment)
    )
    prefixes_df = materialize(
        _select_prefix_shingles(
            shingles_df,
            _count_corpus_shingles(docs_df, _build_bloom_filter(shingles_df)),
        )
    )
    scanned_df = materialize(
        _scan(docs_df, _build_bloom_filter(prefixes_df), window_words)
    )

    probes_df = scanned_df.select("row_id", *ROW_KEY, "n_words", F.inline("probes"))
    passage = F.expr("slice(split(context, ' '), start - context_start + 1, length)")
    overlap_sql = """size(filter(sequence(1, length - width + 1),
        first -> slice(passage, first, width) = slice(split(window, ' '), first, width)))"""
    matches_df = (
        lookup(probes_df, prefixes_df, ["token"], "inner")
        .withColumn("start", F.col("position") - F.col("offset"))
        .withColumn(
            "passage",
            F.when(F.expr("start >= 0 AND start + length <= n_words"), passage),
        )
        .filter(
            f"array_join(passage, ' ') = window OR (prefix > 1 AND {overlap_sql} >= needed)"
        )
    )
    return scanned_df, matches_df, windows_df


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    def tokenise(texts: pa.Array) -> Columns:
        words = TokenisedTexts(texts, ALPHANUMERIC)
        return {"words": words.texts.pack(words.strings())}

    items_df = with_computed_columns(
        benchmark_df.select("item_id", "text"), tokenise, "words array<string>"
    )
    windows_sql = f"""transform(sequence(1, greatest(size(words) - {window_words} + 1, 1)),
        first -> array_join(slice(words, first, {window_words}), ' '))"""
    non_empty_df = items_df.filter(F.size("words") > 0)
    return non_empty_df.select(
        "item_id", F.explode(F.expr(windows_sql)).alias("window")
    ).distinct()


def _shingle_windows(windows_df: DataFrame, containment: float) -> DataFrame:
    """Explode windows into shingle hashes, with the ``needed`` overlap and ``prefix`` length."""

    def hash_shingles(texts: pa.Array) -> Columns:
        words = TokenisedTexts(texts, ALPHANUMERIC)
        segments, hashes = build_shingles(words, SHINGLE_WORDS)
        return {
            "length": words.texts.sizes,
            "tokens": segments.pack(hashes.view(np.int64)),
        }

    hashed_df = with_computed_columns(
        windows_df.toDF("text"), hash_shingles, "length int, tokens array<bigint>"
    )
    min_overlap = F.greatest(
        F.ceil(F.round(F.size("tokens") * containment, 9)), F.lit(1)
    )
    return hashed_df.select(
        F.col("text").alias("window"),
        "length",
        F.least("length", F.lit(SHINGLE_WORDS)).alias("width"),
        min_overlap.alias("needed"),
        (F.size("tokens") - min_overlap + 1).alias("prefix"),
        F.posexplode("tokens").alias("offset", "token"),
    )


def _build_bloom_filter(shingles_df: DataFrame) -> _ShingleBloomFilter:
    num_shingles, widths = shingles_df.agg(F.count("*"), F.collect_set("width")).first()
    cells = np.zeros(
        min(2 << num_shingles.bit_length(), _MAX_FILTER_CELLS), dtype=np.int64
    )
    bitmask_sql = " | ".join(
        f"(1L << int((token >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    nonzero_cells = (
        shingles_df.groupBy(F.col("token").bitwiseAND(len(cells) - 1).alias("cell"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return _ShingleBloomFilter(cells, sorted(widths) or [SHINGLE_WORDS])


def _count_corpus_shingles(
    docs_df: DataFrame, bloom_filter: _ShingleBloomFilter
) -> DataFrame:
    """Compute the corpus frequency of each shingle that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for _, _, hashes in bloom_filter.matches(
                TokenisedTexts(batch["text"], ALPHANUMERIC)
            ):
                unique_hashes, counts = np.unique(hashes, return_counts=True)
                yield {"token": unique_hashes, "frequency": counts}

    partial_counts_df = map_partition_batches(
        docs_df, count_shingles, "token bigint, frequency bigint"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles_df: DataFrame, frequencies_df: DataFrame
) -> DataFrame:
    """Select each window's ``prefix`` rarest shingles, then drop those absent from the corpus."""
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "token", "offset"
    )
    ranked_df = lookup(shingles_df, frequencies_df, ["token"]).withColumn(
        "rank", F.rank().over(by_frequency)
    )
    return ranked_df.filter("rank <= prefix AND frequency > 0").drop(
        "rank", "frequency"
    )


def _scan(
    docs_df: DataFrame, bloom_filter: _ShingleBloomFilter, window_words: int
) -> DataFrame:
    """Extract each row's ``probes``: shingles that pass the Bloom filter, with their context."""

    def extract_probes(texts: pa.Array) -> Columns:
        words = TokenisedTexts(texts, ALPHANUMERIC)
        widths, starts, hashes = zip(*bloom_filter.matches(words))
        # A shingle shorter than SHINGLE_WORDS spans its whole window, so it needs no context.
        margins = [
            window_words - width if width == SHINGLE_WORDS else 0 for width in widths
        ]
        width_segments = Segments([len(width_starts) for width_starts in starts])
        width, margin = width_segments.spread(np.array([widths, margins]))
        start = np.concatenate(starts)
        text_idx = np.searchsorted(words.texts.bounds, start, side="right") - 1
        text_start = words.texts.bounds[text_idx]
        text_end = words.texts.bounds[text_idx + 1]
        context_start = np.maximum(start - margin, text_start)
        contexts = Segments(
            np.minimum(start + width + margin, text_end) - context_start
        )
        probes = pa.record_batch(
            {
                "token": np.concatenate(hashes),
                "position": (start - text_start).astype(np.int32),
                "context_start": (context_start - text_start).astype(np.int32),
                "context": pc.binary_join(
                    contexts.pack(words.strings().take(contexts.ranges(context_start))),
                    " ",
                ),
            }
        )
        text_segments = Segments(np.bincount(text_idx, minlength=len(texts)))
        sorted_probes = probes.to_struct_array().take(
            np.argsort(text_idx, kind="stable")
        )
        return {
            "n_words": words.texts.sizes,
            "probes": text_segments.pack(sorted_probes),
        }

    probe_type = (
        "struct<token: bigint, position: int, context_start: int, context: string>"
    )
    keyed_df = docs_df.select("doc_id", "text", text_hash())
    scanned_df = with_computed_columns(
        keyed_df, extract_probes, f"n_words bigint, probes array<{probe_type}>"
    )
    return scanned_df.drop("text").withColumn("row_id", F.monotonically_increasing_id())


def _collapse_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into half-open ``[start, end)`` ranges."""
    run_starts = F.filter(
        positions, lambda p, i: ~F.get(positions, i - 1).eqNullSafe(p - 1)
    )
    run_ends = F.filter(
        positions, lambda p, i: ~F.get(positions, i + 1).eqNullSafe(p + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
