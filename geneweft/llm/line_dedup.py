"""Corpus-wide removal of exact and near-duplicate lines. No Python code runs on executors.

Exact duplicates are removed first. Each distinct line gets a MinHash signature of its character
shingles, which is banded into LSH buckets. Candidate pairs within a bucket are verified by exact
Jaccard similarity, and the first line of each resulting connected component is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from hashlib import sha256
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.llm.components import find_connected_components, replace_with_roots
from geneweft.llm.corpus import row_key
from geneweft.llm.prefilter import bloom_semi_join
from geneweft.operators.joins import join_edge_endpoints, salted_join, join_lookup
from geneweft.operators.lists import with_column_no_pushdown
from geneweft.operators.partitioning import hash_repartition
from geneweft.sources.scratch import materialize, release

# Key columns that identify a document and a line's position in the corpus.
_DOCUMENT_KEY = ("unnamed", "id", "content_hash")
_LINE_POSITION_KEY = (*_DOCUMENT_KEY, "line_no")
_TRIM_CHARS = " \t\r"
# The 64-bit words of the bitmap used to prune pairs without reading their shingles.
_BITMAP_COLUMNS = [f"bits{word}" for word in range(16)]
_CHAR_BYTES = 4
# Updating a signature costs more than hashing a shingle, so batch several shingles per update.
_SHINGLES_PER_ROW = 8
# Number of low hash bits holding the offset within a signature bin. The higher bits hold the bin
# index.
_BIN_BITS = 48


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    A pair with similarity ``s`` shares a bucket with a probability of about
    ``1 - (1 - s ** rows_per_band) ** bands``: by default 98.5% at 0.8, and 99.98% at 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 8
    rows_per_band: int = 4

    def __post_init__(self):
        counts = self.shingle_chars, self.bands, self.rows_per_band
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and the other settings be positive"
            )

    def last_start(self, utf32: Column) -> Column:
        """Return the 1-based byte position of the last shingle. A short line is a single shingle.

        ``utf32`` is the UTF-32 encoded line, whose fixed width allows random access to shingles.
        """
        return F.greatest(
            F.length(utf32) - _CHAR_BYTES * self.shingle_chars + 1, F.lit(1)
        )

    def starts(self, utf32: Column, stride: int = 1) -> Column:
        """Return the starting byte positions of shingles, ``stride`` characters apart."""
        return F.sequence(F.lit(1), self.last_start(utf32), F.lit(_CHAR_BYTES * stride))

    def shingle(self, utf32: Column, start: Column) -> Column:
        """Return the 64-bit hash of the shingle at ``start``."""
        return F.xxhash64(F.substring(utf32, start, _CHAR_BYTES * self.shingle_chars))

    def shingles(self, text_col: str) -> Column:
        """Return all shingle hashes for a line, including duplicates."""
        return F.transform(
            F.array(F.encode(text_col, "UTF-32")),
            lambda utf32: F.transform(
                self.starts(utf32), lambda pos: self.shingle(utf32, pos)
            ),
        )[0]

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding cannot drop pairs on the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines and return ``(doc_id, text, n_lines, n_removed)`` for every row.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    The first line of each connected component, by ``doc_id`` and position, is kept unchanged.
    Duplicates within a document are also removed. Blank lines are always kept.

    Null text stays null and has no lines; a text with all its lines removed becomes empty. Lines
    are never truncated. Null IDs sort last, and rows with the same ID are ordered by text hash.
    Rows with the same ID and text are treated as one document and each gets the same result.
    Other columns are ignored regardless of name. Empty input produces an empty result.
    """
    texts = docs.select(row_key(), "text")
    # Assign lower IDs to frequently duplicated lines so they sort first.
    line_id = F.expr(
        "monotonically_increasing_id() - shiftleft(bigint(log2(copies)), 57)"
    )
    sketches = materialize(
        _assign_lsh_buckets(_distinct_lines(texts), similarity).withColumn(
            "line", line_id
        )
    )
    candidates = _find_candidate_lines(texts, sketches)
    clusters = _cluster_candidates(candidates, similarity)

    position = F.struct(*_LINE_POSITION_KEY)
    first_positions = clusters.groupBy("root").agg(F.min(position).alias("first"))
    duplicates = join_lookup(clusters, first_positions, "root").filter(
        position != F.col("first")
    )
    retained_lines = materialize(
        sketches.select(*_LINE_POSITION_KEY)
        .unionByName(
            duplicates.selectExpr(*_DOCUMENT_KEY, "line_no AS beaten"),
            allowMissingColumns=True,
        )
        # A document's lines are spread across partitions, so map-side aggregation would not help.
        .repartition(*_DOCUMENT_KEY)
        # This aggregation is sort-based, so it is fastest with a high-cardinality key first.
        .groupBy(*reversed(_DOCUMENT_KEY))
        .agg(
            F.array_except(F.collect_list("line_no"), F.collect_list("beaten")).alias(
                "kept"
            )
        )
        .select(F.struct(*_DOCUMENT_KEY).alias("row_key"), "kept")
    )
    release(sketches, candidates, clusters)
    return _rebuild_texts(join_lookup(texts, retained_lines, "row_key", "left"))


def _trim_line(line: Column) -> Column:
    # Trimming a set of characters scans the whole line, so check the ends first.
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS)
    )
    return F.when(needs_trim, F.btrim(line, F.lit(_TRIM_CHARS))).otherwise(line)


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line with its position and trimmed ``text``."""
    return (
        with_column_no_pushdown(texts, "document", F.col("row_key"))
        .select(
            "document.*", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
        )
        .withColumn("text", _trim_line(F.col("text")))
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Deduplicate non-blank lines by a 96-bit hash, keeping each one's first position and count."""
    return (
        _explode_lines(texts)
        .filter("text != ''")
        .groupBy(F.xxhash64("text").alias("hash"), F.hash("text").alias("check"))
        .agg(
            F.min(F.struct(*_LINE_POSITION_KEY, "text")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("hash", "check", "first.*", "copies")
    )


def _assign_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace each line's text with its LSH ``buckets``.

    The hash range is split into one bin per signature entry, and each entry is the minimum hash in
    its bin. If a short line leaves a bin empty, the entry probes the other bins in its own random
    order, so no shingle dominates consecutive entries (Shrivastava, "Optimal densification
    for fast and accurate minwise hashing", 2017). The lines are already partitioned by their key,
    so no shingles are shuffled.
    """
    n_bins = similarity.bands * similarity.rows_per_band
    utf32 = F.col("wide")
    metadata_cols = [*_LINE_POSITION_KEY, "copies"]
    bin_width = 1 << _BIN_BITS

    def hash_shingle(i: int) -> Column:
        # Pad a line's last row by repeating its last shingle, which does not affect any minimum.
        hashed = similarity.shingle(
            utf32, F.least(F.col("start") + i * _CHAR_BYTES, "last")
        )
        return F.shiftrightunsigned(hashed, 64 - _BIN_BITS) * n_bins

    def compute_bin_min(bin_id: int) -> Column:
        # XOR clears the high bits only for hashes in this bin, so only they fall below its width.
        offsets = ", ".join(
            f"shingle{i} ^ {bin_id * bin_width}L" for i in range(_SHINGLES_PER_ROW)
        )
        bin_filter = f"FILTER (WHERE filled & shiftleft(1L, {bin_id}) != 0)"
        return F.expr(
            f"nullif(min(least({bin_width}L, {offsets})) {bin_filter}, {bin_width}L) AS bin{bin_id}"
        )

    def densify_bin(bin_id: int) -> Column:
        probe_order = sorted(
            range(n_bins), key=lambda i: sha256(b"%d %d" % (bin_id, i)).digest()
        )
        return F.expr(
            f"coalesce({', '.join(f'bin{i}' for i in [bin_id, *probe_order])})"
        )

    # Each row leaves most bins empty, so use a bitmask to skip them. Bins may share a bit.
    bin_masks = (
        f"shiftleft(1L, int(shingle{i} >> {_BIN_BITS}))"
        for i in range(_SHINGLES_PER_ROW)
    )
    metadata_aggs = (
        F.expr(f"max({name}) FILTER (WHERE start = 1) AS {name}")
        for name in metadata_cols
    )
    bins = (
        lines.withColumn("wide", F.encode("text", "UTF-32"))
        .withColumn("last", similarity.last_start(utf32))
        .withColumn("start", F.explode(similarity.starts(utf32, _SHINGLES_PER_ROW)))
        .withColumns({f"shingle{i}": hash_shingle(i) for i in range(_SHINGLES_PER_ROW)})
        .withColumn("filled", F.expr(" | ".join(bin_masks)))
        .groupBy("hash", "check")
        .agg(*metadata_aggs, *map(compute_bin_min, range(n_bins)))
    )
    bands = (
        range(band_id, n_bins, similarity.bands) for band_id in range(similarity.bands)
    )
    signature = F.array(*(F.array(*map(densify_bin, band)) for band in bands))
    buckets = F.transform(signature, lambda band, band_id: F.xxhash64(band_id, band))
    return bins.select(*metadata_cols, buckets.alias("buckets"))


def _find_candidate_lines(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Materialize the lines that share ``buckets`` with other lines, along with their ``text``."""
    postings = sketches.select(
        "line", *_LINE_POSITION_KEY, F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        postings.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    join_keys = {
        "row_key": F.struct(*_DOCUMENT_KEY),
        "place": F.struct(*_LINE_POSITION_KEY),
    }
    candidate_keys = materialize(
        bloom_semi_join(postings, shared_buckets, "bucket")
        .join(shared_buckets, "bucket")
        .groupBy("line", *_LINE_POSITION_KEY)
        .agg(F.collect_list("bucket").alias("buckets"))
        .withColumns(join_keys)
    )
    position = join_keys["place"].cast(candidate_keys.schema["place"].dataType)
    lines = _explode_lines(bloom_semi_join(texts, candidate_keys, "row_key")).select(
        position.alias("place"), "text"
    )
    # Shuffle lines rather than whole documents. Deduplication and the join share one shuffle.
    candidate_texts = bloom_semi_join(lines, candidate_keys, "place").dropDuplicates(
        ["place"]
    )
    candidates = materialize(
        candidate_keys.join(candidate_texts, "place").drop(*join_keys)
    )
    release(shared_buckets, candidate_keys)
    return candidates


def _cluster_candidates(candidates: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Materialize each candidate's position and the ``root`` of its connected component.

    The result is equivalent to verifying all pairs in every bucket. Each line is first compared
    with the most frequent line in each of its buckets, which is usually the original and connects
    nearly all of them. A second pass checks only the pairs still in different components.
    """
    postings = candidates.select("line", F.explode("buckets").alias("bucket"))
    pivots = postings.groupBy("bucket").agg(F.min("line").alias("pivot"))
    pivot_pairs = materialize(
        _distinct_edges(join_lookup(postings, pivots, "bucket"), "line", "pivot")
    )
    initial_roots = find_connected_components(
        _verify_pairs(pivot_pairs, candidates, similarity)
    )
    clusters = materialize(
        replace_with_roots(
            candidates.selectExpr(
                "line", "buckets", *_LINE_POSITION_KEY, "line AS root"
            ),
            "root",
            initial_roots,
        )
    )

    mixed_buckets = _find_multi_component_buckets(clusters)
    bitmaps = materialize(
        _compute_shingle_bitmaps(
            candidates.join(mixed_buckets, "line", "left_semi"), similarity
        )
    )
    unverified_pairs = _find_cross_component_pairs(
        mixed_buckets, bitmaps, similarity
    ).join(pivot_pairs, ["src", "dst"], "left_anti")
    cross_edges = join_edge_endpoints(
        _verify_pairs(unverified_pairs, candidates, similarity),
        clusters.select("line", "root"),
        "line",
        ["src", "dst"],
    )
    merged_roots = find_connected_components(
        cross_edges.selectExpr("src_root AS src", "dst_root AS dst")
    )
    result = materialize(
        replace_with_roots(
            clusters.select(*_LINE_POSITION_KEY, "root"), "root", merged_roots
        )
    )
    release(pivot_pairs, initial_roots, clusters, mixed_buckets, bitmaps, merged_roots)
    return result


def _distinct_edges(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    endpoints = F.greatest(left_col, right_col).alias("src"), F.least(
        left_col, right_col
    ).alias("dst")
    return df.select(*endpoints).filter("src != dst").distinct()


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs whose shingle sets meet the Jaccard similarity threshold."""
    shingle_sets = [
        similarity.shingles(f"{side}_text").alias(f"{side}_set")
        for side in pairs.columns
    ]
    numer, denom = similarity.ratio
    # Counting duplicates gives an upper bound on union size, so most matches skip the exact union.
    union_sizes = (
        "size(src_set) + size(dst_set) - common",
        "size(array_union(src_set, dst_set))",
    )
    return (
        join_edge_endpoints(
            pairs, candidates.select("line", "text"), "line", pairs.columns
        )
        # A generator stops Catalyst from inlining the set expressions at every reference.
        .select("src", "dst", F.inline(F.array(F.struct(*shingle_sets))))
        .selectExpr(
            "*", "explode(array(size(array_intersect(src_set, dst_set)))) AS common"
        )
        .filter(
            " OR ".join(
                f"common * {denom}L >= ({size}) * {numer}L" for size in union_sizes
            )
        )
        .select("src", "dst")
    )


def _find_multi_component_buckets(clusters: DataFrame) -> DataFrame:
    """Materialize the postings of buckets that span multiple components.

    ``main`` is the root of the largest component in the bucket. Two-line buckets are skipped
    because their only pair has already been verified.
    """
    postings = clusters.select(
        F.explode("buckets").alias("bucket"), "line", "root", "buckets"
    )
    largest_components = (
        postings.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root")).alias("largest"),
            F.sum("count").alias("lines"),
        )
        .filter("lines > greatest(largest.count, 2)")
        .selectExpr("bucket", "largest.root AS main")
    )
    return materialize(join_lookup(postings, largest_components, "bucket"))


def _compute_shingle_bitmaps(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line's distinct shingle count (``size``) and a bitmap where each flips a bit."""
    bitmap_aggs = (
        F.expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {word}), 0) AS {name}")
        for word, name in enumerate(_BITMAP_COLUMNS)
    )
    return (
        hash_repartition(lines.select("line", "text"), "line")
        .select(
            "line",
            F.explode(F.array_distinct(similarity.shingles("text"))).alias("shingle"),
        )
        .selectExpr(
            "line",
            f"pmod(shiftright(shingle, 6), {len(_BITMAP_COLUMNS)}) AS word",
            "shiftleft(1L, int(shingle & 63)) AS bit",
        )
        .groupBy("line")
        .agg(F.count("*").alias("size"), *bitmap_aggs)
    )


def _find_cross_component_pairs(
    mixed_buckets: DataFrame, bitmaps: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return potentially similar pairs that share a bucket but are in different components.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    This gives an upper bound on similarity that is applied inside the join, so pairs that cannot
    match are never emitted. Remaining pairs are emitted only for their first shared bucket.
    """
    members = join_lookup(mixed_buckets, bitmaps, "line")
    aliased_cols = (
        f"{name} AS stray_{name}" for name in ("root", "buckets", *bitmaps.columns)
    )
    minority_members = members.filter("root != main").selectExpr(
        "bucket", *aliased_cols
    )
    numer, denom = similarity.ratio
    hamming_distance = " + ".join(
        f"double(bit_count(stray_{name} ^ {name}))" for name in _BITMAP_COLUMNS
    )
    may_match = f"({hamming_distance}) * {denom + numer} <= (stray_size + size) * {denom - numer}"
    is_first_shared = "array_min(array_intersect(stray_buckets, buckets)) = bucket"
    joined = salted_join(minority_members, members, "bucket", partners_per_slice=1024)
    candidate_pairs = joined.filter(
        f"stray_root != root AND {may_match} AND {is_first_shared}"
    )
    return _distinct_edges(candidate_pairs, "stray_line", "line")


def _rebuild_texts(texts: DataFrame) -> DataFrame:
    lines = F.col("lines")
    blank_indices = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1), lambda i: _trim_line(lines[i]) == ""
    )
    retained_indices = F.sort_array(
        F.concat(F.coalesce("kept", F.array()), blank_indices)
    )
    return (
        texts.withColumn("lines", F.split("text", "\n"))
        .withColumn("staying", F.when(lines.isNotNull(), retained_indices))
        .select(
            F.col("row_key.id").alias("doc_id"),
            F.array_join(F.transform("staying", lambda i: lines[i]), "\n").alias(
                "text"
            ),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce(F.array_size(lines) - F.array_size("staying"), F.lit(0))
            .cast("bigint")
            .alias("n_removed"),
        )
    )
