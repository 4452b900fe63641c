"""Group rare spelling variants under much more frequent words at edit distance 1.

Neighboring words are found by composing the vocabulary's minimal acceptor, a one-edit transducer
and the acceptor again (see ``acceptor``). The vocabulary grows with the corpus, so no task loads
all of it. Instead, the composition is partitioned by initial state.

An initial state represents the edits within a range of positions. It covers words of one length
that match outside that range, plus the words one character longer. A state with too many words is
split by halving its range, since an edit in one half leaves the other unchanged. Each pair is
accepted from exactly one initial state, and no common prefix or suffix can overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geneweft.llm.acceptor import Acceptor, find_one_edit_pairs
from geneweft.llm.batches import to_code_points
from geneweft.llm.corpus import lower_ascii, select_texts
from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import with_column_no_pushdown, unnest
from geneweft.operators.partitioning import group_round_robin, get_task_slots
from geneweft.sources.scratch import materialize, release

# Regex character class for ASCII and Latin-1 letters.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
WORDS_PER_TASK = 50_000
# A task takes one step per position, so longer ranges are split just like oversized states.
_MAX_RANGE_LENGTH = 1024


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 6, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` letters.

    Only ASCII letters are lowercased. Null and empty texts produce no rows, and long texts are not
    truncated. Other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}+"), 0)
    words = unnest(
        select_texts(docs).select("doc_id", matches.alias("word")), "word", "word"
    )
    return with_column_no_pushdown(words, "word", lower_ascii(F.col("word")))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    words_per_task: int = WORDS_PER_TASK,
) -> DataFrame:
    """Map each word that meets ``min_length`` and ``min_count`` to its canonical spelling.

    Returns ``(word, form, root, n, n_near, form_n)``. ``n`` is the word's row count, and ``n_near``
    is the number of qualifying words that differ from it by one inserted, deleted or substituted
    code point. The most frequent such neighbor (first in code point order on ties) is its ``form``
    if it occurs at least ``ratio`` times as often. Otherwise ``form`` and its count ``form_n`` are
    null. ``root`` is the word reached by following ``form`` transitively.

    Duplicate rows are all counted, and null words are ignored. Words are compared in full at any
    length. Other columns are ignored, and empty input produces an empty result.
    """
    if ratio <= 1:
        raise ValueError("the ratio must exceed 1, or forms could lead in a circle")
    vocabulary = materialize(
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    pairs = find_near_pairs(vocabulary, words_per_task)
    edges_expr_prefix = "inline(array(struct(word, n, other, other_n), struct(other AS word, other_n AS n,"
    directed_edges = pairs.selectExpr(
        f"{edges_expr_prefix} word AS other, n AS other_n)))"
    )
    candidate = F.when(
        F.col("other_n") >= F.col("n") * ratio, F.struct(-F.col("other_n"), "other")
    )
    neighbor_stats = directed_edges.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(candidate).alias("best")
    )
    forms = materialize(
        vocabulary.join(neighbor_stats, "word", "left").selectExpr(
            "word",
            "best.other AS form",
            "n",
            "nvl(n_near, 0) AS n_near",
            "-best.col1 AS form_n",
        )
    )
    release(vocabulary)
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_near_pairs(
    vocabulary: DataFrame, words_per_task: int = WORDS_PER_TASK
) -> DataFrame:
    """Return ``(word, n, other, other_n)`` once per pair of ``(word, n)`` rows one edit apart."""
    assignments, n_rows = _assign_initial_states(vocabulary, words_per_task)
    min_tasks = min(
        get_task_slots(vocabulary.sparkSession), 16 * n_rows // words_per_task + 1
    )
    n_tasks = max(math.ceil(n_rows / words_per_task), min_tasks)

    def find_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
        states = batch["state"].dictionary_encode().indices.to_numpy()
        acceptor = Acceptor.minimal(states, *to_code_points(batch["inside"]))
        words = batch.select(["word", "n"])
        is_longer = batch["longer"].to_numpy()
        for source_rows, target_rows in find_one_edit_pairs(acceptor):
            # Skip pairs of two longer words: the initial states for their own length cover them.
            keep = is_longer[source_rows] == 0
            columns = (
                words.take(source_rows[keep]).columns
                + words.take(target_rows[keep]).columns
            )
            yield pa.record_batch(columns, ["word", "n", "other", "other_n"])

    with_partition = assignments.withColumn(
        "partition", F.pmod(F.xxhash64("state"), F.lit(n_tasks))
    )
    return group_round_robin(with_partition, "partition", n_tasks).applyInArrow(
        find_partition_pairs, "word string, n bigint, other string, other_n bigint"
    )


def _assign_initial_states(
    vocabulary: DataFrame, max_words: int
) -> tuple[DataFrame, int]:
    """Return one row per word and initial state, along with the row count.

    ``inside`` is the substring within the state's range. Ranges refer to positions in the shorter
    words, including an end marker. States that cannot accept a pair are dropped. A single-position
    state is never split, nor does it need to be: it has at most one word per one- or two-letter
    substring.
    """
    word_ranges = vocabulary.selectExpr(
        "word", "bigint(n) AS n", "explode(array(0, 1)) AS longer"
    )
    word_ranges = word_ranges.selectExpr(
        "*", "0 AS start", "length(word) + 1 - longer AS size"
    )
    terminated_word = "concat(word, '$')"
    prefix_and_suffix = f"left({terminated_word}, start), substr({terminated_word}, start + size + longer + 1)"
    halves = "struct(start, int(size / 2) AS size)"
    halves += ", struct(start + int(size / 2) AS start, size - int(size / 2) AS size)"
    # An edit is attributed to the first differing position, and a pair must include a shorter word.
    can_accept = "min(spelling) != max(spelling) AND min(longer) = 0"

    round_results, n_assigned, n_pending = [], 0, 1
    while n_pending:
        word_states = materialize(
            word_ranges.filter("size > 0").selectExpr(
                "*",
                f"concat(start, ':', size, ':', {prefix_and_suffix}) AS state",
                f"xxhash64(substr({terminated_word}, start + 1, size)) AS spelling",
            )
        )
        states = materialize(
            word_states.groupBy("state", "size")
            .agg(F.count("*").alias("words"), F.expr(f"{can_accept} AS can_accept"))
            .filter("can_accept")
            .selectExpr(
                "state",
                "words",
                f"size > 1 AND (words > {max_words} OR size > {_MAX_RANGE_LENGTH}) AS crowded",
            )
        )
        totals = dict(states.groupBy("crowded").sum("words").collect())
        n_assigned = n_assigned + totals.get(False, 0)
        n_pending = totals.get(True, 0)
        if False in totals or not n_pending:
            round_results.append(
                join_lookup(word_states, states.filter("NOT crowded"), "state")
            )
        word_ranges = join_lookup(
            word_states, states.filter("crowded"), "state"
        ).selectExpr("word", "n", "longer", f"inline(array({halves}))")
    inside_expr = f"substr({terminated_word}, start + 1, size + longer) AS inside"
    assignments = reduce(DataFrame.unionByName, round_results)
    return (
        assignments.selectExpr("state", "word", "n", "longer", inside_expr),
        n_assigned,
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word that has a form, using pointer doubling."""
    roots = forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    to_release = []
    while not roots.filter("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS further")
        roots = materialize(
            join_lookup(roots, next_hops, "root", "left").selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
        release(*to_release)
        to_release = [roots]
    return roots.drop("moved")
