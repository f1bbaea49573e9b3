"""Exact Jaccard similarity join over word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

With elements in a global order of ascending frequency, two similar sets share at least two prefix elements.
A small set is indexed by every pair of its prefix elements and matched with other small sets on those keys. A large
set would produce too many pairs, so it scans the inverted lists of its prefix for sets that appear at least twice.
The size boundary is chosen to minimize the estimated cost. Every candidate pair is verified against the full sets.

Identical sets are deduplicated up front. To avoid enumerating all pairs in a group of near duplicates, its members
are first linked to the heads (representative entries) of their lists, and only unconnected pairs are then compared.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from riglake.llm.runtime import shuffles_released
from riglake.llm.shingles import HASH_BITS, STEPS_PER_DOUBLING, build_shingle_sets
from riglake.operators.components import connected_components
from riglake.operators.rows import first_per_key, join_lookup
from riglake.scratch import Workspace, materialize

# Approximate cost of shuffling one row, measured in join comparisons.
_ROW_COST = 64
# Maximum number of sets on each side of a tile, the part of an inverted list that one task compares.
_TILE = 256
# Larger sets sample their inverted lists, so they look up no more heads than a set of this size.
_HEAD_SIZE = 64
_BITMAP_WORDS = 4
_ENTRY_FIELDS = ("id", "size", "reach", "scans", "bitmap", "spare")


def find_similarity_components(
    docs: DataFrame, *, words: int = 5, percent: int = 75, boundary: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's set contains its distinct shingles of
    ``words`` words, or its whole text if it is shorter. Two documents are linked if their Jaccard similarity is at
    least ``percent`` percent, which must be over 50. ``boundary`` overrides the maximum size of a small set.

    Text that is null or has no words is never linked. Duplicate rows each get a result, and rows with the same id
    but different text are evaluated separately. A row with a null id is never linked and has a null component.
    """
    with _open_similarity_join(docs, words, percent, boundary) as join:
        components = join.roots().select("doc.doc_id", "size", "root.doc_id")
        return materialize(components.toDF("doc_id", "n_shingles", "component_id"))


def find_similar_pairs(
    docs: DataFrame, *, words: int = 5, percent: int = 75, boundary: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the documents whose set duplicates an earlier one.

    Links are ``left_id, right_id, similarity`` between the first documents of each set. Duplicates are ``doc_id,
    first_id``. Unlike the component output, the number of links can grow quadratically with a group's size.
    """
    with _open_similarity_join(docs, words, percent, boundary) as join:
        endpoint_ids = col("left.doc_id"), col("right.doc_id")
        links = join.all_links().select(
            least(*endpoint_ids).alias("left_id"),
            greatest(*endpoint_ids).alias("right_id"),
            "similarity",
        )
        duplicates = (
            join.members()
            .filter("doc != id")
            .select("doc.doc_id", col("id.doc_id").alias("first_id"))
        )
        return materialize(links), materialize(duplicates)


def drop_near_duplicates(
    docs: DataFrame, *, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the minimum id in each component, as defined by ``find_similarity_components``.

    Rows are returned unchanged, and duplicate rows are returned only once.
    """
    with _open_similarity_join(docs, words, percent, None) as join:
        roots = materialize(
            join.roots()
            .filter("doc = root")
            .groupBy("doc")
            .agg((count("*") > 1).alias("repeated"))
        )
    rows = docs.select(_doc_key(), struct("*").alias("row"))
    unique_rows = rows.join(
        roots.filter("NOT repeated").hint("shuffle_hash"), "doc", "left_semi"
    )
    if roots.filter("repeated").isEmpty():
        return unique_rows.select("row.*")
    deduped_rows = first_per_key(
        rows.join(roots.filter("repeated"), "doc", "left_semi"),
        ["doc"],
        [to_json("row")],
    )
    return unique_rows.unionByName(deduped_rows).select("row.*")


def _doc_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("content")).alias("doc")


@contextmanager
def _open_similarity_join(
    docs: DataFrame, words: int, percent: int, boundary: int | None
) -> Iterator["_SetJoin"]:
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    with Workspace(docs.sparkSession) as workspace, shuffles_released(
        docs.sparkSession
    ):
        shingle_sets = workspace.materialize(
            build_shingle_sets(docs.select(_doc_key(), "text"), words, percent)
        )
        yield _SetJoin(workspace, shingle_sets, percent, boundary)


class _SetJoin:
    """Similarity self-join of the distinct sets that may have a match. A set's ``id`` is its first document's key."""

    def __init__(
        self,
        workspace: Workspace,
        shingle_sets: DataFrame,
        percent: int,
        boundary: int | None,
    ):
        self._store = workspace.materialize
        self._percent = percent
        self._described = shingle_sets.withColumn(
            "digest", when(col("doc.doc_id").isNotNull(), col("digest"))
        )
        self._linkable = self._described.filter(col("digest").isNotNull())
        self._firsts = self._store(
            self._linkable.groupBy("digest").agg(F.min("doc").alias("id"))
        )
        sets = self._linkable.select(col("doc").alias("id"), "digest", "size", "shared")
        self._sets = self._store(first_per_key(sets, ["digest"], ["id"]).drop("digest"))
        self._entries = self._store(
            self._list_entries(
                self._cheapest_boundary() if boundary is None else boundary
            )
        )

    def members(self) -> DataFrame:
        """Return each row's ``doc`` and ``size`` with the ``id`` of its set."""
        singletons = self._described.filter(col("digest").isNull()).select(
            "doc", "size", col("doc").alias("id")
        )
        return (
            join_lookup(self._linkable, self._firsts, ["digest"])
            .select("doc", "size", "id")
            .unionByName(singletons)
        )

    def all_links(self) -> DataFrame:
        return self._verified(
            _generate_candidate_pairs(
                _filter_multi_component_lists(
                    self._entries.withColumn("root", col("id"))
                )
            )
        )

    def roots(self) -> DataFrame:
        """Return each row's ``doc`` and ``size`` with the ``root`` of its connected component."""
        entries = self._entries
        links = self._store(
            self._verified(_pair_with_list_heads(entries, col("reach") / col("size")))
        )
        scan_cost, attempt = float("inf"), 0
        while True:
            entries = self._store(
                _filter_multi_component_lists(_assign_component_roots(entries, links))
            )
            previous_cost, (scan_cost, entry_count) = (
                scan_cost,
                entries.agg(F.sum("outsiders"), count("*")).first(),
            )
            # Retry with new heads only while that is cheaper than the scan and keeps reducing its cost.
            if (
                not entry_count
                or scan_cost <= 8 * _ROW_COST * entry_count
                or scan_cost > 0.75 * previous_cost
            ):
                break
            attempt += 1
            random_priority = when(col("is_outsider"), xxhash64("id", lit(attempt)))
            links = links.unionByName(
                self._store(
                    self._verified(_pair_with_list_heads(entries, random_priority))
                )
            )
        if entry_count:
            links = links.unionByName(
                self._store(self._verified(_generate_candidate_pairs(entries)))
            )
        return _assign_component_roots(self.members(), links)

    def _prefixes(self) -> DataFrame:
        """Add each set's ``prefix``. Unshared elements sort first, so only a few shared elements fall within it."""
        min_overlap = ceil(col("size") * self._percent / 100)
        return self._sets.withColumn(
            "prefix",
            F.slice(
                "shared",
                1,
                greatest(F.size("shared") - min_overlap + 2, lit(0)).cast("int"),
            ),
        )

    def _cheapest_boundary(self) -> int:
        """Return the boundary between small and large sets that minimizes the estimated cost.

        Indexing a pair costs one shuffled row. Indexing an element costs one shuffled row plus a scan of its
        inverted list. The scan cost is capped because linking to heads shortens the scan of a long list.
        """
        length = F.size("prefix").cast("double")

        def add_element_cost(cost: Column, element: Column) -> Column:
            frequency = F.pow(2, shiftright(element, HASH_BITS) / STEPS_PER_DOUBLING)
            return cost + _ROW_COST + least(frequency, lit(_TILE))

        small_cost = _ROW_COST * length * (length - 1) / 2
        large_cost = aggregate("prefix", lit(0.0), add_element_cost)
        # Four buckets per doubling of the size, so at most a few dozen rows are collected.
        by_size = (
            self._prefixes()
            .groupBy(floor(4 * log2("size")))
            .agg(F.max("size"), F.sum(small_cost - large_cost))
        )
        buckets = sorted(row[1:] for row in by_size.collect())
        costs = accumulate((cost_delta for _, cost_delta in buckets), initial=0.0)
        return min(zip(costs, [0, *(max_size for max_size, _ in buckets)]))[1]

    def _list_entries(self, boundary: int) -> DataFrame:
        """Build the inverted index, one row per set and ``key``. Pair keys have two ``votes``, element keys one.

        ``reach`` is the maximum size of a matching set, assuming this is one of their first two common elements.
        ``scans`` is false for a small set in an element's inverted list, where it is indexed but does not probe.
        """

        def max_match_size(position: Column) -> Column:
            overlap = col("size") - col("unshared") - greatest(position - 1, lit(0))
            return floor(overlap * (100 + self._percent) / self._percent) - col("size")

        size = col("size")
        mismatch_budget = size * (100 - self._percent) / (100 + self._percent) - col(
            "unshared"
        )
        elements = (
            self._prefixes()
            .withColumns(
                {"unshared": size - F.size("shared"), "bitmap": _build_bitmap()}
            )
            .select("*", posexplode("prefix").alias("place", "element"))
            .withColumns(
                {"reach": max_match_size(col("place")), "spare": mismatch_budget}
            )
        )
        pair_entries = (
            elements.filter(size <= boundary)
            .withColumn("earlier", explode(F.slice("prefix", 1, col("place"))))
            .withColumns(
                {
                    "key": xxhash64("earlier", "element"),
                    "votes": lit(2),
                    "scans": lit(True),
                }
            )
        )
        element_entries = elements.filter(
            greatest(size, "reach") > boundary
        ).withColumns(
            {"key": col("element"), "votes": lit(1), "scans": size > boundary}
        )
        columns = ["key", "votes", *_ENTRY_FIELDS]
        return pair_entries.select(*columns).unionByName(
            element_entries.select(*columns)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``left``, ``right`` pairs that meet the Jaccard threshold, with their ``similarity``."""
        left, right = (
            self._sets.toDF(side, f"{side}_size", f"{side}_shared")
            for side in ("left", "right")
        )
        intersection_size = F.size(array_intersect("left_shared", "right_shared"))
        union_size = col("left_size") + col("right_size") - col("common")
        return (
            pairs.hint("rebalance")
            .join(left, "left")
            .join(right, "right")
            .select(
                "left",
                "right",
                "left_size",
                "right_size",
                explode(array(intersection_size)).alias("common"),
            )
            .filter(100 * col("common").cast("bigint") >= self._percent * union_size)
            .select("left", "right", (col("common") / union_size).alias("similarity"))
        )


def _build_bitmap() -> Column:
    """Build a bitmap signature of a set's shared elements.

    Each element flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference.
    """

    def build_word(index: int) -> Column:
        word_elements = F.filter(
            "shared", lambda element: shiftright(element, 6) % _BITMAP_WORDS == index
        )
        one = lit(1).cast("bigint")
        return aggregate(
            word_elements,
            one - 1,
            lambda bits, element: bits.bitwiseXOR(
                call_function("shiftleft", one, (element % 64).cast("int"))
            ),
        )

    return array(*map(build_word, range(_BITMAP_WORDS))).alias("bitmap")


def _passes_similarity_filters(entry: Column, other: Column) -> Column:
    """Check that a pair passes the size, position and bitmap filters, and that at least one side scans the list.

    ``spare`` is a set's contribution to the pair's mismatch budget.
    """
    distance = sum(
        bit_count(entry["bitmap"][i].bitwiseXOR(other["bitmap"][i]))
        for i in range(_BITMAP_WORDS)
    )
    sizes_compatible = (entry["size"] <= other["reach"]) & (
        other["size"] <= entry["reach"]
    )
    return (
        sizes_compatible
        & (entry["scans"] | other["scans"])
        & (distance <= entry["spare"] + other["spare"] + 1e-6)
    )


def _entry(*extra_fields: str) -> Column:
    return struct(*_ENTRY_FIELDS, *extra_fields)


def _pair_with_list_heads(entries: DataFrame, priority: Column) -> DataFrame:
    """Pair each set with the two heads that get the most votes across its inverted lists.

    A list's head is its entry with the highest ``priority``. Heads only reduce the cost of the final scan, so a
    large set uses just a sample of its lists, selected by key.
    """
    entries = entries.filter(pmod("key", lit(1 << 20)) * col("size") < _HEAD_SIZE << 20)
    heads = entries.groupBy("key").agg(
        max_by(_entry(), struct(priority, "id")).alias("head")
    )
    head_rank = row_number().over(
        Window.partitionBy("left").orderBy(desc("votes"), "right")
    )
    return (
        join_lookup(entries, heads, ["key"])
        .filter(
            (col("id") != col("head.id"))
            & _passes_similarity_filters(_entry(), col("head"))
        )
        .groupBy(col("id").alias("left"), col("head.id").alias("right"))
        .agg(F.sum("votes").alias("votes"))
        .withColumn("choice", head_rank)
        .filter("choice <= 2")
        .select("left", "right")
    )


def _assign_component_roots(rows: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links, "left", "right").withColumnRenamed("node", "id")
    return join_lookup(rows.drop("root"), roots, ["id"], "left").withColumn(
        "root", coalesce("root", "id")
    )


def _filter_multi_component_lists(entries: DataFrame) -> DataFrame:
    """Keep the entries of inverted lists that span multiple components.

    ``is_outsider`` flags entries outside their list's largest component, and ``outsiders`` counts them per list.
    """
    list_stats = (
        entries.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "root")).alias("largest"),
            F.sum("count").alias("length"),
        )
        .select(
            "key",
            "length",
            col("largest.root").alias("main"),
            (col("length") - col("largest.count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    entries_with_stats = join_lookup(
        entries.drop("length", "outsiders"), list_stats, ["key"]
    )
    return entries_with_stats.withColumn(
        "is_outsider", col("root") != col("main")
    ).drop("main")


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return the pairs of sets from different components that have at least two votes.

    Only entries flagged ``is_outsider`` probe their lists. The join is tiled to spread a long list across tasks.
    """
    row_tiles, column_tiles = (
        ceil(col(name) / _TILE) for name in ("outsiders", "length")
    )

    def assign_tiles(
        df: DataFrame, num_buckets: Column, num_replicas: Column, *names: str
    ) -> DataFrame:
        replica_index = explode(sequence(lit(0), num_replicas - 1))
        entry = _entry("root", "is_outsider", "votes")
        return df.select(
            "key", pmod(xxhash64("id"), num_buckets), replica_index, entry
        ).toDF("key", *names)

    probe, other = col("one"), col("other")
    is_new_pair = (probe["root"] != other["root"]) & (
        ~other["is_outsider"] | (probe["id"] < other["id"])
    )
    return (
        assign_tiles(
            entries.filter("is_outsider"),
            row_tiles,
            column_tiles,
            "row",
            "column",
            "one",
        )
        .join(
            assign_tiles(
                entries, column_tiles, row_tiles, "column", "row", "other"
            ).hint("merge"),
            ["key", "row", "column"],
        )
        .filter(_passes_similarity_filters(probe, other) & is_new_pair)
        .groupBy(
            greatest(probe["id"], other["id"]).alias("left"),
            least(probe["id"], other["id"]).alias("right"),
        )
        .agg(F.sum(probe["votes"]).alias("votes"))
        .filter("votes >= 2")
        .select("left", "right")
    )
