"""Convert threads of messages that quote each other into chats in reply order, with quoted text removed.

Quoted passages are joined to their source messages by hash. The resulting reply trees are traversed with an Euler
tour, which is ranked by pointer jumping: first within blocks of messages, then across the endpoints of the remaining
segments. No conversation has to fit in a single task, regardless of its length or depth.

These stages operate only on hashes and numbers. Message text is shuffled once, at the end, to join it to the positions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrow_udf,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riglake.llm import quotes
from riglake.llm.runtime import prepare, shuffles_released, sanitize_utf8
from riglake.operators.numbering import with_row_number
from riglake.operators.rows import (
    first_per_key,
    join_lookup,
    explode_variants,
    union_all,
)
from riglake.scratch import Workspace, materialize

_PASSAGES_SCHEMA = (
    "array<struct<level: bigint, digest: bigint, weight: bigint, short_line: boolean>>"
)
# Sentinel predecessor of a tour's first step. Message ids start at 1, so it never collides with a real step.
_TOUR_START = 0


def link_replies(
    messages: DataFrame, *, min_letters: int = 8, block_messages: int = 8192
) -> DataFrame:
    """Return one row per message with ``conv_id, position, depth, turn, reply_to, role`` and the unquoted ``text``.

    A message's parent is the earlier message in its conversation that it quotes most, at the outermost quote level
    with at least ``min_letters`` matching letters. Ties go to the latest message. A shorter match counts if it is a
    whole line in both the quotation and exactly one earlier message. ``reply_to`` is the parent's turn, or null.
    ``position`` is the zero-based preorder index, with siblings ordered by turn. ``block_messages`` sets how many
    messages a task orders at a time and does not affect the result.

    Duplicate rows are dropped. Null text is treated as empty, null turns sort last, a null ``conv_id`` forms its own
    conversation, and ties on turn are broken by the hash of role and text. Extra columns are ignored.
    """
    spark = prepare(messages.sparkSession)
    # Wrapping the join key in a struct makes joins null-safe for conv_id and turn.
    key = struct("conv_id", "turn", xxhash64("role", sanitize_utf8()).alias("content"))
    keyed = messages.select(key.alias("key"), "role", sanitize_utf8().alias("text"))
    with Workspace(spark) as workspace, shuffles_released(spark):
        numbered = _extract_passages(keyed, min_letters)
        passages = numbered.select("thread", "id", "key.turn", inline("passages"))
        parents = _find_parents(workspace, passages, min_letters, block_messages)
        tree = workspace.materialize(
            numbered.select("key", "thread", "id").join(parents, "id", "left")
        )
        preorder = _compute_preorder(
            workspace, tree.select("thread", "id", "parent"), block_messages
        )
        positions = materialize(
            tree.join(preorder, "id").select("key", "position", "depth", "reply_to")
        )
    unquoted = keyed.withColumn("text", arrow_udf(_strip_quotes, "string")("text"))
    return (
        first_per_key(unquoted, ["key"], ["role"])
        .join(positions, "key")
        .select(
            "key.conv_id", "position", "depth", "key.turn", "reply_to", "role", "text"
        )
    )


def group_into_chats(
    linked_messages: DataFrame, *, max_messages: int = 64
) -> DataFrame:
    """Group ``link_replies`` output into ``conv_id, part, messages`` rows, splitting long conversations into parts."""
    message = struct("position", "depth", "turn", "reply_to", "role", "text")
    return linked_messages.groupBy(
        "conv_id", floor(col("position") / max_messages).alias("part")
    ).agg(sort_array(collect_list(message)).alias("messages"))


def _passages(texts: pa.Array, min_letters: int) -> pa.Array:
    passage_type = pa.struct(
        dict.fromkeys(quotes.Passage._fields, pa.int64()) | {"short_line": pa.bool_()}
    )
    return pa.array(
        [quotes.extract_passages(text, min_letters) for text in texts.to_pylist()],
        pa.list_(passage_type),
    )


def _strip_quotes(texts: pa.Array) -> pa.Array:
    return pa.array(
        [quotes.strip_quoted_lines(text) for text in texts.to_pylist()], pa.string()
    )


def _extract_passages(messages: DataFrame, min_letters: int) -> DataFrame:
    """Return each distinct message's ``passages``, its ``thread`` and an ``id`` that increases with turn."""

    @arrow_udf(_PASSAGES_SCHEMA)
    def parse_passages(texts: pa.Array) -> pa.Array:
        return _passages(texts, min_letters)

    parsed = messages.select("key", "role", parse_passages("text").alias("passages"))
    order_cols = ["key.conv_id", asc_nulls_last("key.turn"), "key.content"]
    numbered = with_row_number(
        first_per_key(parsed, ["key"], ["role"]).drop("role"), order_cols, "id"
    )
    return numbered.withColumn("thread", struct("key.conv_id"))


def _find_parents(
    workspace: Workspace, passages: DataFrame, min_letters: int, block_messages: int
) -> DataFrame:
    """Return the ``parent`` of each non-root message, with the parent's turn as ``reply_to``."""
    bundles = workspace.materialize(_group_passages_by_sources(passages))
    candidates = _find_parent_candidates(workspace, bundles, block_messages).filter(
        col("weight") >= min_letters
    )
    candidates = candidates.unionByName(
        _score_unique_sources(passages.filter("short_line"))
    )
    return first_per_key(
        candidates, ["id"], ["level", desc("weight"), desc("parent")]
    ).drop("level", "weight")


def _score_unique_sources(lines: DataFrame) -> DataFrame:
    """Sum ``weight`` per quotation and ``parent`` over the lines for which that parent is the only earlier source."""
    row_number = F.row_number().over(
        Window.partitionBy("thread", "digest").orderBy("id")
    )
    sources = (
        lines.filter("level = 0")
        .withColumn("place", row_number)
        .filter("place <= 2")
        .groupBy("thread", "digest")
        .agg(
            F.min("id").alias("parent"),
            min_by("turn", "id").alias("reply_to"),
            F.max(when(col("place") == 2, col("id"))).alias("second"),
        )
    )
    return (
        join_lookup(lines.filter("level > 0"), sources, ["thread", "digest"])
        .filter("parent < id AND (second IS NULL OR id <= second)")
        .groupBy("id", "level", "parent", "reply_to")
        .agg(F.sum("weight").alias("weight"))
    )


def _group_passages_by_sources(passages: DataFrame) -> DataFrame:
    """Aggregate passages into ``bundles`` for each message and quote level.

    A bundle holds the total weight of the quoted passages that have the same source messages (``writers``).
    Bundles are sorted by descending source count.
    """
    is_original = col("level") == 0
    source_fingerprint = struct(
        count_if(is_original).alias("size"),
        F.min(when(is_original, col("id"))).alias("first"),
        bit_xor(when(is_original, xxhash64("id"))).alias("ids"),
    )
    quoted = (
        passages.groupBy("thread", "digest")
        .agg(
            source_fingerprint.alias("writers"),
            F.max(when(~is_original, col("id"))).alias("last_quoted"),
        )
        .filter("writers.first < last_quoted")
        .drop("last_quoted")
    )
    return (
        join_lookup(passages, quoted, ["thread", "digest"])
        .repartition("id")
        .groupBy("id", "turn", "level", "writers")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("id", "turn", "level")
        .agg(
            sort_array(collect_list(struct("writers", "weight")), asc=False).alias(
                "bundles"
            )
        )
    )


def _prefixes(bundles: DataFrame) -> DataFrame:
    """Explode each quotation into one row per bundle, with the ``prefix`` of the bundle list that ends there.

    Earlier single-source bundles are omitted because their source cannot also contain the last bundle.
    """
    num_shared = size(F.filter("bundles", lambda bundle: bundle["writers"]["size"] > 1))
    prefixes = transform(
        "bundles",
        lambda bundle, index: concat(
            F.slice("bundles", 1, least(index, "shared")), array(bundle)
        ),
    )
    quotations = bundles.filter("level > 0").withColumn("shared", num_shared)
    return quotations.select("id", "level", explode(prefixes).alias("prefix"))


def _find_parent_candidates(
    workspace: Workspace, bundles: DataFrame, block_messages: int
) -> DataFrame:
    """Return ``id, level, weight, parent, reply_to`` candidates that include each quotation's best earlier match.

    A message's overlap with a quotation lies entirely in the prefix ending at the rarest bundle it contains. Each
    distinct prefix is therefore scored once, and only against the sources of its last bundle. This avoids a join
    explosion when, for example, a thread repeats a signature a million times.
    """
    prefixes = _prefixes(bundles)
    last_bundle_sources = element_at("prefix", -1)["writers"]
    prefix_key = struct(
        last_bundle_sources["first"].alias("first"), xxhash64("prefix").alias("digest")
    ).alias("prefix")
    sources = bundles.filter("level = 0").select(
        "id", "turn", col("bundles.writers").alias("held")
    )
    weight = aggregate(
        F.filter("prefix", lambda bundle: array_contains("held", bundle["writers"])),
        lit(0).cast("bigint"),
        lambda acc, bundle: acc + bundle["weight"],
    )
    score = struct(
        weight.alias("weight"), col("id").alias("parent"), col("turn").alias("reply_to")
    )
    scores = (
        prefixes.groupBy("prefix")
        .agg(F.max("id").alias("last_quoted"))
        .withColumn("writers", last_bundle_sources)
        .join(sources.withColumn("writers", explode("held")).hint("merge"), "writers")
        .filter("id < last_quoted")
        .select(prefix_key, "id", score.alias("score"))
    )
    timeline = union_all([scores, prefixes.select(prefix_key, "id", "level")], pad=True)
    return _with_best_prior_score(workspace, timeline, block_messages).select(
        "id", "level", "best.*"
    )


def _with_best_prior_score(
    workspace: Workspace, timeline: DataFrame, block_messages: int
) -> DataFrame:
    """Return rows with a non-null ``level``, adding the ``best`` score for the same prefix at any smaller id.

    The running maximum is computed within each block and then across blocks to avoid skew on common prefixes.
    """

    def max_prior_score(order_cols: list[str], *partition_cols: str) -> Column:
        return F.max("score").over(
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    blocks = timeline.withColumn("block", floor(col("id") / block_messages))
    # Quotation rows have a null score, so they sort before the same message's original text.
    blocks = workspace.materialize(
        blocks.withColumn("inside", max_prior_score(["id", "score"], "prefix", "block"))
    )
    block_maxima = blocks.groupBy("prefix", "block").agg(F.max("score").alias("score"))
    prior_maxima = block_maxima.select(
        "prefix", "block", max_prior_score(["block"], "prefix").alias("carried")
    )
    return join_lookup(
        blocks.filter("level IS NOT NULL"),
        prior_maxima.filter("carried IS NOT NULL"),
        ["prefix", "block"],
        "left",
    ).withColumn("best", greatest("inside", "carried"))


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build the entry and exit steps of each message in a depth-first traversal of its thread.

    ``before`` points to the previous step. ``walked`` counts the steps since then (initially 1), and ``entered``
    counts the messages entered (initially 1 or 0).
    """

    def entry_step(id_col: str) -> Column:
        return 2 * col(id_col)

    def exit_step(id_col: str) -> Column:
        return 2 * col(id_col) + 1

    one = lit(1).cast("bigint")
    siblings = with_row_number(
        tree.select(struct("thread", "parent").alias("family"), "id"),
        ["family", "id"],
        "at",
    )
    previous_siblings = siblings.select(
        "family", (col("at") + 1).alias("at"), col("id").alias("elder")
    )
    last_children = tree.groupBy(col("parent").alias("id")).agg(
        F.max("id").alias("youngest")
    )
    steps = [
        {
            "step": entry_step("id"),
            "before": coalesce(exit_step("elder"), entry_step("family.parent")),
            "entered": one,
        },
        {
            "step": exit_step("id"),
            "before": coalesce(exit_step("youngest"), entry_step("id")),
            "entered": one - 1,
        },
    ]
    nodes = siblings.join(previous_siblings, ["family", "at"], "left").join(
        last_children, "id", "left"
    )
    return nodes.select(explode_variants(steps), one.alias("walked")).fillna(
        _TOUR_START, ["before"]
    )


def _compute_preorder(
    workspace: Workspace, tree: DataFrame, block_messages: int
) -> DataFrame:
    """Compute each message's ``position`` and ``depth``. Only steps where a tour exits a block need multiple passes."""
    tour = _build_euler_tour(tree)
    is_unresolved = col("before") != _TOUR_START
    blocks = tour.groupBy(floor(col("step") / (2 * block_messages)))
    steps = workspace.materialize(
        blocks.applyInArrow(_accumulate_block_steps, tour.schema)
    )
    endpoint_ids = (
        steps.filter(is_unresolved).select(col("before").alias("step")).distinct()
    )
    endpoints, num_unresolved = workspace.counted(
        steps.join(endpoint_ids, "step", "left_semi"), is_unresolved
    )
    while num_unresolved:
        endpoints, num_unresolved = workspace.counted(
            _jump_pointers(endpoints, endpoints), is_unresolved
        )
    return _jump_pointers(steps.filter("step % 2 = 0"), endpoints).select(
        shiftright("step", 1).alias("id"),
        (col("entered") - 1).alias("position"),
        (2 * col("entered") - col("walked") - 1).alias("depth"),
    )


def _accumulate_block_steps(block: pa.Table) -> pa.Table:
    """Accumulate each step's counts back to the tour start or to its first predecessor outside the block."""
    columns = (
        block.sort_by("step").select(["step", "before", "entered", "walked"]).columns
    )
    step, predecessor, entered, walked = (
        column.to_numpy().copy() for column in columns
    )
    while len(
        active_indices := np.flatnonzero(
            (step[0] <= predecessor) & (predecessor <= step[-1])
        )
    ):
        predecessor_indices = predecessor[active_indices] - step[0]
        entered[active_indices] += entered[predecessor_indices]
        walked[active_indices] += walked[predecessor_indices]
        predecessor[active_indices] = predecessor[predecessor_indices]
    return pa.table(
        {"step": step, "before": predecessor, "entered": entered, "walked": walked}
    )


def _jump_pointers(steps: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, adding the preceding endpoint's counts to each unresolved step.

    All steps that point to the same endpoint are in one block, so the join has no hot keys.
    """
    predecessors = endpoints.toDF("before", "further", "more_entered", "more_walked")
    sums = (col(name) + col(f"more_{name}") for name in ("entered", "walked"))
    updated = (
        steps.filter(col("before") != _TOUR_START)
        .join(predecessors, "before")
        .select("step", "further", *sums)
    )
    return steps.filter(col("before") == _TOUR_START).union(updated)
