"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from riglake.llm.arrays import flatten_lists, iter_text_slices
from riglake.llm.block_features import (
    EDGE_KINDS,
    FEATURE_COUNT,
    ElementContext,
    extract_block_features,
    build_element_contexts,
)
from riglake.llm.blocks import Block, Element, page_blocks
from riglake.llm.crf import ChainModel, Chains
from riglake.llm.runtime import prepare, sanitize_utf8

LABEL_ATTRIBUTE = "data-main"

_EXAMPLE_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.int32())),
        "edges": pa.list_(pa.int32()),
        "labels": pa.list_(pa.bool_()),
    }
)
_MAX_BLOCKS_PER_CHAIN = 200


@dataclass(frozen=True)
class Extractor:
    model: ChainModel

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add a ``text`` column with the blocks of the full ``html`` that Viterbi decoding labels as main content.

        Character references are decoded, whitespace is collapsed, and blocks are joined with a single space in
        document order. Rows are processed independently. Null pages and pages with no main content produce an empty
        string. An existing ``text`` column is overwritten.
        """
        prepare(pages_df.sparkSession)

        @arrow_udf("string")
        def extract_main_text(pages: pa.Array) -> pa.Array:
            return pa.array(
                [
                    text
                    for batch in iter_text_slices(pages)
                    for text in self._main_texts(batch)
                ],
                pa.string(),
            )

        return pages_df.withColumn("text", extract_main_text(sanitize_utf8("html")))

    def _main_texts(self, pages: pa.Array) -> Iterator[str]:
        texts_by_page, block_features = [], []
        for blocks, elements in map(page_blocks, pages.to_pylist()):
            texts_by_page.append([block.text for block in blocks])
            block_features += extract_block_features(
                blocks, build_element_contexts(blocks, elements)
            )
        chains = Chains(
            np.fromiter(
                chain.from_iterable(features for features, _ in block_features), np.intp
            ),
            np.array([len(features) for features, _ in block_features], np.intp),
            np.array([edge for _, edge in block_features], np.intp),
            np.array([len(blocks) for blocks in texts_by_page], np.intp),
        )
        labels = iter(self.model.decode(chains).tolist())
        return (
            " ".join(compress(blocks, list(islice(labels, len(blocks)))))
            for blocks in texts_by_page
        )


def train_extractor(*labelled_dfs: DataFrame, max_pages: int = 1_000) -> Extractor:
    """Fit the model on up to ``max_pages`` pages from each DataFrame, sampled by the hash of their ``html``.

    To label a page, set ``data-main`` to ``1`` or ``0`` on block-level elements; the nearest enclosing label applies.
    Without that attribute, labels are inferred from an ``article`` or ``main`` element: everything inside it is main
    content, except boilerplate and link lists. Other pages are skipped, and a model trained on no usable pages
    extracts nothing. Long pages are split into chains of 200 blocks, and at most ``2 * max_pages`` chains are
    collected per DataFrame.
    """
    examples = pa.concat_tables(
        _collect_training_examples(pages_df, max_pages) for pages_df in labelled_dfs
    )
    chains = Chains(
        *flatten_lists(pc.list_flatten(examples["features"])),
        *flatten_lists(examples["edges"]),
    )
    labels = flatten_lists(examples["labels"])[0].astype(np.intp)
    return Extractor(ChainModel.fit(chains, labels, FEATURE_COUNT, EDGE_KINDS))


def sample_pages(pages_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``html`` of the ``sample_size`` distinct pages with the smallest hashes.

    Only the hashes, not the pages, are shuffled to a single task.
    """
    hashed_df = pages_df.select(sanitize_utf8("html").alias("html")).withColumn(
        "hash", xxhash64("html")
    )
    max_hash = (
        hashed_df.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(sample_size)
        .agg(F.max("hash"))
        .first()[0]
    )
    return hashed_df.filter(col("hash") <= max_hash).select("html").distinct()


def _collect_training_examples(pages_df: DataFrame, max_pages: int) -> pa.Table:
    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    for html in batch["html"].to_pylist()
                    for row in _build_training_chains(html)
                ],
                _EXAMPLE_SCHEMA,
            )

    prepare(pages_df.sparkSession)
    chains_df = sample_pages(pages_df, max_pages).mapInArrow(
        build_examples,
        "features array<array<int>>, edges array<int>, labels array<boolean>",
    )
    return (
        chains_df.orderBy(xxhash64("features", "labels")).limit(2 * max_pages).toArrow()
    )


def _build_training_chains(html: str) -> Iterator[dict[str, tuple]]:
    blocks, elements = page_blocks(html)
    contexts = build_element_contexts(blocks, elements)
    labels = _label_blocks(blocks, elements, contexts)
    nodes = (
        (*block_features, label)
        for block_features, label in zip(
            extract_block_features(blocks, contexts), labels
        )
    )
    return (
        dict(zip(_EXAMPLE_SCHEMA.names, zip(*batch)))
        for batch in batched(nodes, _MAX_BLOCKS_PER_CHAIN)
    )


def _label_blocks(
    blocks: list[Block],
    elements: list[Element],
    contexts: dict[Element, ElementContext],
) -> list[bool]:
    in_main_content = {None: False}
    if any(LABEL_ATTRIBUTE in element.attributes for element in elements):
        for element in elements:
            label = element.attributes.get(LABEL_ATTRIBUTE)
            in_main_content[element] = (
                in_main_content[element.parent] if label is None else label == "1"
            )
        return [in_main_content[block.element] for block in blocks]
    content_elements = [
        element for element in elements if not contexts[element].in_furniture
    ]
    content_tag = (
        "article"
        if any(element.tag == "article" for element in content_elements)
        else "main"
    )
    for element in content_elements:
        in_main_content[element] = (
            in_main_content[element.parent] or element.tag == content_tag
        )
    labels = [
        in_main_content.get(block.element, False) and not _is_link_list(block)
        for block in blocks
    ]
    # Skip pages where the tagged content is only a small share of the prose, since it may be a teaser.
    prose_lengths = [
        (len(block.text) - block.linked) * (block.element in in_main_content)
        for block in blocks
    ]
    return (
        labels if 3 * sum(compress(prose_lengths, labels)) > sum(prose_lengths) else []
    )


def _is_link_list(block: Block) -> bool:
    return block.element.tag not in ("p", "h1") and 4 * block.linked >= 3 * len(
        block.text
    )
