"""Corpus queries with production parameters, run against a directory of ``<name>.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from riglake.llm.decontamination import find_contamination
from riglake.llm.extraction import train_extractor
from riglake.llm.jaccard import find_similarity_components
from riglake.llm.language import train_language_model
from riglake.llm.line_dedup import remove_repeated_lines
from riglake.llm.neighbours import find_nearest_neighbours
from riglake.llm.packing import pack_pieces
from riglake.llm.secret_scan import SECRET_PATTERNS, find_secrets, get_frequent_words
from riglake.llm.threads import group_into_chats, link_replies
from riglake.llm.tokens import tokenize_and_chunk
from riglake.llm.toxicity import ClassifierChain, train_chain
from riglake.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
# Below 0.5 because keeping a toxic document costs more than dropping a clean one.
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the two categories in ``labels``: junk first, then toxic."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - col("quality")).alias("junk"), "toxic"
    )
    return train_chain(
        read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a toxicity flag and per-category probabilities for each document."""
    scored = train_toxicity_chain(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        (col("p_toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        "p_toxic",
        "p_junk",
    )


def article_texts(
    spark: SparkSession, data_dir: str, *labelled: DataFrame
) -> DataFrame:
    """Extract each page's main text with a model trained on the pages' labels or markup and any ``labelled`` data."""
    pages = read_table(spark, data_dir, "pages")
    extracted = train_extractor(pages, *labelled).extract(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and report the removals per document."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "text", "removed_lines", "removed_runs")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out 25% of documents from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = train_language_model(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 20 == 0
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and the leaked benchmark items for each document."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select("doc_id", "contaminated", "leaks")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a packed sequence, replacing its token ids with their checksum."""
    pieces = tokenize_and_chunk(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan for packing all documents into 2048-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def threaded_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation to a chat in reply order, with quoted text removed."""
    return group_into_chats(link_replies(read_table(spark, data_dir, "conversations")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard similarity threshold of 0.75."""
    return find_similarity_components(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secrets in each document, with counts and a digest of those matched by ``SECRET_PATTERNS``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, get_frequent_words(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        "secrets",
    )
