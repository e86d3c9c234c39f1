"""Reports that run each corpus operator on a full table in a data directory, with one row per document or page."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from marketloom.errors import MissingInputError
from marketloom.llm import (
    corpus,
    decontamination,
    exact_dedup,
    hard_negatives,
    html_extraction,
    line_dedup,
    manifest,
    mixing,
    pii,
    pii_examples,
    postorder_log,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from marketloom.llm.corpus import read_table
from marketloom.llm.pii_spans import STRICT_KINDS
from marketloom.llm.subwords import SubwordClassifier
from marketloom.llm.url_filter import ALLOW, BLOCK, Rule

TOKENIZER_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
ANCHOR_INTERVAL = 100
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def token_count_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count unigram tokens per document using a SentencePiece model, loaded from ``TOKENIZER_DIR`` by default."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            "Give a model_path, or set TOKENIZER_DIR to a folder of tokenizers"
        )
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(model_path)
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words ``taken`` from each document, with source weights cycling through 1, 2, 3 in order."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def url_verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with ``URL_RULES``, falling back to a model trained on the pages that match a rule."""
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, model, URL_RULES)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's ``contaminated`` flag, matched items, minimum edit distance and line-only matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        *("doc_id", "contaminated"),
        array_distinct("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("min_edits"),
        array_distinct("partial_leaks.item_id").alias("partial_item_ids"),
    )


def is_held_out() -> Column:
    """Return whether a row is in the 20% of ids held out to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the toxicity model on a data directory, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), labels
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity ``score``, ``predicted`` label and whether its true label was ``held_out``."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, number of duplicate lines dropped and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = line_dedup.with_kept_text(docs, line_dedup.build_keep_bitmaps(docs))
    return deduplicated.select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def pii_report(docs: DataFrame, annotated: DataFrame) -> DataFrame:
    """Report per-document counts and a digest of strict spans, plus all ``spans`` as comma-separated 'kind:start:end'.

    The model that detects the additional, non-strict spans is trained on ``annotated`` (text, spans).
    """

    def format_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter("strict", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = pii.find_pii(docs, pii.train_pii_model(annotated))
    detections = detections.withColumn(
        "strict", F.filter("spans", lambda span: span["probability"].isNull())
    )
    digest = sha2(format_spans("strict"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``pii_report`` on all documents, training on synthetic examples built from their vocabulary."""
    docs = read_table(spark, data_dir, "documents")
    return pii_report(docs, pii_examples.generate_synthetic_examples(docs))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, the count in previously seen 20-word windows and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = substring_dedup.remove_spans(
        docs, substring_dedup.find_repeated_spans(docs)
    )
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "row.doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text digest and the document retained from its exact-duplicate group."""
    digest = sha2(corpus.text_or_empty(), 256).alias("text_sha256")
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), described_by=[digest]
    ).drop(*corpus.KEY)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id in its near-duplicate component."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def triplet_report(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives from all embeddings, using every hundredth embedding as an anchor."""
    return hard_negatives.mine_hard_negatives(
        embeddings, col("vec_id") % ANCHOR_INTERVAL == 0
    )


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a classifier trained on the pages whose markup identifies an article."""
    pages = read_table(spark, data_dir, "pages")
    return html_extraction.extract_pages(
        pages, html_extraction.train_block_classifier(pages)
    )


def audit_report(originals: DataFrame, copies: DataFrame) -> DataFrame:
    """Verify each row of ``copies`` against the manifest of ``originals``, reporting each proof as a digest."""
    source_manifest = manifest.build_manifest(originals)
    proof_digest = sha2(postorder_log.concat_sibling_digests(col("proof")), 256).alias(
        "proof_sha256"
    )
    root = lit(source_manifest.root).alias("root")
    return source_manifest.verify(copies).select(
        "doc_id", "leaf", "subroot", root, proof_digest, "folded_root", "verified"
    )
