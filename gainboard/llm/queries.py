"""The corpus operators as jobs: each runs with its production settings over a data folder's whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.llm.embedding_dedup import find_near_duplicate_vectors
from gainboard.llm.language_model import fit_and_score
from gainboard.llm.line_templates import remove_template_lines
from gainboard.llm.mixing import plan_mix
from gainboard.llm.near_dedup import find_near_duplicate_documents
from gainboard.llm.packing import pack_documents
from gainboard.llm.passage_dedup import remove_repeated_passages
from gainboard.llm.personal_data import find_personal_data
from gainboard.llm.quality_classifier import fit_quality_classifier
from gainboard.llm.quality_rules import evaluate_quality
from gainboard.llm.steps import use_small_batches

# Sources, by name, take these weights in turn and share one and a half times the corpus.
TRAINING_MIX = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2}
GOOD_QUALITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Open one of a folder's tables, and set the session up for its long rows."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(one_in: int) -> Column:
    """Whether a document is kept from training, so that a model can be measured on it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % one_in == 0


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links and group among the vectors of its label, at a cosine of 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines and passages that an earlier one has, and where those stood."""
    return remove_repeated_passages(read_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a trigram backoff model of nine tenths of the corpus."""
    model, scores = fit_and_score(
        read_table(spark, data_dir), training=~held_out(10), order=3
    )
    train_tokens = F.lit(model.statistics[0].total).cast("long").alias("train_tokens")
    held = (~F.col("trained")).alias("held_out")
    return scores.select(
        "doc_id", held, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good, learned from four fifths of the quality labels."""
    docs = read_table(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out(5))
        .selectExpr("doc_id", "quality AS label")
    )
    score = fit_quality_classifier(docs, labels).score()
    scores = docs.select("doc_id", held_out(5).alias("held_out"), score.alias("score"))
    return scores.withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, at a similarity of 0.85."""
    return find_near_duplicate_documents(read_table(spark, data_dir), threshold=0.85)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word counts and compression ratios, and whether the quality rules keep it."""
    verdicts = evaluate_quality(read_table(spark, data_dir))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratios = ["ratio", "repetitive_share", "incompressible_share"]
    return verdicts.select("doc_id", *counts, "base_failed", "kept", "reason", *ratios)


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without its boilerplate lines, and the templates that those followed."""
    return remove_template_lines(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    plan = plan_mix(read_table(spark, data_dir), **TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a digest of the certain ones."""

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    found = find_personal_data(read_table(spark, data_dir))
    certain = "filter(spans, span -> span.certain)"
    counts = (
        f"bigint(size(filter({certain}, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    )
    digest = f"sha2({listed(certain)}, 256) AS base_sha256"
    return found.selectExpr("doc_id", *counts, digest, f"{listed('spans')} AS spans")
