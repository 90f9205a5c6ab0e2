"""Queries that run each operator on its full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.llm import chat, warc
from sharesift.llm.decontamination import find_contamination
from sharesift.llm.language import fit_languages, identify_languages
from sharesift.llm.lines import dedup_lines
from sharesift.llm.mixing import plan_mix
from sharesift.llm.near_duplicates import near_duplicate_classes
from sharesift.llm.paragraphs import remove_repeated_passages
from sharesift.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from sharesift.llm.vector_search import VectorIndex
from sharesift.operators.ranking import Ranking
from sharesift.session import new_scratch_path

# Vectors whose id is a multiple of this stride are the queries for the nearest-neighbour search.
QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the 25% of ids that are held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents that have labels in ``data_dir`` and are not held out."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3 round-robin to the sources, ordered by name with nulls last."""
    ranked_sources = (
        Ranking.of(docs.select("source").distinct())
        .number("position", ["source"], start=0)
        .rows
    )
    return ranked_sources.select("source", (F.col("position") % 3 + 1).alias("weight"))


def chat_digests(
    turns: DataFrame, turns_per_part: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Format conversations, parse them back, and hash their turns and the text in their loss spans.

    A digest needs a conversation's full text at once, so multi-part conversations are reassembled.
    """
    parts = chat.render_segments(
        chat.build_chat_segments(turns, turns_per_part=turns_per_part)
    )
    line_break = F.lit("\n")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], line_break, turn["text"], line_break),
    )
    parsed = parts.withColumn("turns", chat.parse_turns(F.col("text"))).withColumns(
        {
            "n_turns": F.size("turns").cast("bigint"),
            "formatted_chars": F.length("text").cast("bigint"),
            "said": F.array_join(lines, ""),
            "learned": chat.extract_loss_text(F.col("text"), F.col("loss_spans")),
        }
    )

    def concat_parts(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(F.isnull("part"), "part", name)))[
                name
            ],
            "",
        )

    sums = (
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_faults")
    )
    texts = (concat_parts(name).alias(name) for name in ("said", "learned"))
    reassembled = (
        parsed.where(F.col("n_parts") > 1).groupBy("conv_id").agg(*sums, *texts)
    )
    return reassembled.union(
        parsed.where(F.col("n_parts") == 1).select(reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_faults",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix with ``round_robin_weights``."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, round_robin_weights(docs)).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to shared storage, read them back, and return each payload's size and digest."""
    archive_dir = new_scratch_path(spark, "web-archive")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    summary_columns = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    summaries = (
        warc.read_records(index, archive_dir)
        .withColumns(summary_columns)
        .drop("payload", "url")
    )
    resolved = warc.resolve_revisits(summaries, list(summary_columns))
    return resolved.select("page_id", *summary_columns, "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that contain a benchmark item, with the match locations."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).nearest(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's dropped line count and a digest of its remaining text."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        "n_lines",
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the long passages that also occur in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    removed_chars = F.aggregate(
        span_lengths, F.lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    with_stats = cleaned.withColumns(
        {"has_repeats": removed_chars > 0, "removed_chars": removed_chars}
    )
    return with_stats.select(
        "doc_id", "has_repeats", "removed_chars", "removed", "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.where(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
