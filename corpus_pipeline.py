"""Build a training data mixture from raw documents in five stages.

Each stage takes the output of the previous stage and returns a DataFrame with the same columns.
Null and empty texts are valid input, extra columns are preserved regardless of their names,
and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.llm.decontamination import drop_contaminated
from sharesift.llm.lines import dedup_lines
from sharesift.llm.mixing import mix_sources
from sharesift.llm.near_duplicates import drop_near_duplicates
from sharesift.llm.queries import read_table, round_robin_weights, train_toxicity_model
from sharesift.llm.toxicity import drop_toxic
from sharesift.session import build_session, new_scratch_path
from sharesift.sources.files import HadoopFileSystem


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled ones. Identical texts get the same result."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_common_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents, and recompute ``n_chars`` for modified texts.

    All rows are kept, even if all of their text is removed.
    """
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.size("dropped") > 0, updated_row).otherwise(F.col("row"))
    return dedup_lines(docs).select(F.inline(F.array(row)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Identical texts get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, so that each appears zero to three times."""
    return mix_sources(docs, round_robin_weights(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_common_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage writes to its own directory, which the next stage reads.

    Output goes under ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    Reusing the ``output_dir`` of an interrupted run resumes after its last completed stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        success_markers = HadoopFileSystem(spark, output_dir).glob(
            f"{output_dir}/{name}/*/_SUCCESS"
        )
        if success_markers:
            stage_dir = success_markers[0].removesuffix("/_SUCCESS")
        else:
            stage_dir = f"{output_dir}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of documents, labels and benchmark")
    parser.add_argument(
        "output_dir",
        help="folder for the result of each stage; name it again to resume",
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir)
