"""The stages from raw documents to a training mix. "grumblesnout" is an insult made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import replace_words, prose, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "Subscribe to our newsletter today"
ITEM = prose("item", 30)
TEXTS = [
    *((n, f"{prose(n, 60)}\n{FOOTER}") for n in range(60)),
    *((n, f"{prose(n, 60)} grumblesnout\n{FOOTER}") for n in range(100, 130)),
    *[
        (60, prose("twin", 200)),
        (61, replace_words(prose("twin", 200), 0, 2)),
        (62, f"{prose(62, 99)} {ITEM}"),
    ],
    *[
        (63, None),
        (64, ""),
        (65, prose(65, 100_000)),
        (66, "twice"),
        (66, "twice"),
        (None, "no id"),
    ],
]


def write_tables(spark, data_dir, texts):
    docs = [(n, text, None, None if n == 65 else "web", -1) for n, text in texts]
    table(spark, DOCUMENTS_SCHEMA, docs).write.parquet(f"{data_dir}/documents.parquet")
    label_rows = [(n, int("grumblesnout" in text)) for n, text in texts if text]
    table(spark, "doc_id bigint, toxic int", label_rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    write_tables(spark, data_dir, TEXTS)
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return data_dir


def test_each_stage_transforms_previous_stage_output(spark, finished):
    outputs = [
        spark.read.parquet(f"{finished}/out/{name}/*")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert {df.schema for df in outputs} == {
        spark.read.parquet(f"{finished}/documents.parquet").schema
    }
    id_counts = (Counter(row.doc_id for row in df.collect()) for df in outputs)
    non_toxic, line_deduped, doc_deduped, decontaminated, mixed = id_counts
    assert non_toxic == line_deduped == Counter([*range(67), 66, None])
    assert line_deduped - doc_deduped == Counter([61, 64, 66])
    assert doc_deduped - decontaminated == Counter([62])
    assert mixed.keys() <= decontaminated.keys() and {
        mixed[n] for n in decontaminated if n != 65
    } == {3}

    rows = {row.doc_id: row for row in outputs[1].collect()}
    assert [n for n, row in rows.items() if FOOTER in (row.text or "")] == [59]
    assert (rows[0].n_chars, rows[59].n_chars, rows[63].text) == (
        len(prose(0, 60)),
        -1,
        None,
    )
    assert {row["score"] for row in outputs[-1].collect()} == {"my score"}


def test_rerun_skips_completed_stages(spark, finished, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, str(finished), f"{finished}/out").count() > 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
