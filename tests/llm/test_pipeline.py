"""End-to-end corpus pipeline tests on synthetic data. "zork" is a placeholder toxic word."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text
from tests.support import create_arrow_table
from tillstream.llm.tables import SCHEMAS

SCHEMA = ", ".join(
    [SCHEMAS["documents"], *(f"{name} string" for name in CONFLICTING_COLUMNS)]
)


def run_stages(
    spark, tmp_path, docs: list[tuple], labels: list[tuple]
) -> dict[str, list[dict]]:
    extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
    data = [
        (n, text, None, "a" if n and n % 3 else None, None, *extra_values)
        for n, text in docs
    ]
    pq.write_table(create_arrow_table(SCHEMA, data), tmp_path / "documents.parquet")
    pq.write_table(
        create_arrow_table(SCHEMAS["labels"], labels), tmp_path / "labels.parquet"
    )
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    tables = {
        name: pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }
    for table in list(tables.values())[:-1]:
        assert table.column_names == create_arrow_table(SCHEMA, []).column_names
    return {name: table.to_pylist() for name, table in tables.items()}


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(1)
    clean = [(n, generate_text(rng, 80)) for n in range(200)]
    toxic = [(n, f"{generate_text(rng, 80)} zork") for n in range(200, 260)]
    duplicates = [
        (300, clean[0][1].replace(" ", "  ")),
        clean[1],
        (301, f"{clean[2][1]} more"),
    ]
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, 400), (None, "no id")]
    labels = [(n, None, int(n >= 200)) for n in range(250)]
    outputs = run_stages(
        spark, tmp_path, [*clean, *toxic, *duplicates, *edge_cases], labels
    )
    id_counts = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert id_counts["toxicity"] == Counter(
        n for n, _ in [*clean, *duplicates, *edge_cases]
    )
    assert id_counts["exact_dedup"] == id_counts["toxicity"] - Counter([0, 1, 400, 401])
    assert id_counts["near_dedup"] == id_counts["exact_dedup"] - Counter([301])

    total_words = sum(len(row["text"].split()) for row in outputs["near_dedup"])
    words_by_source = Counter()
    for row in outputs["mixing"]:
        words_by_source[row["source"]] += len(row["text"].split())
    assert words_by_source == {
        "a": round(total_words / 3),
        None: round(total_words * 2 / 3),
    }
    assert (
        Counter(row["doc_id"] for row in outputs["packing"] if row["piece"] == 0)
        == id_counts["mixing"]
    )


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert not any(run_stages(spark, tmp_path, [], []).values())


def test_resume_skips_completed_stages(spark, tmp_path, monkeypatch):
    def run_pipeline(*conditions: str, resume: bool) -> list[int]:
        stages = [
            lambda _, docs, __, condition=condition: docs.filter(condition)
            for condition in conditions
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(zip("ab", stages)))
        result_df = corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "out"), resume
        )
        return sorted(row.doc_id for row in result_df.collect())

    pq.write_table(
        create_arrow_table("doc_id bigint", zip(range(5))),
        tmp_path / "documents.parquet",
    )
    failing_condition = "assert_true(doc_id < 3, 'staged crash') IS NULL"
    with pytest.raises(Exception, match="staged crash"):
        run_pipeline("doc_id > 0", failing_condition, resume=False)
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["a"]
    with pytest.raises(FileExistsError):
        run_pipeline("doc_id > 0", "doc_id < 4", resume=False)
    assert run_pipeline(failing_condition, "doc_id < 4", resume=True) == [1, 2, 3]
