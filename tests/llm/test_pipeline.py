"""End-to-end pipeline tests on a small corpus with one synthetic case per stage, plus edge-case rows."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from riskloom.sources.workspace import materialize
from tests.comparing import assert_same_rows, count_rows_by_value
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, generate_text, rows

ORIGINAL_TEXT = generate_text("original", 3000)
CLEAN_ROWS = rows((1000 + i, generate_text(f"clean {i}", 100 + i)) for i in range(60))
CASES = {
    "original": (500, ORIGINAL_TEXT + " "),
    "junk": (501, generate_text("junk", 200).replace(" ", "### ")),
    "exact copy": (502, ORIGINAL_TEXT),
    "near copy": (503, ORIGINAL_TEXT + " Fin."),
    "personal": (
        504,
        generate_text("personal", 200) + " Write to someone@example.org.",
    ),
}


@pytest.fixture(scope="module")
def outputs(spark, documents):
    """Return the input DataFrame followed by the materialized output of each successive stage."""
    dfs = [documents(EDGE_CASE_ROWS + CLEAN_ROWS + rows(CASES.values()))]
    for name, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], "unused"), name))
    return dfs


def test_each_filter_drops_expected_rows_and_preserves_schema(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in outputs[:-1]
    ]
    quality_drops, exact_dedup_drops, near_dedup_drops, redaction_drops = (
        before - after for before, after in pairwise(id_counts)
    )
    assert (
        {0, 1, 2, 3, CASES["junk"][0]}
        <= quality_drops.keys()
        <= {*range(12), None, CASES["junk"][0]}
    )
    assert exact_dedup_drops == {70: 2, CASES["exact copy"][0]: 1}
    assert near_dedup_drops == {CASES["near copy"][0]: 1}
    assert not redaction_drops


@pytest.mark.parametrize("number", range(4))
def test_stage_output_is_unchanged_without_broadcast_joins(
    spark, outputs, monkeypatch, number
):
    monkeypatch.setattr("riskloom.operators.joins.BROADCAST_BYTES", -1)
    assert_same_rows(
        corpus_pipeline.STAGES[number][1](spark, outputs[number], "unused"),
        outputs[number + 1],
    )


def test_packs_redacted_texts(outputs, byte_vocabulary):
    redacted_rows = outputs[-2].select("doc_id", "text").collect()
    assert dict(redacted_rows)[CASES["personal"][0]].endswith(" Write to [EMAIL].")
    expected = Counter(
        (doc_id, len(byte_vocabulary.ids(text)) + 1) for doc_id, text in redacted_rows
    )
    assert (
        count_rows_by_value(outputs[-1].where("start = 0"), "doc_id", "doc_tokens")
        == expected
    )


def test_pipeline_handles_empty_input(spark, table, outputs, tmp_path):
    table([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.dtypes == outputs[-1].dtypes and packed_df.isEmpty()
