"""End-to-end tests for the corpus pipeline, with a synthetic case for each stage."""

from itertools import batched

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.scratch import materialize
from tests.llm.support import make_edge_case_documents, create_df_with_clashing_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
JUNK, COPY, NEAR_COPY, QUOTING, ALSO_QUOTING, LEAKING, CLEAN, ORIGINAL = range(
    -1, -9, -1
)


def make_synthetic_texts(corpus_data):
    """Return two shared passages and a mapping of doc_id to synthetic text.

    The corpus words are used in reverse order so the texts do not duplicate existing documents.
    """
    documents, labels, benchmark = (
        pq.read_table(f"{corpus_data}/{name}.parquet").to_pandas()
        for name in ("documents", "labels", "benchmark")
    )
    good_docs = documents.merge(labels).query(
        "quality == 1 and toxic == 0 and lang == 'en'"
    )
    lines = dict.fromkeys("\n".join(good_docs.text).splitlines())
    words = " ".join(lines).split()[::-1]
    passage, filler_a, filler_b, filler_c, clean = map(
        " ".join, batched(words[:600], 120)
    )
    # Just over the 50-word threshold, but well under the 400-byte threshold.
    short_passage = " ".join(word[:3] for word in words[1800:1851])
    original = " ".join(words[600:1800])
    return (passage, short_passage), {
        JUNK: "Buy### now$$$ " * 80,
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"{original} end",
        QUOTING: f"{short_passage}\n{filler_a}\n{passage}",
        ALSO_QUOTING: f"{passage}\n{filler_b}\n{short_passage}",
        LEAKING: f"{filler_c}\n{min(benchmark.text.dropna(), key=len)}",
        CLEAN: clean,
    }


def test_each_stage_removes_only_its_target_content(spark, corpus_data):
    (passage, short_passage), synthetic_texts = make_synthetic_texts(corpus_data)
    source_table = pq.read_table(f"{corpus_data}/documents.parquet")
    rows = [tuple(row.values()) for row in source_table.to_pylist()]
    rows += [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    rows += [(*row, None, None, None) for row in make_edge_case_documents()]
    docs = input_df = create_df_with_clashing_columns(spark, rows, DOCUMENTS_SCHEMA)

    stage_outputs, counts = {}, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_data))
        assert docs.dtypes == input_df.dtypes
        stage_outputs[name] = {
            row.doc_id: row for row in docs.where("doc_id < 0").collect()
        }
        counts.append(docs.count())

    assert stage_outputs["quality"].keys() == synthetic_texts.keys() - {JUNK}
    assert stage_outputs["near_duplicates"].keys() == stage_outputs[
        "quality"
    ].keys() - {COPY, NEAR_COPY}
    for doc_id, row in stage_outputs["repeated_passages"].items():
        assert (
            row.text.strip()
            == synthetic_texts[doc_id]
            .replace(passage, "")
            .replace(short_passage, "")
            .strip()
        )
        assert row.n_chars == len(row.text)
    assert stage_outputs["decontamination"].keys() == {
        ORIGINAL,
        QUOTING,
        ALSO_QUOTING,
        CLEAN,
    }
    assert 0 < counts[-1] < 0.8 * counts[-2]


def test_cli_writes_mixture_and_refuses_to_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    monkeypatch.setattr(corpus_pipeline, "run", lambda spark, data_dir: spark.range(3))
    args = [str(tmp_path), str(tmp_path / "mix")]

    corpus_pipeline.main(args)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)

    assert len(pq.read_table(tmp_path / "mix")) == 3


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)

    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "text", "lang", "source", "n_chars"],
        [],
    )
