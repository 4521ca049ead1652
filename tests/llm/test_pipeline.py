import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.queries import read_table
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import with_conflicting_columns, random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def ids(rows):
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return synthetic documents and the directory holding their labels and benchmark.

    The documents include spam, duplicates and one case of benchmark contamination.
    """
    rng = random.Random(11)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    question = random_text(rng, 20)
    texts = {i: random_text(rng, 150) for i in range(60)}
    texts |= {i: "BUY!! NOW!! " * i for i in range(60, 90)}
    texts |= {
        90: texts[1],
        91: f"{texts[2]} more",
        92: f"{random_text(rng, 130)} {question}",
    }
    rows = [
        (i, text, "en", ["a", "b", None][i % 3], len(text)) for i, text in texts.items()
    ]
    rows += [rows[5], (None, random_text(rng, 150), None, "a", None)]
    label_rows = [(i, int(i < 60), 0) for i in range(10, 80)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    items_df = spark.createDataFrame([(1, question)], "item_id long, text string")
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return (
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA)),
        data_dir,
    )


def test_each_stage_outputs_expected_documents(spark, planted):
    docs_df, data_dir = planted
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.columns == docs_df.columns for result in results[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, tokenized = map(ids, results)
    assert set(raw - filtered) == set(range(60, 90))
    assert set(filtered - deduplicated) == {90, 91}
    assert set(deduplicated - decontaminated) == {92}
    assert set(mixed) <= set(decontaminated) and mixed.total() == pytest.approx(
        1.5 * decontaminated.total(), abs=4
    )
    assert tokenized == mixed


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_case_rows_and_empty_input(spark, planted, name):
    stage, (_, data_dir) = dict(corpus_pipeline.STAGES)[name], planted
    long_text = random_text(random.Random(12), 100_000)
    rows = [
        (None,) * 5,
        (1, *[None] * 4),
        *[(2, "", "en", "a", 0)] * 2,
        (3, long_text, "en", "a", 1),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    expected = {3: 1} if name == "source_mix" else ids(docs_df)
    assert ids(stage(spark, docs_df, data_dir)) == expected
    assert stage(spark, docs_df.limit(0), data_dir).isEmpty()


def test_pipeline_produces_contiguous_token_stream(spark, small):
    rows = corpus_pipeline.run(spark, small).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    retained_ids = {row.doc_id for row in rows}
    assert 0.4 < len(retained_ids) / read_table(spark, small, "documents").count() < 1
