"""End-to-end pipeline test on a corpus with known documents for each stage to remove."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.building import make_arrow_table
from tests.llm.corpora import collect_sorted_by_id, corrupt_text, random_sentences
from tractwise.llm.token_files import read_token_files


def test_each_stage_removes_only_the_expected_documents(
    spark, tmp_path, configure, monkeypatch
):
    question = random_sentences(999, 4)
    clean = {seed: random_sentences(seed, 15 + seed % 20) for seed in range(200)}
    low_quality = {
        seed: corrupt_text(random_sentences(seed, 20), seed) for seed in range(200, 260)
    }
    duplicates = {300: clean[0], 301: clean[1] + "One more line."}
    contaminated = {400: random_sentences(400, 15) + question}
    rows = [
        (doc_id, text, "en", "books" if doc_id % 10 == 0 else "web")
        for doc_id, text in (clean | low_quality | duplicates | contaminated).items()
    ]
    tables = {
        "documents": ("doc_id bigint, text string, lang string, source string", rows),
        "labels": (
            "doc_id bigint, quality int",
            [(i, int(i in clean)) for i in clean | low_quality],
        ),
        "benchmark": ("item_id bigint, text string", [(1, question)]),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), tmp_path / f"{name}.parquet")

    stage_input_ids = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            stage_input_ids.append({row.doc_id for row in docs.collect()})
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    configure(corpus_pipeline.OUTPUT_DIR_CONF, str(tmp_path / "out"))
    index = collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path)))

    *filtered_ids, sampled_ids = stage_input_ids[1:]
    assert filtered_ids == [
        set(clean | duplicates | contaminated),
        set(clean | contaminated),
        set(clean),
    ]
    assert 70 < len(sampled_ids) < 130 and set(range(0, 200, 10)) <= sampled_ids < set(
        clean
    )
    written_rows = collect_sorted_by_id(read_token_files(spark, str(tmp_path / "out")))
    assert [row[:3] for row in index] == [row[:3] for row in written_rows]
    assert {row.doc_id for row in written_rows} == sampled_ids
