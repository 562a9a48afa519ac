"""The corpus pipeline on a small made-up corpus: what every stage drops, keeps and leaves as it is."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, overlap string, copy string"
CALM, RUDE = [f"calm{i}" for i in range(800)], [f"vile{i}" for i in range(40)]  # stand-ins for clean and toxic words


def prose(seed: int, count: int = 60, words: list[str] = CALM) -> str:
    return " ".join(random.Random(seed).choices(words, k=count))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The output of every stage by name, from the documents on."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    phrase = prose(5000, 30)
    texts = {i: prose(i) for i in range(200)} | {i: prose(i, words=CALM[:400] + RUDE * 10) for i in range(200, 300)}
    texts |= {300: texts[7], 301: texts[7] + " end", 302: phrase, 303: f"{prose(303)} write to someone@example.com soon", 304: None, 305: "", 306: " \n"}
    rows = [(i, t, None, "web" if i % 3 else None, len(t or ""), "mine", "own", "kept") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 300)) for i in range(290)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", phrase), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = stage(spark, docs, folder).persist()
    return found


def ids(df) -> set:
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_every_stage_does_its_part(stages):
    toxicity, duplicates, benchmark, personal, packed = stages.values()
    clean = set(range(200)) | set(range(300, 307))
    assert ids(toxicity) == clean
    assert ids(duplicates) == clean - {300, 301}
    assert ids(benchmark) == ids(personal) == clean - {300, 301, 302}
    assert personal.where("doc_id = 303").first().text.endswith("write to [EMAIL] soon")
    assert ids(packed) == ids(personal)


def test_documents_keep_their_own_columns(stages):
    for name, docs in list(stages.items())[:-1]:
        assert docs.schema.simpleString() == f"struct<{SCHEMA.replace(' long', ':bigint').replace(' string', ':string').replace(', ', ',')}>", name
        assert docs.where("score != 'mine' or overlap != 'own' or copy != 'kept'").count() == 0, name
