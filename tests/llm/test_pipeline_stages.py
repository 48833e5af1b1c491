"""Every stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from touchline.llm import secrets

NAMES = ["_id", "_removed", "_copies", "_copy", "row", "copy", "copies", "removed_lines", "component_id", "a.b"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{n}` string" for n in NAMES)


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t), *NAMES) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, int(i % 4 != 0), int(i % 9 == 5)) for i in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def text(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


ODD = [(i, text(60, i)) for i in range(40)] + [(50, text(60, 3)), (51, None), (52, ""), (None, text(60, 99)), (7, text(60, 7)),
                                               (60, text(60, 60) + ' password = "abcdefghijkl012"'), (61, text(40_000, 61))]


def test_stages_keep_columns_and_decide(spark, labelled):
    docs = table(spark, ODD)
    got = {name: stage(spark, docs, labelled) for name, stage in corpus_pipeline.STAGES[:-1]}
    rows = {name: df.collect() for name, df in got.items()}
    assert all(df.columns == docs.columns for df in got.values())
    assert all([r[n] for n in NAMES] == NAMES for own in rows.values() for r in own)
    ids = {name: sorted((r.doc_id for r in own), key=str) for name, own in rows.items()}
    good = sorted([*range(40), 7, 50, 60, 61], key=str)
    assert ids["quality rules"] == good
    assert ids["near duplicates"] == sorted([*range(40), 7, 51, 60, 61], key=str)
    assert len(ids["secrets"]) == len(ODD) and ids["secrets"].count(None) == 1
    masked = {r.doc_id: r for r in rows["secrets"]}
    assert masked[60].text.endswith(secrets.MASK) or secrets.MASK in masked[60].text
    assert masked[60].n_chars == len(masked[60].text) and masked[51].text is None
    assert None not in ids["mixing"] and ids["mixing"].count(7) % 2 == 0
    pieces = corpus_pipeline.pack(spark, docs, labelled)
    assert pieces.select("doc_id").distinct().count() == len({i for i, _ in ODD})


def test_stages_on_an_empty_table(spark, labelled):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), labelled).count() == 0
