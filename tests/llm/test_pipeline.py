import os
import shutil

import pytest

import corpus_pipeline
from fxledger.sources.tables import read_table


@pytest.fixture(scope="module")
def stages(spark, small_root, tmp_path_factory):
    """What each stage keeps of the smallest documents table."""
    docs, kept = read_table(spark, small_root, "documents"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        folder = str(tmp_path_factory.mktemp("stages") / str(number))
        stage(spark, docs, small_root).write.parquet(folder)
        kept.append((docs, spark.read.parquet(folder)))
        docs = kept[-1][1]
    return kept


def test_stages_return_documents(stages):
    assert all(after.columns == before.columns and after.count() for before, after in stages)


def test_only_the_mix_repeats_documents(stages):
    ids = [[r.doc_id for r in after.select("doc_id").collect()] for _, after in stages]
    assert all(len(set(i)) == len(i) for i in ids[:-1])
    assert all(set(later) <= set(earlier) for earlier, later in zip(ids, ids[1:]))
    assert len(ids[-1]) > len(set(ids[-1]))


def test_run_agrees_with_the_stages(spark, small_root, stages):
    mixed = corpus_pipeline.run(spark, small_root)
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(map(tuple, stages[-1][1].collect()), key=repr)


def test_empty_documents(spark, small_root, tmp_path):
    for table in ("documents", "benchmark"):
        source = os.path.join(small_root, f"{table}.parquet")
        if table == "documents":
            read_table(spark, small_root, table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
        else:
            shutil.copy(source, tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
