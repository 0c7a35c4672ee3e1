"""Jobs that number rows, on input whose files are split differently each time they are read."""

from __future__ import annotations

import pytest

from cellwatch.llm import near_duplicates, storage, warc
from tests.llm.conftest import prose

SPLITS = "spark.sql.files.minPartitionNum"
OPEN_COST = "spark.sql.files.openCostInBytes"


@pytest.fixture
def shifting(spark, monkeypatch):
    """Each table stored changes how files are dealt to tasks, as a change of executors does."""
    made, run_folder = [], storage.run_folder

    def shifted(session, name):
        made.append(name)
        session.conf.set(SPLITS, str(1 + 3 * len(made) % 7))
        return run_folder(session, name)

    cost = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, "0")
    monkeypatch.setattr(storage, "run_folder", shifted)
    yield
    spark.conf.set(OPEN_COST, cost)
    spark.conf.unset(SPLITS)


def _table(spark, folder, rows, kind):
    path = str(folder / "table")
    spark.createDataFrame(rows, kind).repartition(12).write.parquet(path)
    return spark.read.parquet(path)


def test_near_duplicates_are_compared_by_their_own_texts(spark, tmp_path, shifting):
    near = [(k, f"{prose(k // 2, 100)} end{k}") for k in range(80)]
    documents = _table(spark, tmp_path, near, "doc_id long, text string")
    grouped = near_duplicates.group_near_duplicates(documents).collect()
    assert {r.doc_id: r.component_id for r in grouped} == {k: k - k % 2 for k in range(80)}
    assert sorted(map(tuple, near_duplicates.drop_near_duplicates(documents).collect())) == near[::2]


def test_one_page_of_equal_ones_is_stored(spark, tmp_path, shifting):
    pages = _table(spark, tmp_path, [(k, "u", prose(k // 4, 30)) for k in range(80)], "page_id long, url string, html string")
    found = warc.archive_round_trip(pages).collect()
    assert {r.page_id: r.refers_to for r in found} == {k: k - k % 4 if k % 4 else None for k in range(80)}
