"""What corpus operators leave in the shared folder."""

from __future__ import annotations

import os

import pytest

from harrow.llm import linedup, mixing
from harrow.llm.common import passing, settled, stored
from harrow.session import shared_root


def tables(spark) -> set[str]:
    folder = f"{shared_root(spark).removeprefix('file:')}/harrow"
    return set(os.listdir(folder)) if os.path.exists(folder) else set()


@pytest.fixture
def docs(spark):
    line = " ".join(f"w{i}" for i in range(100))
    return spark.createDataFrame([(i, f"{line} end{i}\nown {i} line") for i in range(6)], "doc_id bigint, text string")


def test_repeated_lines_leave_only_their_result(spark, docs):
    before = tables(spark)
    assert [r.removed_lines for r in linedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [0, 1, 1, 1, 1, 1]
    assert len(tables(spark) - before) == 1


def test_mixing_leaves_only_its_result(spark, docs):
    before = tables(spark)
    labels = spark.createDataFrame([(0, "good"), (1, "junk")], "doc_id bigint, domain string")
    assert mixing.mix(docs, labels, mixing.TRAINING_MIX).count() == 6
    assert len(tables(spark) - before) == 1


def test_results_within_a_result_are_removed_with_its_steps(spark):
    before = tables(spark)
    inner = lambda: settled(lambda: stored(spark.range(3), "first"), "second")
    assert settled(lambda: inner().union(inner()), "third").count() == 6
    assert len(tables(spark) - before) == 1


def test_steps_are_removed_when_one_fails(spark):
    before = tables(spark)
    with pytest.raises(ZeroDivisionError), passing():
        stored(spark.range(3), "first")
        1 / 0
    assert tables(spark) == before
