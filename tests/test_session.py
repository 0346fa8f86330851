"""Tables in the shared work folder: what stays and what goes."""

from __future__ import annotations

import os

from farebox import session


def test_only_the_result_stays(spark):
    folders = []

    @session.keeps_result_only("inner")
    def doubled(df):
        step = session.stored(df.selectExpr("id * 2 AS id"), "step")
        folders.append(step.inputFiles()[0])
        return step.where("id > 2")

    @session.keeps_result_only("outer")
    def summed(df):
        inner = doubled(df)
        folders.append(inner.inputFiles()[0])
        assert not os.path.exists(folders[0].removeprefix("file://")) and inner.count() == 3
        return inner.groupBy().sum("id")

    kept = session.stored(spark.range(5), "kept")
    assert summed(kept).first()[0] == 18
    assert not any(os.path.exists(f.removeprefix("file://")) for f in folders)
    assert kept.count() == 5
    assert spark.conf.get(session.SHUFFLE_CLEANUP) == "false"
