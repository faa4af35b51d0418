"""Published tables change together, and a stopped run changes nothing."""

import os
import tempfile

import pytest

from scholarframe.sources.releases import NoReleaseError, current_release, publish, read_published


def test_readers_see_whole_releases_only(spark):
    place = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def tables(n, stop=False):
        yield "small", spark.range(n)
        if stop:
            raise RuntimeError("stopped")
        yield "large", spark.range(10 * n).selectExpr("id", "id % 3 AS part")

    def seen():
        return [read_published(spark, place, name).count() for name in ("small", "large")]

    with pytest.raises(NoReleaseError):
        read_published(spark, place, "small")
    assert publish(spark, place, tables(1), {"large": ["part"]}) == 1
    assert seen() == [1, 10]
    before = read_published(spark, place, "large")
    for _ in range(2):  # a run may stop again and again
        with pytest.raises(RuntimeError):
            publish(spark, place, tables(5, stop=True))
        assert seen() == [1, 10]
    for n in (2, 3):
        assert publish(spark, place, tables(n)) == current_release(spark, place) == n
        assert seen() == [n, 10 * n]
        if n == 2:
            assert before.count() == 10  # a reader that began on the old release can end
    assert sorted(name for name in os.listdir(place) if not name.startswith((".", "_"))) == ["a", "b"]
