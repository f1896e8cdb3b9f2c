"""Session helpers: local core counts and default storage locations."""

from __future__ import annotations

import os

from cartera.session import _local_cores, checkpoint_dir, location_tag, output_root, state_root


def test_local_cores():
    assert [_local_cores(m) for m in ("local", "local[4]", "local[8,2]", "yarn", "spark://h:7077")] == [
        1, 4, 8, None, None,
    ]
    assert _local_cores("local[*]") == (os.cpu_count() or 1)


def test_output_and_state_roots(spark, scratch):
    saved = spark.conf.get("cartera.output.dir", None)
    try:
        spark.conf.set("cartera.output.dir", f"{scratch}/outputs/")
        assert output_root(spark) == f"{scratch}/outputs"
    finally:
        if saved is None:
            spark.conf.unset("cartera.output.dir")
        else:
            spark.conf.set("cartera.output.dir", saved)
    assert output_root(spark).endswith("/cartera")
    assert checkpoint_dir(spark)
    assert state_root(spark).startswith(checkpoint_dir(spark).rstrip("/"))


def test_location_tag_is_stable_and_distinct():
    assert location_tag("/a/sf0.01") == location_tag("/a/sf0.01")
    assert location_tag("/a/sf0.01") != location_tag("/a/sf0.1")
