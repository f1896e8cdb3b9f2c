"""The daily batch runner writes what it can and fails the run unless every report is ok."""

from __future__ import annotations

import os
import uuid

from cartera.__main__ import main


def test_batch_runner_exit_status(spark, small_dir, scratch):
    out = os.path.join(scratch, "cli-" + uuid.uuid4().hex)
    # No sale closes in December 2026, so the month-filtered statement is empty.
    assert main(["--tables", small_dir, "--as-of", "2026-12-20", "--output", out]) == 1
    written = sorted(os.listdir(os.path.join(out, "as_of=2026-12-20")))
    assert written == ["cobranza_vencida", "cobranza_vencida_trimestre"]
    # In a month with closed sales every report is written and the run succeeds.
    assert main(["--tables", small_dir, "--as-of", "2026-11-20", "--output", out]) == 0
