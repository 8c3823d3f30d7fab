"""Streams fed file by file and restarted give the batch results."""

from __future__ import annotations

import pytest

from clinlake.plans.replay import STOP_AFTER, stream_restart_equivalence
from tests.conftest import duck_for

FILES_SQL = """
SELECT 'scoring' AS stream, request_id AS record_id, coalesce(file_no, (SELECT max(file_no) + 1 FROM scoring_landings)) AS file_no
FROM scoring_requests LEFT JOIN scoring_landings USING (request_id)
"""


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_streams_equal_batch(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = stream_restart_equivalence(spark, source).collect()
    assert {r.stream for r in rows} == {"events", "scoring"}
    assert all(r.equals_batch for r in rows), [r for r in rows if not r.equals_batch][:5]
    assert all(r.after_restart == (r.file_no > STOP_AFTER) for r in rows) and {r.after_restart for r in rows} == {True, False}
    scoring = {(r.stream, r.record_id, r.file_no) for r in rows if r.stream == "scoring"}
    assert scoring == {tuple(r) for r in duck_for(source).execute(FILES_SQL).fetchall()}
