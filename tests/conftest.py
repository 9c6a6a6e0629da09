"""The Spark session that all tests share."""

from __future__ import annotations

import tempfile

import pytest

from clientele.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clientele-test-"))
    yield session
    session.stop()
