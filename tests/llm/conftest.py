from __future__ import annotations

import pytest

from tidemill.plans.sizing import MAX_BROADCAST_BYTES
from tidemill.session import using_settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    with using_settings(
        spark, {MAX_BROADCAST_BYTES: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
