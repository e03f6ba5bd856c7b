"""Recovery, compaction and closing runs are idempotent."""

import json

import pytest

from tarmac.jobs.lake import compact_json
from tarmac.jobs.manifests import close_runs
from tarmac.sources.store import Store
from tarmac.tables import RAW_ENVELOPES

pytestmark = pytest.mark.side_by_side


def test_compaction_fails_on_malformed_json(spark, tmp_path):
    # Synthetic JSON, deliberately truncated.
    (tmp_path / "object.json").write_text('{"raw_key": "raw/da')
    store = Store.temporary(spark)
    with pytest.raises(Exception, match="object.json"):
        compact_json(store, str(tmp_path))
    assert store.snapshot().is_empty(RAW_ENVELOPES)
