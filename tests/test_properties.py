"""Properties of the keyed merges over generated event batches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from furrow import feeds
from furrow.operators.envelope import conform_feed
from furrow.operators.merge import apply_cdc, reduce_changes

from .test_merges import field_event, raw_fields

TYPES = ["FieldAdded", "FieldUpdated", "FieldDeleted"]

events = st.lists(
    st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.sampled_from(TYPES), st.integers(0, 40), st.integers(0, 3)),
    min_size=1,
    max_size=25,
)


def _rows(spec, distinct_times: bool):
    rows = []
    for i, (key, kind, minute, file_no) in enumerate(spec):
        minute = i if distinct_times else minute
        when = f"2024-01-01T00:{minute:02d}:00Z"
        path = f"field/year=2024/month=01/day=01/field+0+{file_no}.avro"
        rows.append(field_event(f"e{i:03d}", key, kind, when, path=path, name=f"n{i}"))
    return rows


def _state(df):
    return sorted(map(tuple, df.collect()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=events, cut=st.integers(1, 24))
def test_split_does_not_matter_with_distinct_times(spark, spec, cut):
    rows = _rows(spec, distinct_times=True)
    whole = reduce_changes(conform_feed(raw_fields(spark, rows), feeds.FIELDS), feeds.FIELDS)
    first, second = rows[:cut], rows[cut:]
    state = apply_cdc(None, conform_feed(raw_fields(spark, first), feeds.FIELDS), feeds.FIELDS) if first else None
    if second:
        state = apply_cdc(state, conform_feed(raw_fields(spark, second), feeds.FIELDS), feeds.FIELDS)
    assert _state(whole) == _state(state)
