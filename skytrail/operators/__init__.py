"""``DataFrame -> DataFrame`` steps. They never collect, take their column
names and thresholds as parameters, and the stateless ones work on batch and
streaming DataFrames alike."""

from skytrail.operators.arrivals import late_arrivals
from skytrail.operators.cleaning import (
    clean_observations,
    dedup_observations,
    drop_incomplete,
    filter_airborne,
    filter_bbox,
    is_airborne,
    is_complete,
)
from skytrail.operators.counts import (
    country_speed,
    country_traffic,
    discard_audit,
    discard_causes,
    filter_groups,
    latest_bronze,
    latest_silver,
    preview,
    row_count,
    top_n,
)
from skytrail.operators.pruning import top_candidates
from skytrail.operators.shaping import (
    explode_states,
    flatten_struct,
    messages_to_observations,
    project_state,
    select_columns,
    snapshots_to_observations,
)

__all__ = [
    "clean_observations",
    "country_speed",
    "country_traffic",
    "dedup_observations",
    "discard_audit",
    "discard_causes",
    "drop_incomplete",
    "explode_states",
    "filter_airborne",
    "filter_bbox",
    "filter_groups",
    "flatten_struct",
    "is_airborne",
    "is_complete",
    "late_arrivals",
    "latest_bronze",
    "latest_silver",
    "messages_to_observations",
    "preview",
    "project_state",
    "row_count",
    "select_columns",
    "snapshots_to_observations",
    "top_candidates",
    "top_n",
]
