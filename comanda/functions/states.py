"""Column expressions for normalizing order states and account roles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from comanda.functions.rules import map_value
from comanda.functions.text import first_non_empty
from comanda.vocabulary import (
    CUSTOMER,
    DASHBOARD_STATE_MAP,
    LEGACY_TO_LIVE_STAGE,
    STAGES,
    SYSTEM_RETRY,
)


def dashboard_state(state: Column) -> Column:
    """Map a stored state to its dashboard name. Unmapped states pass through unchanged."""
    return coalesce(map_value(state, DASHBOARD_STATE_MAP), state)


def stage_number(state: Column) -> Column:
    """Return the 0-based lifecycle index of a live or legacy state, or null if it isn't a stage."""
    stage_indexes = {stage: index for index, stage in enumerate(STAGES)}
    stage_indexes.update(
        {legacy: stage_indexes[live] for legacy, live in LEGACY_TO_LIVE_STAGE.items()}
    )
    return map_value(state, stage_indexes)


def is_retry_marker() -> Column:
    """Check whether a history row records only a retry rather than a state transition."""
    return col("empleado").eqNullSafe(SYSTEM_RETRY)


def account_role() -> Column:
    """Return the role of a user or token row. Legacy rows use another column name or omit it."""
    return first_non_empty("rol", "role", lit(CUSTOMER))
