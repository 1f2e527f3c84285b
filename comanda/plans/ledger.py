"""The decision log written by every job that applies requests to a table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from comanda.sources.folders import Folder
from comanda.transforms.requests import get_quarantined_requests


@dataclass(frozen=True)
class DecisionLog:
    """The persisted request decisions of one run."""

    decisions: DataFrame
    """All requests, each with its ``outcome``."""
    accepted: DataFrame
    """The accepted requests, which modify the table."""

    def outcomes(self, *columns: str) -> DataFrame:
        """Return each request's ID and outcome, plus ``columns``."""
        return self.decisions.select("request_id", "outcome", *columns)


def write_decisions(
    folder: Folder, evaluated_requests: DataFrame, *accepted_outcomes: str
) -> DecisionLog:
    """Write all evaluated requests to ``decisions``, and those not accepted to ``quarantine``.

    A job derives all its other outputs from the saved decisions, so they stay consistent even
    if the run is interrupted and resumed between two writes.
    """
    is_accepted = col("outcome").isin(*accepted_outcomes)
    body_override = (
        {"body": when(~is_accepted, col("body"))}
        if "body" in evaluated_requests.columns
        else {}
    )
    decisions = (folder / "decisions").save(
        evaluated_requests.withColumns(body_override)
    )
    (folder / "quarantine").save(get_quarantined_requests(decisions, is_accepted))
    return DecisionLog(decisions, decisions.filter(is_accepted))
