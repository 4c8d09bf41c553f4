"""Streaming scoring of price requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from forecourt.models.price_model import RequestScorer
from forecourt.operators import price_requests
from forecourt.operators.repeats import deduplicate_by_key
from forecourt.session import spill
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import start

LIVE_SCORES = "live_scored_requests"


def score_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    scorer: RequestScorer,
    options: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Score deduplicated requests with the batch scoring logic and append to ``LIVE_SCORES``."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        validated = spill(
            price_requests.validate(batch_df, options, scorer.features.as_of_year)
        )
        warehouse.quarantine(LIVE_SCORES).append(validated.where(~col("valid")), label)
        warehouse.table(LIVE_SCORES).append(scorer.score(validated), label)

    return start(
        deduplicate_by_key(requests, ["request_id"]),
        write_batch,
        warehouse,
        LIVE_SCORES,
        every,
    )
