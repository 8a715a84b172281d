"""Asking the ride services for quotes, spread over the cluster.

`fetch(provider, params)` is a caller-supplied function returning
`(status, body)` for one request; it wraps the service's HTTP client and
credentials. It runs inside `mapInPandas`, so calls are spread over tasks
and never go through the driver. Each request gets up to `attempts` calls:
a non-200 status, an unreadable answer or an exception is retried, a 401
first calls `refresh(provider)` (a new token) when given.

`min_interval` is the least mean time between two calls of the whole job, in
seconds. The requests are dealt to a fixed number of lanes, one task each, and
a lane calls once in `lanes * min_interval`, so the cluster never makes more
calls than the services allow, however many tasks run at once.

Every routed request yields exactly one output row, answered or not, so
failures are data to inspect rather than a failed job. Because a retried
task would call the services again, callers should write the result once
(e.g. with `materialize`) before using it more than once.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

PARAM_COLUMNS = ["start_latitude", "start_longitude", "end_latitude", "end_longitude"]

RESULT_SCHEMA = (
    "request_id bigint, provider string, attempts int, status int, body string, error string"
)


def fetch_quotes(
    routed: DataFrame,
    fetch: Callable[[str, dict], tuple[int, str | None]],
    attempts: int = 4,
    min_interval: float | None = None,
    refresh: Callable[[str], None] | None = None,
    context: tuple[str, ...] = (),
    readable: Callable[[str, str | None], bool] | None = None,
    lanes: int = 8,
) -> DataFrame:
    """One row per routed request: attempts used, last status, body and error.

    `readable(provider, body)` tells whether the body of a 200 is a whole
    answer; without it every 200 is one.

    `params` holds request_id, the four coordinates and any `context`
    columns of `routed` (for example an idempotency key).
    """
    passed = ["request_id", *PARAM_COLUMNS, *context]
    interval = (min_interval or 0) * lanes

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_call = [0.0]

        def paced_call(provider: str, params: dict):
            if interval:
                wait = last_call[0] + interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
            last_call[0] = time.monotonic()
            return fetch(provider, params)

        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                params = {c: getattr(row, c) for c in passed}
                status, body, error, used = None, None, None, 0
                for used in range(1, attempts + 1):
                    try:
                        status, body = paced_call(row.provider, params)
                        error = None
                    except Exception as err:  # a failed call is recorded and retried
                        status, body, error = None, None, f"{type(err).__name__}: {err}"
                        continue
                    if status == 200 and (readable is None or readable(row.provider, body)):
                        break
                    if status == 401 and refresh is not None:
                        refresh(row.provider)
                out.append((row.request_id, row.provider, used, status, body, error))
            yield pd.DataFrame(
                out, columns=["request_id", "provider", "attempts", "status", "body", "error"]
            ).astype({"attempts": "int32", "status": "Int32"})

    asked = routed.select("request_id", "provider", *PARAM_COLUMNS, *context)
    if interval:
        asked = asked.repartition(lanes)
    return asked.mapInPandas(call_all, RESULT_SCHEMA)
