"""Asking the ride services for quotes of the upcoming requests, up to a table of quotes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.operators import requests as req
from farelab.operators.fetch import fetch_quotes
from farelab.operators.responses import QUOTE_COLUMNS, is_whole_answer, quotes_from_answers, with_items
from farelab.plans.responses import DEFAULT_AS_OF, valid_requests
from farelab.sources.catalog import register_external_table, table_name
from farelab.sources.files import write_csv
from farelab.sources.workspace import dataset_tag, fresh_dir, glob_paths, run_id
from farelab.streaming.ingest import load_quote_history

#: Columns of the table that a collection ends in.
COLLECTED_COLUMNS = ["provider", "request_id", "product", "low_cost", "high_cost", "duration", "distance", "currentdate"]


def written_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """The finished output under `folder`, written by `write(path)` only if there is none.

    An interrupted attempt leaves no `_SUCCESS`, so it is never read.
    """
    done = glob_paths(spark, f"{folder}/*/_SUCCESS")
    if not done:
        write(f"{folder}/{run_id()}")
        done = glob_paths(spark, f"{folder}/*/_SUCCESS")
    return done[0].rsplit("/", 1)[0]


def fetch_upcoming_quotes(
    spark: SparkSession,
    data_dir: str,
    fetch: Callable[[str, dict], tuple[int, str | None]],
    as_of=DEFAULT_AS_OF,
    providers=None,
    attempts: int = 4,
    min_interval: float | None = None,
    refresh: Callable[[str], None] | None = None,
    context: DataFrame | None = None,
    folder: str | None = None,
    keep_items: bool = False,
) -> DataFrame:
    """Call the services for every request still ahead of `as_of`.

    Requests are routed to the chosen services; `context`, keyed by
    (request_id, provider), adds per-call columns handed to `fetch`. The
    answers and failures are written once and read back, so using the result
    twice never calls the services twice. They go to a fresh folder, or to
    `folder`; if that has them already, no service is called. `keep_items`
    writes the lists of quotes beside the answers, for callers that need them
    more than once.
    """
    folder = folder or fresh_dir(spark, data_dir, "fetched-quotes")

    def call(path: str) -> None:
        upcoming = valid_requests(spark, data_dir).where(req.is_upcoming(as_of))
        routed = req.route_requests(upcoming, providers, keep=tuple(req.COORDINATES))
        extra: tuple[str, ...] = ()
        if context is not None:
            routed = routed.join(context, ["request_id", "provider"], "left")
            extra = tuple(c for c in context.columns if c not in ("request_id", "provider"))
        answers = fetch_quotes(routed, fetch, attempts, min_interval, refresh, extra, is_whole_answer)
        (with_items(answers) if keep_items else answers).write.parquet(path)

    return spark.read.parquet(written_once(spark, folder, call))


def collect_quotes_to_table(
    spark: SparkSession,
    data_dir: str,
    fetch: Callable[[str, dict], tuple[int, str | None]],
    as_of=DEFAULT_AS_OF,
    root: str | None = None,
    **calls,
) -> DataFrame:
    """One whole collection: call the services, write their quotes to files, and load these into a table.

    Each service's quotes go to comma-separated files with a header line, in
    one folder per collection date, which are then loaded into a named table,
    each once. Requests without an answer stand in `<table>_unanswered` with
    their last status. `root` keeps everything; a collection that was
    interrupted goes on from its finished steps if it is given the same root,
    and one that is finished adds nothing. `calls` goes to
    `fetch_upcoming_quotes`.
    """
    root = root or fresh_dir(spark, data_dir, "quote-collections")
    answers = fetch_upcoming_quotes(spark, data_dir, fetch, as_of, folder=f"{root}/answers", keep_items=True, **calls)
    valid = valid_requests(spark, data_dir)
    inboxes = {}
    for provider in req.chosen_providers(calls.get("providers")):
        quotes = quotes_from_answers(answers, valid, as_of, provider)
        rows = quotes.select(
            "request_id", *QUOTE_COLUMNS[provider], "currentdate", F.to_date("currentdate").alias("collection_date")
        )
        inboxes[provider] = written_once(
            spark, f"{root}/files/{provider}", lambda path, rows=rows: write_csv(rows, path, ["collection_date"])
        )
    name = table_name("collected_quotes", dataset_tag(data_dir))
    unanswered = with_items(answers).where("items is null").select(
        "request_id", "provider", "attempts", F.col("status").alias("last_status"), "error"
    )
    kept = written_once(spark, f"{root}/unanswered", unanswered.write.parquet)
    register_external_table(spark, f"{name}_unanswered", kept)
    return load_quote_history(spark, inboxes, f"{root}/table", name).select(*COLLECTED_COLUMNS)
