from farelab.operators.fetch import fetch_quotes

ROUTED = "request_id bigint, provider string, start_latitude float, start_longitude float, end_latitude float, end_longitude float"


def _stub(fail_times):
    """A made-up service: request k fails fail_times[k] times (500), then answers."""
    calls = {}

    def fetch(provider, params):
        key = (provider, round(params["start_latitude"]))
        calls[key] = calls.get(key, 0) + 1
        if calls[key] <= fail_times.get(key[1], 0):
            return 500, '{"error":"unavailable"}'
        return 200, '{"prices":[]}'

    return fetch


def test_retries_keep_failures_as_rows(spark):
    routed = spark.createDataFrame(
        [(1, "uber", 1.0, 0.0, 0.0, 0.0), (2, "uber", 2.0, 0.0, 0.0, 0.0), (3, "uber", 3.0, 0.0, 0.0, 0.0)],
        ROUTED,
    ).coalesce(1)
    out = {r["request_id"]: r for r in fetch_quotes(routed, _stub({1: 3, 2: 4})).collect()}
    assert (out[1]["attempts"], out[1]["status"]) == (4, 200)
    assert (out[2]["attempts"], out[2]["status"]) == (4, 500)
    assert (out[3]["attempts"], out[3]["status"]) == (1, 200)


def test_unauthorized_refreshes_token(spark):
    state = {"token": "old"}

    def fetch(provider, params):
        return (200, "{}") if state["token"] == "new" else (401, None)

    def refresh(provider):
        state["token"] = "new"

    routed = spark.createDataFrame([(1, "lyft", 1.0, 0.0, 0.0, 0.0)], ROUTED).coalesce(1)
    row = fetch_quotes(routed, fetch, refresh=refresh).first()
    assert (row["attempts"], row["status"]) == (2, 200)
