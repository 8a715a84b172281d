from farelab.operators import quotes as ops

UBER = (
    "request_id bigint, localizeddisplayname string, highestimate float, lowestimate float, "
    "minimumfare float, duration int, displayname string, productid string, surge_multiplier float, "
    "currencycode string, distance float, currentdate string, src_file string"
)


def _uber(spark, rows):
    """Landed Uber quote rows, made up for the tests."""
    full = [
        (rid, name, hi, lo, 8.0, 600, name, "p-" + name, 1.0, "USD", 2.5, "2016-04-19 10:00:00", "uber/2016-04-19/q.csv")
        for rid, name, lo, hi in rows
    ]
    return spark.createDataFrame(full, UBER)


def test_product_rule_binds_and_tighter_than_or(spark):
    raw = _uber(spark, [(1, "UberBLACK", 0.0, 20.0), (2, "uberX", 0.0, 9.0), (3, "uberXL", 10.0, 12.0),
                        (4, "uberX", 7.0, 9.0), (5, "uberx", 7.0, 9.0), (None, "UberBLACK", 15.0, 20.0)])
    scanned = ops.scan_uber_quotes(raw)
    default = sorted((r["request_id"] or 0) for r in ops.uber_training_set(scanned).collect())
    strict = sorted((r["request_id"] or 0) for r in ops.uber_training_set(scanned, strict=True).collect())
    assert default == [0, 1, 4]
    assert strict == [0, 4]


def test_cheapest_breaks_ties_by_provider_then_product(spark):
    offers = spark.createDataFrame(
        [(1, "uber", "uberX", 10.0), (1, "lyft", "Lyft", 10.0), (1, "lyft", "Lyft Line", 10.0),
         (1, "uber", "UberBLACK", None), (2, "uber", "uberX", 5.0), (None, "uber", "uberX", 1.0)],
        "request_id bigint, provider string, product string, cost double",
    )
    out = {r["request_id"]: r for r in ops.cheapest_quote_per_request(offers).collect()}
    assert set(out) == {1, 2}
    assert (out[1]["provider"], out[1]["product"], out[1]["offers"]) == ("lyft", "Lyft", 3)


def test_copies_are_counted_exactly(spark):
    raw = _uber(spark, [(1, "uberX", 7.0, 9.0), (1, "uberX", 7.0, 9.0), (1, "uberX ", 7.0, 9.0)])
    out = sorted((r["displayname"], r["n_copies"]) for r in ops.dedup_uber_quotes(raw).collect())
    assert out == [("uberX", 2), ("uberX ", 1)]
