"""Shared helpers: exact ratios, exact percentiles, consecutive numbering, approximate queries
and builder laws, each against a brute-force version on rows the test builds."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import duck
from waybill import jobs
from waybill.functions.exprs import rounded_ratio
from waybill.functions.numbering import consecutive_ids


def test_rounded_ratio_halves_go_away_from_zero(spark):
    rows = [(1, 8, 2), (-1, 8, 2), (5, 2, 0), (-5, 2, 0), (1, 3, 4), (2, 3, 4), (7, 0, 2),
            (None, 3, 1), (10**20 + 5, 10, 0)]
    df = spark.createDataFrame(
        [(i, None if a is None else Decimal(a), Decimal(b), d) for i, (a, b, d) in enumerate(rows)],
        "i int, a decimal(38,0), b decimal(38,0), d int")
    for i, (a, b, d) in enumerate(rows):
        got = df.where(F.col("i") == i) \
            .select(rounded_ratio("a", "b", d, precision=38).alias("r")).first()["r"]
        if a is None or b == 0:
            assert got is None
        else:
            q = Decimal(a) / Decimal(b)
            want = q.quantize(Decimal(1).scaleb(-d), rounding="ROUND_HALF_UP")
            assert got == want, (a, b, d, got, want)


def _interp(values, p):
    v = sorted(values)
    pos = Decimal(str(p)) * (len(v) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + float(pos - lo) * (v[hi] - v[lo])


def test_consecutive_ids_number_densely_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    out = consecutive_ids(df, ["k"], "n", start=101).collect()
    ordered = sorted(out, key=lambda r: r.k)
    assert [r.n for r in ordered] == list(range(101, 101 + 5000))


def test_approx_distinct_customers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.region, r.month): r for r in jobs.approx_distinct_customers(spark, folder).collect()}
    _, exact = duck(folder, """
        SELECT f.region, CAST(date_trunc('month', p.shipped_at) AS DATE) AS month,
               count(DISTINCT (p.shipment_id, p.shipped_at)), count(DISTINCT p.customer_key)
        FROM fact_shipment p JOIN dim_facility f ON p.origin_facility_key = f.facility_key
        WHERE p.customer_key IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(exact)
    for region, month, parcels, customers in exact:
        r = got[(region, month)]
        assert r.parcels == parcels
        assert abs(r.approx_customers - customers) <= 0.05 * customers


def test_approx_top_lanes_within_allowance(spark):
    folder = data_dir("odd")
    got = jobs.approx_top_lanes(spark, folder).collect()
    _, exact = duck(folder, """
        SELECT origin_facility_key, dest_facility_key, count(*) FROM
        (SELECT DISTINCT shipment_id, shipped_at, origin_facility_key, dest_facility_key
         FROM fact_shipment) GROUP BY ALL ORDER BY 3 DESC""")
    n = sum(c for _, _, c in exact)
    counts = {(o, d): c for o, d, c in exact}
    kth = exact[19][2]
    assert len(got) <= 20
    for r in got:
        assert abs(r.approx_parcels - counts[(r.origin_facility_key, r.dest_facility_key)]) \
            <= 0.001 * n
        assert counts[(r.origin_facility_key, r.dest_facility_key)] >= kth - 0.002 * n
    reported = {(r.origin_facility_key, r.dest_facility_key) for r in got}
    for lane, c in counts.items():
        if c > kth + 0.002 * n:
            assert lane in reported


def _within_sigmas(count, n, p, k=5):
    return abs(count - n * p) <= k * math.sqrt(n * p * (1 - p)) + 1


def test_approx_dwell_quantiles_rank_error_within_one_percent(spark):
    import bisect

    folder = data_dir("sf0.01")
    got = {r.facility_key: r for r in jobs.approx_dwell_quantiles(spark, folder).collect()}
    _, gaps = duck(folder, """
        WITH s AS (SELECT DISTINCT * FROM fact_scan_event),
        g AS (SELECT facility_key,
                     (epoch_us(lead(scanned_at) OVER (PARTITION BY shipment_id
                        ORDER BY scan_sequence, scanned_at, scan_id)) - epoch_us(scanned_at))
                     / 3600000000.0 AS h FROM s)
        SELECT facility_key, list(h ORDER BY h) FROM g
        WHERE h IS NOT NULL AND facility_key IS NOT NULL GROUP BY facility_key""")
    assert set(got) == {k for k, _ in gaps}
    for key, values in gaps:
        r = got[key]
        n = len(values)
        assert r.gaps == n
        for q, p in ((r.approx_median_hours, 0.5), (r.approx_p95_hours, 0.95)):
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q) - 1
            assert lo <= hi, "not a value that occurs"
            target = p * (n - 1)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) \
                <= 0.01 * n + 1
