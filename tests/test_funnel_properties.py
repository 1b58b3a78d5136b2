"""Randomised ad-log lines: the funnel against a direct count, and its invariants."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adpulse.operators import funnel as fn
from adpulse.sources.adlog import INT_FIELDS, TEXT_FIELDS, parse_ad_log

INT_VALUE = st.sampled_from(["0", "1", "2", "3", "4", " 2", "x", "", "99999999999"])
TEXT_VALUE = st.sampled_from(["A", "a", " A", "", "Nine Wells"])


@st.composite
def log_line(draw):
    n = draw(st.sampled_from([20, 43, 44, 45]))
    parts = [""] * n
    for pos in INT_FIELDS:
        if pos < n:
            parts[pos] = draw(INT_VALUE)
    for pos in TEXT_FIELDS:
        if pos < n:
            parts[pos] = draw(TEXT_VALUE)
    return ",".join(parts)


def _brute_force(lines):
    """Funnel per (province, city) counted line by line in plain Python."""
    out = {}
    for line in lines:
        parts = line.split(",")
        if len(parts) < 43:
            continue
        try:
            v = {name: int(parts[pos].strip()) for pos, name in INT_FIELDS.items()}
        except ValueError:
            continue
        if any(not -2**31 <= x < 2**31 for x in v.values()):
            continue
        key = (parts[24], parts[25])
        eff, bill = v["is_effective"] == 1, v["is_billing"] == 1
        won = eff and bill and v["is_win"] == 1
        flags = [
            v["request_mode"] == 1 and v["process_node"] >= 1,
            v["request_mode"] == 1 and v["process_node"] >= 2,
            v["request_mode"] == 1 and v["process_node"] >= 3,
            eff and bill and v["is_bid"] == 1,
            won and v["ad_order_id"] != 0,
            v["request_mode"] == 2 and eff,
            v["request_mode"] == 3 and eff,
            won, won,
        ]
        acc = out.setdefault(key, [0] * 9)
        for i, f in enumerate(flags):
            acc[i] += int(f)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(log_line(), min_size=1, max_size=40))
def test_region_funnel_matches_direct_count(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    report = fn.region_funnel(parse_ad_log(df).valid).collect()
    got = {(r.province, r.city): [r[m] for m in fn.FUNNEL_MEASURES] for r in report}
    assert got == _brute_force(lines)
    for counts in got.values():
        original, valid, ad_req, bids, wins, _, _, cost, charge = counts
        assert original >= valid >= ad_req
        assert wins <= cost == charge
