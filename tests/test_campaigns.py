"""Analyses of campaigns over time and across platforms, against direct computations on the landed test feeds."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlake.operators import campaigns, star
from adlake.operators.staging import unified_from_raw
from adlake.operators.timeseries import cpa_change_causes, silences
from adlake.plans import jobs
from adlake.sources.feeds import FEEDS, read_feeds
from tests.compare import assert_same_rows, close
from tests.conftest import data_root
from tests.fixtures import FACEBOOK_ROWS, GOOGLE_ROWS, TIKTOK_ROWS, feeds


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, base):
    return unified_from_raw(read_feeds(spark, base), keep=("loaded_at",)).collect()


def test_each_row_has_the_name_valid_on_its_day(spark, base, rows):
    history = defaultdict(list)
    for v in star.campaign_history(unified_from_raw(read_feeds(spark, base), keep=("loaded_at",))).collect():
        history[v.platform, v.campaign_id].append(v)
    want = []
    for r in rows:
        fits = [v for v in history[r.platform, r.campaign_id] if r.ad_date and v.valid_from <= r.ad_date and (v.valid_to is None or r.ad_date <= v.valid_to)]
        assert len(fits) < 2
        found = (fits[0].version, fits[0].campaign_name, fits[0].campaign_objective) if fits else (None, None, "Other")
        want.append((r.platform, r.ad_date, r.campaign_id, r.ad_group_id, r.campaign_name, *found, r.impressions, r.clicks, r.spend, r.conversions, r.conversion_value))
    got = jobs.fact_with_campaign_history(spark, base)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def ratio(a, b):
    return None if a is None or not b else a / b


def rollups_by_hand(rows) -> list[tuple]:
    latest = defaultdict(list)
    for r in rows:
        latest[r.platform, r.ad_date, r.campaign_id, r.ad_group_id].append(r)
    names = ("impressions", "clicks", "spend", "conversions", "conversion_value")
    groups = defaultdict(list)
    for (platform, day, campaign, _), versions in latest.items():
        last = [v for v in versions if v.loaded_at == max(v.loaded_at for v in versions)]
        values = [max((v[m] for v in last if v[m] is not None), default=None) for m in names]
        if day is not None:
            groups["day", platform, day, None].append(values)
        groups["campaign", platform, None, campaign].append(values)
    result = []
    for key, parts in groups.items():
        i, c, s, n, v = (total(column) for column in zip(*parts))
        result.append((*key, i, c, s, n, v, ratio(c, i), ratio(s, n), ratio(v, s)))
    return result


def test_live_rollups_count_each_row_in_its_latest_version(spark, base, rows, tmp_path):
    got = jobs.refresh_rollups_by_load(spark, base)
    assert_same_rows([tuple(r) for r in got.collect()], rollups_by_hand(rows), got.columns)
    # The same rows in other loads, one of them twice, end in the same rollups.
    cut = sorted(r.loaded_at for r in rows)[len(rows) // 2]
    for half in (F.col("loaded_at") < F.lit(cut), F.col("loaded_at") >= F.lit(cut), F.col("loaded_at") < F.lit(cut)):
        for f in FEEDS:
            read_feeds(spark, base)[f.platform].where(half).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{f.table}.parquet"))
        again = jobs.refresh_rollups_by_load(spark, str(tmp_path))
    assert_same_rows([tuple(r) for r in again.collect()], rollups_by_hand(rows), got.columns)


def test_changes_of_the_campaign_mart(spark, base, tmp_path):
    """Made-up loads: last month's rows, then a renamed campaign, a new one and one that stays."""
    later = dt.datetime(2024, 4, 2)
    renamed = (*FACEBOOK_ROWS[0][:2], "Zz Retarget", *FACEBOOK_ROWS[0][3:-1], later)
    new = (*GOOGLE_ROWS[0][:1], None, *GOOGLE_ROWS[0][2:-1], later)
    for f in FEEDS:
        own = feeds(spark, facebook=[*FACEBOOK_ROWS, renamed], google=[*GOOGLE_ROWS, new])[f.platform]
        own.coalesce(1).write.parquet(str(tmp_path / f"{f.table}.parquet"))
    for _ in range(2):
        got = {(r.platform, r.campaign_id): r for r in jobs.campaign_mart_changes(spark, str(tmp_path)).collect()}
        assert got.keys() == {("facebook", "f_1"), ("google", None)}
        changed, added = got["facebook", "f_1"], got["google", None]
        assert (changed.change, changed.old_name, changed.new_name, changed.old_spend, changed.new_spend) == ("changed", "Spring Brand Video", "Zz Retarget", 25.0, 50.0)
        assert (added.change, added.old_name, added.new_conversions, added.old_spend) == ("added", None, 10, None)


def test_silent_platforms(spark, tmp_path):
    """Made-up deliveries: exactly 36 hours is no silence, and tiktok never resumes."""
    start = dt.datetime(2024, 3, 1)
    hours = {"facebook": [0, 36, 72.5, 72.5, 200], "google": [5, 20, 40, 60, 90, 120, 150, 180, 201], "tiktok": [10, 11]}
    sample = {"facebook": FACEBOOK_ROWS[0], "google": GOOGLE_ROWS[0], "tiktok": TIKTOK_ROWS[0]}
    made = {p: [(*sample[p][:-1], start + dt.timedelta(hours=h)) for h in own] for p, own in hours.items()}
    for f in FEEDS:
        feeds(spark, **made)[f.platform].coalesce(1).write.parquet(str(tmp_path / f"{f.table}.parquet"))
    at = lambda h: start + dt.timedelta(hours=h)
    want = {("facebook", at(36), at(72.5)), ("facebook", at(72.5), at(200)), ("tiktok", at(11), None)}
    for _ in range(2):  # a restart repeats no alert
        assert {tuple(r) for r in jobs.silent_platforms(spark, str(tmp_path)).collect()} == want
    assert silences(spark.createDataFrame([], "platform string, first timestamp_ntz, last timestamp_ntz")).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all(spark):
    """Invented names with up to a few edits, some of them very long."""
    draw = random.Random(3)
    names = {"short", "shore", "exactly10c", "exactly1Oc", "é" * 20, "é" * 19 + "e"}
    for size in (9, 10, 12, 19, 20, 21, 35, 60, 180):
        for _ in range(6):
            name = "".join(draw.choices("ab cde", k=size))
            names.add(name)
            for _ in range(5):
                other = list(name)
                for _ in range(draw.randint(1, size // 10 + 1)):
                    at = draw.randrange(len(other))
                    other[at : at + draw.randint(0, 1)] = draw.choices("abx", k=draw.randint(0, 2))
                names.add("".join(other))
    want = {(a, b, d) for a in names for b in names if a != b and abs(len(a) - len(b)) <= 20 and 10 * (d := edits(a, b)) <= max(len(a), len(b))}
    got = campaigns.similar_names(spark.createDataFrame([(n,) for n in names], "name string"))
    assert {tuple(r) for r in got.collect()} == want and len(want) > 100


def test_long_names_meet_once(spark):
    """Invented names of about 300 characters and few words, so that their pieces recur at many places."""
    draw = random.Random(4)
    names = {" ".join(draw.choices(["all", "men", "mobile", "uk"], k=70))[: draw.randint(270, 330)] for _ in range(30)} | {"mobile uk all men"}
    sized = spark.createDataFrame([(n, len(n)) for n in names], "name string, length int")
    assert campaigns.names_sharing_a_piece(sized).where("length(name) > 100").isEmpty()
    met = [(r.name, r.other) for r in campaigns.long_names_of_like_length(sized).collect()]
    want = {(a, b) for a in names for b in names if len(a) > 100 and 0 <= len(a) - len(b) <= len(a) // 10}
    assert len(met) == len(want) and set(met) == want


def test_matching_campaigns(spark):
    """Invented campaigns: the match ignores case and separators, and ties go to the smallest id."""
    name = lambda row, campaign, text: (row[0], campaign, text, *row[3:])
    made = feeds(
        spark,
        facebook=[name(FACEBOOK_ROWS[0], "f1", "Spring_Sale | Shoes"), name(FACEBOOK_ROWS[0], "f2", "Spring Sale Shoe"), name(FACEBOOK_ROWS[0], "f3", " - ")],
        google=[name(GOOGLE_ROWS[0], "g2", "spring-sale-shoes"), name(GOOGLE_ROWS[0], "g1", "SPRING SALE SHOES"), name(GOOGLE_ROWS[0], "g3", None)],
        tiktok=[name(TIKTOK_ROWS[0], "t1", "Something else"), name(TIKTOK_ROWS[0], "t2", "-")],
    )
    got = {(r.platform, r.campaign_id): (r.match_platform, r.match_campaign_id, r.match_name, r.distance) for r in campaigns.matching_campaigns(unified_from_raw(made)).collect()}
    assert got == {
        ("facebook", "f1"): ("google", "g1", "SPRING SALE SHOES", 0),
        ("facebook", "f2"): ("google", "g1", "SPRING SALE SHOES", 1),
        ("google", "g1"): ("facebook", "f1", "Spring_Sale | Shoes", 0),
        ("google", "g2"): ("facebook", "f1", "Spring_Sale | Shoes", 0),
    }


def test_causes_of_cpa_changes(spark, base, rows):
    names = defaultdict(set)
    for r in rows:
        names[r.platform, r.campaign_id].add(r.campaign_name or "")
    objective = {(r.platform, r.campaign_id): r.campaign_objective for r in star.dim_campaign(unified_from_raw(read_feeds(spark, base))).collect()}
    unit = {"platform": lambda r: r.platform, "objective": lambda r: objective[r.platform, r.campaign_id], "campaign": lambda r: (r.platform, r.campaign_id)}
    got = {(r.level, r.month): r for r in jobs.cpa_change_causes(spark, base).collect()}
    seen = set()
    for level, of in unit.items():
        sums = defaultdict(lambda: defaultdict(lambda: [Fraction(0), 0]))
        for r in rows:
            if r.ad_date:
                own = sums[r.ad_date.replace(day=1)][of(r)]
                own[0] += Fraction(round((r.spend or 0) * 10_000), 10_000)
                own[1] += r.conversions or 0
        for month, units in sums.items():
            old = sums.get((month - dt.timedelta(days=1)).replace(day=1), {})
            cpa = lambda part: ratio(sum(s for s, _ in part.values()), sum(c for _, c in part.values()))
            expected = sum(s * old[u][1] / old[u][0] if u in old and old[u][0] > 0 else c for u, (s, c) in units.items())
            at_old = ratio(sum(s for s, _ in units.values()), expected)
            r, before = got[level, month], cpa(old) if old else None
            assert close(r.cpa, cpa(units) and float(cpa(units))) and close(r.previous_cpa, before and float(before))
            if before is None or at_old is None:
                assert r.mix_effect is None and r.rate_effect is None
            else:
                assert abs(float(r.mix_effect) - float(at_old - before)) < 1e-4 and abs(float(r.rate_effect) - float(cpa(units) - at_old)) < 1e-4
            seen.add((level, month))
    assert seen == got.keys()


def test_causes_of_cpa_changes_on_very_large_totals(spark):
    """Invented totals whose product exceeds a 64-bit number."""
    first, last = list(FACEBOOK_ROWS[0]), list(FACEBOOK_ROWS[0])
    first[0], first[7], first[8] = dt.date(2024, 2, 2), Decimal("10000000000.00"), 1_000_000_000
    last[7], last[8] = Decimal("20000000000.00"), 1_000_000_000
    made = feeds(spark, facebook=[tuple(first), tuple(last)], google=[], tiktok=[])
    got = {(r.level, r.month.month): (r.cpa, r.mix_effect, r.rate_effect) for r in cpa_change_causes(unified_from_raw(made)).collect()}
    for level in ("platform", "objective", "campaign"):
        assert got[level, 2] == (10.0, None, None) and got[level, 3] == (20.0, 0, 10)


def levels_by_hand(spend: list[int]) -> list[tuple[int, int]]:
    def deviations(part):
        return sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)

    best = min(((deviations(spend[:at]) + deviations(spend[at:]), at) for at in range(14, len(spend) - 13)), default=None)
    whole = deviations(spend)
    if best is None or best[0] >= whole or 10 * best[0] > 7 * whole:
        return [(0, len(spend))]
    left, right = levels_by_hand(spend[: best[1]]), levels_by_hand(spend[best[1] :])
    return left + [(a + best[1], b + best[1]) for a, b in right]


def test_spend_levels():
    """Made-up daily spend with steps, ties and noise."""
    draw = random.Random(8)
    series = [[5] * 60, [0] * 14 + [10] * 14, [0] * 13 + [10] * 14, [1, 2] * 40, [0] * 20 + [7] * 20 + [0] * 20, [3]]
    for _ in range(25):
        steps = [draw.randint(0, 100) for _ in range(draw.randint(1, 4))]
        series.append([max(0, step + draw.randint(-20, 20)) for step in steps for _ in range(draw.randint(5, 30))])
    for spend in series:
        found = campaigns.spend_levels(np.array(spend))
        assert found == levels_by_hand(spend)
        assert campaigns.spend_levels(2 * np.array(spend)) == found


def test_spend_levels_of_campaigns(spark):
    """Made-up reports of one campaign: 20 days at 10, a gap of 15 days, and a refund without a date."""
    day = dt.date(2024, 1, 1)
    row = lambda at, spend: (at, *FACEBOOK_ROWS[0][1:7], spend, *FACEBOOK_ROWS[0][8:])
    made = [row(day + dt.timedelta(days=i), Decimal("5.00")) for i in range(20) for _ in range(2)]
    made += [row(day + dt.timedelta(days=35), None), row(None, Decimal("-3.00"))]
    got = campaigns.campaign_spend_levels(unified_from_raw(feeds(spark, facebook=made, google=[], tiktok=[]))).collect()
    assert [tuple(r)[2:] for r in sorted(got)] == [(1, day, dt.date(2024, 1, 20), 10.0), (2, dt.date(2024, 1, 21), dt.date(2024, 2, 5), 0.0)]


def test_active_ad_groups_of_any_period(spark, base, rows):
    active = defaultdict(set)
    for r in rows:
        if r.ad_date and r.ad_group_id is not None:
            active[r.platform, r.ad_date.replace(day=1)].add(r.ad_group_id)
    months = sorted({month for _, month in active})
    got = {tuple(r)[:3]: r.active_ad_groups for r in jobs.active_ad_groups_by_period(spark, base).collect()}
    platforms = {platform for platform, _ in active}
    assert got.keys() == {(p, a, b) for p in platforms for a in months for b in months if a <= b}
    for (platform, first, last), n in got.items():
        exact = len(set().union(*(active.get((platform, m), set()) for m in months if first <= m <= last)))
        assert abs(n - exact) <= max(1, 0.05 * exact) and (n == 0) == (exact == 0)
