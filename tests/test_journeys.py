"""Carried values, people and custom funnels on small tables."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.operators.carry import latest_value_before
from clicktrail.operators.components import connected_components
from clicktrail.plans import propensity
from clicktrail.plans.journeys import products_viewed_together


def test_latest_value_crosses_days_and_breaks_ties_by_the_largest_id(spark):
    at = lambda day, hour: dt.datetime(2026, 4, day, hour)
    seen = spark.createDataFrame(
        [(1, at(1, 9), 1, 5.0), (1, at(1, 9), 2, 6.0), (1, at(1, 10), 3, None), (1, at(5, 12), 4, 8.0), (2, at(1, 1), 5, 1.0)]
        + [(None, at(1, 1), 6, 2.0), (3, None, 7, 3.0)],
        "key int, t timestamp_ntz, id int, value double",
    )
    asked = [(1, 1, at(1, 8), None), (2, 1, at(1, 9), 6.0), (3, 1, at(4, 0), 6.0), (4, 1, at(5, 11), 6.0), (5, 1, at(5, 12), 8.0)]
    asked += [(6, None, at(2, 1), None), (7, 3, at(2, 1), None), (8, 2, None, None), (9, 1, at(9, 1), 8.0)]
    rows = spark.createDataFrame([r[:3] for r in asked], "row int, key int, t timestamp_ntz")
    got = latest_value_before(rows, seen, ["key"], "t", "id", "value").collect()
    assert {r.row: r.value for r in got} == {r[0]: r[3] for r in asked} and len(got) == len(asked)


def test_components_match_a_walk_over_random_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.root for r in got} == {n: root[n] for n in linked} and len(got) == len(linked)


def test_custom_funnel_reports_names_without_events(spark, odd, tmp_path):
    fact = jobs.configured_sessions_fact(spark, odd, ("add_to_cart", "no_such_step"), ("no_such_goal",), str(tmp_path))
    assert [c for c in fact.columns if c.startswith("funnel_")] == ["funnel_position_1", "funnel_position_2"]
    unused = {r.event_name for r in spark.read.parquet(f"{tmp_path}/unused_event_names").collect()}
    assert unused == {"no_such_step", "no_such_goal"}


def test_opening_activity_ends_at_the_order_and_with_the_window(spark):
    start = dt.datetime(2026, 4, 1, 12)
    sessions = spark.createDataFrame([(1, 10, start), (1, 11, start)], "user_id int, session_id int, session_start_time timestamp_ntz")
    events = [(10, 1, 1, False), (10, 2, 2, False), (10, 3, 3, True), (10, 4, 1, False), (11, 1, 1, False), (11, 59, 1, False)]
    flagged = spark.createDataFrame(
        [(1, s, start + dt.timedelta(minutes=m), pos, conv) for s, m, pos, conv in events],
        "user_id int, session_id int, event_time timestamp_ntz, event_funnel_position int, event_is_conversion boolean",
    )
    got = propensity.opening_activity(sessions, flagged, window_minutes=10).collect()
    assert {(r.session_id, r.add_to_cart_events, r.checkout_views) for r in got} == {(10, 1, 1), (11, 1, 0)}


def test_all_sessions_of_a_user_are_on_one_side_of_the_split(spark):
    rows = spark.createDataFrame([(i % 50, i) for i in range(500)] + [(None, i) for i in range(500, 600)], "user_id int, session_id int")
    split = rows.withColumn("in_training", propensity.is_training_row())
    assert split.where("user_id is not null").select("user_id", "in_training").distinct().count() == 50
    assert split.where("user_id is null").select("in_training").distinct().count() == 2


def test_products_of_split_visits_keep_all_pairs(spark):
    rng = random.Random(4)
    rows = [(1, f"v{rng.randrange(9)}", f"/products/{rng.randrange(12)}") for _ in range(200)]
    rows += [(1, "long", f"/products/{i}") for i in range(40)] + [(None, "v1", "/products/x"), (1, "v1", "/Products/y"), (1, "v1", None)]
    views = spark.createDataFrame(rows, "user_id int, pageview_session_id string, pageview_path string")
    whole, split = (products_viewed_together(views, part_size=n) for n in (1000, 7))
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()
    visits = {}
    for _, visit, path in rows[:240]:
        visits.setdefault(path, set()).add(visit)
    for r in split.collect():
        a, b = visits[r.product], visits[r.other_product]
        assert (r.together, r.similarity) == (len(a & b), len(a & b) / len(a | b))


def test_pairs_hold_numbers_that_sort_like_the_products(spark):
    paths = ["/products/b", "/products/B", "/products/é", "/products/a b", "/products/😀", "/products/"]
    views = spark.createDataFrame([(1, "v", p) for p in paths], "user_id int, pageview_session_id string, pageview_path string")
    together = products_viewed_together(views.repartition(4))
    got = [r.other_product for r in together.where(F.col("product") == "/products/b").orderBy("rank").collect()]
    assert got == sorted(paths[1:])
    plan = together._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(\w+#\d+L, \w+#\d+L, \d+\)", plan)
