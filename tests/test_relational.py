import random
import statistics

import pytest
from pyspark.sql.functions import avg, count

from gloomcast.operators import relational
from gloomcast.operators.calendars import build_date_spine, fill_missing_dates
from gloomcast.operators.graph import connected_components
from gloomcast.operators.medians import exact_medians
from gloomcast.operators.sites import build_site_dimension
from tests.building import day, create_df, site
from tests.comparing import rows


def test_latest_per_key_removes_duplicates(spark):
    df = create_df(
        spark, "k string, id int", [("a", 1), ("a", 3), ("a", 3), ("A", 2), ("a", None)]
    )
    assert rows(relational.latest_per_key(df, ["k"], ["id"])) == [("A", 2), ("a", 3)]


def test_other_bucket_aggregates_input_rows_not_per_key_results(spark):
    values = [("A", 9), ("B", 1), ("B", 1), ("B", 1), ("C", 5), (None, 100)]
    df = create_df(spark, "k string, x int", values)
    bucketed_df = relational.top_n_with_other(df, "k", avg("x"), 1)
    result_df = bucketed_df.groupBy("rank", "bucket", "is_other").avg("x")
    assert rows(result_df) == [(1, "A", False, 9.0), (2, "Other", True, 2.0)]


def test_top_n_breaks_ties_by_lowest_key_and_allows_key_named_other(spark):
    df = create_df(spark, "k string", zip(["b", "Other", "a"]))
    result_df = relational.top_n_with_other(df, "k", count("*"), 2)
    assert rows(result_df, "rank", "bucket", "is_other") == [
        (1, "Other", False),
        (2, "a", False),
        (3, "Other", True),
    ]


def test_union_by_name_matches_columns_and_keeps_duplicates(spark):
    dfs = [
        create_df(spark, "a int, b int", [(1, 2)] * 2),
        create_df(spark, "b int", [(3,)]),
    ]
    assert rows(relational.union_by_name(dfs)) == [(1, 2), (1, 2), (None, 3)]


def test_fill_missing_dates_adds_rows_only_for_gaps(spark):
    series_df = create_df(
        spark, "k string, date date, x int", [("a", day(1), 1), ("b", day(3), None)]
    )
    assert rows(fill_missing_dates(series_df, ["k"], build_date_spine(series_df))) == [
        ("a", day(1), 1),
        *[("a", day(n), None) for n in (2, 3)],
        *[("b", day(n), None) for n in (1, 2, 3)],
    ]


@pytest.mark.parametrize("bins_per_unit", [1, 20, 1024])
def test_binned_median_is_exact(spark, bins_per_unit):
    rng = random.Random(bins_per_unit)
    groups = {
        f"size {n}": [rng.gauss(0, 1) for _ in range(n)]
        for n in (1, 2, 10, 11, 50, 4000)
    }
    groups["mostly zero"] = [0.0] * 900 + [rng.random() for _ in range(700)]
    groups["two values"] = [0.0] * 500 + [1e9] * 500
    values = [(key, x) for key, xs in groups.items() for x in [*xs, None]] + [
        ("void", None)
    ]
    rng.shuffle(values)
    repartitioned_df = create_df(spark, "k string, x double", values).repartition(5)
    assert rows(exact_medians(repartitioned_df, ["k"], "x", bins_per_unit)) == [
        (key, pytest.approx(statistics.median(xs), abs=1e-15), len(xs))
        for key, xs in sorted(groups.items())
    ]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain_nodes = list(range(120))
    random.Random(3).shuffle(chain_nodes)
    star_edges = [(1500, leaf) for leaf in range(1000, 1400)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *star_edges[:5],
        (2000, 2000),
    ]
    result_df = connected_components(create_df(spark, "a int, b int", edges))
    expected = dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        [*range(1001, 1400), 1500], 1000
    )
    assert rows(result_df) == sorted(expected.items())


def test_missing_country_name_falls_back_to_country_code(spark):
    sites_df = create_df(spark, "sites", [site("Alby"), site("Brea", country="XB")])
    country_names_df = create_df(
        spark, "country_names", [("XA", "northland"), ("xb", "not the same code")]
    )
    assert rows(
        build_site_dimension(sites_df, country_names_df),
        "city",
        "country_name",
        "name_defaulted",
    ) == [
        ("Alby", "northland", False),
        ("Brea", "xb", True),
    ]


def test_lookup_join_matches_keys_of_different_types(spark):
    facts_df = spark.range(5).selectExpr("int(id) AS id")
    lookup_df = spark.range(5)
    assert relational.lookup_join(facts_df, lookup_df, ["id"]).count() == 5
