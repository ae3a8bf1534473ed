"""Regional means on a small report table built here, covering the edge cases of
count parsing, names, dates and nulls."""

from __future__ import annotations

import datetime as dt

import pytest

from countwise.operators import regional as reg

AS_OF = dt.date(2024, 2, 10)  # cut-off 2024-01-11

REPORTS = [
    ("2024-01-12", "UA", "UA_A", "Alpha", "10"),
    ("2024-01-13", "UA", "UA_A", "Alpha", None),
    ("2024-01-14", "UA", "UA_A", "Alpha", "5"),
    ("2024-01-11", "UA", "UA_A", "Alpha", "999"),
    ("2024-01-12", "UA", "UA", None, "7"),
    ("2024-01-13", "UA", "UA", "", "-2"),
    ("2024-01-12", "UA", "UA_B", "Beta", "9"),
    ("2024-01-13", "UA", "UA_B", "Beta;2", "12.5"),
    ("2024-01-14", "UA", "UA_B", "Beta", " 3"),
    ("2024-03-01", "UA", "UA_C", "Gamma", "10000000"),
    ("2024-01-12", "UA", "UA_D", "Delta", "2147483648"),
    ("2024-01-12", "PL", "PL_A", "Other", "50"),
]

SCHEMA = "date date, country_code string, location_key string, subregion1_name string, new_confirmed string"


def reports_df(spark, rows=REPORTS):
    return spark.createDataFrame([(dt.date.fromisoformat(d), *rest) for d, *rest in rows], SCHEMA)


def test_regional_mean_edge_cases(spark):
    means = reg.regional_mean(reports_df(spark), as_of=AS_OF)
    lines = sorted(r.line for r in reg.regional_mean_lines(means).collect())
    assert lines == sorted(
        [
            "UA:();2.5",
            "UA_A:(Alpha);5.0",
            "UA_B:(Beta);3.0",
            "UA_B:(Beta;2);3.0",
            "UA_C:(Gamma);1.0E7",
            "UA_D:(Delta);0.0",
        ]
    )


def test_fused_equals_join_form(spark):
    reports = reports_df(spark)
    values = reg.location_values(reg.recent_reports(reports, as_of=AS_OF))
    fused = sorted(tuple(r) for r in reg.mean_per_location_name(values).collect())
    names = values.select("location", "name").distinct()
    joined = sorted(tuple(r) for r in reg.join_names_to_means(names, reg.mean_per_location(values)).collect())
    assert fused == joined


def test_by_country_keeps_every_country(spark):
    got = {(r.country_code, r.location, r.name): r.mean for r in reg.regional_mean(reports_df(spark), None, as_of=AS_OF).collect()}
    assert got[("PL", "PL_A", "Other")] == 50.0
    assert got[("UA", "UA", "")] == 2.5


def test_null_location_fails(spark):
    rows = REPORTS + [("2024-01-20", "UA", None, "X", "1")]
    with pytest.raises(Exception, match="null location_key"):
        reg.regional_mean(reports_df(spark, rows), as_of=AS_OF).collect()
    with pytest.raises(Exception, match="null location_key"):
        reg.case_records(reg.recent_reports(reports_df(spark, rows), as_of=AS_OF)).collect()
    # The null row is outside the window here, so it is not kept and does not fail.
    old = REPORTS + [("2023-01-20", "UA", None, "X", "1")]
    assert reg.regional_mean(reports_df(spark, old), as_of=AS_OF).count() == 6


def test_recent_records_keep_raw_values(spark):
    got = [
        (r.location, r.confirmed, r.subregion_name)
        for r in reg.case_records(reg.recent_reports(reports_df(spark), as_of=AS_OF)).collect()
    ]
    assert len(got) == 10
    assert ("UA_A", None, "Alpha") in got and ("UA", "7", None) in got


def test_cogroup_by_key(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), ("c", "y")], "k string, w string")
    got = {r.k: (sorted(r.left, key=str), list(r.right)) for r in reg.cogroup_by_key(left, right, "k", "v", "w").collect()}
    assert got == {"a": ([1, 1], ["x"]), "b": ([None], []), "c": ([], ["y"])}


def test_cogroup_names_and_values(spark):
    got = {r.location: (list(r.names), list(r["values"])) for r in reg.cogroup_names_and_recent_values(reports_df(spark), as_of=AS_OF).collect()}
    assert got["UA"] == (["", ], [-2, 7])
    assert got["UA_B"] == (["Beta", "Beta;2"], [0, 0, 9])
    assert got["UA_A"] == (["Alpha"], [0, 5, 10])
    assert "PL_A" not in got


def test_distinct_location_names(spark):
    got = sorted(tuple(r) for r in reg.distinct_location_names(reports_df(spark)).collect())
    assert ("UA", "") in got and got.count(("UA", "")) == 1
    assert ("UA_B", "Beta;2") in got


def test_latest_restatement_wins(spark):
    schema = SCHEMA + ", last_update timestamp"
    t = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    rows = [
        (dt.date(2024, 1, 12), "UA", "UA_A", "Alpha", "10", t),
        (dt.date(2024, 1, 12), "UA", "UA_A", "Alpha", "4", t + dt.timedelta(days=3)),  # restated later
        (dt.date(2024, 1, 13), "UA", "UA_A", "Alpha;x", "8", t),
        (dt.date(2024, 1, 13), "UA", "UA_A", "Alpha;x", "8", t),  # exported twice
        (dt.date(2024, 1, 11), "UA", "UA_A", "Alpha", "999", t),  # before the window
    ]
    df = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in reg.regional_mean_latest(df, as_of=AS_OF).collect())
    assert got == [("UA_A", "Alpha", 6.0), ("UA_A", "Alpha;x", 6.0)]
    every_version = sorted(tuple(r) for r in reg.regional_mean(df, as_of=AS_OF).collect())
    assert every_version == [("UA_A", "Alpha", 7.5), ("UA_A", "Alpha;x", 7.5)]
