"""Per-location summaries of daily case reports.

The core report is the trailing-window mean of daily new cases per location,
labelled with every region name the location was reported under. The mean is
per location alone: a location with two names gives two rows with one mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions.formats import delimited_row, double_text, region_label
from countwise.functions.numbers import int_or_zero
from countwise.functions.text import col

DEFAULT_COUNTRY = "UA"
DEFAULT_DAYS = 30


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def trailing_days(date: str | Column, days: int = DEFAULT_DAYS, as_of: dt.date | str | None = None) -> Column:
    """Dates strictly after ``as_of`` minus ``days``, with no upper bound, so the
    cut-off day is excluded and future-dated rows are kept. ``as_of`` defaults
    to the current date."""
    return col(date) > F.date_sub(_as_of(as_of), days)


def required(c: str | Column, what: str) -> Column:
    """``c`` unchanged, failing the job on a null (a join would drop it silently)."""
    return F.when(col(c).isNull(), F.raise_error(F.lit(f"null {what} in a kept row"))).otherwise(col(c))


def name_or_empty(name: str | Column = "subregion1_name") -> Column:
    """Region name with null read as ``''``, so null and empty names merge."""
    return F.coalesce(col(name), F.lit(""))


def recent_reports(
    reports: DataFrame,
    country: str | None = DEFAULT_COUNTRY,
    days: int = DEFAULT_DAYS,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Reports of one country (all countries when ``country`` is None) in the trailing window.

    Both predicates are simple comparisons on stored columns, so they reach
    the Parquet scan as pushed filters.
    """
    kept = reports.where(trailing_days("date", days, as_of))
    if country is not None:
        kept = kept.where(F.col("country_code") == F.lit(country))
    return kept


def latest_restatements(
    reports: DataFrame, keys: tuple[str, ...] = ("location_key", "date"), version: str = "last_update"
) -> DataFrame:
    """One report per ``keys``: the restatement with the greatest ``version``.

    Reports restated later supersede earlier versions, and identical copies
    collapse. The choice is an aggregate with a map-side partial step, so a
    location with many reports is reduced inside each task before the shuffle.
    The kept record holds strings, so Spark runs it as a sort-based aggregate,
    which spills to disk when a task's share does not fit in memory.
    """
    others = [c for c in reports.columns if c not in keys]
    latest = reports.groupBy(*keys).agg(F.max_by(F.struct(*others), version).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])


def case_records(reports: DataFrame) -> DataFrame:
    """Typed records ``date, confirmed, location, subregion_name`` of kept reports,
    raw text and nulls unchanged; a null location fails the job."""
    return reports.select(
        "date",
        F.col("new_confirmed").alias("confirmed"),
        required("location_key", "location_key").alias("location"),
        F.col("subregion1_name").alias("subregion_name"),
    )


def distinct_location_names(reports: DataFrame) -> DataFrame:
    """``location, name``: every distinct pairing, names compared exactly, null as ''."""
    return reports.select(
        F.col("location_key").alias("location"), name_or_empty().alias("name")
    ).distinct()


def location_values(reports: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``keys..., location, name, value`` per report: value is the lenient 32-bit
    parse of ``new_confirmed`` (0 when unparsable; zeros count)."""
    keys = keys or []
    return reports.select(
        *keys,
        required("location_key", "location_key").alias("location"),
        name_or_empty().alias("name"),
        int_or_zero("new_confirmed").alias("value"),
    )


def mean_per_location_name(values: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``keys..., location, name, mean``: mean value per location, one row per name.

    Aggregates (location, name) first, with a map-side partial step, so a hot
    location is reduced inside each task. The per-location total is then a
    window over those few aggregated rows, not over the raw reports.
    """
    keys = keys or []
    per_name = values.groupBy(*keys, "location", "name").agg(
        F.sum(F.col("value").cast("long")).alias("s"), F.count(F.lit(1)).alias("c")
    )
    location = Window.partitionBy(*keys, "location")
    return per_name.select(
        *keys,
        "location",
        "name",
        (F.sum("s").over(location) / F.sum("c").over(location)).alias("mean"),
    )


def mean_per_location(values: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``keys..., location, mean``: arithmetic mean of ``value`` per location."""
    keys = keys or []
    return values.groupBy(*keys, "location").agg(F.avg("value").alias("mean"))


def join_names_to_means(names: DataFrame, means: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Inner equi-join of distinct names and means on the location: every name and
    mean combination of a location. Same rows as :func:`mean_per_location_name`."""
    keys = keys or []
    return names.join(means, [*keys, "location"], "inner").select(*keys, "location", "name", "mean")


def regional_mean(
    reports: DataFrame,
    country: str | None = DEFAULT_COUNTRY,
    days: int = DEFAULT_DAYS,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """``location, name, mean`` over one country's trailing window of reports.

    With ``country=None`` every country is kept and the result is grouped by
    ``country_code`` as well (``country_code, location, name, mean``).
    """
    keys = ["country_code"] if country is None else []
    values = location_values(recent_reports(reports, country, days, as_of), keys)
    return mean_per_location_name(values, keys)


def regional_mean_latest(
    reports: DataFrame,
    country: str | None = DEFAULT_COUNTRY,
    days: int = DEFAULT_DAYS,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """:func:`regional_mean` counting each location and day once, by its latest
    restatement, instead of every exported version."""
    recent = recent_reports(reports, country, days, as_of).select(
        "location_key", "date", "country_code", "subregion1_name", "new_confirmed", "last_update"
    )
    keys = ["country_code"] if country is None else []
    values = location_values(latest_restatements(recent), keys)
    return mean_per_location_name(values, keys)


def regional_mean_lines(means: DataFrame) -> DataFrame:
    """``line``: ``location:(name);mean`` per row, the mean in shortest Java-style text."""
    return means.select(
        delimited_row(region_label("location", "name"), double_text(F.col("mean"))).alias("line")
    )


def cogroup_by_key(
    left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str
) -> DataFrame:
    """``key, left, right``: one row per key found in either input, with the bag
    of values from each side (empty when the key is missing there).

    Both inputs are tagged and unioned, then grouped once. Values are wrapped in
    a struct so that null values survive the collection.
    """
    tagged = left.select(
        F.col(key).alias("k"), F.struct(F.col(left_value).alias("v")).alias("l"), F.lit(None).alias("r")
    ).unionByName(
        right.select(
            F.col(key).alias("k"), F.lit(None).alias("l"), F.struct(F.col(right_value).alias("v")).alias("r")
        ),
        allowMissingColumns=True,
    )
    return tagged.groupBy("k").agg(
        F.transform(F.collect_list("l"), lambda s: s["v"]).alias("left"),
        F.transform(F.collect_list("r"), lambda s: s["v"]).alias("right"),
    ).withColumnRenamed("k", key)


def cogroup_names_and_recent_values(
    reports: DataFrame,
    country: str = DEFAULT_COUNTRY,
    days: int = DEFAULT_DAYS,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """``location, names, values`` for one country: every distinct name a location
    was ever reported under (sorted by code point), beside its trailing-window
    values (sorted ascending, repeats kept, empty when none).

    Both sides come from the same reports and share the key, so a single
    grouping builds them: every row adds its name, and recent rows also add
    their value. The arrays are bounded by a location's distinct names and by
    its reports within the window.
    """
    rows = reports.where(F.col("country_code") == F.lit(country)).select(
        F.col("location_key").alias("location"),
        name_or_empty().alias("name"),
        F.when(trailing_days("date", days, as_of), int_or_zero("new_confirmed")).alias("value"),
    )
    return rows.groupBy("location").agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.sort_array(F.collect_list("value")).alias("values"),
    )


def weekly_incidence(reports: DataFrame) -> DataFrame:
    """``location, date, cases, incidence`` for every location and day with a report.

    ``cases`` sums the latest restatements of the seven days up to ``date``;
    ``incidence`` is that sum per 100,000 people, null without a positive
    population. The window sees one row per location and day, never raw reports.
    """
    latest = latest_restatements(reports.select("location_key", "date", "new_confirmed", "population", "last_update"))
    week = Window.partitionBy("location_key").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    cases = F.sum(int_or_zero("new_confirmed").cast("long")).over(week)
    return latest.select(F.col("location_key").alias("location"), "date", cases.alias("cases"), "population").select(
        "location",
        "date",
        "cases",
        F.when(F.col("population") > 0, F.col("cases") * 100_000 / F.col("population")).alias("incidence"),
    )
