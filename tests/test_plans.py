"""Physical plans: one shuffle per aggregation, no Python on the hot path,
filters and projections pushed into the Parquet scan."""

from __future__ import annotations

from countwise.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_frequency_single_shuffle_no_python(spark, sf_small):
    from countwise.operators.text import word_frequency
    from countwise.sources.tables import read_table

    p = plan(word_frequency(read_table(spark, sf_small, "text_lines")))
    assert p.count("Exchange hashpartitioning") == 1
    assert "Python" not in p and "ArrowEval" not in p
    assert "ReadSchema: struct<line:string>" in p


def test_regional_mean_pushes_filters(spark, sf_small):
    from countwise.operators.regional import regional_mean
    from countwise.sources.tables import read_table

    p = plan(regional_mean(read_table(spark, sf_small, "case_reports"), as_of="2025-01-01"))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(country_code), GreaterThan(date,2024-12-02), EqualTo(country_code,UA)]" in p
    assert "Python" not in p
    assert "new_deceased" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_decoding_stays_in_jvm(spark, sf_small):
    p = plan(jobs.windowed_mean_batch(spark, sf_small))
    assert "HashAggregate" in p
    assert "EqualTo(topic,numbers-pb)" in p
    assert "ReadSchema: struct<topic:string,payload:binary,arrival_time:timestamp>" in p
    # Canonical payloads take the short path, the rest a full parse; no Python at all.
    assert "Python" not in p and "aggregate(" in p
    # The full parse takes the decoding projection out of generated code; the
    # filter and both aggregates stay in it (stage markers show once the plan is
    # not left to adaptive execution).
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(jobs.windowed_mean_batch(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    generated = [line.lstrip("+- ") for line in p.splitlines() if line.lstrip("+- ").startswith("*(")]
    assert sum("HashAggregate" in line for line in generated) == 2 and any("Filter" in line for line in generated)


STREAM_JOBS = {
    "windowed_mean",
    "windowed_mean_arrival_clock",
    "consume_text_topic",
    "publish_text_topic",
    "publish_proto_topic",
    "line_length_stats_stream",
    "word_frequency_stream",
    "stream_read_topic",
    "current_case_reports",
    "windowed_mean_late_rows",
}


# Jobs whose aggregation buffer holds values of any length (the latest version of
# a report, the first delivery of a message), which Spark sorts rather than hashes.
SORT_AGGREGATE_JOBS = {"regional_mean_latest", "weekly_incidence", "delivery_delay_by_hour"}


def aggregates_without_partial_step(df) -> list[str]:
    """Aggregates that read an exchange whose rows were not reduced in their tasks first."""

    def below(node):
        while node.nodeName().startswith(("WholeStageCodegen", "InputAdapter", "Sort", "Project")) and "Aggregate" not in node.nodeName():
            node = node.children().head()
        return node

    found, waiting = [], [df._jdf.queryExecution().executedPlan()]
    while waiting:
        node = waiting.pop()
        children = node.children()
        waiting += [children.apply(i) for i in range(children.size())]
        if "Aggregate" in node.nodeName():
            source = below(children.head())
            if source.nodeName() == "ReusedExchange":
                source = source.child()
            if "Exchange" in source.nodeName() and "Aggregate" not in below(source.children().head()).nodeName():
                found.append(node.simpleString(100))
    return found


def batch_jobs():
    import inspect

    from countwise.plans import steps

    found = {}
    for module in (jobs, steps):
        for name, fn in vars(module).items():
            if (
                inspect.isfunction(fn)
                and fn.__module__ == module.__name__
                and not name.startswith("_")
                and name not in STREAM_JOBS
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
                and all(
                    q.default is not inspect.Parameter.empty
                    for q in list(inspect.signature(fn).parameters.values())[2:]
                )
            ):
                found[name] = fn
    return found


def test_no_plan_antipatterns(spark, sf_small):
    for name, fn in sorted(batch_jobs().items()):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            df = fn(spark, sf_small)
            p, unreduced = plan(df), aggregates_without_partial_step(df)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in p, f"{name}: {bad}"
        assert not unreduced, f"{name}: {unreduced} without a partial step"
        # Sort-based aggregation appears only where the buffer holds strings.
        if "SortAggregate" in p:
            assert name in SORT_AGGREGATE_JOBS, f"{name}: falls back to sort-based aggregation"
