"""What a query moves between tasks, read from its physical plan."""

from contextlib import contextmanager


def moved_columns(df):
    """The column names of every shuffle in the plan of ``df``."""

    def below(plan):
        if plan.nodeName() == "Exchange":
            yield {plan.output().apply(i).name() for i in range(plan.output().size())}
        for i in range(plan.children().size()):
            yield from below(plan.children().apply(i))

    return [*below(df._jdf.queryExecution().executedPlan())]


@contextmanager
def planned_for_large_tables(spark):
    """No table is small enough to broadcast, and plans are final before they run."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
