"""Helpers for counting shuffles in a physical plan."""


def without_broadcasts(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so it plans as it would for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def count_shuffles(column, df):
    """Count the shuffles downstream of a scan of ``column`` in the physical plan of ``df``."""

    def count_exchanges(node):
        is_match = (
            node.nodeName() == "Exchange"
            and f"{column}#" in node.collectLeaves().toString()
        )
        return is_match + sum(
            count_exchanges(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan())
