"""Common sequences of searches, clicks and purchases within a visit."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.arrays import let
from searchlens.operators.sessions import PURCHASE_ACTION, built
from searchlens.plans.queries import HOSTNAME, NETWORK, filtered_sessions
from searchlens.runtime import stored

#: Paths taken by a smaller share of the visits with a step are left out, in hundredths.
LEAST_PERCENT = 1


def session_steps(sessions: DataFrame) -> DataFrame:
    """``steps`` of each session row: ``search:`` and the term, ``click`` and ``purchase``, in hit order.

    A click is one on the results page of its search. Equal steps directly
    after each other are one. Sessions without a step are left out.
    """

    def of_hit(hit: Column) -> Column:
        search = F.when(hit["is_search"], F.concat(F.lit("search:"), hit["search"]))
        click = F.when(hit["click_hit"], F.lit("click"))
        return F.array_compact(F.array(search, click, F.when(hit["act_type"] == PURCHASE_ACTION, F.lit("purchase"))))

    def merged(steps: Column) -> Column:
        return F.filter(steps, lambda step, i: (i == 0) | (step != F.get(steps, i - 1)))

    steps = let(F.flatten(F.transform(built("hits"), of_hit)), merged)
    return sessions.select(steps.alias("steps")).where(F.size("steps") > 0)


def frequent_paths(steps: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``path``, its number of ``steps`` and the ``sessions`` that took it, with or without other steps between.

    ``steps`` has one array per session. Paths of any length are found that
    at least ``least_percent`` of the sessions took.
    """
    rows = stored(steps.select(F.transform("steps", lambda step: F.array(step)).alias("sequence")), "session-steps")
    sessions = rows.count()
    least = max(-(-sessions * least_percent // 100), 1)
    # half a session less than the least number, so that no rounding of the share can raise it
    search = PrefixSpan(minSupport=(least - 0.5) / max(sessions, 1), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(rows)
    path = F.array_join(F.flatten("sequence"), " > ")
    return found.select(path.alias("path"), F.size("sequence").cast("long").alias("steps"), F.col("freq").alias("sessions"))


def frequent_search_paths(
    spark: SparkSession, source: str, hostname: str = HOSTNAME, network: str = NETWORK
) -> DataFrame:
    """The common paths of the shop's visitors from search to purchase."""
    return frequent_paths(session_steps(filtered_sessions(spark, source, hostname, network)))
