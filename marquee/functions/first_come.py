"""First come, first served over several keys at once, settled in parallel rounds.

Requests are served in ascending order; each takes all of its keys, or none if an earlier request that was
served holds one of them.  Whether a request is served can depend on a chain of earlier ones (of {1}, {1, 2}
and {2}, the first and the last are served), so a sort or a window cannot tell.  A request that is the first
undecided one for every key it wants has nobody left to wait for: it is served, and whoever wants one of its
keys is not.  Repeating this decides everything, for all keys at once; however much a single key is in
demand, its requests stay spread over all tasks and only the first of them is looked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.snapshots import materialize


def first_come(requests: DataFrame) -> DataFrame:
    """(key, holder) of every key taken by the ``requests`` (request, keys): an orderable request and the keys it wants.

    The number of rounds is that of the longest chain of requests that wait for each other, not of requests.
    """
    wanted = requests.withColumn("keys", F.array_distinct("keys"))
    open_ = materialize(wanted.select("request", F.size("keys").alias("n"), F.explode("keys").alias("key")), "open-requests")
    taken = []
    while not open_.isEmpty():
        first = open_.groupBy("key").agg(F.min(F.struct("request", "n")).alias("first")).select("key", "first.*")
        served = first.groupBy("request", "n").agg(F.count(F.lit(1)).alias("leads")).where("leads = n").select("request")
        taken.append(materialize(first.join(served, "request").select("key", F.col("request").alias("holder")), "taken-keys"))
        decided = open_.join(taken[-1], "key", "left_semi").select("request").distinct()
        open_ = materialize(open_.join(decided, "request", "left_anti"), "open-requests")
    return reduce(DataFrame.unionByName, taken) if taken else open_.select("key", F.col("request").alias("holder"))
