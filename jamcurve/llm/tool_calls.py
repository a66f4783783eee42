"""Tool calls of conversations, linked to their results and written as canonical JSON.

Calls and results meet by identifier, calls that build on another one come
after it, arguments are checked against the tool's schema, and each pair
becomes one JSON text with sorted keys, ready for chat training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcurve.llm.tables import stored


def with_steps(calls: DataFrame) -> DataFrame:
    """(call_id, step): how many calls a call builds on, one after the other; null in a circle.

    Each round doubles the distance looked back, so a chain of a thousand calls
    takes ten rounds.  A call that names an unknown one starts at 0.
    """
    known = calls.select("call_id", "after").dropna(subset=["call_id"]).groupBy("call_id").agg(F.min("after").alias("after"))
    ids = known.select(F.col("call_id").alias("after"))
    now = stored(known.join(ids.withColumn("found", F.lit(True)), "after", "left").select(
        "call_id", F.when(F.col("found"), F.col("after")).alias("back"), F.when(F.col("found"), 1).otherwise(0).cast("long").alias("step")), "steps")
    reach, n = 1, now.count()
    while reach <= n and now.where("back is not null").limit(1).count():
        before = now.select(F.col("call_id").alias("back"), F.col("back").alias("further"), F.col("step").alias("more"))
        now = stored(now.join(before, "back", "left").select("call_id", F.col("further").alias("back"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")), "steps")
        reach *= 2
    return now.select("call_id", F.when(F.col("back").isNull(), F.col("step")).alias("step"))


def fits(given: Column, wanted: Column) -> Column:
    """Whether a JSON value's type suits an argument: any number suits one with decimals, a whole one also BIGINT."""
    fraction = wanted.rlike("^(DOUBLE|FLOAT|DECIMAL)") & given.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    return (given == wanted) | fraction | (wanted.isin("INT", "BIGINT") & given.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"))


def problems(types: Column, required: Column, allowed: Column) -> Column:
    """What is wrong with arguments of the given types (name to type), sorted: missing, unknown and mistyped names."""
    missing = F.transform(F.array_except(required, F.map_keys(types)), lambda k: F.concat(F.lit("missing "), k))
    unknown = F.transform(F.array_except(F.map_keys(types), F.map_keys(allowed)), lambda k: F.concat(F.lit("unknown "), k))
    wrong = F.transform(F.filter(F.array_intersect(F.map_keys(types), F.map_keys(allowed)), lambda k: ~fits(F.element_at(types, k), F.element_at(allowed, k))),
                        lambda k: F.concat(F.lit("mistyped "), k))
    return F.sort_array(F.concat(missing, unknown, wrong))


def linked_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: conv_id, call_id, step, errors, message.

    ``calls`` has conv_id, call_id, after (the call it builds on, or null), name
    and arguments (JSON text); ``results`` has conv_id, call_id and content;
    identifiers are those of one conversation, others may use them too; ``schemas``
    has name, required (array of argument names) and types (map from argument
    name to STRING, BIGINT, DOUBLE, BOOLEAN ... as in SQL).  Within a
    conversation, ascending step is an order in which every call follows what
    it builds on.  A call without result has the content null, of several
    results the smallest counts, and results without a call are left out.
    Repeated calls stay apart.  message is null if there are errors.
    """
    own = lambda c: F.when(F.col(c).isNotNull(), F.struct("conv_id", F.col(c).alias("id")))
    steps = with_steps(calls.select(own("call_id").alias("call_id"), own("after").alias("after"))).withColumnRenamed("call_id", "key")
    answers = results.groupBy(own("call_id").alias("key")).agg(F.min("content").alias("content"))
    shapes = schemas.groupBy("name").agg(F.first("required").alias("required"), F.first("types").alias("types"))
    parsed = F.try_parse_json("arguments")
    read = calls.select(own("call_id").alias("key"), "conv_id", "call_id", "name", parsed.alias("json"), F.from_json("arguments", "map<string,variant>").alias("values"))
    joined = (read.join(steps, "key", "left").join(answers, "key", "left").join(shapes, "name", "left")
              .withColumn("given", F.transform_values("values", lambda _, v: F.schema_of_variant(v))))
    errors = (F.when(F.col("required").isNull(), F.array(F.lit("unknown tool")))
              .when(F.col("json").isNull() | ~F.schema_of_variant("json").startswith("OBJECT"), F.array(F.lit("no JSON object")))
              .when(F.col("step").isNull(), F.array(F.lit("builds on itself or has no id"))).otherwise(problems(F.col("given"), F.col("required"), F.col("types"))))
    quoted = lambda c: F.to_json(F.struct(F.col(c).alias("x")), {"ignoreNullFields": "false"}).substr(F.lit(6), F.length(F.to_json(F.struct(F.col(c).alias("x")), {"ignoreNullFields": "false"})) - 6)
    message = F.concat(F.lit('{"arguments":'), F.to_json("json"), F.lit(',"content":'), quoted("content"), F.lit(',"id":'), quoted("call_id"), F.lit(',"name":'), quoted("name"), F.lit("}"))
    return joined.withColumn("errors", errors).select("conv_id", "call_id", "step", "errors", F.when(F.size("errors") == 0, message).alias("message"))
