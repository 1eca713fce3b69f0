"""Names in scoring requests, matched to the members of the dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.functions.hashing import with_names
from loomstat.operators.joins import sized_side
from loomstat.schemas import PLACEHOLDER_COUNTRY

# The names of a body in a fixed order, with the dimension of each; ids of its materials follow.
NAMED_FIELDS = {"product": "product", "fabricProcess": "process", "countrySpinning": "country",
                "countryFabric": "country", "countryDyeing": "country", "countryMaking": "country"}


def folded(name: Column) -> Column:
    """A name without white space at its ends, no-break spaces included, and without case."""
    return F.lower(F.upper(F.regexp_replace(name, r"(?U)^\s+|\s+$", "")))


def members(templates: DataFrame, countries: DataFrame, fibres: DataFrame) -> DataFrame:
    """One row per dimension and folded name: the members that it can mean, in byte order."""
    named = [templates.select(F.lit("product").alias("dimension"), F.col("product_type").alias("member")),
             templates.select(F.lit("process"), "fabric_process"),
             countries.where(F.col("code") != PLACEHOLDER_COUNTRY).select(F.lit("country"), "code"),
             fibres.select(F.lit("fibre"), "id")]
    rows = named[0]
    for part in named[1:]:
        rows = rows.union(part)
    return (rows.where("member IS NOT NULL").distinct().groupBy("dimension", folded(F.col("member")).alias("name"))
            .agg(F.array_sort(F.collect_list("member")).alias("members")))


def repair(valid: DataFrame, members: DataFrame) -> DataFrame:
    """Valid requests (`request_id`, `body`) with every known name replaced by the member it means.

    A name that equals a member stays; otherwise it means the first member that differs only in case and
    outer white space.  `repaired` counts the names changed and `unknown_names` lists those that mean
    nothing.  `body` is the repaired text and `md5_id` its hash, null while a name is unknown.
    """
    body = F.try_parse_json("body")
    names = F.concat(
        F.array(*[F.try_variant_get(body, f"$.{f}", "string") for f in NAMED_FIELDS]),
        F.transform(F.try_variant_get(body, "$.materials", "array<variant>"),
                    lambda m: F.try_variant_get(m, "$.id", "string")))
    dimensions = F.array(*[F.lit(d) for d in NAMED_FIELDS.values()])
    asked = valid.select("request_id", F.posexplode(names).alias("at", "name")).withColumns({
        "dimension": F.coalesce(F.get(dimensions, F.col("at")), F.lit("fibre")), "key": folded(F.col("name"))})
    known = sized_side(members.withColumnRenamed("name", "key"))
    matched = asked.join(known, ["dimension", "key"], "left").withColumn("member", F.when(
        F.array_contains("members", F.col("name")), F.col("name")).otherwise(F.get("members", F.lit(0))))
    by_request = matched.groupBy("request_id").agg(
        F.count_if(F.col("member") != F.col("name")).cast("int").alias("repaired"),
        F.array_sort(F.collect_list(F.struct("at", "name", "member"))).alias("names"))
    unknown = F.filter("names", lambda n: n["member"].isNull())
    text = with_names(F.col("body"), F.transform("names", lambda n: F.coalesce(n["member"], n["name"])))
    return (valid.select("request_id", "body").join(by_request, "request_id")
            .withColumn("unknown_names", F.transform(unknown, lambda n: n["name"]))
            .select("request_id", "repaired", "unknown_names", text.alias("body"))
            .withColumn("md5_id", F.when(F.size("unknown_names") == 0, F.md5("body"))))
