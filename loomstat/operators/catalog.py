"""Dimensions and reference documents: countries, materials, products, processes, indicator
documentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension_members(countries: DataFrame | None, materials: DataFrame | None,
                      templates: DataFrame | None) -> dict[str, DataFrame]:
    """Each dimension's members as (dimension, member_id, name); a missing snapshot is absent
    from the result, so its stored table is left alone."""
    out: dict[str, DataFrame] = {}
    if countries is not None:
        out["countries"] = countries.select(F.lit("countries").alias("dimension"),
                                            F.col("code").alias("member_id"), "name")
    if materials is not None:
        out["materials"] = materials.select(F.lit("materials").alias("dimension"),
                                            F.col("id").alias("member_id"), "name")
    if templates is not None:
        out["products"] = templates.select(
            F.lit("products").alias("dimension"), F.col("product_type").alias("member_id"),
            F.lit(None).cast("string").alias("name")).distinct()
        out["fabric_processes"] = templates.select(
            F.lit("fabric_processes").alias("dimension"),
            F.col("fabric_process").alias("member_id"),
            F.lit(None).cast("string").alias("name")).distinct()
    return out


def indicator_docs(specs: DataFrame) -> DataFrame:
    """(code, description) from the newest interface document's Impacts schema properties;
    members without a description are left out."""
    latest = specs.agg(F.max_by("spec", "fetched_at").alias("spec"))
    props = F.get_json_object(F.col("spec"), "$.components.schemas.Impacts.properties")
    members = F.from_json(props, "map<string, struct<description: string>>")
    return (latest.select(F.explode(members).alias("code", "member"))
            .select("code", F.col("member.description").alias("description"))
            .where(F.col("description").isNotNull()))
