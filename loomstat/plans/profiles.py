"""Which garments burden the environment in the same way."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loomstat.operators import documents as D
from loomstat.operators import profiles as P
from loomstat.session import materialize, run_dir
from loomstat.sources import versioned as V
from loomstat.sources.tables import GARMENT_SCORES, read_table

MEANS_TABLE = "profile_means"


def impact_profiles(spark: SparkSession, tables: str, table_dir: str | None = None) -> DataFrame:
    """The cluster of every garment by the make-up of its indicators, and its distance from the cluster's mean.

    The mean profiles are saved in the table `profile_means` of `table_dir`, a row per cluster and indicator:
    2.0 says that the indicator weighs twice as much in the overall score's terms as on average.
    """
    docs = D.documents(read_table(spark, tables, GARMENT_SCORES), ["impacts"])
    profiles, used = P.impact_profiles(docs)
    clustered, means = P.cluster_profiles(materialize(profiles, "profiles"))
    rows = [(number, name, float(value)) for number, mean in enumerate(means, 1)
            for name, value in zip(used, mean)]
    V.write_version(spark.createDataFrame(rows, "cluster int, impact_type string, mean double"),
                    os.path.join(table_dir or run_dir(spark, "impact-profiles"), MEANS_TABLE))
    return clustered
