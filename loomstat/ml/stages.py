"""Spark ML stages that Spark lacks in the exact form the recipes need.

Each estimator fits with one distributed aggregate and keeps only small per-column parameters
(fill values, level layouts, medians, scales); each model transforms with plain column
expressions, so scoring stays inside whole-stage code generation.  All stages save and load
with the pipeline that holds them.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.operators.quantiles import interpolated_quantiles


class _Columns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns the stage reads",
                      typeConverter=TypeConverters.toListString)
    fitted = Param(Params._dummy(), "fitted", "fitted parameters as JSON",
                   typeConverter=TypeConverters.toString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def fittedValues(self) -> dict:
        return json.loads(self.getOrDefault(self.fitted))


def _long(df: DataFrame, cols: list[str], cast: str | None = None) -> DataFrame:
    values = [F.col(c).cast(cast) if cast else F.col(c) for c in cols]
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value"))
                        for c, v in zip(cols, values)])
    return df.select(F.explode(stacked).alias("r")).select("r.*")


# --- most frequent value -----------------------------------------------------------------

def mode_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: the most frequent non-null value (smallest on ties) and its count."""
    counts = (_long(df, cols, "string").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), "value"))
        .alias("best"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(best, "column_name", "left").select(
        "column_name", F.col("best.value").alias("fill_value"),
        F.col("best.n").alias("train_count"))


class ModeImputerModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, fitted=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.fittedValues()
        for c in self.getInputCols():
            if fills.get(c) is not None:
                df = df.withColumn(c, F.coalesce(F.col(c), F.lit(fills[c])))
        return df


class ModeImputer(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls of string columns with the column's most frequent training value."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        rows = mode_table(df, self.getInputCols()).collect()
        fills = {r["column_name"]: r["fill_value"] for r in rows}
        return ModeImputerModel(inputCols=self.getInputCols(), fitted=json.dumps(fills))


# --- one-hot with rare levels pooled --------------------------------------------------------

def rare_level_table(df: DataFrame, cols: list[str], min_frequency: float = 0.05,
                     max_categories: int = 10) -> DataFrame:
    """Per column and training level: count, whether it is rare, and its output slot.

    A level is rare below `min_frequency` of the rows; of the others the `max_categories - 1`
    most frequent are kept (ties by level), the rest are rare too.  Output columns are the
    kept levels by name, then one pooled column if any level is rare; the first is dropped.
    Windows here run over one column's distinct levels, never over rows.
    """
    total = df.agg(F.count(F.lit(1)).alias("N"))
    counts = (_long(df, cols, "string").where(F.col("value").isNotNull())
              .groupBy("column_name", F.col("value").alias("level"))
              .agg(F.count(F.lit(1)).alias("count"))
              .crossJoin(F.broadcast(total)))
    frequent = F.col("count") >= F.lit(min_frequency) * F.col("N")
    ranked = counts.withColumn("_r", F.when(frequent, F.row_number().over(
        Window.partitionBy("column_name", frequent).orderBy(F.col("count").desc(), "level"))))
    ranked = ranked.withColumn("rare", ~(frequent & (F.col("_r") <= max_categories - 1)))
    by_name = Window.partitionBy("column_name", "rare").orderBy("level")
    per_col = Window.partitionBy("column_name")
    ranked = (ranked.withColumn("_kept_pos", F.when(~F.col("rare"),
                                                    F.row_number().over(by_name) - 1))
              .withColumn("_n_kept", F.sum(F.when(~F.col("rare"), 1).otherwise(0)).over(per_col)))
    col_index = F.when(~F.col("rare"), F.col("_kept_pos")).otherwise(F.col("_n_kept"))
    return ranked.select("column_name", "level", "count", "rare",
                         F.when(col_index == 0, None).otherwise(col_index - 1)
                         .cast("int").alias("slot"))


class RareOneHotModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    outputPrefix = Param(Params._dummy(), "outputPrefix", "prefix of indicator columns",
                         typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, fitted=None, outputPrefix="oh_"):
        super().__init__()
        self._setDefault(outputPrefix="oh_")
        self._set(**self._input_kwargs)

    def outputCols(self) -> list[str]:
        layout = self.fittedValues()
        prefix = self.getOrDefault(self.outputPrefix)
        return [f"{prefix}{c}_{i}" for c in self.getInputCols()
                for i in range(layout[c]["width"])]

    def _transform(self, df: DataFrame) -> DataFrame:
        layout = self.fittedValues()
        prefix = self.getOrDefault(self.outputPrefix)
        out = []
        for c in self.getInputCols():
            slots = layout[c]["slots"]
            by_slot: dict[int, list[str]] = {}
            for level, slot in slots.items():
                if slot is not None:
                    by_slot.setdefault(slot, []).append(level)
            for i in range(layout[c]["width"]):
                levels = by_slot.get(i, [])
                hit = F.col(c).isin(levels) if levels else F.lit(False)
                out.append(F.when(hit, 1.0).otherwise(0.0).alias(f"{prefix}{c}_{i}"))
        return df.select("*", *out)


class RareOneHot(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """One-hot encoding with rare levels pooled, the first output dropped, unseen levels all
    zeros (the model remembers rare levels to tell them from unseen ones)."""

    minFrequency = Param(Params._dummy(), "minFrequency", "rare below this share of rows",
                         typeConverter=TypeConverters.toFloat)
    maxCategories = Param(Params._dummy(), "maxCategories", "output columns before dropping",
                          typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, minFrequency=0.05, maxCategories=10):
        super().__init__()
        self._setDefault(minFrequency=0.05, maxCategories=10)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> RareOneHotModel:
        cols = self.getInputCols()
        table = rare_level_table(df, cols, self.getOrDefault(self.minFrequency),
                                 self.getOrDefault(self.maxCategories)).collect()
        layout = {c: {"slots": {}, "width": 0} for c in cols}
        for r in table:
            layout[r["column_name"]]["slots"][r["level"]] = r["slot"]
            if r["slot"] is not None:
                layout[r["column_name"]]["width"] = max(layout[r["column_name"]]["width"],
                                                        r["slot"] + 1)
        return RareOneHotModel(inputCols=cols, fitted=json.dumps(layout))


# --- exact median fill and robust scaling ---------------------------------------------------

def median_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per numeric column: non-null count and exact (interpolated) median."""
    q = interpolated_quantiles(_long(df, cols, "double"), ["column_name"], "value",
                               {"median": 0.5})
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(q, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), "median")


def robust_scale_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: center (interpolated median), IQR, and scale (IQR, or 1 when it is 0)."""
    q = interpolated_quantiles(_long(df, cols, "double"), ["column_name"], "value",
                               {"q1": 0.25, "center": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select("column_name", "center", iqr.alias("iqr"),
                    F.when(iqr == 0, 1.0).otherwise(iqr).alias("scale"))


class MedianImputerModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, fitted=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        medians = self.fittedValues()
        for c in self.getInputCols():
            if medians.get(c) is not None:
                df = df.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(medians[c])))
        return df


class MedianImputer(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls of numeric columns with the exact interpolated training median."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        rows = median_table(df, self.getInputCols()).collect()
        return MedianImputerModel(inputCols=self.getInputCols(), fitted=json.dumps(
            {r["column_name"]: r["median"] for r in rows}))


class RobustScaleModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, fitted=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.fittedValues()
        for c in self.getInputCols():
            center, scale = params[c]
            if center is not None:
                df = df.withColumn(c, (F.col(c) - F.lit(center)) / F.lit(scale))
        return df


class RobustScale(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """(x - median) / IQR with interpolated quartiles; a zero IQR divides by 1."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> RobustScaleModel:
        rows = robust_scale_table(df, self.getInputCols()).collect()
        fitted = {r["column_name"]: (r["center"], r["scale"]) for r in rows}
        for c in self.getInputCols():
            fitted.setdefault(c, (None, 1.0))
        return RobustScaleModel(inputCols=self.getInputCols(), fitted=json.dumps(fitted))
