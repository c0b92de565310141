"""Where accidents will happen: expected accidents per grid cell in a year.

A Poisson regression learns how a cell's accidents in one year follow from the
year before, its long-run rate and the rate of the cells around it.  It is fitted
on one year and applied to the next, so a forecast never sees what it foretells.
Everything after the first aggregation works on cells, of which a city has a fixed number.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.functions.values import local_month_index
from crashflow.operators.publish import RunStore
from crashflow.plans.accidents import time_field
from crashflow.plans.sites import accident_positions

CELL = ["cell_lat", "cell_long"]
FEATURES = ["last", "rate", "around"]


def yearly_counts(feed: DataFrame) -> DataFrame:
    """Accidents per cell of a hundredth of a degree and year; year 0 is the twelve months up to the last one, 1 those before."""
    acc = accident_positions(feed, t=time_field()).where(F.col("t").isNotNull())
    months = acc.groupBy(
        F.floor(F.col("lat") * 100).alias("cell_lat"), F.floor(F.col("long") * 100).alias("cell_long"), local_month_index(F.col("t")).alias("month")
    ).agg(F.count("*").alias("n")).checkpoint()
    last = months.agg(F.max("month").alias("last")).scalar()
    return months.groupBy(*CELL, F.floor((last - F.col("month")) / 12).cast("int").alias("year")).agg(F.sum("n").alias("n")).checkpoint()


def cell_features(counts: DataFrame, year: int, cells: DataFrame | None = None) -> DataFrame:
    """What is known of cells when ``year`` ends: logarithms of its accidents, of those a year so far, and around.

    Cells are those with accidents up to then and their neighbours, and those of ``cells``.
    """
    known = counts.where(F.col("year") >= year)
    years = known.agg(F.max("year")).first()[0]
    span = 1 if years is None else years - year + 1
    per_cell = known.groupBy(*CELL).agg(F.sum(F.when(F.col("year") == year, F.col("n"))).alias("last"), (F.sum("n") / span).alias("rate"))
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    own = (F.col("s.a") == 0) & (F.col("s.b") == 0)
    spread = per_cell.withColumn("s", F.explode(steps)).select(
        (F.col("cell_lat") + F.col("s.a")).alias("cell_lat"), (F.col("cell_long") + F.col("s.b")).alias("cell_long"),
        F.when(own, F.col("last")).alias("last"), F.when(own, F.col("rate")).alias("rate"), F.when(~own, F.col("rate") / 8).alias("around"),
    )
    if cells is not None:
        spread = spread.unionByName(cells.select(*CELL), allowMissingColumns=True)
    return spread.groupBy(*CELL).agg(*[F.log1p(F.coalesce(F.sum(c), F.lit(0.0))).alias(c) for c in FEATURES])


def fit_year(counts: DataFrame, year: int) -> PipelineModel | None:
    """The model of accidents in ``year`` given the years before it; None without any."""
    known = cell_features(counts, year + 1)
    rows = known.join(counts.where(F.col("year") == year).select(*CELL, "n"), CELL, "left").fillna(0, ["n"]).orderBy(*CELL).checkpoint()
    if rows.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = GeneralizedLinearRegression(family="poisson", link="log", labelCol="n", predictionCol="expected", regParam=0.001)
    return PipelineModel([assembler, regression.fit(assembler.transform(rows))])


def _expected(model: PipelineModel | None, features: DataFrame, name: str) -> DataFrame:
    """Expected accidents; without a model, what the cell had in a year so far."""
    found = model.transform(features) if model else features.withColumn("expected", F.expm1("rate"))
    return found.select(*CELL, F.col("expected").alias(name))


def accident_location_forecast(store: RunStore, feed: DataFrame) -> DataFrame:
    """Per cell with accidents: those before and in the last year, those predicted for it, and a forecast of the next year.

    Publishes the ``forecast``, both models, and the mean absolute ``errors``
    of the prediction and of repeating each cell's year before.
    """
    counts = yearly_counts(feed)
    in_year = F.col("year") == 0
    cells = counts.groupBy(*CELL).agg(
        F.sum(F.when(in_year, 0).otherwise(F.col("n"))).alias("history"),
        F.sum(F.when(in_year, F.col("n")).otherwise(0)).alias("actual"),
        F.sum(F.when(F.col("year") == 1, F.col("n")).otherwise(0)).alias("repeated"),
    )
    models = {"predicted": fit_year(counts, 1), "forecast": fit_year(counts, 0)}
    out = cells
    for name, year in (("predicted", 1), ("forecast", 0)):
        out = out.join(_expected(models[name], cell_features(counts, year, cells), name), CELL)
    run_id = store.new_run()
    written = store.write(run_id, "forecast", out)
    errors = written.agg(*[F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in ("predicted", "repeated")])
    store.write(run_id, "errors", errors)
    for name, model in models.items():
        if model:
            model.write().save(store.table_path(run_id, f"{name}_model"))
    store.commit(run_id, ["forecast", "errors", *[f"{name}_model" for name, model in models.items() if model]])
    return written.drop("repeated")
