"""How much a fitted blend relies on each input: its error after that input's values are exchanged between rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.models.members import KEYS, BlendModel, SeasonalArimaModel
from panelcast.operators.models.trees import assemble

# Rows exchange values within random blocks of about this many, so that no task sorts them all.
BLOCK_ROWS = 50_000


def exchanged_forecasts(model: BlendModel, rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Every row once for each of ``inputs``, named in ``feature``, with that input of another row and new forecasts.

    ``rows`` hold the model's forecasts already, none of them null.  In a block, taken
    and ordered by a hash of the keys, each row gets the values of the next one and the
    last those of the first: every value is used once.
    """
    inputs, kept = list(inputs), ["feature", *rows.columns]
    seasonal = [m for m in model.members if isinstance(m, SeasonalArimaModel)]
    for number, member in enumerate(seasonal):
        rows = rows.join(member.coefficients(f"_{number}_"), "series_id")

    blocks = 1 + rows.count() // BLOCK_ROWS
    place = F.xxhash64(*KEYS, F.lit("exchange"))
    block = Window.partitionBy("_block").orderBy("_place", *KEYS)
    values = F.struct(*inputs)
    paired = rows.withColumns({"_place": place, "_block": F.pmod(place, F.lit(blocks))})
    paired = paired.withColumn("_next", F.coalesce(F.lead(values).over(block), F.first(values).over(block)))
    versions = paired.withColumn("feature", F.explode(F.array(*map(F.lit, inputs))))

    def changed(c: str):
        return F.col("feature") == c

    new = {c: F.when(changed(c), F.col("_next")[c]).otherwise(F.col(c)) for c in inputs}
    # A regressor moves the seasonal model's forecast of its own row only, by its coefficient:
    # the differences that carry it on to later rows cancel out.
    for number, member in enumerate(seasonal):
        moved = F.col(member.getPredictionCol())
        for c in set(inputs).intersection(member.getOrDefault("regressors")):
            moved = moved + F.when(changed(c), F.col(f"_{number}_{c}") * (F.col("_next")[c] - F.col(c))).otherwise(0.0)
        new[member.getPredictionCol()] = moved
    others = [m for m in model.members if m not in seasonal]
    out = assemble(versions.withColumns(new).drop("features", *(m.getPredictionCol() for m in others)), inputs)
    for member in others:
        out = member.transform(out)
    return model.blended(out).select(*kept)


def permutation_importance(model: BlendModel, rows: DataFrame, label: str, inputs: Sequence[str]) -> DataFrame:
    """``feature, rmse, rmse_shuffled, importance`` for each input, over the rows that have a label and a forecast.

    ``rows`` come from ``model.transform``.  All inputs are exchanged and scored in one
    pass; an input that is constant has importance 0.  No rows give no result.
    """
    forecast = model.getPredictionCol()
    rows = rows.where(F.col(label).isNotNull() & F.col(forecast).isNotNull()).withColumn("before", F.col(forecast))

    def rmse(c: str):
        return F.sqrt(F.avg((F.col(c) - F.col(label)) ** 2))

    errors = exchanged_forecasts(model, rows, inputs).groupBy("feature").agg(rmse("before").alias("own"), rmse(forecast).alias("shuffled"))
    # Sums differ in their last digits with the order of rows, which is shared within a feature only.
    rise = F.col("shuffled") - F.col("own")
    return errors.withColumn("rmse", F.max("own").over(Window.partitionBy())).select(
        "feature", "rmse", (F.col("rmse") + rise).alias("rmse_shuffled"), rise.alias("importance")
    )
