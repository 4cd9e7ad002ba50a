"""Spark ML models over the prescription fact: claim-count prediction and prescriber peer groups.

Both train with Spark ML's distributed estimators; features are built with DataFrame
aggregations and Spark ML transformers, so no step gathers a group of rows in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.operators.cleaning import drop_incomplete_rows
from rxflow.sinks import stored

CLAIM_FEATURES_NUMERIC = ["total_30_day_fill_count", "total_day_supply"]
CLAIM_FEATURES_CATEGORICAL = ["drug_name", "specialty_description"]

#: A centre that moves by less has only been rounded otherwise. One prescriber who changes groups moves
#: two centres by far more, even among hundreds of millions.
ROUNDING = 1e-12


def claim_model_pipeline(max_iter: int = 1000, reg: float = 0.01) -> Pipeline:
    """Linear model of the claim count on fills, supply, drug and specialty (one-hot encoded).

    Unseen drugs or specialties at prediction time fall into an extra 'unknown' category. The
    solver is L-BFGS: with one column per drug the normal equations would sum a dense Gram
    matrix of (drugs x drugs) in every task, which measured slower for the same error.
    """
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in CLAIM_FEATURES_CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in CLAIM_FEATURES_CATEGORICAL],
        outputCols=[f"{c}__vec" for c in CLAIM_FEATURES_CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=CLAIM_FEATURES_NUMERIC + [f"{c}__vec" for c in CLAIM_FEATURES_CATEGORICAL],
        outputCol="features",
        handleInvalid="error",
    )
    model = LinearRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg, solver="l-bfgs"
    )
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def claim_model_input(raw: DataFrame) -> DataFrame:
    """Complete raw rows with the model's inputs; a missing or NaN feature counts as 0."""
    return drop_incomplete_rows(raw).select(
        "npi",
        "drug_name",
        "specialty_description",
        F.coalesce(F.nanvl("total_30_day_fill_count", F.lit(0.0)), F.lit(0.0)).alias("total_30_day_fill_count"),
        F.coalesce(F.col("total_day_supply").cast("double"), F.lit(0.0)).alias("total_day_supply"),
        F.col("total_claim_count").alias("raw_trx_cnt"),
        F.col("total_day_supply").alias("day_supply"),
    )


def fit_claim_model(rows: DataFrame):
    """Train the claim-count model on rows whose count is known."""
    known = rows.where(F.col("raw_trx_cnt").isNotNull()).withColumn("label", F.col("raw_trx_cnt").cast("double"))
    fitted = claim_model_pipeline().fit(known)
    require_settled(fitted.stages[-1].summary.totalIterations, fitted.stages[-1].getMaxIter(), "claim model")
    return fitted


def require_settled(iterations: int, limit: int, what: str) -> None:
    """Raise if a model stopped at its limit of iterations rather than because it had settled."""
    if iterations >= limit:
        raise RuntimeError(f"{what} has not settled after {limit} iterations")


def predict_claim_counts(model, rows: DataFrame, *others: str) -> DataFrame:
    """Rows with the model's prediction, rounded and at least 0, and the filled claim count.

    Columns named in ``others`` are kept too.
    """
    predicted = model.transform(rows.withColumn("label", F.lit(None).cast("double")))
    estimate = F.greatest(F.round(F.col("prediction")), F.lit(0.0)).cast("int")
    return predicted.select(
        "npi",
        "drug_name",
        F.col("day_supply").alias("total_day_supply"),
        "raw_trx_cnt",
        estimate.alias("predicted_trx_cnt"),
        F.coalesce(F.col("raw_trx_cnt"), estimate).alias("trx_cnt"),
        *others,
    )


def claim_count_model_impute(raw: DataFrame) -> DataFrame:
    """Fill missing claim counts with a model trained on the rows whose counts are known."""
    rows = claim_model_input(raw)
    return predict_claim_counts(fit_claim_model(rows), rows)


def claim_model_accuracy(raw: DataFrame) -> DataFrame:
    """Held-out error of the claim-count model against the prescriber's mean, as one row.

    Of the complete rows with a known count, those whose ``npi`` plus ``total_day_supply`` is
    divisible by five are held out; the mean and the model learn from all others. Scored are
    held-out rows whose prescriber has a training row. Returns the three row counts, then the mean
    absolute and the root mean squared error of both predictions; NULL without scored rows.
    """
    known = claim_model_input(raw).where("raw_trx_cnt is not null")
    held_out = F.coalesce((F.col("npi") + F.col("day_supply")) % 5 == 0, F.lit(False))
    rows = stored(known.withColumn("held_out", held_out), "claim-model-rows")
    training = rows.where("not held_out")
    means = training.groupBy("npi").agg(F.round(F.avg("raw_trx_cnt")).alias("mean"))
    scored = rows.where("held_out").join(means, "npi")
    if scored.isEmpty():
        predicted = scored.withColumn("predicted_trx_cnt", F.lit(None).cast("int"))
    else:
        predicted = predict_claim_counts(fit_claim_model(training), scored, "mean")
    errors = {name: F.col(column) - F.col("raw_trx_cnt") for name, column in (("mean", "mean"), ("model", "predicted_trx_cnt"))}
    measures = [
        measure
        for name, error in errors.items()
        for measure in (F.avg(F.abs(error)).alias(f"{name}_mae"), F.sqrt(F.avg(error * error)).alias(f"{name}_rmse"))
    ]
    counts = rows.agg(
        F.count_if(~F.col("held_out")).alias("training_rows"), F.count_if("held_out").alias("held_out_rows")
    )
    found = predicted.agg(F.count("*").alias("scored_rows"), *measures)
    return counts.join(found, how="cross")  # one row each


def prescriber_profiles(clean: DataFrame) -> DataFrame:
    """Per prescriber: rows, total claims and a sparse vector with the share of claims of every drug.

    Claims are summed by prescriber and drug first, so a profile is built from one number for each of
    the prescriber's own drugs. A prescriber without known claims has zero shares.
    """
    claims = F.coalesce(F.col("trx_cnt"), F.lit(0)).cast("double")
    sums = clean.groupBy("presc_id", "drug_name").agg(F.count(F.lit(1)).alias("rows"), F.sum(claims).alias("claims"))
    sums = stored(sums, "prescriber-drugs")
    drugs = StringIndexer(inputCol="drug_name", outputCol="drug", handleInvalid="keep").fit(sums)
    size = len(drugs.labels) + 1

    @F.udf(VectorUDT())
    def shares(own, total):
        return Vectors.sparse(size, [(int(row["drug"]), row["claims"] / total) for row in own])

    own = F.collect_list(F.when(F.col("claims") > 0, F.struct("drug", "claims"))).alias("own")
    totals = drugs.transform(sums).groupBy("presc_id").agg(F.sum("rows").alias("rows"), F.sum("claims").alias("total_trx"), own)
    return totals.select(
        "presc_id",
        "rows",
        F.col("total_trx").cast("bigint").alias("total_trx"),
        F.log1p("total_trx").alias("log_trx"),
        F.log1p("rows").alias("log_rows"),
        shares("own", "total_trx").alias("drug_shares"),
    )


def prescriber_peer_groups(clean: DataFrame, k: int = 8, seed: int = 11, max_iter: int = 1000) -> DataFrame:
    """Assign each prescriber to one of ``k`` peer groups by drug mix and claim volume.

    K-means runs until no prescriber changes groups; if ``max_iter`` rounds do not suffice, that is an
    error. Executors' sums are added in the order in which they arrive, so centres never stand quite
    still on a cluster: moves within ``ROUNDING`` do not count.
    Output: presc_id, peer_group, rows, total_trx.
    """
    profiles = stored(prescriber_profiles(clean), "profiles")
    assembler = VectorAssembler(inputCols=["log_trx", "log_rows"], outputCol="volume")
    scaler = StandardScaler(inputCol="volume", outputCol="scaled_volume", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["scaled_volume", "drug_shares"], outputCol="features")
    kmeans = KMeans(featuresCol="features", predictionCol="peer_group", k=k, seed=seed, maxIter=max_iter, tol=ROUNDING)
    model = Pipeline(stages=[assembler, scaler, features, kmeans]).fit(profiles)
    require_settled(model.stages[-1].summary.numIter, max_iter, "peer grouping")
    return model.transform(profiles).select(
        "presc_id", F.col("peer_group").cast("int").alias("peer_group"), "rows", "total_trx"
    )
