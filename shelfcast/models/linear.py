"""A log-linear Tweedie model: a cheap and reproducible baseline for the boosted trees."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.schema import DAYS_PER_WEEK, LABEL
from shelfcast.sources.scratch import cached

LEVEL_FEATURES = ("rolling_mean_7", "rolling_mean_28")
TERMS = {
    **{
        f"on_day_{k}": f"double(d_num % {DAYS_PER_WEEK} = {k})"
        for k in range(DAYS_PER_WEEK)
    },
    **{f"log_{name}": f"log1p({name})" for name in LEVEL_FEATURES},
}


def fit_linear_model(train: DataFrame, power: float = 1.5) -> PipelineModel:
    """Fit a log-link Tweedie GLM of sales on day of week and log-transformed rolling means.

    The loss is linear in the label, so rows with identical features are aggregated to their mean
    label and weighted by count. The optimum is unchanged, and each iteration scans far fewer rows.
    """
    terms = ", ".join(f"{term} AS {name}" for name, term in TERMS.items())
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {terms} FROM __THIS__"),
        VectorAssembler(inputCols=list(TERMS), outputCol="features"),
    ]
    grouped = train.groupBy(
        (F.col("d_num") % DAYS_PER_WEEK).alias("d_num"), *LEVEL_FEATURES
    ).agg(F.avg(LABEL).alias(LABEL), F.count(LABEL).alias("n_rows"))
    regression = GeneralizedLinearRegression(
        family="tweedie",
        variancePower=power,
        linkPower=0.0,
        fitIntercept=False,
        labelCol=LABEL,
        weightCol="n_rows",
        tol=1e-11,
        maxIter=100,
    )
    with cached(PipelineModel(feature_stages).transform(grouped)) as features_df:
        return PipelineModel([*feature_stages, regression.fit(features_df)])
