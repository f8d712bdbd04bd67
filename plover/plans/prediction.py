"""Expected engagement of new posts, learnt from earlier ones.

The model is a linear regression of ``ln(1 + engagement)`` on what is known when a post is sent: the
account's followers, and how its earlier posts did. Accounts with few posts lean towards the mean of
all. A learning row's own engagement is left out of its account's mean, so the regression learns how
far such a mean can be trusted for posts that are still to come.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import event_time

#: Posts at the overall mean that every account is taken to have besides its own.
PRIOR_POSTS = 3.0
FEATURES = ["account", "followers", "followers_squared", "followers_missing"]
#: Greatest prediction, the highest that a stored 32-bit engagement can have.
MOST = float(2**31 - 1)


def split_at(analytics: DataFrame, since: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows posted before an instant, with known engagement, and all rows posted from then on."""
    posted = event_time("timestamp")
    known = analytics.where((posted < F.lit(since)) & F.col("engagement").isNotNull())
    return known, analytics.where(posted >= F.lit(since))


def _log(engagement: str) -> Column:
    return F.log1p(F.greatest(F.col(engagement), F.lit(0)).cast("double"))


def _features(rows: DataFrame, total: Column, posts: Column, mean: Column) -> DataFrame:
    size = F.log1p(F.greatest(F.coalesce("followers", F.lit(0)), F.lit(0)).cast("double"))
    with_columns = rows.withColumns({
        "account": (F.coalesce(total, F.lit(0.0)) + PRIOR_POSTS * mean) / (F.coalesce(posts, F.lit(0)) + PRIOR_POSTS),
        "followers_squared": size * size,
        "followers_missing": F.col("followers").isNull().cast("double"),
    }).withColumn("followers", size)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_columns)


@dataclass
class EngagementModel:
    """A fitted model: the regression, each account's earlier posts, and figures of all learning rows."""

    regression: LinearRegressionModel
    accounts: DataFrame  # user_id, total (of logarithms), posts
    overall: DataFrame  # one row: mean (of logarithms), median (of engagement)

    def predict(self, rows: DataFrame) -> DataFrame:
        """``id, predicted`` for every row, never null or negative, whether or not its account is known.

        Only user_id and followers are read besides the id.
        """
        mean = self.overall.select("mean").scalar()
        asked = rows.select("id", "user_id", "followers").join(self.accounts, "user_id", "left")
        scored = self.regression.transform(_features(asked, F.col("total"), F.col("posts"), mean))
        return scored.select("id", F.least(F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(MOST)).alias("predicted"))

    def error(self, rows: DataFrame) -> DataFrame:
        """One row over the rows with known engagement: mean absolute error of the logarithms, beside that of
        the learning rows' median for every row. Row ids must be unique."""
        known = rows.where(F.col("engagement").isNotNull())
        found = self.predict(known).join(known.select("id", "engagement"), "id")
        median = F.log1p(self.overall.select("median").scalar())
        return found.agg(
            F.count("*").alias("posts"),
            F.mean(F.abs(F.log1p("predicted") - _log("engagement"))).alias("model_error"),
            F.mean(F.abs(median - _log("engagement"))).alias("median_error"),
        )

    def save(self, folder: str) -> None:
        """Write the model into a new folder that the driver and all executors share."""
        self.accounts.write.parquet(f"{folder}/accounts")
        self.overall.write.parquet(f"{folder}/overall")
        self.regression.save(f"{folder}/regression")


def load_model(spark: SparkSession, folder: str) -> EngagementModel:
    """A model as :meth:`EngagementModel.save` wrote it."""
    tables = (spark.read.parquet(f"{folder}/{name}") for name in ("accounts", "overall"))
    return EngagementModel(LinearRegressionModel.load(f"{folder}/regression"), *tables)


def learn_engagement(known: DataFrame) -> EngagementModel:
    """Fit the model on rows with known engagement; there must be at least one."""
    rows = known.select("user_id", "followers", "engagement", _log("engagement").alias("label"))
    overall = rows.agg(F.mean("label").alias("mean"), F.percentile("engagement", 0.5).alias("median"))
    first = overall.first()
    if first["mean"] is None:
        raise ValueError("no post with known engagement to learn from")
    overall = rows.sparkSession.createDataFrame([first], overall.schema)
    accounts = rows.where("user_id is not null").groupBy("user_id").agg(F.sum("label").alias("total"), F.count("*").alias("posts"))
    joined = rows.join(accounts, "user_id", "left")
    examples = _features(joined, F.col("total") - F.col("label"), F.col("posts") - 1, F.lit(first["mean"]))
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-3, solver="normal")
    return EngagementModel(regression.fit(examples.select("features", "label")), accounts, overall)


def predict_engagement(spark: SparkSession, analytics: DataFrame, since: dt.datetime, folder: str) -> DataFrame:
    """Learn from the posts before an instant, save the model, and predict all posts since.

    ``folder`` must be new. Beside the model it gets ``error``, the model's error and that of the median.
    """
    known, later = split_at(analytics, since)
    learn_engagement(known).save(folder)
    model = load_model(spark, folder)
    model.error(later).write.parquet(f"{folder}/error")
    return model.predict(later)
