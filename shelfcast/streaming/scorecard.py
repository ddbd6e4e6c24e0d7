"""Update store and department accuracy metrics as forecasts arrive with their actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import coverage_pct, root_mean_squared_error
from shelfcast.functions.values import total
from shelfcast.operators.hierarchy import expand_levels
from shelfcast.schema import QUANTILE_COLUMNS
from shelfcast.sources.merged import VERSION, Layout, MergedTables

MAX_STATE_PARTITIONS = 64
SCORES_LAYOUT = Layout(
    "level string, entity string, n_days bigint, last_day int, model_rmse double, "
    f"coverage_pct double, {VERSION} bigint",
    ["level", "entity"],
    [VERSION],
)


def create_scorecard_session(spark: SparkSession) -> SparkSession:
    """Create a session for the stream, with shuffle partitions capped to suit its small state.

    Each shuffle partition has its own state store, which writes files on every micro-batch.
    """
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", min(cores, MAX_STATE_PARTITIONS))
    return session


def aggregate_daily_totals(forecasts: DataFrame) -> DataFrame:
    """Sum actuals and quantiles per entity and day; a day's rows may span multiple batches.

    On a stream, Spark's state store holds these sums: one row per entity and day, not per item.
    """
    sums = (total(name).alias(name) for name in ("sales", *QUANTILE_COLUMNS))
    return expand_levels(forecasts).groupBy("level", "entity", "d_num").agg(*sums)


class LiveScorecard:
    """Maintain a scorecard from an :func:`aggregate_daily_totals` stream in ``complete`` mode."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = MergedTables(spark, folder)
        self.tables.declare("scores", SCORES_LAYOUT)

    def apply(self, daily_totals: DataFrame, _batch_id: int) -> None:
        """Recompute the scores from the full set of daily totals."""
        scores = daily_totals.groupBy("level", "entity").agg(
            F.count("*").alias("n_days"),
            F.max("d_num").alias("last_day"),
            root_mean_squared_error("sales", "pred_q50").alias("model_rmse"),
            coverage_pct("sales", "pred_q5", "pred_q95").alias("coverage_pct"),
        )
        self.tables.commit(scores=scores)

    def read(self) -> DataFrame:
        """Return the current scorecard."""
        return self.tables.read("scores")
