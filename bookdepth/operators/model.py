"""A classifier of the next second's mid-price move from imbalance and book features.

Features per (symbol, second): the imbalance, the previous second's
imbalance, the change between them, the relative spread and the log ratio of
weighted depths. The label is the sign of the next second's mid move (down,
flat, up). Training and scoring run in Spark ML; windows are split by time so
the held-out part is strictly later than the training part.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookdepth.operators import analytics as an
from bookdepth.operators import imbalance as im

FEATURES = ["imbalance", "prev_imbalance", "imbalance_change", "rel_spread", "depth_log_ratio"]


def direction_features(book_log: DataFrame) -> DataFrame:
    quotes = an.window_quotes(book_log).where(~F.isnan("mid") & (F.col("mid") > 0))
    imb = im.windowed_imbalance(book_log).where(~F.isnan("imbalance")
                                                & (F.col("weighted_bids") > 0) & (F.col("weighted_asks") > 0))
    w = quotes.join(imb.select("symbol", "window_start", "imbalance", "weighted_bids", "weighted_asks"),
                    ["symbol", "window_start"])
    prev = w.select("symbol", (F.col("window_start") + 1000).alias("window_start"),
                    F.col("imbalance").alias("prev_imbalance"))
    nxt = w.select("symbol", (F.col("window_start") - 1000).alias("window_start"), F.col("mid").alias("next_mid"))
    move = F.signum(F.col("next_mid") - F.col("mid"))
    return (w.join(prev, ["symbol", "window_start"]).join(nxt, ["symbol", "window_start"])
            .select("symbol", "window_start", "imbalance", "prev_imbalance",
                    (F.col("imbalance") - F.col("prev_imbalance")).alias("imbalance_change"),
                    (F.col("spread") / F.col("mid")).alias("rel_spread"),
                    F.log(F.col("weighted_bids") / F.col("weighted_asks")).alias("depth_log_ratio"),
                    (move + 1).cast("double").alias("label"))
            .where(F.col("rel_spread").isNotNull() & ~F.isnan("rel_spread")))


def imbalance_direction_model(book_log: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Held-out predictions of a multinomial logistic regression trained on earlier seconds.

    Output per held-out window: symbol, window_start, label and prediction
    (0 down, 1 flat, 2 up), the up probability and whether it was right.
    """
    data = direction_features(book_log).persist()
    cut = data.approxQuantile("window_start", [train_share], 0.001)[0]
    train, test = data.where(F.col("window_start") <= cut), data.where(F.col("window_start") > cut)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="skip"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("symbol", "window_start", "label", "prediction",
                         F.get(vector_to_array(F.col("probability")), 2).alias("p_up"),
                         (F.col("label") == F.col("prediction")).alias("correct"))
