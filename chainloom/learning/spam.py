"""Spam token scoring based on transfer patterns and token metadata."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.chain import ZERO_ADDRESS
from chainloom.execution import checkpointed
from chainloom.functions.sql import aliased_columns
from chainloom.plans.ledger import explode_transfer_legs

# Spam tokens are airdropped in bulk by a few senders to many holders who never forward them.
_FEATURES = (
    "log1p(transfers)",
    "log1p(senders)",
    "log1p(receivers)",
    "top_sender / transfers",
    "forwarders / greatest(receivers, 1)",
    "ln(transfers / greatest(sendings, 1))",
    "worthless / transfers",
    "mints / transfers",
    "int(has_metadata)",
    r"int(token_name RLIKE r'\w\.\p{Alpha}{2}')",
    "log1p(length(token_name))",
    "int(symbol = '')",
    "int(has_metadata AND total_supply IS NULL)",
)
_IS_HOLDOUT = "right(token_address, 1) IN ('0', '1', '2', '3')"


def spam_scores(
    transfers: DataFrame, metadata: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return every transferred token with its `split` and a spam_score from 0 to 1.

    Fits a logistic regression on the `train` split. Labelled tokens whose address ends in 0 to 3
    are held out as `test`. If `train` is missing a class, all tokens get the smoothed base rate.
    """
    features = ", ".join(f"double(coalesce({feature}, 0))" for feature in _FEATURES)
    tokens = checkpointed(
        _aggregate_token_features(transfers)
        .join(metadata.selectExpr("*", "true AS has_metadata"), "token_address", "left")
        .join(_resolve_labels(labels), "token_address", "left")
        .selectExpr(
            "token_address",
            f"IF(is_spam IS NULL, 'unlabelled', IF({_IS_HOLDOUT}, 'test', 'train')) AS split",
            "IF(split = 'train', double(is_spam), NULL) AS label",
            f"array({features}) AS features",
        )
        .withColumn("features", array_to_vector(F.col("features")))
    )
    train_df = tokens.filter("split = 'train'")
    train_count, spam_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if spam_count in (0, train_count):
        score = F.lit((spam_count + 1) / (train_count + 2))
    else:
        tokens = (
            LogisticRegression(regParam=0.05, tol=1e-4).fit(train_df).transform(tokens)
        )
        score = vector_to_array(F.col("probability"))[1]
    return tokens.select("token_address", "split", score.alias("spam_score"))


def _aggregate_token_features(transfers: DataFrame) -> DataFrame:
    """Compute per-token counts, pre-aggregating by address to reduce skew from hot tokens."""
    return (
        explode_transfer_legs(transfers.filter("token_address IS NOT NULL"))
        .groupBy("token_address", "address")
        .agg(
            *aliased_columns(
                sent="count_if(outgoing)",
                received="count_if(NOT outgoing)",
                sendings="count(DISTINCT IF(outgoing, transaction_hash, NULL))",
                worthless="count_if(outgoing AND value = 0)",
            )
        )
        .groupBy("token_address")
        .agg(
            *aliased_columns(
                transfers="sum(sent)",
                senders="count_if(sent > 0)",
                receivers="count_if(received > 0)",
                forwarders="count_if(sent > 0 AND received > 0)",
                top_sender="max(sent)",
                sendings="sum(sendings)",
                worthless="sum(worthless)",
                mints=f"sum(IF(address = '{ZERO_ADDRESS}', sent, 0))",
            )
        )
    )


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Return an is_spam flag for each labelled token, or null if its labels conflict."""
    is_spam = "label = 'spam'"
    return (
        labels.filter("label IN ('spam', 'genuine')")
        .groupBy(*aliased_columns(token_address="lower(address)"))
        .agg(
            *aliased_columns(
                is_spam=f"IF(bool_or({is_spam}) = bool_and({is_spam}), bool_or({is_spam}), NULL)"
            )
        )
    )
