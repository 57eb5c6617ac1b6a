"""Score incoming transactions with a saved fraud model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.lake import Batch, Lake
from tallyhouse.models import fraud
from tallyhouse.models.linear import LinearModel
from tallyhouse.operators import quality
from tallyhouse.policy import TRANSACTION_RULES
from tallyhouse.streaming.runner import start

SCORES_TABLE = "pontuacoes_fraude"


def score_transactions(
    lake: Lake, stream: DataFrame, model_batch_id: str, every: str | None = None
) -> StreamingQuery:
    """Append one score per valid row, using the model and customer profiles saved by batch ``model_batch_id``.

    Corrections are scored as separate rows. Exact duplicates are skipped.
    """
    model = LinearModel.load(lake, fraud.LIVE_MODEL, model_batch_id)
    profiles = lake.gold(fraud.PROFILES).read(as_of=model_batch_id)
    scores_table = lake.gold(SCORES_TABLE)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        unscored_df = batch_df.distinct()
        if (prior_df := scores_table.read_before(batch.id)) is not None:
            # Log sequence numbers increase, so Parquet statistics let the scan skip nearly all prior scores.
            min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
            unscored_df = unscored_df.join(
                prior_df.where(F.col("seq").between(min_seq, max_seq)),
                "seq",
                "left_anti",
            )
        scored_df = fraud.score_against_profiles(model, profiles, unscored_df)
        scores_table.append(
            scored_df.select("seq", "id_transacao", "id_cliente", "fraud_score"),
            batch.id,
        )

    valid_df = stream.where(quality.passes(TRANSACTION_RULES)).select(
        "seq", "id_transacao", *fraud.INPUT_COLUMNS
    )
    return start(lake, SCORES_TABLE, valid_df, process_batch, every)
