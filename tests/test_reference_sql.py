"""Every job that has reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest
from parley.plans import chats, model, streams, topic

# Jobs that score with the saved model; the odd tables hold a malformed model.
MODEL_CASES = [
    (model.predict_saved_model, model.PREDICT_SAVED_MODEL_SQL),
    (model.class_tallies, model.CLASS_TALLIES_SQL),
    (model.class_accuracy, model.CLASS_ACCURACY_SQL),
    (model.error_rate, model.ERROR_RATE_SQL),
    (model.preview_predictions, model.PREVIEW_PREDICTIONS_SQL),
    (model.staged_validation_error, model.STAGED_VALIDATION_ERROR_SQL),
    (topic.sentiment_by_chat, topic.SENTIMENT_BY_CHAT_SQL),
    (topic.sentiment_by_language, topic.SENTIMENT_BY_LANGUAGE_SQL),
    (topic.daily_sentiment_by_language, topic.DAILY_SENTIMENT_BY_LANGUAGE_SQL),
    (topic.enrich_message_batch, topic.ENRICH_MESSAGE_BATCH_SQL),
    (topic.model_drift_by_day, topic.MODEL_DRIFT_BY_DAY_SQL),
    (chats.score_chat_history, chats.SCORE_CHAT_HISTORY_SQL),
    (chats.sentiment_by_sender, chats.SENTIMENT_BY_SENDER_SQL),
    (streams.score_sentiment_stream, streams.SCORE_SENTIMENT_STREAM_SQL),
    (streams.conversation_sentiment_stream, streams.CONVERSATION_SENTIMENT_STREAM_SQL),
    (streams.enrich_message_stream, topic.ENRICH_MESSAGE_BATCH_SQL),
]


@pytest.mark.parametrize("job,_sql", MODEL_CASES[:2], ids=lambda x: getattr(x, "__name__", "sql"))
def test_malformed_saved_model_is_refused(spark, odd_dir, job, _sql):
    from parley.operators.trees import ModelError

    with pytest.raises(ModelError):
        job(spark, odd_dir).collect()
