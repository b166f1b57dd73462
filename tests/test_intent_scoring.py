from quintrel.operators.learning.term_classifier import TermClassifier
from quintrel.plans.assistant.intent_model import IntentModel
from tests.support import assert_same_rows


def test_scores_duplicate_messages_once_and_preserves_all_rows(
    table, either_size, monkeypatch
):
    # These chat messages are synthetic test data.
    intents = {"hello there": "greet", "goodbye now": "leave"}
    model = IntentModel.fit(
        table(intents.items(), "text string, intent string"),
        {"number": "[0-9]+"},
        slots=256,
    )
    ranked_counts = []
    original_rank = TermClassifier.rank
    monkeypatch.setattr(
        TermClassifier,
        "rank",
        lambda self, df: ranked_counts.append(df.count()) or original_rank(self, df),
    )
    messages = [(event_id, "hello there") for event_id in range(50)] + [
        (7, "hello there"),
        (None, "goodbye now"),
    ]

    scored_df = model.score(table(messages, "event_id bigint, text string"))
    assert scored_df.columns == [
        "event_id",
        "intent",
        "confidence",
        "runner_up",
        "runner_up_confidence",
        "fallback",
    ]
    assert_same_rows(
        scored_df.select("event_id", "intent"),
        [(event_id, intents[text]) for event_id, text in messages],
    )
    assert ranked_counts == [2]
