"""Small test cases with hand-computed expected results. All flights, restaurants and chat turns are synthetic."""

import pytest
from quintrel.plans.assistant.intent_model import IntentModel
from tests.support import assert_same_rows


def test_rarest_term_in_large_vocabulary_can_determine_intent(table):
    common_terms = [chr(0x4E00 + offset) for offset in range(2400)]
    examples = [
        (" ".join(common_terms[start::40]), intent)
        for start in range(40)
        for intent in ("first", "second")
    ]
    model = IntentModel.fit(
        table(
            [*examples, ("ѣ", "first"), ("ѫ", "second")], "text string, intent string"
        ),
        {},
    )
    assert model.classifier.vocabulary.count() > 10_000
    scored = model.score(table([(1, "ѣ"), (2, "ѫ")], "event_id bigint, text string"))
    assert_same_rows(
        scored.select("event_id", "intent", "fallback"),
        [(1, "first", False), (2, "second", False)],
    )
