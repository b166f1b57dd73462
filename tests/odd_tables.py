"""Small edge-case versions of all input tables, with nulls, duplicates, ties, malformed values and hot keys.

All names, chat turns, phone numbers and corrupted text in this module are synthetic test data.
"""

import itertools
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from quintrel.plans.markets.panels import LEADING_SYMBOLS

START = datetime(2023, 7, 1, 12)
PHONE = "5550000001"


def _string_columns_ddl(column_names: str) -> str:
    return ", ".join(f"{name} string" for name in column_names.split())


def flight_delays() -> list[tuple]:
    counts = [
        "12.00",
        "3.00",
        "0.00",
        " 7.90 ",
        "-1.5",
        "1e2",
        "99999999999",
        "n/a",
        "",
        None,
    ]
    airport_names = [
        "Alpha/Beta, TX: Twin Field",
        "Adak Island, AK: Adak",
        "Guam, TT: Isle",
        "Saipan /North, TT: A: B",
    ]
    airport_names += [
        "Pago Pago/West, TT: Reef",
        'Port, PR: "Old", New',
        "Nowhere",
        "A: B, C",
        "Two\nLines, VI: X",
        "",
        None,
    ]
    choices = [["2021", "2022.0", None], ["1", "6", "12", "0", "13", "x"], ["Q1", None]]
    choices += [
        ["ExpressJet Airlines LLC", "Other Air", None],
        ["HUB", "HUB", "ISL", "FAR", "NEW", None],
        airport_names,
    ]
    rng = random.Random(1)
    rows = [tuple(map(rng.choice, choices + [counts] * 7)) for _ in range(200)]
    return rows + rows[:10]


def domain_lists() -> list[tuple]:
    rng = random.Random(2)

    def generate_domains(count: int, fragments, lengths) -> list[str]:
        return [
            "".join(rng.choices(fragments, k=rng.choice(lengths))) + ".test"
            for _ in range(count)
        ]

    families = {
        "legit": generate_domains(90, ["ba", "de", "ca", "fe", "be", "da"], [2, 3])
        + ["bade.test"] * 110,
        "Digits": generate_domains(60, "0123", [14]),
        "hard-to say": generate_domains(60, "bcdf", range(7, 12))
        + ["", ".", "a", "bade.test", "BA.DE.", "é😀ü.test", ' a,"b '],
    }
    rng.shuffle(families["legit"])
    lines = [
        (f"{family}/list/1.txt", domain)
        for family, domains in families.items()
        for domain in domains
    ]
    return [(3 * i - 5, *line) for i, line in enumerate(lines)][::-1]


def token_vectors() -> list[tuple]:
    rng = random.Random(3)
    bigrams = map("".join, itertools.product("abcdefst0123", repeat=2))
    lines = [
        " ".join([bigram, *(f"{rng.uniform(-1, 1):.5f}" for _ in range(3))])
        for bigram in bigrams
    ]
    edge_cases = [
        "</s> 1 2 3",
        "  ba\t1e-1 .5 -2. ",
        "é😀 1 0 0",
        "de 1 2",
        "de 1 2 3 4",
        "de NaN 1 1",
        "de 1e39 1 1",
        "",
    ]
    return list(enumerate(["header 1 2 3", *lines, *edge_cases], 7))[::-1]


def memberships() -> list[tuple]:
    rng = random.Random(4)
    rows = [
        (f"Club {rng.randrange(12)}", f"Person {i}")
        for i in range(14)
        for _ in range(2)
    ]
    rows += [("Club 0", f"Fan {i}") for i in range(45)] + [
        ("Club 5", "Club 0"),
        ("club 5", "Person 1"),
    ]
    rows += [(f"Twin {i}", "Zorvane") for i in range(5)] + [
        ("Club 1", "Zorvane"),
        ("Twin 0", "person 1 "),
    ]
    rows += [
        ("Club 2", "Link 0"),
        ("Tail 0", "Link 0"),
        ("Tail 0", "Link 1"),
        ('Tail "1",\n😀', "Link 1"),
    ]
    rows += [
        ("Island A", "Ilbreth"),
        ("Island B", "Ilbreth"),
        ("Alone", "Hermit"),
        ("", ""),
        ("Club 3", ""),
    ]
    rows += [
        ("Empty", "None"),
        ("Club 1", "None"),
        (None, "Person 1"),
        ("Club 1", None),
        (None, None),
    ]
    return rows + rows[:9]


def _trading_days() -> list[date]:
    days = (date(2012, 11, 5) + timedelta(days=offset) for offset in range(230))
    return [day for day in days if day.weekday() < 5]


def _random_walk(rng: random.Random, start_price: float) -> list[tuple[date, float]]:
    days = _trading_days()
    return list(
        zip(
            days,
            itertools.accumulate(
                (rng.gauss(0, start_price / 200) for _ in days), initial=start_price
            ),
        )
    )


def index_prices() -> list[tuple]:
    rng = random.Random(5)
    lengths = {
        "walk": 170,
        "Walk": 140,
        "medium": 55,
        "short": 11,
        "pair": 2,
        "single": 1,
    }
    rows = [
        (code, *point)
        for code, length in lengths.items()
        for point in _random_walk(rng, 1000)[:length]
    ]
    rows += [("flat", day, 0.1) for day in _trading_days()] + [
        ("flat", _trading_days()[9], 0.1)
    ] * 400
    rows += [("zero", day, 0.0) for day in _trading_days()[:40]]
    day = _trading_days()[20]
    return (
        rows
        + [("walk", day, level) for level in (1001.0, None, math.nan, math.inf)]
        + [(None, day, 1.0), ("walk",)]
    )


def stock_prices() -> list[tuple]:
    rng, rows = random.Random(6), []
    for symbol in (*LEADING_SYMBOLS[:-1], "zqa", None):
        for day, close in _random_walk(rng, 50):
            values = [
                close,
                close + 1,
                close - 1,
                0.0 if symbol == "ZQB" else float(rng.randrange(1000)),
            ]
            values = [
                rng.choice([None, math.nan]) if rng.random() < 0.02 else value
                for value in values
            ]
            rows += [(day, symbol, *values)] * rng.choice([0, 2, *[1] * 18])
    return rows + [
        (None, "ZQA", 1.0, 1.0, 1.0, 1.0),
        (_trading_days()[30], "ZQA", 51.0, 52.0, 49.0, 5.0),
    ]


def restaurants() -> list[tuple]:
    rng = random.Random(7)
    dates = [
        "2023-01-05",
        "05-01-2023",
        "2022-12-31",
        "31-12-2021",
        "2023-02-30",
        "2023-1-5",
        "soon",
        None,
    ]

    def generate_reviews(count: int) -> list[tuple]:
        choices = (
            [1, 3, 4, 5, None],
            ["Fine", "Two\nlines", None],
            dates,
            ["Ada", "Bo", None],
        )
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    return [
        (
            "05",
            "007",
            "Blue Fig",
            "North End",
            "Thai",
            ("12", [-73.5, 40.0], "Elm Row", "00120"),
            generate_reviews(40),
            30,
        ),
        (
            "02",
            "007",
            "BLUE FIG",
            "north end",
            "Thai ",
            ("", [1e-05, 12345678.5], "Oak", "1"),
            generate_reviews(3),
        ),
        (
            "03",
            "8",
            "Blue Fig Annex",
            "Old Port",
            "Tex-Mex (new)",
            (None, [1.0], "Oak", "2"),
            [None, *generate_reviews(2)],
        ),
        ("04", None, "Café 100%", None, "Thai/Lao", None, []),
        (
            "06",
            "9",
            "Blue Fig",
            "Old Port",
            None,
            ("1", [math.nan, 2.0], "Pine", "3"),
            None,
            0,
        ),
        ("07", "10", None, "Old Port", "", ("1", None, None, "3"), generate_reviews(2)),
        (
            "08",
            "11",
            "Unrated",
            "Old Port",
            "Lao",
            None,
            [(None, "?", "2023-01-01", "Cy")],
        ),
        (
            "09",
            "12",
            "The Very Long Name of a Place by the Old Harbour Wall",
            "Old Port",
            "Lao",
        ),
    ]


def reservations() -> list[tuple]:
    rng = random.Random(8)
    choices = [
        ["1", "2", "0", "007", "400", "1234567890", "two", " 3", None],
        ["Blue Fig", "Gone", None],
    ]
    choices += [
        ["007", "8", "404", None],
        ["2023-07-01", "2023-07-02", "2023-07-20", "2023-07-21", "2023-7-3", None],
    ]
    choices += [
        ["19:00", None],
        ["none"],
        ["Ada", "Bo"],
        [PHONE, PHONE, "5550000002", "555", None],
    ]
    return [(f"{i:04x}", *map(rng.choice, choices)) for i in range(80)]


def parse_dialogue_steps(script: str) -> list[tuple]:
    """Parse `?intent`, `!action` and `+form` into (type, name) tuples. The name is None for a bare prefix."""
    return [
        ({"?": "user", "!": "action", "+": "active_loop"}[step[0]], step[1:] or None)
        for step in script.split()
    ]


def bot_blocks() -> list[tuple]:
    blocks = [
        (
            "intent",
            "greet",
            "- hello\n\n  - Hi there  \n# a comment\n- hello\n-\n-tight\n- good day",
        ),
        (
            "intent",
            "search_cuisine",
            "- 😀 [Thai](cuisine) or [Lao](cuisine) food\n- [broken](no way) [[Lao](c_2) food",
        ),
        (
            "intent",
            "search_borough",
            "- places in [Old Port](borough)\n- places near me",
        ),
        ("intent", "no", None),
        (
            "lookup",
            "cuisine",
            "- Thai\n- thai\n- Thai/Lao\n- Tex-Mex (new)\n- siamese\n- Polar\n- .*",
        ),
        ("lookup", "borough", "- North\n- North End\n - Old Port "),
        ("lookup", "other", "- Lao"),
        ("synonym", "Thai", "- SIAMESE"),
        ("synonym", "Lao", "- siamese\n- Thai/Lao"),
        (
            "form",
            "review_form",
            None,
            [("slot", "restaurant_name_review"), ("slot", "score_review")],
        ),
        ("form", "review_form", None, [("slot", "ignored")]),
        ("form", "empty_form"),
        ("rule", "greet", None, parse_dialogue_steps("?greet !hello")),
        ("rule", "greet too", None, parse_dialogue_steps("?greet !wave !ask")),
        (
            "rule",
            "outside forms",
            None,
            parse_dialogue_steps("?greet !hello ?search_cuisine !list"),
            "none",
        ),
        (
            "rule",
            "inside a form",
            None,
            parse_dialogue_steps("?search_cuisine !refuse"),
            "review_form",
        ),
        ("rule", "nameless", None, parse_dialogue_steps("? !hello")),
        ("story", "short", None, parse_dialogue_steps("?greet !hello")),
        (
            "story",
            "long",
            None,
            parse_dialogue_steps("?greet !hello ?search_cuisine !list !"),
        ),
        ("test", "greeting", None, parse_dialogue_steps("?greet !hello")),
        ("test", "greeting", None, parse_dialogue_steps("?greet !hello !ask")),
        (
            "test",
            "search",
            None,
            parse_dialogue_steps("?greet !hello ?search_cuisine !list"),
        ),
        ("test", "no user", None, parse_dialogue_steps("!hello")),
        ("test", "nameless", None, parse_dialogue_steps("? !hello")),
    ]
    return [(10 * i, "training.yml", *block) for i, block in enumerate(blocks)][::-1]


# For each slot, a typical answer followed by edge cases.
_SLOT_ANSWERS = {
    "restaurant_name": [
        "blue fig",
        "CAFÉ 100%",
        "Unrated",
        "Fig",
        "%",
        "",
        "very long name of a place by the old har",
    ],
    "people_number": ["2", "007", "0", "-1", "2\n", "٣"],
    "date": [
        "2023-7-9",
        "20230801",
        "1/8/2023",
        "2023-07-01",
        "2023-06-30",
        "31-02-2024",
    ],
    "time": ["19:30", "7:5", "24:00", " 9:00"],
    "allergies": ["none", ""],
    "name": ["Ada"],
    "phone_number": [PHONE, "abcdefghi😀", "555"],
    "score_review": ["4", " 5\n", "1", "6", "45"],
    "review_body": ["Tasty", "Two\nlines"],
}
_MESSAGES = {
    "greet": ["hello", "Hi there", "HELLO  there\t42 O'Neil McRae Éa", "good day"],
    "search_cuisine": [
        "SIAMESE food",
        "😀 thai/lao food 19:30",
        "tex-mex (new) food",
        "polar food",
        "_thai food",
        None,
    ],
    "search_borough": [
        "places in north end",
        "places in Old Port on 2023-07-05",
        "places 01/02/2023 North",
        "places",
    ],
    None: ["12", "1234", "", "  ", f"it is {PHONE}9", "5550000002"],
}


def _generate_form_steps(rng: random.Random, slots: str, action: str) -> list[tuple]:
    steps = [("active_loop", rng.choice(["review_form", "empty_form", "unknown_form"]))]
    for slot in slots.split():
        answers = _SLOT_ANSWERS[
            max((name for name in _SLOT_ANSWERS if slot.startswith(name)), key=len)
        ]
        steps.append(
            (
                "slot",
                slot,
                answers[0] if rng.random() < 0.7 else rng.choice([*answers, None]),
            )
        )
    final_steps = [
        ("action", action),
        ("active_loop", None),
        ("reset_slots",),
        ("slot", None, "stray"),
    ]
    return steps + [step for step in final_steps if rng.random() < 0.75]


def _generate_user_message(rng: random.Random, intent: str | None) -> tuple:
    confidences = [0.0, 0.2, 0.3, 0.4, 0.5, 0.9, math.nan, None]
    predictions = [
        (rng.choice([*_MESSAGES, intent, "other"]), rng.choice(confidences))
        for _ in range(rng.randrange(5))
    ]
    return (
        "user",
        intent,
        rng.choice(_MESSAGES[intent]),
        rng.choice([predictions, predictions, [*predictions, None], None]),
    )


def _generate_exchange(rng: random.Random) -> list[tuple]:
    greeting = [
        _generate_user_message(rng, "greet"),
        ("action", rng.choice(["hello", "hello", "wave", None])),
    ]
    restaurant_slot = rng.choice(
        ["restaurant_name_info", "restaurant_name_review_list"]
    )
    reservations_action = (
        "action",
        rng.choice(["action_get_active_reservations", "action_get_past_reservations"]),
    )
    booking_slots = "restaurant_name_reservation people_number date time allergies name phone_number"
    exchanges = [
        greeting,
        [
            *greeting,
            _generate_user_message(rng, "search_cuisine"),
            ("action", "list"),
            ("action", "ask"),
        ][: rng.randint(3, 5)],
        [
            _generate_user_message(rng, "search_borough"),
            _generate_user_message(rng, "search_cuisine"),
            ("action", "refuse"),
        ],
        [
            ("slot", restaurant_slot, rng.choice(_SLOT_ANSWERS["restaurant_name"])),
            ("slot", "cache_phone_number", PHONE),
        ],
        [
            _generate_user_message(rng, None),
            rng.choice([reservations_action, reservations_action, ("action", "hello")]),
        ],
        _generate_form_steps(rng, booking_slots, "action_reserve_table"),
        _generate_form_steps(
            rng,
            "restaurant_name_review name_review score_review review_body",
            "action_review_restaurant",
        ),
    ]
    return rng.choice(exchanges)


def chat_events() -> list[tuple]:
    """Generate chat events that arrive out of event-time order, including some duplicate deliveries."""
    rng, events = random.Random(9), []
    hour = timedelta(hours=1)
    gaps = [timedelta(0), hour / 6, hour, hour + timedelta(microseconds=1), 12 * hour]
    for sender, num_exchanges in {
        "default": 90,
        **{f"guest {i}": 8 for i in range(20)},
    }.items():
        event_time = START
        for _ in range(num_exchanges):
            event_time += rng.choice(gaps)
            for step in _generate_exchange(rng):
                event_time += timedelta(seconds=rng.choice([0, 0, 0, 1]))
                events.append((len(events), sender, event_time, *step))
    events += rng.sample(events, 100)
    rng.shuffle(events)
    return events
